"""Stream-stream join of the timings for a report's relational and document forms."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, floor, lit

from courseloom.plans.reports import timings


def _prepare_join_side(
    measurements: DataFrame, prefix: str, time_bucket: Column
) -> DataFrame:
    return measurements.dropDuplicates(["timing_id"]).select(
        "run_id",
        timings.report_name(col("query_name")).alias("query_name"),
        time_bucket.alias("slot"),
        col("timing_id").alias(f"{prefix}_timing_id"),
        col("measured_at").alias(f"{prefix}_at"),
        col("elapsed_s").alias(f"{prefix}_s"),
    )


def join_timings_within(measurements: DataFrame, seconds: int) -> DataFrame:
    """Join each relational timing to its run's document timings that follow within ``seconds``.

    The join key includes a time bucket as wide as the allowed gap. This spreads a long-lived run
    across tasks and compares each timing with two buckets instead of the run's full history. No
    watermark is used because late rows must not be dropped.
    """
    valid_df = timings.filter_valid_timings(measurements).dropna()
    since_epoch = col("measured_at") - lit("1970-01-01").cast("timestamp_ntz")
    time_bucket = floor(since_epoch.cast("bigint") / seconds)
    query_name = col("query_name")
    relational_df = _prepare_join_side(
        valid_df.filter(timings.is_relational_form(query_name)),
        "sql",
        explode(array(time_bucket, time_bucket + 1)),
    )
    document_df = _prepare_join_side(
        valid_df.filter(timings.is_document_form(query_name)), "json", time_bucket
    )

    gap = col("json_at") - col("sql_at")
    within_window = gap.between(timedelta(0), timedelta(seconds=seconds))
    pairs = relational_df.join(document_df, ["run_id", "query_name", "slot"]).filter(
        within_window
    )
    return timings.with_comparison_columns(pairs).select(
        "sql_timing_id", "json_timing_id", "run_id", "query_name", "pct_diff", "faster"
    )
