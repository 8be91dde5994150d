"""Benchmark the reports and analyse the resulting timing log.

A report's document form is logged under the report's name followed by `` (JSON)``.
"""

import time
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    format_string,
    least,
    left,
    length,
    lit,
    log,
    max_by,
    percentile_approx,
    sqrt,
    stddev,
    when,
)

from courseloom.functions.numbers import format_fixed, percent_change
from courseloom.plans.reports.standard import (
    ReportParameters,
    ReportFactory,
    build_document_reports,
    build_relational_reports,
)
from courseloom.sources.catalog import Catalog

DOCUMENT_TAG = "(JSON)"
DOCUMENT_SUFFIX = f" {DOCUMENT_TAG}"

_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}

# Z-score of a 95% confidence interval, and the minimum sample size for the normal approximation.
_Z_SCORE_95 = 1.96
_MIN_PAIRS = 30


def filter_valid_timings(timings: DataFrame) -> DataFrame:
    """Return the timings with a non-null query name and a finite elapsed time."""
    return timings.filter(
        col("query_name").isNotNull() & (F.abs("elapsed_s") < float("inf"))
    )


def is_relational_form(query_name: Column) -> Column:
    return ~query_name.endswith(DOCUMENT_TAG)


def is_document_form(query_name: Column) -> Column:
    return query_name.endswith(DOCUMENT_SUFFIX)


def report_name(query_name: Column) -> Column:
    """Strip the document-form suffix from the query name, if present."""
    base_name = left(query_name, length(query_name) - len(DOCUMENT_SUFFIX))
    return when(is_document_form(query_name), base_name).otherwise(query_name)


def with_comparison_columns(pairs: DataFrame) -> DataFrame:
    """Add ``pct_diff`` and ``faster``, derived from ``sql_s`` and ``json_s``. SQL wins ties."""
    sql_s, json_s = col("sql_s"), col("json_s")
    faster = when(json_s < sql_s, "JSON").otherwise("SQL")
    return pairs.withColumns(
        {"pct_diff": percent_change(sql_s, json_s), "faster": faster}
    )


def summary_line() -> Column:
    """Format a timing pair and its comparison as a human-readable line."""
    sql_s = format_fixed(col("sql_s"), 6)
    json_s = format_fixed(col("json_s"), 6)
    comparison = format_string(
        "%s: SQL %s s, JSON %s s, %s is faster", "query_name", sql_s, json_s, "faster"
    )
    margin = concat(
        lit("by "), format_fixed(F.abs("pct_diff"), 2), lit("% of the SQL time")
    )
    return concat_ws(" ", comparison, margin)


def pair_latest_timings(timings: DataFrame) -> DataFrame:
    """Compare the latest SQL and JSON timings per run and report, dropping unpaired reports."""
    name_col = col("query_name")

    def latest_elapsed(is_form: Callable[[Column], Column]) -> Column:
        return max_by("elapsed_s", when(is_form(name_col), col("timing_id")))

    by_report = filter_valid_timings(timings).groupBy(
        "run_id", report_name(name_col).alias("query_name")
    )
    pairs = by_report.agg(
        latest_elapsed(is_relational_form).alias("sql_s"),
        latest_elapsed(is_document_form).alias("json_s"),
    )
    return with_comparison_columns(pairs.dropna())


def compute_timing_ratios(timings: DataFrame) -> DataFrame:
    """Compute each report's JSON-to-SQL runtime ratio over all runs that timed both forms.

    ``json_ratio`` is the geometric mean, which limits the effect of outliers; zero timings are
    excluded. A form is ``faster`` only if the ratio's 95% confidence interval excludes 1.
    """
    sql_s, json_s = col("sql_s"), col("json_s")
    log_ratio = log(json_s) - log(sql_s)
    pair_count = count("*")
    mean = avg(log_ratio)
    margin = when(
        pair_count >= _MIN_PAIRS, _Z_SCORE_95 * stddev(log_ratio) / sqrt(pair_count)
    )
    faster = (
        when(mean > margin, "SQL").when(mean < -margin, "JSON").otherwise("undecided")
    )
    positive_pairs = pair_latest_timings(timings).filter(least(sql_s, json_s) > 0)
    return positive_pairs.groupBy("query_name").agg(
        pair_count.alias("pairs"),
        count_if(json_s < sql_s).alias("json_wins"),
        exp(mean).alias("json_ratio"),
        exp(mean - margin).alias("ratio_low"),
        exp(mean + margin).alias("ratio_high"),
        faster.alias("faster"),
    )


def compute_quantiles(timings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute count, min, max and quantiles per query, with rank error at most ``1 / accuracy``."""
    measurements = (
        filter_valid_timings(timings)
        .select("timing_id", "query_name", "elapsed_s")
        .distinct()
    )
    estimates = percentile_approx("elapsed_s", list(_QUANTILES.values()), accuracy)
    return measurements.groupBy("query_name").agg(
        count("*").alias("measurements"),
        F.min("elapsed_s").alias("min_s"),
        F.max("elapsed_s").alias("max_s"),
        *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def time_report(query_name: str, report_factory: ReportFactory) -> dict[str, object]:
    """Time a report's planning and full execution, writing its rows to the ``noop`` sink."""
    observation = Observation()
    start_time = time.perf_counter()
    observed_df = report_factory().observe(observation, count("*").alias("rows"))
    observed_df.write.format("noop").mode("append").save()
    elapsed = time.perf_counter() - start_time
    return {
        "query_name": query_name,
        "elapsed_s": elapsed,
        "row_count": observation.get["rows"],
    }


def benchmark_reports(
    catalog: Catalog, documents: DataFrame, parameters: ReportParameters
) -> DataFrame:
    """Run both forms of each report sequentially and compare their row counts and runtimes."""
    reports = build_relational_reports(catalog, parameters)
    for query_name, report in build_document_reports(documents, parameters).items():
        reports[query_name + DOCUMENT_SUFFIX] = report
    measurements = [
        time_report(query_name, report) for query_name, report in reports.items()
    ]
    timings = catalog.spark.createDataFrame(pa.Table.from_pylist(measurements))
    name_col = col("query_name")
    agg_exprs = [
        F.max(when(is_form(name_col), col(metric))).alias(f"{form}_{unit}")
        for metric, unit in (("row_count", "rows"), ("elapsed_s", "s"))
        for form, is_form in (("sql", is_relational_form), ("json", is_document_form))
    ]
    return with_comparison_columns(
        timings.groupBy(report_name(name_col).alias("report_name")).agg(*agg_exprs)
    )
