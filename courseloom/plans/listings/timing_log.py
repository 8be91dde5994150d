"""Listings of the report timing log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, format_string, lit, when

from courseloom.functions.numbers import format_fixed
from courseloom.plans.reports import timings
from courseloom.sources.snapshot import read_timings

# Matches the document-form suffix with at least one parenthesis, ignoring case and whitespace.
_LOOSE_SUFFIX_PATTERN = r"(?i)(\(\s*json\s*\)?|json\s*\))\s*\z"


def timing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each logged query name with its paired name, which is null for a malformed suffix."""
    name = col("query_name")
    paired_name = when(timings.is_document_form(name), timings.report_name(name)).when(
        ~name.rlike(_LOOSE_SUFFIX_PATTERN), concat(name, lit(timings.DOCUMENT_SUFFIX))
    )
    names = read_timings(spark, data_dir).select(name).dropna().distinct()
    return names.withColumn("twin_name", paired_name)


def timing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each distinct valid measurement as a line of text, with microsecond precision."""
    measurements = timings.filter_valid_timings(read_timings(spark, data_dir))
    line = format_string("%s: %s s", "query_name", format_fixed(col("elapsed_s"), 6))
    return measurements.select("timing_id", line.alias("line")).distinct()
