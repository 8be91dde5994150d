"""Listings of the stored tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    lag,
    lit,
    try_divide,
)

from courseloom.defaults import CREDITS, YEAR
from courseloom.functions.numbers import percent_change
from courseloom.operators.dedup import keep_first
from courseloom.operators.joins import anti_join_unique_keys
from courseloom.operators.numbering import add_row_numbers
from courseloom.plans import views
from courseloom.plans.views import OFFERING_KEY, SEMESTER_KEY, filter_by_year
from courseloom.sources.catalog import Catalog
from courseloom.sources.snapshot import Snapshot


def _get_offerings_with_hours(catalog: Catalog) -> DataFrame:
    """Return each offering with its course and ``total_hours``, which is null if it has none."""
    by_offering = catalog.read("course_hours").groupBy("course_year_id")
    totals = by_offering.agg(F.sum("contact_hours").alias("total_hours"))
    return views.get_offered_courses(catalog).join(totals, "course_year_id", "left")


def placement_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise all placements for other tools. Orphaned rows are kept, with null columns."""
    return views.get_curriculum(Snapshot(spark, data_dir)).select(
        "course_year_id",
        "semester_year_id",
        *views.PLACEMENT_KEY,
        "mandatory",
        "course_name",
        "ects",
        "programme_name",
        "module_name",
        "level_name",
    )


def offering_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each offering's hours by teaching type. Offerings without hours are kept, with nulls."""
    catalog = Snapshot(spark, data_dir)
    hours = catalog.read("course_year").join(
        catalog.read("course_hours"), "course_year_id", "left"
    )
    return hours.select(
        "course_year_id", *OFFERING_KEY, "type_acronym", "contact_hours"
    )


def lecturer_offerings(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """List the lecturers and the offerings they hold in the given year."""
    catalog = Snapshot(spark, data_dir)
    joined = catalog.read("staff").join(
        views.get_holder_offerings(catalog, year), "staff_id"
    )
    return joined.select(
        "staff_id", "first_name", "last_name", "course_year_id", "course_id"
    )


def offerings_with_credits(
    spark: SparkSession, data_dir: str, year: int = YEAR, credits: float = CREDITS
) -> DataFrame:
    """List a year's offerings with exactly the given number of credits."""
    offerings = filter_by_year(
        views.get_offered_courses(Snapshot(spark, data_dir)), year
    )
    matching = offerings.filter(col("ects") == credits)
    return matching.select("course_year_id", "course_id", "course_code", "course_name")


def draft_next_offerings(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Draft offerings for ``year + 1`` from the courses of ``year``, skipping existing ones."""
    offerings = Snapshot(spark, data_dir).read("course_year")
    courses = filter_by_year(offerings, year).select("course_id").dropna().distinct()
    drafts = courses.withColumn("academic_year", lit(year + 1))
    return anti_join_unique_keys(drafts, offerings, OFFERING_KEY)


def career_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lecturer's offerings across all years, grouping by staff id rather than name."""
    catalog = Snapshot(spark, data_dir)
    counts = (
        catalog.read("course_holder")
        .groupBy("staff_id")
        .agg(count("*").alias("offerings"))
    )
    with_names = counts.join(catalog.read("staff"), "staff_id")
    return with_names.select("first_name", "last_name", "offerings")


def hours_by_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum contact hours by year and credit value; null if no offering in the group has hours."""
    grouped = _get_offerings_with_hours(Snapshot(spark, data_dir)).groupBy(
        "academic_year", "ects"
    )
    return grouped.agg(
        count("*").alias("offerings"), F.sum("total_hours").alias("total_hours")
    )


def offering_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offering's hours per credit as an exact decimal; null if it has no credits."""
    ratio = try_divide("total_hours", "ects").alias("hours_per_ects")
    offerings = _get_offerings_with_hours(Snapshot(spark, data_dir))
    return offerings.select("course_year_id", "ects", "total_hours", ratio)


def hours_per_exchange_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offering's hours per exchange student; null if it has no exchange students."""
    ratio = try_divide("total_hours", "erasmus_students").alias("hours_per_student")
    offerings = _get_offerings_with_hours(Snapshot(spark, data_dir))
    return offerings.select("course_year_id", "erasmus_students", "total_hours", ratio)


def hours_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change in each course's hours since it was last offered."""
    offerings = _get_offerings_with_hours(Snapshot(spark, data_dir)).dropna(
        subset=OFFERING_KEY
    )
    yearly = offerings.groupBy(OFFERING_KEY).agg(
        F.sum("total_hours").alias("total_hours")
    )
    previous = lag("total_hours").over(
        Window.partitionBy("course_id").orderBy("academic_year")
    )
    return yearly.withColumn("pct_change", percent_change(previous, col("total_hours")))


def canonical_semesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id that lookups use for each programme and semester number.

    This is the lowest ``semester_id``; ``copies`` counts the rows that share the key.
    """
    semesters = Snapshot(spark, data_dir).read("semester").dropna()
    return keep_first(semesters, SEMESTER_KEY, ["semester_id"], copies=count("*"))


def programme_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the programmes by level, name and module, breaking ties by descending id."""
    catalog = Snapshot(spark, data_dir)
    name_columns = ["level_name", "programme_name", "module_name"]
    programmes = catalog.read("programme").join(
        catalog.read("level"), "level_id", "left"
    )
    listing = programmes.select(*name_columns, "programme_id")
    return add_row_numbers(listing, [*name_columns, desc("programme_id")], "row_no")


def most_placed_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the offerings by descending count of semester placements."""
    placements = Snapshot(spark, data_dir).read("semester_course")
    counts = placements.groupBy("course_year_id").agg(count("*").alias("placements"))
    return add_row_numbers(counts, [desc("placements"), "course_year_id"], "row_no")


def courses_by_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the courses by descending credits, with nulls last."""
    courses = (
        Snapshot(spark, data_dir)
        .read("course")
        .select("course_id", "course_name", "ects")
    )
    return add_row_numbers(courses, [desc_nulls_last("ects"), "course_id"], "row_no")
