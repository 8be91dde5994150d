"""The five standard reports, computed directly from the documents without loading the store.

Each academic year is reported separately, and ``row_no`` gives the row order within a year.

Results can differ from the relational reports. The first three reports identify a course by its
course key and use its last record across the documents, whereas the store identifies it by course
id and uses its first placement. :mod:`courseloom.plans.reports.differences` reports the mismatches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, struct, try_divide

from courseloom.functions import numbers
from courseloom.operators.dedup import keep_first, keep_last
from courseloom.operators.numbering import add_row_numbers_per_group
from courseloom.plans.documents import flatten, shape
from courseloom.plans.documents.search import course_index
from courseloom.plans.views import OFFERING_KEY
from courseloom.workspace import materialize

_PLACEMENT_COLUMNS = ["semester_no", "course_name", "ects", "mandatory"]


def _with_row_numbers(
    df: DataFrame, order_by: list[Column | str], columns: list[str]
) -> DataFrame:
    numbered_df = add_row_numbers_per_group(df, ["academic_year"], order_by, "row_no")
    return numbered_df.select("academic_year", "row_no", *columns)


def count_courses_per_holder(documents: DataFrame) -> DataFrame:
    """Return the ``course_count`` per year and lecturer, with the name from their last record."""
    index_df = course_index(documents, shape.HOLDERS)
    holders_df = flatten.holders(index_df, "academic_year", "first_seen")
    order_by = ["first_seen", "holder_no"]
    counts_df = keep_last(
        holders_df.select(
            "academic_year", "staff_id", "first_name", "last_name", *order_by
        ),
        ["academic_year", "staff_id"],
        order_by,
        course_count=count("*"),
        first_mention=F.min(struct(*order_by)),
    )
    return counts_df.drop(*order_by)


def find_courses_by_surname(documents: DataFrame, surname: str) -> DataFrame:
    """Return the first record that has a holder with the surname, per year and course id."""
    index_df = course_index(documents, "naziv", shape.HOLDERS)
    matched_df = index_df.filter(shape.has_holder_with_surname(col("course"), surname))
    courses_df = matched_df.select(
        *OFFERING_KEY, col("course.naziv").alias("course_name"), "first_seen"
    )
    return keep_first(courses_df, OFFERING_KEY, ["first_seen"])


def course_hours(documents: DataFrame) -> DataFrame:
    """Return the first record's unrounded credits and total hours, per year and course id.

    The total is 0 if there are no hours entries, and null if any entry is unparseable.
    """
    courses_df = course_index(documents, "ECTS", shape.HOURS).select(
        *OFFERING_KEY,
        numbers.read_double(col("course.ECTS")).alias("ects"),
        shape.total_hours(col("course")).alias("total_hours"),
        "first_seen",
    )
    return keep_first(courses_df, OFFERING_KEY, ["first_seen"])


def courses_per_holder(documents: DataFrame) -> DataFrame:
    """Rank lecturers by course count descending, breaking ties by first occurrence."""
    order_by = [desc("course_count"), "first_mention"]
    columns = ["staff_id", "first_name", "last_name", "course_count"]
    return _with_row_numbers(count_courses_per_holder(documents), order_by, columns)


def holder_courses(documents: DataFrame, surname: str) -> DataFrame:
    """List the distinct courses that have a holder with the surname, in document order."""
    return _with_row_numbers(
        find_courses_by_surname(documents, surname),
        ["first_seen"],
        ["course_id", "course_name"],
    )


def hours_per_credit(documents: DataFrame) -> DataFrame:
    """Rank all courses by hours per credit descending, nulls last, with ties in document order."""
    ratio = try_divide("total_hours", "ects")
    ratios_df = course_hours(documents).withColumn("hours_per_ects", ratio)
    order_by = [desc_nulls_last("hours_per_ects"), "first_seen"]
    return _with_row_numbers(
        ratios_df, order_by, ["course_id", "ects", "total_hours", "hours_per_ects"]
    )


def _build_curriculum(
    placements_df: DataFrame, *leading_sort_columns: str
) -> DataFrame:
    columns = [*_PLACEMENT_COLUMNS, *leading_sort_columns]
    placements_df = placements_df.select(*flatten.LOAD_ORDER, *columns)
    order_by = [
        *leading_sort_columns,
        "semester_no",
        desc("mandatory"),
        "doc_seq",
        "placement_no",
    ]
    return _with_row_numbers(
        materialize(placements_df, "placements"), order_by, columns
    )


def programme_curriculum(documents: DataFrame, acronym: str) -> DataFrame:
    """List the placements of all programmes with the acronym, by semester, mandatory first."""
    return _build_curriculum(flatten.flatten_placements_for_acronym(documents, acronym))


def full_curriculum(documents: DataFrame) -> DataFrame:
    """List all placements by programme name and semester, mandatory first, keeping duplicates."""
    return _build_curriculum(flatten.placements(documents), "programme_name")
