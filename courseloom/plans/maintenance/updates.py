"""Capture updates to existing records, which an insert-only load ignores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, struct, when

from courseloom.operators.dedup import descending, keep_first, keep_last
from courseloom.plans.documents import flatten, shape
from courseloom.plans.documents.flatten import HOLDER_ORDER
from courseloom.plans.loading import rules
from courseloom.sources.store import ParquetStore
from courseloom.workspace import materialize


def _get_latest_courses(documents: DataFrame) -> DataFrame:
    placements = flatten.flatten_placement_records(documents, *shape.COURSE_VALUES)
    records = placements.select("course_id", "course", *flatten.LOAD_ORDER).dropna()
    order = [descending("academic_year"), "doc_seq", "placement_no"]
    return rules.parse_course_records(keep_first(records, ["course_id"], order))


def upsert_courses(documents: DataFrame, store: ParquetStore) -> DataFrame:
    """Upsert each incoming course from its latest offering, including nulls. No rows are deleted.

    Returns the merged table with each row's ``outcome`` and ``source_year``.
    """
    attributes = struct("course_code", "course_name", "ects")
    stored = store.read("course").select("course_id", attributes.alias("old"))
    incoming = _get_latest_courses(documents).select(
        "course_id", attributes.alias("new"), col("academic_year").alias("source_year")
    )
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    merged = (
        stored.join(incoming, "course_id", "full")
        .withColumn("current", coalesce(new, old))
        .select("course_id", "current.*", outcome.alias("outcome"), "source_year")
    )
    merged = materialize(merged, "merged-courses")
    store.replace("course", merged)
    return merged


def build_title_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each lecturer's surname and teaching title.

    The last record in each year is used. A year with no record does not close a version, and
    ``until_year`` is exclusive: it is the ``from_year`` of the next version.
    """
    state = struct("last_name", "teaching_title").alias("state")
    holder_records = flatten.identified_holders(documents).select(
        "staff_id", state, *HOLDER_ORDER
    )
    staff_window = Window.partitionBy("staff_id").orderBy("academic_year")
    return (
        keep_last(holder_records, ["staff_id", "academic_year"], HOLDER_ORDER)
        .withColumn(
            "changed", ~col("state").eqNullSafe(lag("state").over(staff_window))
        )
        .filter("changed")
        .select(
            "staff_id",
            col("academic_year").alias("from_year"),
            lead("academic_year").over(staff_window).alias("until_year"),
            "state.*",
        )
    )
