"""Read-only lookups that resolve incoming rows against the current state of the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json

from courseloom.operators.dedup import keep_first
from courseloom.operators.joins import lookup_id
from courseloom.operators.numbering import get_next_ids, add_row_numbers
from courseloom.plans.documents import flatten
from courseloom.plans.loading import staging
from courseloom.plans.views import OFFERING_KEY, SEMESTER_KEY, TAUGHT_SEMESTER_KEY
from courseloom.sources.catalog import Catalog
from courseloom.workspace import materialize


def resolve_placements(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the placements with their stored offering, semester and semester-year ids.

    A placement is dropped if any of the three lookups finds no match.
    """
    semesters = keep_first(catalog.read("semester"), SEMESTER_KEY, ["semester_id"])
    semester_years = keep_first(
        catalog.read("semester_year"),
        ["semester_id", "academic_year"],
        ["semester_year_id"],
    )
    placements = flatten.flatten_placement_records(documents)
    matched = lookup_id(
        placements, catalog.read("course_year"), OFFERING_KEY, "course_year_id"
    )
    return matched.join(
        semester_years.join(semesters, "semester_id"), TAUGHT_SEMESTER_KEY
    )


def _get_failed_lookups(
    resolved: DataFrame, join_keys: list[str], id_column: str
) -> DataFrame:
    failed_key = to_json(struct(*join_keys), {"ignoreNullFields": "false"})
    unmatched = resolved.filter(col(id_column).isNull())
    return unmatched.select("doc_seq", failed_key.alias("failed_key"))


def resolve_semesters(
    documents: DataFrame, catalog: Catalog, report_path: str
) -> DataFrame:
    """Return the semesters with their stored level and semester ids.

    A document with any failed lookup is rejected entirely. It is reported in ``report_path`` with
    its failure count and one of the unmatched keys.
    """
    spark = documents.sparkSession
    staged = staging.stage_documents(documents, ["programme", "semester"])
    levels = catalog.read("level")
    programmes = lookup_id(
        staged.programmes, levels, ["level_name"], "level_id", "left"
    )
    semesters = lookup_id(staged.semesters, levels, ["level_name"], "level_id", "left")
    semesters = lookup_id(
        semesters, catalog.read("semester"), SEMESTER_KEY, "semester_id", "left"
    )
    semesters = materialize(semesters, "resolved-semesters")

    failed_lookups = _get_failed_lookups(programmes, ["level_name"], "level_id").union(
        _get_failed_lookups(semesters, SEMESTER_KEY, "semester_id")
    )
    rejected = failed_lookups.groupBy("doc_seq").agg(
        count("*").alias("failures"), F.min("failed_key").alias("failed_key")
    )
    rejected.write.parquet(report_path)
    return semesters.join(
        spark.read.schema(rejected.schema).parquet(report_path), "doc_seq", "anti"
    )


def assign_new_offering_ids(documents: DataFrame, offerings: DataFrame) -> DataFrame:
    """Assign the next available ids to new offerings, ordered by their first placement."""
    placements = flatten.flatten_placement_records(documents).dropna(subset="course_id")
    positions = placements.select("course_id", *flatten.LOAD_ORDER)
    first_placements = keep_first(positions, OFFERING_KEY, flatten.LOAD_ORDER)
    new_offerings = first_placements.join(offerings, OFFERING_KEY, "anti")
    first_id = get_next_ids({"course_year_id": [offerings]})["course_year_id"]
    numbered = add_row_numbers(
        new_offerings, flatten.LOAD_ORDER, "course_year_id", start=first_id
    )
    return numbered.select(*OFFERING_KEY, "course_year_id")
