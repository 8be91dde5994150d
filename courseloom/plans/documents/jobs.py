"""Entry points that validate, flatten and search the documents in a data directory.

If ``nodes`` is set to the path of a node table, search jobs read it instead of the raw documents.
"""

from collections.abc import Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, when

from courseloom.operators.numbering import add_row_numbers_per_group
from courseloom.plans.documents import (
    changes,
    flatten,
    node_search,
    screening,
    search,
    shape,
)
from courseloom.plans.documents.node_table import NodeTable
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.plans.views import filter_by_year, get_academic_years
from courseloom.sources.snapshot import read_documents
from courseloom.workspace import make_unique_path


def _get_search_backend(
    spark: SparkSession, data_dir: str, nodes: str | None
) -> tuple[ModuleType, DataFrame]:
    if nodes:
        return node_search, NodeTable(spark, nodes).read()
    return search, read_documents(spark, data_dir)


def scan_json_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine deliveries that are not a single valid JSON object, and report each reason."""
    rejected = screening.screen(
        read_documents(spark, data_dir), make_unique_path(spark, "screened")
    )
    doc_bytes = octet_length("doc").cast("bigint").alias("doc_bytes")
    return rejected.select("doc_seq", "academic_year", "reason", doc_bytes)


def locate_json_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed deliveries, and report each one's sender, parse error and position."""
    quarantine = Quarantine(spark, make_unique_path(spark, "quarantine"))
    quarantine.keep_rejected(flatten.parse(read_documents(spark, data_dir)))
    malformed = quarantine.documents().filter("rejection = 'malformed'")
    return malformed.select(
        "doc_seq",
        "faculty_code",
        "fault",
        "char_offset",
        "line_no",
        "column_no",
        "error_message",
    )


def build_node_table(
    spark: SparkSession, data_dir: str, nodes: str | None = None
) -> DataFrame:
    """Load all JSON values into a node table incrementally, year by year, and read it back."""
    documents = read_documents(spark, data_dir)
    table = NodeTable(spark, nodes or make_unique_path(spark, "nodes"))
    for year in get_academic_years(documents):
        table.extend(filter_by_year(documents, year))
    location_cols = (
        "doc_seq",
        "node_no",
        "academic_year",
        "parent_no",
        "node_path",
        "node_key",
    )
    return table.read().select(*location_cols, "value_kind", "value_text", "in_array")


def search_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the documents into a node table, and use it to merge each year's holder lists."""
    table = NodeTable(spark, make_unique_path(spark, "nodes"))
    table.extend(read_documents(spark, data_dir))
    return json_merge_children(spark, data_dir, nodes=table.folder)


def split_catalog_to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the deliveries as one JSON line per programme, so large files are splittable."""
    output_path = make_unique_path(spark, "programme-lines")
    screening.write_programme_lines(read_documents(spark, data_dir), output_path)
    return screening.read_programme_lines(spark, output_path)


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the value-level changes between consecutive deliveries of each programme."""
    return changes.diff_deliveries(read_documents(spark, data_dir))


def json_grandchildren(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries at depth two, where programmes are expected, with their JSON types."""
    entries = screening.grandchildren(read_documents(spark, data_dir))
    return entries.withColumn("value_kind", col("value._kind")).drop("value")


def unnest_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the documents to one row per programme, using the store's column names."""
    return flatten.programmes(read_documents(spark, data_dir))


def unnest_semesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the documents to one row per semester of a programme."""
    semesters = flatten.semesters(read_documents(spark, data_dir))
    return semesters.select(
        *flatten.DOCUMENT_KEY, "semester_seq", "programme_id", "semester_no"
    )


def unnest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each semester's groups, mandatory before elective, with a ``mandatory`` flag."""
    return flatten.groups(read_documents(spark, data_dir)).select(
        *flatten.DOCUMENT_KEY,
        "group_no",
        "programme_id",
        "semester_no",
        "mandatory",
        "group_id"
    )


def unnest_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the documents to one row per course in a semester of a programme."""
    return flatten.placements(read_documents(spark, data_dir)).select(
        "doc_seq",
        "placement_no",
        "academic_year",
        "programme_id",
        "semester_no",
        "mandatory",
        "group_id",
        "course_key",
        "subject_id",
        "course_id",
        "course_code",
        "course_name",
        "ects",
        "erasmus_students",
    )


def unnest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contact hours of every placement, one row per teaching type."""
    placements = flatten.flatten_placement_records(
        read_documents(spark, data_dir), shape.HOURS
    )
    return flatten.hours(placements, *flatten.LOAD_ORDER, "course_id").select(
        "doc_seq",
        "placement_no",
        "type_acronym",
        "academic_year",
        "course_id",
        "contact_hours",
    )


def unnest_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the holders of every placement, one row per lecturer."""
    placements = flatten.flatten_placement_records(
        read_documents(spark, data_dir), shape.HOLDERS
    )
    return flatten.holders(placements, *flatten.LOAD_ORDER, "course_id").select(
        "doc_seq",
        "placement_no",
        "holder_no",
        "academic_year",
        "course_id",
        "holder_key",
        "staff_id",
        "first_name",
        "last_name",
        "title",
        "teaching_title",
    )


def json_deep_values(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("razina", "lastName"),
    nodes: str | None = None,
) -> DataFrame:
    """Count the occurrences of each distinct value of the given keys, at any depth."""
    backend, source_df = _get_search_backend(spark, data_dir, nodes)
    return backend.deep_values(source_df, keys)


def json_child_keys(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("satnica", "predmeti"),
    nodes: str | None = None,
) -> DataFrame:
    """Count the occurrences of each child key in the objects under the given keys, at any depth."""
    backend, source_df = _get_search_backend(spark, data_dir, nodes)
    return backend.child_keys(source_df, keys)


def json_merge_children(
    spark: SparkSession, data_dir: str, nodes: str | None = None
) -> DataFrame:
    """Merge each year's holder lists, keeping the last entry for each key."""
    backend, source_df = _get_search_backend(spark, data_dir, nodes)
    merged = backend.merge_children(source_df, shape.HOLDERS, shape.HOLDER_KEYS)
    return merged.withColumns(shape.holder_columns(col("value"))).select(
        "academic_year",
        col("key").alias("child_key"),
        "doc_seq",
        "staff_id",
        "first_name",
        "teaching_title",
        col("value._json").alias("value_json"),
    )


def json_entries_at_depth(
    spark: SparkSession, data_dir: str, depth: int = 8, nodes: str | None = None
) -> DataFrame:
    """Merge each year's objects at ``depth``; the default targets hours maps and holder lists."""
    kind = col("value._kind")
    coarse_kind = when(kind.isin(*search.NESTED_KINDS, "null"), kind).otherwise(
        "scalar"
    )
    backend, source_df = _get_search_backend(spark, data_dir, nodes)
    return backend.merge_at_depth(source_df, depth).select(
        "academic_year",
        col("key").alias("entry_key"),
        "doc_seq",
        coarse_kind.alias("value_kind"),
        col("value._text").alias("value_text"),
        col("value._json").alias("value_json"),
    )


def json_collect_records(
    spark: SparkSession, data_dir: str, nodes: str | None = None
) -> DataFrame:
    """Return the last course record per year and key, numbered in order of first occurrence."""
    value_cols = ["copies", "doc_seq", "course_id", "course_name"]
    backend, source_df = _get_search_backend(spark, data_dir, nodes)
    index = backend.course_index(source_df, "naziv")
    index = index.withColumn("course_name", col("course.naziv"))
    index = index.select("academic_year", "course_key", "first_seen", *value_cols)
    numbered = add_row_numbers_per_group(
        index, ["academic_year"], ["first_seen"], "row_no"
    )
    return numbered.select("academic_year", "course_key", "row_no", *value_cols)


def json_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types at each depth, to detect schema drift."""
    return search.profile_structure(read_documents(spark, data_dir))
