"""Export the relational tables as catalogue documents, one per programme and year.

The JSON is built bottom-up. Each offering is rendered once, regardless of how many semesters
include it, and no aggregation group is larger than a single output document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    create_map,
    format_string,
    lit,
    map_from_entries,
    named_struct,
    size,
    sort_array,
    struct,
    to_json,
    translate,
    when,
)

from courseloom.operators.dedup import keep_first
from courseloom.plans import views
from courseloom.plans.views import PLACEMENT_KEY, TAUGHT_SEMESTER_KEY
from courseloom.sources.catalog import Catalog
from courseloom.workspace import materialize

_ENTRY_COUNT_COLUMNS = ("hour_entries", "holder_entries")


def _named_struct(**columns: str | Column) -> Column:
    """Build a struct using the keyword argument names as field names."""
    return named_struct(
        *[part for key, value in columns.items() for part in (lit(key), value)]
    )


def _json(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "false"})


def _collect_map(key: str, value: Column) -> Column:
    """Aggregate a group into a map sorted by key, deduplicating identical entries."""
    return map_from_entries(sort_array(collect_set(struct(key, value))))


def _collect_json_members(member: Column) -> Column:
    """Concatenate a group's ``"key":value`` strings into a deterministic JSON object body."""
    return array_join(sort_array(collect_list(member)), ",")


def _render_offerings(catalog: Catalog) -> DataFrame:
    hours = (
        catalog.read("course_hours")
        .groupBy("course_year_id")
        .agg(_collect_map("type_acronym", col("contact_hours")).alias("hours"))
    )
    holder = _named_struct(
        userID="staff_id",
        firstName="first_name",
        lastName="last_name",
        title="title",
        teachingTitle="teaching_title",
    )
    holders = (
        catalog.read("course_holder")
        .join(catalog.read("staff"), "staff_id")
        .groupBy("course_year_id")
        .agg(_collect_map("staff_id", holder).alias("holders"))
    )
    course = _named_struct(
        ISVU="course_id",
        PMkod="course_code",
        naziv="course_name",
        ECTS="ects",
        erasmus="erasmus_students",
        satnica="hours",
        nositelji="holders",
    )
    return (
        catalog.read("course_year")
        .join(hours, "course_year_id", "left")
        .join(holders, "course_year_id", "left")
        .join(catalog.read("course"), "course_id")
        .withColumns(
            {name: coalesce(name, create_map()) for name in ("hours", "holders")}
        )
        .select(
            "course_year_id",
            concat(format_string('"%d":', "course_id"), _json(course)).alias("course"),
            size("hours").alias("hour_entries"),
            size("holders").alias("holder_entries"),
        )
    )


def _render_semesters(catalog: Catalog) -> DataFrame:
    id_columns = ["course_year_id", "semester_year_id"]
    stored = views.get_stored_placements(catalog).dropna(subset=PLACEMENT_KEY)
    deduped = keep_first(
        stored.select(*PLACEMENT_KEY, *id_columns, "mandatory"),
        PLACEMENT_KEY,
        id_columns,
    )

    def render_group(group_id: int, condition: Column) -> Column:
        courses = _collect_json_members(when(condition, col("course")))
        prefix = f'{{"{group_id}":{{"groupID":{group_id},"predmeti":{{'
        return concat(lit(prefix), courses, lit("}}}"))

    is_mandatory = col("mandatory").eqNullSafe(True)
    # Only all-digit keys are parsed as semesters, so replace a minus sign with a leading zero.
    key = translate(col("semester_no").cast("string"), "-", "0")
    semester = format_string(
        '"%s":{"semester":%d,"obvezni":%s,"izborni":%s}',
        key,
        "semester_no",
        render_group(1, is_mandatory),
        render_group(2, ~is_mandatory),
    )
    rendered = deduped.join(_render_offerings(catalog), "course_year_id")
    return rendered.groupBy(TAUGHT_SEMESTER_KEY).agg(
        semester.alias("semester"),
        count("*").alias("placement_count"),
        *[F.sum(column).alias(column) for column in _ENTRY_COUNT_COLUMNS],
    )


def build_catalog_documents(catalog: Catalog) -> DataFrame:
    """Build one JSON ``doc`` per year and programme, with summary counts.

    Placements with an unknown year, semester number, programme or course are skipped. Duplicate
    placements of a course within a semester are resolved by keeping the one with the lowest ids.
    """
    by_document = _render_semesters(catalog).groupBy("academic_year", "programme_id")
    contents = by_document.agg(
        count("*").alias("semester_count"),
        *[
            F.sum(column).alias(column)
            for column in ("placement_count", *_ENTRY_COUNT_COLUMNS)
        ],
        _collect_json_members(col("semester")).alias("semesters"),
    )
    programmes = catalog.read("programme").join(
        catalog.read("level"), "level_id", "left"
    )
    info = _named_struct(
        ISVU="programme_id",
        akronim="acronym",
        razina="level_name",
        studij="programme_name",
        modul="module_name",
    )
    doc = format_string(
        '{"programmes":{"%d":{"Info":%s,%s}}}', "programme_id", _json(info), "semesters"
    )
    return contents.join(programmes, "programme_id").select(
        *contents.drop("semesters").columns, doc.alias("doc")
    )


def export_documents(catalog: Catalog, folder: str) -> DataFrame:
    """Write and return :func:`build_catalog_documents` (UTF-8 JSON Lines, partitioned by year)."""
    documents = materialize(build_catalog_documents(catalog), "documents")
    documents.select("academic_year", "doc").write.partitionBy("academic_year").text(
        folder
    )
    return documents
