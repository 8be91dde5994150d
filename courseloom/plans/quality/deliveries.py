"""Validate incoming documents before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_size,
    col,
    concat,
    element_at,
    exists,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from courseloom.functions.arrays import count_repeated, count_matching, map_of
from courseloom.functions.json_reader import (
    EACH,
    EACH_NUMBERED,
    TEXT,
    entries,
    record_type,
    select_keys,
    without_columns,
)
from courseloom.operators.constraints import find_key_violations
from courseloom.plans.documents import flatten, shape
from courseloom.plans.quality import misfits
from courseloom.plans.views import OFFERING_KEY

_FIELD_MAPPINGS = (
    *misfits.FIELD_MAPPINGS,
    misfits.FieldMapping(
        "Info.razina", "programmes.programme.Info.razina", "level", "level_name"
    ),
)

_HOLDER_LISTS_PATH = (*without_columns(shape.placements()), select_keys(shape.HOLDERS))

# A key is an array of ids whose length identifies the table it belongs to.
_TABLE_BY_KEY_LENGTH = ["programme", "semester", "semester_course"]

_VALUE_PATHS = {
    "programmes": shape.PROGRAMMES,
    "semesters": shape.SEMESTERS,
    "placements": shape.placements(*shape.COURSE_VALUES, shape.HOURS),
    "holders": (
        *_HOLDER_LISTS_PATH,
        EACH.value_as("holder", record_type(*shape.HOLDER_KEYS)),
    ),
}
_KEY_PRESENCE_PATHS = {
    "programme_keys": (EACH, EACH.key_as("key")),
    "info_fields": (EACH, EACH, select_keys("Info").value_as("fields", entries(TEXT))),
    "semester_fields": (EACH, EACH, EACH_NUMBERED.value_as("fields", entries(TEXT))),
    "holder_fields": (*_HOLDER_LISTS_PATH, EACH.value_as("fields", entries(TEXT))),
}


def _programme_key(node: Column) -> Column:
    return array(shape.read_id(node["programme"]["Info"]["ISVU"]))


def _semester_key(node: Column) -> Column:
    return array_append(
        _programme_key(node), shape.read_count(node["semester"]["semester"])
    )


def _placement_key(node: Column) -> Column:
    return array_append(_semester_key(node), shape.read_id(node["course"]["ISVU"]))


def _keys() -> Column:
    """Return an array of all programme, semester and placement keys in a parsed document."""
    return concat(
        transform("programmes", _programme_key),
        transform("semesters", _semester_key),
        transform("placements", _placement_key),
    )


def _has_null_component(key: Column) -> Column:
    return exists(key, isnull)


def find_invalid_values(documents: DataFrame) -> DataFrame:
    """Count unparseable numbers and overlong strings per document, field and value."""
    parsed_df = flatten.parse(documents, **_VALUE_PATHS)
    invalid_df = parsed_df.select(
        "doc_seq", inline(misfits.collect_invalid_values(_FIELD_MAPPINGS))
    )
    by_value = invalid_df.groupBy("doc_seq", "field_name", "value_text", "problem")
    return by_value.agg(F.count("*").alias("occurrences"))


def broken_keys(documents: DataFrame) -> DataFrame:
    """Find programme, semester and placement keys that contain a null or are duplicated in a year."""
    parsed_df = flatten.parse(
        documents,
        programmes=shape.PROGRAMMES,
        semesters=shape.SEMESTERS,
        placements=shape.placements(),
    )
    keys_df = parsed_df.select("academic_year", explode(_keys()).alias("key"))
    key = col("key")
    return find_key_violations(
        keys_df, keys_df.columns, incomplete=_has_null_component(key)
    ).select(
        element_at(lit(_TABLE_BY_KEY_LENGTH), array_size(key)).alias("table_name"),
        "academic_year",
        get(key, 0).alias("programme_id"),
        get(key, 1).cast("int").alias("semester_no"),
        get(key, 2).alias("course_id"),
        "problem",
        "row_count",
    )


def _build_missing_field_counts() -> dict[str, Column]:
    def count_missing(nodes_column: str, key: str) -> Column:
        return count_matching(
            col(nodes_column), lambda node: ~array_contains(node["fields"]["key"], key)
        )

    return {
        "Info": array_size("programme_keys") - array_size("info_fields"),
        **{f"Info.{key}": count_missing("info_fields", key) for key in shape.INFO_KEYS},
        "semester": count_missing("semester_fields", "semester"),
        **{key: count_missing("holder_fields", key) for key in shape.HOLDER_KEYS},
    }


def count_missing_fields(documents: DataFrame) -> DataFrame:
    """Count the nodes missing each required key, per document. A null value counts as present."""
    field_counts = explode(map_of(_build_missing_field_counts())).alias(
        "field_name", "missing_count"
    )
    counts_df = flatten.parse(documents, **_KEY_PRESENCE_PATHS).select(
        "doc_seq", field_counts
    )
    return counts_df.filter(col("missing_count") > 0)


def _build_violation_counts() -> dict[str, Column]:
    return {
        "null_keys": count_matching(col("keys"), _has_null_component),
        "repeated_keys": count_repeated(
            F.filter("keys", lambda key: ~_has_null_component(key))
        ),
        "misfit_values": array_size(
            misfits.collect_invalid_values(_FIELD_MAPPINGS)
        ).cast("bigint"),
    }


def assess(documents: DataFrame) -> DataFrame:
    """Add each document's violation counts and whether all its keys and values pass validation.

    Each document is validated independently within its own row, so no shuffle is needed.
    """
    violation_counts = _build_violation_counts()
    counts_df = (
        flatten.parse(documents, **_VALUE_PATHS)
        .withColumn("keys", _keys())
        .withColumns(violation_counts)
    )
    is_valid = col("rejection").isNull()
    is_accepted = is_valid & (greatest(*violation_counts) == 0)
    return counts_df.select(
        *documents.columns,
        is_valid.alias("is_valid"),
        *violation_counts,
        is_accepted.alias("accepted"),
    )


def with_refusal_reason(documents: DataFrame) -> DataFrame:
    """Add a ``refusal`` column: the first reason a strict load would reject the document, or null.

    Reasons are ``invalid``, ``missing_key``, ``null_key``, ``repeated_key`` and ``misfit_value``.
    """
    reason = when(col("rejection").isNotNull(), "invalid")
    reason = reason.when(
        greatest(*_build_missing_field_counts().values()) > 0, "missing_key"
    )
    for violation_type, count in _build_violation_counts().items():
        reason = reason.when(count > 0, violation_type.removesuffix("s"))
    parsed_df = flatten.parse(
        documents, **_VALUE_PATHS, **_KEY_PRESENCE_PATHS
    ).withColumn("keys", _keys())
    return parsed_df.select(*documents.columns, reason.alias("refusal"))


def find_course_conflicts(documents: DataFrame) -> DataFrame:
    """Find conflicting fields in a year's records of a course, which keep-first dedup would hide."""
    course = col("course")
    hours = transform(
        course[shape.HOURS],
        lambda entry: entry.withField("value", shape.read_count(entry["value"])),
    )
    normalized_fields = {
        "naziv": course["naziv"],
        "ECTS": shape.read_credits(course["ECTS"]).cast("string"),
        shape.HOURS: to_json(sort_array(hours)),
        shape.HOLDERS: to_json(sort_array(shape.get_staff_ids(course))),
    }
    # Most records are exact duplicates, so deduplicate before parsing and comparing their fields.
    placements_df = flatten.flatten_placement_records(
        documents, *normalized_fields
    ).dropna(subset="course_id")
    deduplicated_df = placements_df.groupBy(*OFFERING_KEY, "course").agg(
        F.count("*").alias("copies"),
        F.min(struct("doc_seq", "placement_no")).alias("first_seen"),
    )
    fields_df = deduplicated_df.select(
        "*", explode(map_of(normalized_fields)).alias("field_name", "value")
    )
    variants_df = fields_df.groupBy(*OFFERING_KEY, "field_name", "value").agg(
        F.sum("copies").alias("copies"), F.min("first_seen").alias("first_seen")
    )
    conflicts_df = variants_df.groupBy(*OFFERING_KEY, "field_name").agg(
        F.count("*").alias("variants"),
        F.sum("copies").alias("placements"),
        (F.sum("copies") - min_by("copies", "first_seen")).alias("differing"),
    )
    return conflicts_df.filter(col("variants") > 1)
