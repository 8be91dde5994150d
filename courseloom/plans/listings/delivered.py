"""Listings of the source documents, for inspecting a delivery before it is loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    map_contains_key,
    map_from_entries,
    to_json,
    transform,
    when,
    zeroifnull,
)

from courseloom.defaults import ACRONYM, SURNAME
from courseloom.functions import numbers
from courseloom.functions.arrays import struct_of
from courseloom.functions.json_reader import EACH, TEXT, Step, entries, record_type
from courseloom.operators.dedup import keep_first, keep_last
from courseloom.operators.joins import null_safe_anti_join
from courseloom.operators.numbering import add_row_numbers_per_group
from courseloom.plans.documents import flatten, search, shape
from courseloom.plans.documents.flatten import DOCUMENT_KEY, HOLDER_ORDER, LOAD_ORDER
from courseloom.plans.loading import rules
from courseloom.plans.views import OFFERING_KEY, SEMESTER_KEY
from courseloom.sources.snapshot import Snapshot, read_documents
from courseloom.workspace import materialize

_PROGRAMME_ORDER = ["doc_seq", "programme_no"]


def _read_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.programmes(read_documents(spark, data_dir))


def _read_placements(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return flatten.flatten_placement_records(read_documents(spark, data_dir), *keys)


def _read_nodes(spark: SparkSession, data_dir: str, *path: Step) -> DataFrame:
    return flatten.nodes(read_documents(spark, data_dir), path, "node_no")


def _count_occurrences(values: DataFrame) -> DataFrame:
    return values.groupBy(values.columns).agg(count("*").alias("occurrences"))


def programmes_with_acronym(
    spark: SparkSession, data_dir: str, acronym: str = ACRONYM
) -> DataFrame:
    """List the delivered programme records with the given acronym, and their source documents."""
    programmes = flatten.programmes(
        flatten.filter_containing_text(read_documents(spark, data_dir), acronym)
    )
    return programmes.filter(col("acronym") == acronym).drop("programme_no")


def unknown_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered programmes whose id is null or not in the store."""
    stored = Snapshot(spark, data_dir).read("programme")
    return null_safe_anti_join(
        _read_programmes(spark, data_dir), stored, ["programme_id"]
    )


def latest_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per year and programme, with the first document that contains it."""
    programmes = _read_programmes(spark, data_dir).dropna(subset="programme_id")
    key = ["academic_year", "programme_id"]
    return keep_last(programmes, key, _PROGRAMME_ORDER, first_doc_seq=F.min("doc_seq"))


def programmes_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each year's delivered programmes by name, breaking ties by delivery order."""
    programmes = _read_programmes(spark, data_dir).select(
        *DOCUMENT_KEY, "programme_no", "programme_name"
    )
    programmes = materialize(programmes, "programmes")
    order_by = ["programme_name", *_PROGRAMME_ORDER]
    return add_row_numbers_per_group(programmes, ["academic_year"], order_by, "row_no")


def info_field_usage(
    spark: SparkSession, data_dir: str, key: str = "modul", default: str = "(not sent)"
) -> DataFrame:
    """Count the values of one Info field. A missing key gives the default; JSON null does not."""
    programme_step = EACH.value_as("programme", record_type(Info=entries(TEXT)))
    programmes = _read_nodes(spark, data_dir, EACH, programme_step)
    info = map_from_entries("programme.Info")
    value = when(map_contains_key(info, key), info[key]).otherwise(default)
    return _count_occurrences(programmes.select(value.alias("value_text")))


def programme_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the child keys of programmes, to detect malformed semester keys such as ``1a``."""
    keys = _read_nodes(
        spark, data_dir, EACH, EACH, EACH.of_any_kind().key_as("child_key")
    )
    key_counts = _count_occurrences(keys.select("child_key"))
    return key_counts.withColumn("is_semester_key", numbers.is_digits(col("child_key")))


def first_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the values that a load would use for each course and year."""
    placements = _read_placements(spark, data_dir, *shape.COURSE_VALUES)
    return rules.parse_course_records(rules.first_placements(placements)).drop(
        "doc_seq"
    )


def first_mandatory_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first mandatory placement, in load order, for each course and year."""
    mandatory = _read_placements(spark, data_dir).filter("mandatory")
    placements = mandatory.select(*LOAD_ORDER, "course_id", *SEMESTER_KEY)
    return keep_first(placements, OFFERING_KEY, LOAD_ORDER)


def mandatory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and mandatory placements for each course and year."""
    flag = when(col("mandatory"), 1).otherwise(0)
    by_offering = _read_placements(spark, data_dir).groupBy(OFFERING_KEY)
    return by_offering.agg(
        count("*").alias("placements"), F.sum(flag).alias("as_mandatory")
    )


def placements_held_by(
    spark: SparkSession, data_dir: str, surname: str = SURNAME
) -> DataFrame:
    """List the placements with at least one holder of the given surname, one row per placement."""
    placements = _read_placements(spark, data_dir, "naziv", shape.HOLDERS)
    return placements.filter(
        shape.has_holder_with_surname(col("course"), surname)
    ).select(
        *LOAD_ORDER,
        *SEMESTER_KEY,
        "course_id",
        col("course.naziv").alias("course_name"),
    )


def exchange_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each placement's exchange student count (default 0) and whether it was provided."""
    student_count = shape.read_count(col("course.erasmus"))
    return _read_placements(spark, data_dir, "erasmus").select(
        *LOAD_ORDER,
        "course_id",
        coalesce(student_count, lit(0)).alias("erasmus_students"),
        student_count.isNotNull().alias("is_stated"),
    )


def placement_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each placement's hours: 0 if it has no entries, null if any entry is unparseable."""
    total = shape.total_hours(col("course")).alias("total_hours")
    return _read_placements(spark, data_dir, shape.HOURS).select(
        *LOAD_ORDER, "course_id", total
    )


def collection_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types of placements' hours and holders fields. Only objects have entries.

    An absent key is reported as ``missing``, which is distinct from an explicit JSON null.
    """
    course_step = EACH.value_as("fields", entries(record_type("_kind", "_size")))
    courses = _read_nodes(spark, data_dir, *shape.COURSE_LISTS, course_step)
    value = get(F.filter("fields", lambda field: field["key"] == col("field_name")), 0)[
        "value"
    ]
    size = zeroifnull(col("value._size").cast("bigint"))
    return (
        courses.withColumn("field_name", explode(lit([shape.HOURS, shape.HOLDERS])))
        .withColumn("value", value)
        .groupBy(
            "field_name", coalesce("value._kind", lit("missing")).alias("value_kind")
        )
        .agg(count("*").alias("placements"), F.sum(size).alias("entries"))
    )


def credit_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw credits string, with its unrounded parsed value."""
    raw_credits = col("course.ECTS").alias("value_text")
    value_counts = _count_occurrences(
        _read_placements(spark, data_dir, "ECTS").select(raw_credits)
    )
    return value_counts.withColumn("ects", numbers.read_double(col("value_text")))


def hour_spellings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the occurrences of each raw hours string, with its parsed integer value.

    With ``strict``, a null or unparseable value fails the job instead of producing null.
    """
    raw_hours = explode(col("course")[shape.HOURS]["value"]).alias("value_text")
    value_counts = _count_occurrences(
        _read_placements(spark, data_dir, shape.HOURS).select(raw_hours)
    )
    text = col("value_text")
    hours = numbers.read_integer(text, "int")
    return value_counts.withColumn(
        "contact_hours", numbers.require_parsed(hours, text) if strict else hours
    )


def holder_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indexed course's holders as a JSON array of ids and names, in document order."""

    def to_holder_struct(entry: Column) -> Column:
        holder = shape.holder_columns(entry["value"])
        return struct_of(
            {name: holder[name] for name in ("staff_id", "first_name", "last_name")}
        )

    holders = transform(shape.get_holder_entries(col("course")), to_holder_struct)
    as_json = to_json(holders, {"ignoreNullFields": "false"})
    index = search.course_index(read_documents(spark, data_dir), shape.HOLDERS)
    return index.select(
        "academic_year", "course_key", "course_id", as_json.alias("holders_json")
    )


def known_holder_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered holder records whose id already exists in the staff table."""
    holders = flatten.identified_holders(read_documents(spark, data_dir))
    matched = holders.join(Snapshot(spark, data_dir).read("staff"), "staff_id", "semi")
    return matched.select(*LOAD_ORDER, "holder_no", "staff_id")


def lecturer_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holder records per year and lecturer, taking the name from the latest record."""
    key = ["academic_year", "staff_id"]
    name_columns = ["first_name", "last_name"]
    holders = flatten.identified_holders(read_documents(spark, data_dir))
    holder_names = holders.select(*HOLDER_ORDER, "staff_id", *name_columns)
    latest = keep_last(holder_names, key, HOLDER_ORDER, mentions=count("*"))
    return latest.select(*key, *name_columns, "mentions")


def teaching_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct teaching titles of the delivered holders."""
    placements = _read_placements(spark, data_dir, shape.HOLDERS)
    return flatten.holders(placements).select("teaching_title").distinct()
