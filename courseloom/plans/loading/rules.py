"""Rules that determine which rows a load inserts into each table.

Loads are insert-only: each missing natural key is inserted once and existing rows are never
updated. Every rule takes the incoming rows, the existing data for the incoming years (``stored``),
and the ``planned`` tables, which already include the rows this load adds to the parent tables. It
returns the new rows with their natural key but no surrogate key. Rows sourced from a single
programme or placement also carry that document's ``doc_seq``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, struct

from courseloom.operators.dedup import descending, keep_first, keep_last
from courseloom.operators.joins import (
    null_safe_anti_join,
    lookup_id_or_fail,
    anti_join_unique_keys,
)
from courseloom.operators.spellings import deduplicate_names, canonicalize_names
from courseloom.plans import views
from courseloom.plans.documents import flatten, shape
from courseloom.plans.quality.misfits import fits_column_width, null_if_too_long
from courseloom.plans.views import (
    OFFERING_KEY,
    PLACEMENT_KEY,
    SEMESTER_KEY,
    TAUGHT_SEMESTER_KEY,
)
from courseloom.sources.catalog import Catalog, YearSlice

# (name column, id column) pairs for the lookup tables.
_LEVEL_COLUMNS = ("level_name", "level_id")
_TEACHING_TYPE_COLUMNS = ("type_acronym", "teaching_type_id")


def _move_year_last(key: Sequence[str]) -> list[str]:
    """Move the year to the end of a key; Spark sorts faster on a high-cardinality first column."""
    return sorted(key, key=lambda column: column == "academic_year")


def first_placements(placements: DataFrame) -> DataFrame:
    """Return the ``course`` record from each offering's first placement of the year."""
    with_course_id = placements.dropna(subset="course_id")
    records = with_course_id.select(*flatten.LOAD_ORDER, "course_id", "course")
    deduped = keep_first(records, _move_year_last(OFFERING_KEY), flatten.LOAD_ORDER)
    return deduped.select(*OFFERING_KEY, "doc_seq", "course")


def parse_course_records(records: DataFrame) -> DataFrame:
    """Parse each ``course`` record into the columns of the course table."""
    parsed = records.withColumns(shape.course_columns(col("course")))
    return null_if_too_long(parsed.drop("course", "subject_id", "erasmus_students"))


def _with_offering_id(rows: DataFrame, planned: Catalog) -> DataFrame:
    offerings = planned.read("course_year")
    return lookup_id_or_fail(
        rows, offerings, _move_year_last(OFFERING_KEY), "course_year_id"
    )


def new_years(documents: DataFrame, stored: Catalog, planned: Catalog) -> DataFrame:
    """Return new years that have at least one valid document, even an empty one."""
    years = (
        documents.filter(col("rejection").isNull()).select("academic_year").distinct()
    )
    return years.join(stored.read("academic_year"), "academic_year", "anti")


def new_levels(
    levels: DataFrame, stored: Catalog, planned: Catalog, collation: str | None = None
) -> DataFrame:
    """Return new levels. A null name is a valid level and is stored at most once."""
    names = deduplicate_names(
        levels.filter(fits_column_width("level_name")), "level_name", collation
    )
    names = canonicalize_names(names, stored.read("level"), *_LEVEL_COLUMNS, collation)
    return null_safe_anti_join(names, stored.read("level"), ["level_name"])


def new_teaching_types(
    types: DataFrame, stored: Catalog, planned: Catalog, collation: str | None = None
) -> DataFrame:
    """Return new teaching types. ``type_name`` is null because documents only have the acronym."""
    acronyms = deduplicate_names(
        types.filter(fits_column_width("type_acronym")), "type_acronym", collation
    )
    acronyms = canonicalize_names(
        acronyms, stored.read("teaching_type"), *_TEACHING_TYPE_COLUMNS, collation
    )
    new_rows = acronyms.join(stored.read("teaching_type"), "type_acronym", "anti")
    return new_rows.withColumn("type_name", lit(None).cast("string"))


def new_programmes(
    programmes: DataFrame,
    stored: Catalog,
    planned: Catalog,
    collation: str | None = None,
) -> DataFrame:
    """Return new programmes, using each one's first occurrence in its earliest year."""
    with_programme_id = programmes.dropna(subset="programme_id")
    deduped = keep_first(
        with_programme_id, ["programme_id"], [*flatten.DOCUMENT_KEY, "programme_no"]
    )
    new_rows = null_if_too_long(
        deduped.join(stored.read("programme"), "programme_id", "anti")
    )
    levels = planned.read("level")
    new_rows = canonicalize_names(new_rows, levels, *_LEVEL_COLUMNS, collation)
    return lookup_id_or_fail(new_rows, levels, ["level_name"], "level_id")


def new_semesters(semesters: DataFrame, stored: Catalog, planned: Catalog) -> DataFrame:
    keys = semesters.select(SEMESTER_KEY).dropna().distinct()
    return anti_join_unique_keys(keys, stored.read("semester"), SEMESTER_KEY)


def new_semester_years(
    semesters: DataFrame, stored: Catalog, planned: Catalog
) -> DataFrame:
    keys = semesters.select(TAUGHT_SEMESTER_KEY).dropna().distinct()
    new_rows = anti_join_unique_keys(
        keys, views.get_taught_semesters(stored), TAUGHT_SEMESTER_KEY
    )
    return lookup_id_or_fail(
        new_rows, planned.read("semester"), SEMESTER_KEY, "semester_id"
    )


def new_courses(offerings: DataFrame, stored: Catalog, planned: Catalog) -> DataFrame:
    """Return new courses, using the attributes of each one's earliest offering."""
    course_fields = struct(*[f"course.{key}" for key in shape.COURSE_VALUES])
    records = offerings.withColumn("course", course_fields)
    new_rows = records.join(stored.read("course"), "course_id", "anti")
    return parse_course_records(keep_first(new_rows, ["course_id"], ["academic_year"]))


def new_offerings(offerings: DataFrame, stored: Catalog, planned: Catalog) -> DataFrame:
    student_count = coalesce(shape.read_count(col("course.erasmus")), lit(0))
    with_counts = offerings.select(
        *OFFERING_KEY, student_count.alias("erasmus_students"), "doc_seq"
    )
    return anti_join_unique_keys(with_counts, stored.read("course_year"), OFFERING_KEY)


def new_staff(holders: DataFrame, stored: Catalog, planned: Catalog) -> DataFrame:
    """Return new staff from their earliest year, keeping the last entry per holder key and year."""
    last_entries = keep_last(
        holders, ["holder_key", "academic_year"], ["doc_seq", "entry_no"]
    )
    order = [descending("academic_year"), "doc_seq", "entry_no"]
    staff = keep_last(last_entries.dropna(subset="staff_id"), ["staff_id"], order)
    return null_if_too_long(staff.join(stored.read("staff"), "staff_id", "anti"))


def new_hours(
    offerings: DataFrame,
    stored: Catalog,
    planned: Catalog,
    collation: str | None = None,
) -> DataFrame:
    """Return new course hours. Of acronyms that collate equal, keep the first by code point."""
    hours = flatten.hours(offerings, *OFFERING_KEY, "doc_seq").filter(
        fits_column_width("type_acronym")
    )
    existing = stored.read("course_hours").join(
        stored.read("course_year"), "course_year_id"
    )
    key = [*OFFERING_KEY, "type_acronym"]
    types = planned.read("teaching_type")
    if collation:
        raw_hours = hours.withColumn("written", col("type_acronym"))
        hours = keep_first(
            canonicalize_names(raw_hours, types, *_TEACHING_TYPE_COLUMNS, collation),
            key,
            ["written"],
        )
        existing = canonicalize_names(
            existing, types, *_TEACHING_TYPE_COLUMNS, collation
        )
    new_rows = anti_join_unique_keys(hours, existing, _move_year_last(key))
    return lookup_id_or_fail(
        _with_offering_id(new_rows, planned),
        types,
        ["type_acronym"],
        "teaching_type_id",
    )


def new_holders(offerings: DataFrame, stored: Catalog, planned: Catalog) -> DataFrame:
    """Return new course holders, excluding any still missing from ``staff`` after this load."""
    key = [*OFFERING_KEY, "staff_id"]
    staff_ids = shape.get_staff_ids(col("course"))
    holders = offerings.select(
        *OFFERING_KEY, explode(staff_ids).alias("staff_id"), "doc_seq"
    )
    new_rows = anti_join_unique_keys(
        holders, views.get_holder_offerings(stored), _move_year_last(key)
    )
    return _with_offering_id(
        new_rows.join(planned.read("staff"), "staff_id", "semi"), planned
    )


def new_placements(
    placements: DataFrame, stored: YearSlice, planned: Catalog
) -> DataFrame:
    """Return new placements. A course repeated in a semester keeps its first ``mandatory`` flag."""
    non_null = placements.select(
        *PLACEMENT_KEY, "doc_seq", "placement_no", "mandatory"
    ).dropna()
    deduped = keep_first(
        non_null, _move_year_last(PLACEMENT_KEY), flatten.LOAD_ORDER
    ).drop("placement_no")
    # A stored placement takes its year from its semester, even if its offering is in another year.
    existing = (
        stored.read("semester_course")
        .join(views.get_taught_semesters(stored), "semester_year_id")
        .join(stored.whole.read("course_year").drop("academic_year"), "course_year_id")
    )
    new_rows = _with_offering_id(
        anti_join_unique_keys(deduped, existing, _move_year_last(PLACEMENT_KEY)),
        planned,
    )
    semesters = views.get_taught_semesters(planned)
    return lookup_id_or_fail(
        new_rows, semesters, _move_year_last(TAUGHT_SEMESTER_KEY), "semester_year_id"
    )
