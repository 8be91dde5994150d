"""The declared schema of a catalogue document, and expressions for parsing its values.

::

    <section>.<programme>          Info: ISVU (id), studij (name), akronim, modul, razina (level)
      <digits>                     a semester: semester (its number)
        obvezni | izborni          its mandatory and its elective groups
          <group>                  groupID
            predmeti.<course key>  a placement: ISVU (id), subjectID, PMkod (code), naziv (name),
                                   ECTS, erasmus (exchange students)
              satnica.<type>       contact hours
              nositelji.<key>      a holder: userID, firstName, lastName, title, teachingTitle

Every node is an object; any other type is treated as missing. Keys are data, so the schema is
never inferred. Leaf values are read as strings, because numbers are often quoted in the source.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    transform,
)

from courseloom.functions import arrays, numbers
from courseloom.functions.json_reader import (
    EACH,
    EACH_NUMBERED,
    TEXT,
    Path,
    Step,
    each_matching,
    entries,
    record_type,
    select_keys,
)

# The JSON keys of each node type.
INFO_KEYS = ("ISVU", "akronim", "razina", "studij", "modul")
MANDATORY, ELECTIVE = "obvezni", "izborni"
COURSE_VALUES = ("subjectID", "PMkod", "ISVU", "naziv", "ECTS", "erasmus")
HOURS, HOLDERS = "satnica", "nositelji"
HOLDER_KEYS = ("userID", "firstName", "lastName", "title", "teachingTitle")

PROGRAMMES: Path = (
    EACH,
    EACH.value_as("programme", record_type(Info=record_type(*INFO_KEYS))),
)
SEMESTERS: Path = (
    *PROGRAMMES,
    EACH_NUMBERED.value_as("semester", record_type("semester")),
)
GROUPS: Path = (
    *SEMESTERS,
    select_keys(MANDATORY, ELECTIVE).key_as("group_kind"),
    EACH.value_as("group", record_type("groupID")),
)
COURSE_LISTS: Path = (*GROUPS, select_keys("predmeti"))

# A path match: a struct of the captured keys and values, or a DataFrame with those columns.
Node = Column | DataFrame


def each_course(*keys: str, of_holders: Sequence[str] = HOLDER_KEYS) -> Step:
    """Build a step that captures each ``course_key`` and ``course``, with its id and ``keys``."""
    nested_types = {HOURS: entries(TEXT), HOLDERS: entries(record_type(*of_holders))}
    fields = {key: nested_types.get(key, TEXT) for key in ("ISVU", *keys)}
    return EACH.key_as("course_key").value_as("course", record_type(**fields))


def placements(*keys: str) -> Path:
    """Build the path to placements, in load order.

    Load order is document order, except that each semester's mandatory groups come first.
    """
    return (*COURSE_LISTS, each_course(*keys))


def restrict_to_acronym(path: Path, acronym: str) -> Path:
    """Restrict a path that starts with :data:`PROGRAMMES` to programmes with this exact acronym."""
    section_step, programme_step, *remaining_steps = path
    acronym_filter = each_matching("Info", "akronim", text=acronym)
    return (
        section_step,
        replace(programme_step, pick=acronym_filter.pick),
        *remaining_steps,
    )


def read_id(text: Column) -> Column:
    """Parse a programme, course or staff id."""
    return numbers.read_integer(text, "bigint")


def read_count(text: Column) -> Column:
    """Parse a semester number, or a count of hours or students."""
    return numbers.read_integer(text, "int")


def read_credits(text: Column) -> Column:
    """Parse credits, rounded to one decimal place."""
    return numbers.parse_decimal(text, precision=3, scale=1)


def programme_columns(node: Node) -> dict[str, Column]:
    """Return the id and descriptive columns of a programme, or of a node's enclosing programme."""
    info = node["programme"]["Info"]
    return {
        "programme_id": read_id(info["ISVU"]),
        "programme_name": info["studij"],
        "acronym": info["akronim"],
        "module_name": info["modul"],
        "level_name": info["razina"],
    }


def semester_columns(node: Node) -> dict[str, Column]:
    """Return the programme columns plus the semester number, read from its field, not its key."""
    return {
        **programme_columns(node),
        "semester_no": read_count(node["semester"]["semester"]),
    }


def group_columns(node: Node) -> dict[str, Column]:
    """Return the semester columns plus the group's mandatory flag and id."""
    columns = {
        "mandatory": node["group_kind"] == MANDATORY,
        "group_id": node["group"]["groupID"],
    }
    return {**semester_columns(node), **columns}


def placement_columns(node: Node) -> dict[str, Column]:
    """Return the group columns plus the course's key, id and record."""
    course = node["course"]
    columns = {
        "course_key": node["course_key"],
        "course_id": read_id(course["ISVU"]),
        "course": course,
    }
    return {**group_columns(node), **columns}


def course_columns(course: Column) -> dict[str, Column]:
    """Return the scalar columns of a course record, excluding its id."""
    return {
        "subject_id": course["subjectID"],
        "course_code": course["PMkod"],
        "course_name": course["naziv"],
        "ects": read_credits(course["ECTS"]),
        "erasmus_students": read_count(course["erasmus"]),
    }


def holder_columns(holder: Column) -> dict[str, Column]:
    """Return the columns of a holder record."""
    return {
        "staff_id": read_id(holder["userID"]),
        "first_name": holder["firstName"],
        "last_name": holder["lastName"],
        "title": holder["title"],
        "teaching_title": holder["teachingTitle"],
    }


def get_holder_entries(course: Column) -> Column:
    """Return a course's ``(key, value)`` holder entries whose value is an object."""
    return F.filter(course[HOLDERS], lambda entry: entry["value"].isNotNull())


def get_staff_ids(course: Column) -> Column:
    """Return the distinct ids of a course's holders, skipping any that cannot be parsed."""
    ids = transform(course[HOLDERS]["value"]["userID"], read_id)
    return array_distinct(array_compact(ids))


def has_holder_with_surname(course: Column, surname: str) -> Column:
    """Check whether any holder of a course has exactly this surname."""
    return array_contains(course[HOLDERS]["value"]["lastName"], surname).eqNullSafe(
        True
    )


def total_hours(course: Column) -> Column:
    """Sum a course's hours: 0 if it has no entries, null if any entry is null or unparseable."""
    return arrays.total(transform(course[HOURS]["value"], read_count))
