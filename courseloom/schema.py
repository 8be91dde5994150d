"""Schemas of the twelve catalogue tables: column types, widths and keys.

A *course* taught in an academic year is an *offering* (``course_year``). An offering has contact
hours, *holders* (the lecturers in charge) and *placements* in the semesters of programmes.
"""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is in characters; ``parent`` is a foreign key's table."""

    name: str
    data_type: str
    width: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``natural_key`` is set when the primary key is a surrogate key generated at load time. If each
    row belongs to one academic year, ``year_from`` names the table that holds the year column:
    this table or a parent.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    natural_key: tuple[str, ...] = ()
    year_from: str | None = None

    @property
    def generated_id(self) -> bool:
        return bool(self.natural_key)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def references(self) -> dict[str, str]:
        """Map each foreign key column to its parent table, whose primary key has the same name."""
        return {field.name: field.parent for field in self.fields if field.parent}


_TABLES = (
    Table(
        "academic_year",
        (Field("academic_year", "int"),),
        primary_key=("academic_year",),
    ),
    Table(
        "level",
        (Field("level_id", "bigint"), Field("level_name", "string", width=100)),
        primary_key=("level_id",),
        natural_key=("level_name",),
    ),
    Table(
        "teaching_type",
        (
            Field("teaching_type_id", "bigint"),
            Field("type_acronym", "string", width=5),
            Field("type_name", "string", width=50),
        ),
        primary_key=("teaching_type_id",),
        natural_key=("type_acronym",),
    ),
    Table(
        "programme",
        (
            Field("programme_id", "bigint"),
            Field("programme_name", "string", width=100),
            Field("acronym", "string", width=20),
            Field("module_name", "string", width=100),
            Field("level_id", "bigint", parent="level"),
        ),
        primary_key=("programme_id",),
    ),
    Table(
        "semester",
        (
            Field("semester_id", "bigint"),
            Field("programme_id", "bigint", parent="programme"),
            Field("semester_no", "int"),
        ),
        primary_key=("semester_id",),
        natural_key=("programme_id", "semester_no"),
    ),
    Table(
        "semester_year",
        (
            Field("semester_year_id", "bigint"),
            Field("semester_id", "bigint", parent="semester"),
            Field("academic_year", "int", parent="academic_year"),
        ),
        primary_key=("semester_year_id",),
        natural_key=("semester_id", "academic_year"),
        year_from="semester_year",
    ),
    Table(
        "course",
        (
            Field("course_id", "bigint"),
            Field("course_code", "string", width=10),
            Field("course_name", "string", width=100),
            Field("ects", "decimal(3,1)"),
        ),
        primary_key=("course_id",),
    ),
    Table(
        "course_year",
        (
            Field("course_year_id", "bigint"),
            Field("course_id", "bigint", parent="course"),
            Field("academic_year", "int", parent="academic_year"),
            Field("erasmus_students", "int"),
        ),
        primary_key=("course_year_id",),
        natural_key=("course_id", "academic_year"),
        year_from="course_year",
    ),
    Table(
        "staff",
        (
            Field("staff_id", "bigint"),
            Field("first_name", "string", width=100),
            Field("last_name", "string", width=100),
            Field("title", "string", width=50),
            Field("teaching_title", "string", width=50),
        ),
        primary_key=("staff_id",),
    ),
    # The acronym is denormalized: with so few teaching types, a lookup join would be badly skewed.
    Table(
        "course_hours",
        (
            Field("course_year_id", "bigint", parent="course_year"),
            Field("teaching_type_id", "bigint", parent="teaching_type"),
            Field("type_acronym", "string", width=5),
            Field("contact_hours", "int"),
        ),
        primary_key=("course_year_id", "teaching_type_id"),
        year_from="course_year",
    ),
    Table(
        "course_holder",
        (
            Field("course_year_id", "bigint", parent="course_year"),
            Field("staff_id", "bigint", parent="staff"),
        ),
        primary_key=("course_year_id", "staff_id"),
        year_from="course_year",
    ),
    Table(
        "semester_course",
        (
            Field("course_year_id", "bigint", parent="course_year"),
            Field("semester_year_id", "bigint", parent="semester_year"),
            Field("mandatory", "boolean"),
        ),
        primary_key=("course_year_id", "semester_year_id"),
        year_from="semester_year",
    ),
)

# Tables are in topological order: parents before children.
TABLES = {table.name: table for table in _TABLES}
TABLE_NAMES = tuple(TABLES)

WIDTHS = {
    field.name: field.width
    for table in _TABLES
    for field in table.fields
    if field.width
}


def with_ancestors(*names: str) -> list[str]:
    """Return the given tables and all tables they transitively reference, parents first."""
    required = set(names)
    for table in reversed(_TABLES):
        if table.name in required:
            required.update(table.references.values())
    return [name for name in TABLE_NAMES if name in required]


def get_child_tables(name: str) -> list[str]:
    """Return the tables with a foreign key to the given table."""
    return [table.name for table in _TABLES if name in table.references.values()]


def group_by_dependency_level(names: Iterable[str]) -> list[list[str]]:
    """Group the tables into levels so that each table depends only on earlier levels."""
    pending, levels = list(names), []
    while pending:
        blocked = {child for name in pending for child in get_child_tables(name)}
        ready = [name for name in pending if name not in blocked]
        levels.append(ready)
        pending = [name for name in pending if name not in ready]
    return levels
