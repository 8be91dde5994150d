"""Validate incoming values against their target column's type and width. Nulls are always valid."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    flatten,
    length,
    transform,
    when,
    zip_with,
)

from courseloom.plans.documents import shape
from courseloom.schema import TABLES, WIDTHS, Field

_PARSERS_BY_TYPE = {
    "bigint": shape.read_id,
    "int": shape.read_count,
    "decimal(3,1)": shape.read_credits,
}


@dataclass(frozen=True)
class FieldMapping:
    """A mapping from a JSON field to its target column.

    ``values`` is a SQL expression for the array of the field's values in a parsed document.
    """

    field_name: str
    values: str
    table: str
    column: str

    @property
    def target(self) -> Field:
        return next(
            field for field in TABLES[self.table].fields if field.name == self.column
        )

    @property
    def problem(self) -> str:
        return "too_long" if self.target.width else "unreadable"


_INFO = "programmes.programme.Info"
_COURSE = "placements.course"
_HOLDER = "holders.holder"
_HOURS = f"flatten({_COURSE}.satnica)"

FIELD_MAPPINGS = (
    FieldMapping("Info.ISVU", f"{_INFO}.ISVU", "programme", "programme_id"),
    FieldMapping("Info.studij", f"{_INFO}.studij", "programme", "programme_name"),
    FieldMapping("Info.akronim", f"{_INFO}.akronim", "programme", "acronym"),
    FieldMapping("Info.modul", f"{_INFO}.modul", "programme", "module_name"),
    FieldMapping("semester", "semesters.semester.semester", "semester", "semester_no"),
    FieldMapping("ISVU", f"{_COURSE}.ISVU", "course", "course_id"),
    FieldMapping("PMkod", f"{_COURSE}.PMkod", "course", "course_code"),
    FieldMapping("naziv", f"{_COURSE}.naziv", "course", "course_name"),
    FieldMapping("ECTS", f"{_COURSE}.ECTS", "course", "ects"),
    FieldMapping("erasmus", f"{_COURSE}.erasmus", "course_year", "erasmus_students"),
    FieldMapping("satnica.key", f"{_HOURS}.key", "course_hours", "type_acronym"),
    FieldMapping("satnica.value", f"{_HOURS}.value", "course_hours", "contact_hours"),
    FieldMapping("userID", f"{_HOLDER}.userID", "staff", "staff_id"),
    FieldMapping("firstName", f"{_HOLDER}.firstName", "staff", "first_name"),
    FieldMapping("lastName", f"{_HOLDER}.lastName", "staff", "last_name"),
    FieldMapping("title", f"{_HOLDER}.title", "staff", "title"),
    FieldMapping(
        "teachingTitle", f"{_HOLDER}.teachingTitle", "staff", "teaching_title"
    ),
)


def _filter_invalid_values(binding: FieldMapping) -> Column:
    target = binding.target

    def is_invalid(value: Column) -> Column:
        if target.width:
            return length(value) > target.width
        return value.isNotNull() & _PARSERS_BY_TYPE[target.data_type](value).isNull()

    return F.filter(expr(binding.values), is_invalid)


def collect_invalid_values(mappings: Sequence[FieldMapping]) -> Column:
    """Return a parsed document's invalid values as an array of structs.

    Each struct has ``table_name``, ``field_name``, ``problem`` and ``value_text``.
    """
    labels_sql = ", ".join(
        f"named_struct('table_name', '{mapping.table}', 'field_name', '{mapping.field_name}', "
        f"'problem', '{mapping.problem}')"
        for mapping in mappings
    )

    def label_values(label: Column, values: Column) -> Column:
        return transform(values, lambda value: label.withField("value_text", value))

    invalid_values_per_field = array(*map(_filter_invalid_values, mappings))
    return flatten(
        zip_with(expr(f"array({labels_sql})"), invalid_values_per_field, label_values)
    )


def fits_column_width(column: str) -> Column:
    """Check that a string column's value is null or within the store's maximum length."""
    return col(column).isNull() | (length(column) <= WIDTHS[column])


def null_if_too_long(df: DataFrame) -> DataFrame:
    """Set strings to null if they exceed the width of the store column with the same name."""
    string_columns = [column for column in df.columns if column in WIDTHS]
    return df.withColumns(
        {
            column: when(fits_column_width(column), col(column))
            for column in string_columns
        }
    )
