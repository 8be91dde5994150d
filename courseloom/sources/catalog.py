"""Interfaces that jobs expect from a storage backend for the catalogue tables."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from courseloom.schema import TABLE_NAMES, TABLES


class Catalog(Protocol):
    """Read-only access to the twelve catalogue tables."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read a table with the columns declared in :mod:`courseloom.schema`."""

    def read_for_years(self, name: str, *years: int) -> DataFrame:
        """Read the rows for the given years. Pruning is best-effort, so others may be included."""
        return self.read(name)

    def read_largest(self, name: str, column: str) -> DataFrame:
        """Read a column's maximum value. Pushdown is best-effort, so others may be included."""
        return self.read(name).select(column)


class Store(Catalog, Protocol):
    """A writable catalogue. If ``assigns_ids`` is set, the store ignores the supplied ids."""

    assigns_ids: bool = False

    def writing(self) -> AbstractContextManager:
        """Return a context for exclusive writes. Callers must ensure this if the store does not."""
        return nullcontext()

    def create(self, names: Sequence[str] = TABLE_NAMES) -> None:
        """Create missing tables, so that all are readable and those in ``names`` are writable."""

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the table, ignoring columns that are not in its schema."""


def conform_to_schema(df: DataFrame, name: str, *extra_columns: str) -> DataFrame:
    """Select and cast the table's columns in schema order, followed by ``extra_columns``."""
    cast_exprs = [
        f"CAST({field.name} AS {field.data_type})" for field in TABLES[name].fields
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, whose joins the optimizer can prune."""
    null_exprs = [
        f"CAST(NULL AS {f.data_type}) AS {f.name}" for f in TABLES[name].fields
    ]
    return spark.range(0).selectExpr(null_exprs).limit(0)


class YearSlice(Catalog):
    """A view of a catalogue restricted to the given academic years.

    Offerings and taught semesters are filtered exactly, link tables may include other years, and
    tables without a year are unfiltered. Each table's DataFrame is memoized on first read.
    """

    def __init__(self, catalog: Catalog, years: Sequence[int]):
        self.spark = catalog.spark
        self.whole = catalog
        self.years = years
        self.read = cache(self._read)

    def _read(self, name: str) -> DataFrame:
        year_from = TABLES[name].year_from
        if year_from is None:
            return self.whole.read(name)
        df = self.whole.read_for_years(name, *self.years)
        return (
            df.filter(df["academic_year"].isin(*self.years))
            if year_from == name
            else df
        )
