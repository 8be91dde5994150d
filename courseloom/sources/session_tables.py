"""Expose the course catalogue as session catalog tables, for ``spark.table`` and Spark SQL."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from courseloom.schema import TABLE_NAMES, TABLES
from courseloom.sources import filesystem
from courseloom.sources.catalog import Catalog, conform_to_schema, create_empty_table
from courseloom.sources.store import (
    FolderStore,
    to_storage_schema,
    build_year_predicate,
    with_parent_year,
)
from courseloom.workspace import background


def sql_literal(text: str) -> str:
    """Escape and quote a SQL string literal, for statements that do not support bind parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database in the session catalog if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {sql_literal(folder)}"
    )


class SessionTables(FolderStore):
    """A store that registers the twelve tables as ``<database>.<table>``, with files under ``root``.

    The five yearly tables are partitioned by ``academic_year``, which is added as an extra column
    to the link tables. Loads and reports use this like any other store. No metastore service is
    required: in a new application, :meth:`create` registers the existing files again.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        super().__init__(spark, root)
        self.database = database

    def create(self, names: Sequence[str] = TABLE_NAMES) -> None:
        # Use an absolute path: the catalog resolves relative paths against its warehouse directory.
        root = unquote(filesystem.ensure_dir(self.spark, self.root))
        create_database(self.spark, self.database, root)
        for name, table in TABLES.items():
            columns_ddl = to_storage_schema(
                name, create_empty_table(self.spark, name)
            ).schema.toDDL()
            partition_clause = (
                "PARTITIONED BY (academic_year)" if table.year_from else ""
            )
            filesystem.ensure_dir(self.spark, folder := f"{root}/{name}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._name(name)} ({columns_ddl}) USING parquet "
                f"{partition_clause} LOCATION {sql_literal(folder)}"
            )
            # Cached metadata may be stale if another application has written to the table.
            self.spark.catalog.refreshTable(self._name(name))
            if table.year_from:
                self.spark.catalog.recoverPartitions(self._name(name))

    def read(self, name: str) -> DataFrame:
        return conform_to_schema(self.spark.table(self._name(name)), name)

    def read_for_years(self, name: str, *years: int) -> DataFrame:
        if TABLES[name].year_from is None:
            return self.read(name)
        return conform_to_schema(
            self.spark.table(self._name(name)).filter(build_year_predicate(years)), name
        )

    def append(self, name: str, df: DataFrame) -> None:
        self._confirm_turn()
        aligned_df = to_storage_schema(name, df).select(
            self.spark.table(self._name(name)).columns
        )
        aligned_df.write.insertInto(self._name(name))

    def copy_from(self, catalog: Catalog) -> None:
        """Populate each empty table from another catalogue, then :meth:`analyze` all tables."""

        def copy_if_empty(name: str) -> None:
            if self.read(name).isEmpty():
                self.append(name, with_parent_year(name, catalog.read(name), catalog))

        with self.writing(), background(self.spark) as submit:
            self.create()
            for name in TABLE_NAMES:
                submit(copy_if_empty, name)
        self.analyze()

    def analyze(self) -> None:
        """Compute table and column statistics: sizes, value ranges and distinct counts.

        Spark uses them to choose join strategies and, with ``spark.sql.cbo.enabled``, join order.
        An append invalidates them, so call this after a load.
        """
        with background(self.spark) as submit:
            for name in map(self._name, TABLE_NAMES):
                submit(
                    self.spark.sql,
                    f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS",
                )

    def _name(self, name: str) -> str:
        return f"`{self.database}`.{name}"
