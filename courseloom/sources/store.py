"""Parquet-backed storage for the catalogue tables."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, input_file_name, lit

from courseloom.operators.multisets import union_all
from courseloom.schema import TABLE_NAMES, TABLES, Table
from courseloom.sources import filesystem
from courseloom.sources.catalog import (
    Catalog,
    Store,
    conform_to_schema,
    create_empty_table,
)
from courseloom.sources.lease import Lease
from courseloom.sources.snapshot import Snapshot
from courseloom.workspace import background, make_unique_path

_YEAR_COLUMN = "academic_year"
_NULL_YEAR = "null"


def _is_link_table(table: Table) -> bool:
    """Return whether the table derives its academic year from a parent table."""
    return table.year_from not in (None, table.name)


def _build_partition_predicate(partition_values: Iterable[str]) -> str:
    return " OR ".join(f"{_YEAR_COLUMN} <=> {value}" for value in partition_values)


def build_year_predicate(years: Iterable[int]) -> str:
    """Build a partition filter for the years, plus the null partition, which may hold any year."""
    return _build_partition_predicate([*map("{:d}".format, years), _NULL_YEAR])


def _filter_by_year(rows: DataFrame, year: int | None) -> DataFrame:
    return rows.filter(col(_YEAR_COLUMN).eqNullSafe(year))


def _apply_optional_filter(rows: DataFrame, condition: str | None) -> DataFrame:
    return rows.filter(condition) if condition else rows


def to_storage_schema(name: str, rows: DataFrame) -> DataFrame:
    """Conform rows to the storage schema. Link tables get a null year if the column is missing."""
    year_expr = (
        _YEAR_COLUMN
        if _YEAR_COLUMN in rows.columns
        else f"CAST(NULL AS int) AS {_YEAR_COLUMN}"
    )
    return (
        conform_to_schema(rows, name, year_expr)
        if _is_link_table(TABLES[name])
        else conform_to_schema(rows, name)
    )


def with_parent_year(name: str, rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``academic_year`` to link table rows by joining to their parent table."""
    table = TABLES[name]
    if not _is_link_table(table):
        return rows
    join_keys = list(TABLES[table.year_from].primary_key)
    parent_years = catalog.read(table.year_from).select(*join_keys, _YEAR_COLUMN)
    return conform_to_schema(rows, name).join(parent_years, join_keys, "left")


def _create_writer(name: str, rows: DataFrame) -> DataFrameWriter:
    writer = rows.write.options(**filesystem.SUCCESS_MARKER_OPTIONS)
    return writer.partitionBy(_YEAR_COLUMN) if TABLES[name].year_from else writer


class FolderStore(Store):
    """A store under a ``root`` directory, with writers serialized by a lease in that directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._lease: Lease | None = None

    @contextmanager
    def writing(self) -> Iterator[None]:
        with Lease(self.spark, f"{self.root}/_lease") as self._lease:
            try:
                yield
            finally:
                self._lease = None

    def _confirm_turn(self) -> None:
        if self._lease:
            self._lease.confirm()


class ParquetStore(FolderStore):
    """Versioned tables under ``root/<table>/v<number>``; the latest completed version is current.

    The five yearly tables are partitioned by year, including those whose schema has no year column.
    Rows in the null partition are included in reads for every year. A partition can have newer
    versions of its own, in ``_years/<year>/v<number>`` under the table version, which supersede it.

    With a ``base``, the store is a working copy: tables are initialized from the base, with their
    initial row counts recorded in ``created_with``. Tables not yet created are read from the base.
    """

    def __init__(self, spark: SparkSession, root: str, base: Catalog | None = None):
        super().__init__(spark, root)
        self.base = base
        self.created_with: dict[str, int] = {}

    def create(self, names: Sequence[str] = TABLE_NAMES) -> None:
        def write_initial_version(name: str) -> None:
            df = create_empty_table(self.spark, name)
            observation = Observation()
            if self.base:
                df = with_parent_year(name, self.base.read(name), self.base)
            self._write_version(name, df.observe(observation, count("*").alias("rows")))
            self.created_with[name] = observation.get["rows"]

        with background(self.spark) as submit:
            for name in names if self.base else TABLE_NAMES:
                if self._current_folder(name) is None:
                    submit(write_initial_version, name)

    def read(self, name: str) -> DataFrame:
        return self._read(name, None)

    def read_for_years(self, name: str, *years: int) -> DataFrame:
        if TABLES[name].year_from is None:
            return self.read(name)
        return self._read(name, build_year_predicate(years))

    def append(self, name: str, rows: DataFrame) -> None:
        self._confirm_turn()
        for folder, predicate in self._parts(name).items():
            _create_writer(
                name, _apply_optional_filter(to_storage_schema(name, rows), predicate)
            ).mode("append").parquet(folder)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write the rows as the table's next version, retaining earlier versions.

        The rows may be derived from the table itself, and a failed write leaves it unchanged.
        """
        self._write_version(name, with_parent_year(name, rows, self))

    def rewrite(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        touching: DataFrame,
    ) -> None:
        """Apply ``transform`` to the partitions that contain the affected rows in ``touching``.

        For a yearly table, only those partitions get a new version.
        """
        if TABLES[name].year_from is None:
            if not touching.isEmpty():
                self.replace(name, transform(self.read(name)))
            return
        for (year,) in touching.select(_YEAR_COLUMN).distinct().collect():
            self._write_year(
                name, transform(_filter_by_year(self.read_as_filed(name), year)), year
            )

    def replace_years(self, name: str, rows: DataFrame, touching: DataFrame) -> None:
        """Like :meth:`rewrite`, but ``rows`` is the full target table in the storage schema.

        The null partition is written last, so a row moving from it to a year is never lost.
        """
        if TABLES[name].year_from is None:
            self.rewrite(name, lambda _: rows, touching)
            return
        affected_years = touching.select(_YEAR_COLUMN).distinct().collect()
        for (year,) in sorted(affected_years, key=lambda row: row[0] is None):
            self._write_year(name, _filter_by_year(rows, year), year)

    def compact(self, name: str) -> None:
        """Compact the table into a few files sorted by key, with each row in its year partition."""
        table = TABLES[name]
        sort_cols = (
            [_YEAR_COLUMN, *table.primary_key] if table.year_from else table.primary_key
        )
        self._write_version(
            name, with_parent_year(name, self.read(name), self).orderBy(*sort_cols)
        )

    def read_as_filed(self, name: str) -> DataFrame:
        """Read the table as stored, including any ``academic_year`` partition column."""
        table = TABLES[name]
        ddl = f"{table.ddl}, {_YEAR_COLUMN} int" if _is_link_table(table) else table.ddl
        reader = self.spark.read.schema(ddl)
        parts = self._parts(name).items()
        return union_all(
            _apply_optional_filter(reader.parquet(folder), predicate)
            for folder, predicate in parts
        )

    def written_types(self, name: str) -> dict[str, str]:
        """Return the column types from one data file, or an empty dict if the table has no rows."""
        first_row = self.read_as_filed(name).select(input_file_name()).first()
        if first_row is None:
            return {}
        file_types = dict(self.spark.read.parquet(unquote(first_row[0])).dtypes)
        return file_types | (
            {_YEAR_COLUMN: "int"} if TABLES[name].year_from == name else {}
        )

    def _read(self, name: str, partition_filter: str | None) -> DataFrame:
        if self.base and self._current_folder(name) is None:
            return self.base.read(name)
        return conform_to_schema(
            _apply_optional_filter(self.read_as_filed(name), partition_filter), name
        )

    def _parts(self, name: str) -> dict[str, str | None]:
        """Map each of the table's current directories to its partition predicate, if any."""
        folder = self._existing_folder(name)
        markers = filesystem.glob(self.spark, f"{folder}/_years/*/v[0-9]*/_SUCCESS")
        latest_by_year = {
            marker.split("/")[-3]: marker.removesuffix("/_SUCCESS")
            for marker in markers
        }
        year_predicates = {
            path: _build_partition_predicate([year])
            for year, path in latest_by_year.items()
        }
        return {
            folder: (
                f"NOT ({_build_partition_predicate(latest_by_year)})"
                if latest_by_year
                else None
            ),
            **year_predicates,
        }

    def _write_year(self, name: str, rows: DataFrame, year: int | None) -> None:
        partition_value = _NULL_YEAR if year is None else year
        self._write_version(
            name, rows, f"{self._existing_folder(name)}/_years/{partition_value}"
        )

    def _write_version(
        self, name: str, rows: DataFrame, parent_dir: str | None = None
    ) -> None:
        self._confirm_turn()
        version_path = filesystem.get_next_version_path(
            self.spark, parent_dir or f"{self.root}/{name}"
        )
        _create_writer(name, to_storage_schema(name, rows)).parquet(version_path)

    def _current_folder(self, name: str) -> str | None:
        return filesystem.get_latest_completed_dir(
            self.spark, f"{self.root}/{name}/v[0-9]*"
        )

    def _existing_folder(self, name: str) -> str:
        folder = self._current_folder(name)
        if folder is None:
            raise FileNotFoundError(f"The store at {self.root} has no table {name}.")
        return folder


def create_empty_store(spark: SparkSession) -> ParquetStore:
    """Create an empty store in the shared directory."""
    return ParquetStore(spark, make_unique_path(spark, "store"))


def create_working_copy(spark: SparkSession, data_dir: str) -> ParquetStore:
    """Create a writable copy of the snapshot at ``data_dir`` in the shared directory."""
    return ParquetStore(
        spark, make_unique_path(spark, "store"), base=Snapshot(spark, data_dir)
    )


def count_table_rows(catalog: Catalog, names: Sequence[str] = TABLE_NAMES) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    unit_counts = [catalog.read(name).selectExpr(f"'{name}'", "1") for name in names]
    zero_counts = catalog.spark.range(1, numPartitions=1).select(
        explode(lit(list(names))), lit(0)
    )
    counts = union_all([zero_counts, *unit_counts]).toDF("table_name", "rows")
    return counts.groupBy("table_name").agg(F.sum("rows").alias("row_count"))
