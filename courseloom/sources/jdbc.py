"""JDBC backend for the catalogue tables, with key constraints enforced by the database."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager, suppress
from functools import partial
from itertools import pairwise
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_percentile

from courseloom.schema import TABLE_NAMES, TABLES, Field, Table
from courseloom.sources.catalog import Store, conform_to_schema, create_empty_table
from courseloom.sources.filesystem import scratch_folder
from courseloom.workspace import is_local

URL_SETTING = "spark.courseloom.jdbc.url"

_ROWS_PER_ROUND_TRIP = 10_000

# Databases measure column width in bytes or UTF-16 code units; the load validates it in characters.
_UNITS_PER_CHARACTER = 4

# Settings for a temporary embedded database: no log file in the working directory, no disk syncs,
# and a page cache of about 130 MB instead of 4 MB.
_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.system.durability": "test",
    "derby.storage.pageSize": "32768",
    "derby.storage.pageCacheSize": "4000",
}


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def _build_range_predicates(df: DataFrame, key: str, rows_per_range: int) -> list[str]:
    """Build predicates for key ranges of about ``rows_per_range`` rows. Nulls go in the first."""
    num_ranges = df.count() // rows_per_range + 1
    if num_ranges == 1:
        return ["1 = 1"]
    fractions = [step / num_ranges for step in range(1, num_ranges)]
    bounds = sorted(set(df.agg(approx_percentile(key, fractions)).first()[0] or [0]))
    inner_predicates = [
        f'"{key}" > {low} AND "{key}" <= {high}' for low, high in pairwise(bounds)
    ]
    return [
        f'"{key}" IS NULL OR "{key}" <= {bounds[0]}',
        *inner_predicates,
        f'"{key}" > {bounds[-1]}',
    ]


class JdbcStore(Store):
    """A store at a JDBC URL, read and written over up to ``connections`` parallel connections.

    Statements use standard SQL with double-quoted identifiers.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        rows_per_move: int = 500_000,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.rows_per_move = rows_per_move
        self._is_sql_server = url.startswith("jdbc:sqlserver:")

    def create(self, names: Sequence[str] = TABLE_NAMES) -> None:
        existing = self._table_names()
        missing = [table for table in TABLES.values() if table.name not in existing]
        self._execute(*map(self._definition, missing))

    def read(self, name: str) -> DataFrame:
        return self._fetch(name, self._source(name))

    def read_for_years(self, name: str, *years: int) -> DataFrame:
        year_table = TABLES[name].year_from
        if year_table is None:
            return self.read(name)
        if not years:
            return create_empty_table(self.spark, name)
        year_list = ", ".join(f"{year:d}" for year in years)
        source = f'{self._source(year_table)} WHERE "academic_year" IN ({year_list})'
        if year_table != name:
            key = _quote_columns(TABLES[year_table].primary_key)
            source = f"{self._source(name)} WHERE {key} IN (SELECT {key} FROM {source})"
        return self._fetch(name, source)

    def read_largest(self, name: str, column: str) -> DataFrame:
        return self._query(
            f'SELECT MAX("{column}") AS "{column}" FROM {self._source(name)}'
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append the rows in key ranges, each of which is inserted atomically.

        Tasks commit independently, and a retried task may write duplicates. Tasks therefore write
        to a staging table, from which one statement per range inserts the deduplicated rows.
        """
        table = TABLES[name]
        staging_table = f"staging_{uuid.uuid4().hex[:16]}"
        key = table.primary_key[0]
        staged_df = conform_to_schema(df, name)
        predicates = _build_range_predicates(staged_df, key, self.rows_per_move)
        inserts = [
            self._move(table, f'"{staging_table}" WHERE {predicate}')
            for predicate in predicates
        ]
        staged_df.limit(0).write.jdbc(
            self.url, f'"{staging_table}"', properties=self.properties
        )
        try:
            writer = staged_df.write.options(
                numPartitions=self.connections, batchsize=_ROWS_PER_ROUND_TRIP
            )
            writer.jdbc(self.url, f'"{staging_table}"', "append", self.properties)
            if len(inserts) > 1:
                self._execute(
                    f'CREATE INDEX "{staging_table}_key" ON "{staging_table}" ("{key}")'
                )
            with ThreadPoolExecutor(self.connections) as pool:
                list(pool.map(self._execute, inserts))
        finally:
            self._execute(f'DROP TABLE "{staging_table}"')

    def _table(self, name: str) -> str:
        return f'"{name}"'

    def _columns(self, name: str, *columns: str) -> str:
        return _quote_columns(columns)

    def _stored_fields(self, table: Table) -> Sequence[Field]:
        return table.fields

    def _source(self, name: str) -> str:
        """Return the FROM expression that exposes the table with the schema's column names."""
        return self._table(name)

    def _move(self, table: Table, source: str) -> str:
        """Build the INSERT. DISTINCT includes ids, since a collation may equate different names."""
        values = [
            f'CAST("{f.name}" AS {self._sql_type(f)}) AS "{f.name}"'
            for f in table.fields
        ]
        identity_columns = (
            table.primary_key if self.assigns_ids and table.generated_id else ()
        )
        insert_columns = [
            field.name
            for field in self._stored_fields(table)
            if field.name not in identity_columns
        ]
        return (
            f"INSERT INTO {self._table(table.name)} ({self._columns(table.name, *insert_columns)}) "
            f"SELECT {_quote_columns(insert_columns)} FROM (SELECT DISTINCT {', '.join(values)} FROM {source}) once"
        )

    def _query(self, statement: str, **options: object) -> DataFrame:
        reader = self.spark.read.options(fetchsize=_ROWS_PER_ROUND_TRIP, **options)
        return reader.jdbc(
            self.url, f"({statement}) answer", properties=self.properties
        )

    def _fetch(self, name: str, source: str) -> DataFrame:
        """Read a table partitioned by key range, with column pruning and predicate pushdown."""
        key = TABLES[name].primary_key[0]
        bounds_query = f'SELECT MIN("{key}") AS low, MAX("{key}") AS high FROM {source}'
        low, high = self._query(bounds_query).first()
        if low is None:
            return create_empty_table(self.spark, name)
        partition_options = {
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        df = self._query(
            f"SELECT * FROM {source}", partitionColumn=key, **partition_options
        )
        return conform_to_schema(df, name)

    def _sql_type(self, field: Field) -> str:
        if field.data_type == "string":
            size = field.width * _UNITS_PER_CHARACTER
            return f"NVARCHAR({size})" if self._is_sql_server else f"VARCHAR({size})"
        if field.data_type == "boolean" and self._is_sql_server:
            return "BIT"
        return field.data_type.upper()

    def _definition(self, table: Table, identity: str = "") -> str:
        format_columns = partial(self._columns, table.name)
        key_modifiers = f" NOT NULL {identity}" if table.generated_id else " NOT NULL"
        clauses = [
            f"{format_columns(field.name)} {self._sql_type(field)}"
            + (key_modifiers if field.name in table.primary_key else "")
            for field in self._stored_fields(table)
        ]
        clauses.append(f"PRIMARY KEY ({format_columns(*table.primary_key)})")
        clauses += [
            f"FOREIGN KEY ({format_columns(column)}) "
            f"REFERENCES {self._table(parent)} ({self._columns(parent, column)})"
            for column, parent in table.references.items()
        ]
        return f"CREATE TABLE {self._table(table.name)} ({', '.join(clauses)})"

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            for sql in statements:
                statement.executeUpdate(sql)

    def _table_names(self) -> set[str]:
        names = set()
        with self._connection() as connection:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            with closing(tables):
                while tables.next():
                    names.add(tables.getString("TABLE_NAME"))
        return names


@contextmanager
def _system_properties(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Set JVM system properties and restore their previous values on exit."""
    system = spark._jvm.System
    previous_values = {
        key: system.setProperty(key, value) for key, value in values.items()
    }
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                system.clearProperty(key)
            elif value != values[key]:
                system.setProperty(key, value)


@contextmanager
def open_database(spark: SparkSession, url: str | None = None) -> Iterator[JdbcStore]:
    """Open the database at ``url``, falling back to the ``spark.courseloom.jdbc.url`` setting.

    If neither is set, a local session gets a temporary embedded Derby database, deleted on exit.
    Derby ships with Spark and needs no server, but is only accessible from this JVM.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    if url:
        yield JdbcStore(spark, url)
        return
    if not is_local(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    with _system_properties(spark, _DERBY_PROPERTIES), scratch_folder(
        spark, "database"
    ) as scratch_dir:
        url = f"jdbc:derby:{urlparse(scratch_dir).path}/catalog"
        try:
            yield JdbcStore(spark, f"{url};create=true")
        finally:
            # Derby signals a successful shutdown by raising an exception.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")
