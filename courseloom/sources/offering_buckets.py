"""Offerings and their link tables, bucketed for shuffle-free joins.

Hours, holders and placements are the largest tables, and nearly every query joins them to their
offering. Bucketing by offering id alone would cause skew: an offering that appears in every semester
would overload one bucket, and therefore one task. Link rows are instead salted (the ``share``
column), the offering row is replicated once per salt, and the tables are bucketed by id and salt.

Each incremental load appends a version (an ``edition`` partition in every table) without rewriting
existing rows. An offering that becomes a hot key just gains rows for the additional salts. A version
is committed by writing its link and salt counts per offering, and only then is visible to readers.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from courseloom.operators.joins import anti_join_unique_keys
from courseloom.operators.multisets import union_all
from courseloom.schema import TABLES, get_child_tables
from courseloom.sources import filesystem
from courseloom.sources.catalog import Catalog, conform_to_schema, create_empty_table
from courseloom.sources.lease import Lease
from courseloom.sources.session_tables import create_database, sql_literal
from courseloom.workspace import background, materialize, materialize_with_metrics

LINK_TABLES = tuple(get_child_tables("course_year"))

_BUCKETED_TABLES = ("course_year", *LINK_TABLES)
_ID_COLUMN = "course_year_id"
_BUCKET_KEY = [_ID_COLUMN, "share"]
_SIZES_DDL = f"{_ID_COLUMN} bigint, links bigint, shares int"
_FOLDER_PROPERTY = "courseloom.folder"
_SALTS_PER_BUCKET = 8
_ROWS_PER_BUCKET = 5_000_000


class OfferingBuckets:
    """Bucketed copies of four tables, registered in a ``database`` of the session catalog.

    Use a dedicated database, and call :meth:`write` or :meth:`attach` first. Writers are serialized
    by a lease. A reader must attach again to see data added by another application.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def write(
        self, catalog: Catalog, root: str, buckets: int | None = None
    ) -> "OfferingBuckets":
        """Copy the tables into a new folder. This is the only time they are shuffled."""
        if filesystem.list_completed_dirs(
            self.spark, f"{root}/buckets-*/editions/v*/sizes"
        ):
            raise FileExistsError(
                f"There are buckets in {root} already. Attach and extend them."
            )
        if buckets is None:
            link_count = union_all(
                catalog.read(name).select(_ID_COLUMN) for name in LINK_TABLES
            ).count()
            buckets = max(
                self.spark.sparkContext.defaultParallelism,
                link_count // _ROWS_PER_BUCKET,
            )
        filesystem.ensure_dir(self.spark, f"{root}/buckets-{buckets}")
        return self.attach(root).extend(
            {name: catalog.read(name) for name in _BUCKETED_TABLES}
        )

    def attach(self, root: str) -> "OfferingBuckets":
        """Register the tables under ``root`` in this session, whichever application wrote them."""
        bucket_dirs = filesystem.glob(self.spark, f"{root}/buckets-*")
        if len(bucket_dirs) != 1:
            raise FileNotFoundError(
                f"Expected one set of buckets in {root}, found {len(bucket_dirs)}."
            )
        self._folder, self._buckets = bucket_dirs[0], int(
            bucket_dirs[0].rpartition("-")[2]
        )
        create_database(self.spark, self.database, self._folder)
        for name in _BUCKETED_TABLES:
            folder = unquote(
                filesystem.ensure_dir(self.spark, f"{self._folder}/{name}")
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._name(name)} "
                f"({TABLES[name].ddl}, share int, edition string) USING parquet "
                f"PARTITIONED BY (edition) CLUSTERED BY ({_ID_COLUMN}, share) SORTED BY ({_ID_COLUMN}, share) "
                f"INTO {self._buckets} BUCKETS LOCATION {sql_literal(folder)} "
                f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {sql_literal(self._folder)})"
            )
            properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {self._name(name)}").collect()
            )
            if properties.get(_FOLDER_PROPERTY) != self._folder:
                raise ValueError(
                    f"The table {self._name(name)} does not belong to {root}."
                )
            self.spark.catalog.recoverPartitions(self._name(name))
        return self

    def extend(self, new_rows: Mapping[str, DataFrame]) -> "OfferingBuckets":
        """Atomically append a load's new rows, keyed by table name. Other tables are ignored."""
        with self._turn() as lease:
            self._add_edition(new_rows, lease)
        return self

    def catch_up(self, catalog: Catalog, *years: int) -> "OfferingBuckets":
        """Backfill missing rows for the given years, or for all years by default. Idempotent.

        Use this when a load's new rows are no longer available; it costs a shuffle of the keys.
        Updates and deletes are not propagated.
        """

        def find_missing_rows(name: str) -> DataFrame:
            source_df = (
                catalog.read_for_years(name, *years) if years else catalog.read(name)
            )
            return anti_join_unique_keys(
                source_df, self._table(name), TABLES[name].primary_key
            )

        with self._turn() as lease, filesystem.scratch_scope(self.spark, "lacking"):
            self._add_edition(
                {
                    name: materialize(find_missing_rows(name), name)
                    for name in _BUCKETED_TABLES
                },
                lease,
            )
        return self

    def with_offerings(self, name: str) -> DataFrame:
        """Left-join one of the ``LINK_TABLES`` to its offerings, flagging unmatched rows ``is_orphan``."""
        editions = self._editions()
        offerings = self._table("course_year", editions).withColumn(
            "is_orphan", lit(False)
        )
        joined = self._table(name, editions).join(offerings, _BUCKET_KEY, "left")
        return joined.drop("share").fillna(True, ["is_orphan"])

    def orphans(self, name: str) -> DataFrame:
        """Return the rows of one of the ``LINK_TABLES`` that have no matching offering."""
        return (
            self._table(name)
            .join(self._table("course_year"), _BUCKET_KEY, "anti")
            .drop("share")
        )

    @contextmanager
    def _turn(self) -> Iterator[Lease]:
        """Acquire the write lease and recover the partitions added by other writers."""
        with Lease(self.spark, f"{self._folder}/_lease") as lease:
            for name in _BUCKETED_TABLES:
                self.spark.catalog.recoverPartitions(self._name(name))
            yield lease

    def _add_edition(self, new_rows: Mapping[str, DataFrame], lease: Lease) -> None:
        spark = self.spark
        new_dfs = {
            name: conform_to_schema(
                new_rows.get(name, create_empty_table(spark, name)), name
            )
            for name in _BUCKETED_TABLES
        }
        edition_path = filesystem.get_next_version_path(
            spark, f"{self._folder}/editions"
        )
        filesystem.ensure_dir(spark, edition_path)

        def write_table(name: str, salted_df: DataFrame) -> None:
            output_df = salted_df.select(
                *TABLES[name].columns, "share", lit(edition_path.rpartition("/")[2])
            )
            output_df.repartition(self._buckets, *_BUCKET_KEY).write.insertInto(
                self._name(name)
            )

        with filesystem.scratch_scope(spark, "edition"):
            sizes = self._sizes(new_dfs)
            # Safe to broadcast: there are at most buckets * _SALTS_PER_BUCKET hot keys.
            hot_keys = broadcast(
                sizes.filter("shares > 1").select(_ID_COLUMN, "shares")
            )
            with background(spark) as submit:
                submit(
                    write_table,
                    "course_year",
                    self._offering_shares(new_dfs["course_year"], sizes),
                )
                for name in LINK_TABLES:
                    salt = pmod(
                        F.hash(*TABLES[name].primary_key), coalesce("shares", lit(1))
                    )
                    submit(
                        write_table,
                        name,
                        new_dfs[name]
                        .join(hot_keys, _ID_COLUMN, "left")
                        .withColumn("share", salt),
                    )
            lease.confirm()
            sizes.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
                f"{edition_path}/sizes"
            )

    def _sizes(self, new_dfs: Mapping[str, DataFrame]) -> DataFrame:
        """Count each referenced offering's new ``links``, required salts (``shares``) and prior salts (``had``)."""
        references = union_all(
            new_dfs[n].select(_ID_COLUMN, lit(int(n in LINK_TABLES)).alias("links"))
            for n in _BUCKETED_TABLES
        )
        link_counts = references.groupBy(_ID_COLUMN).agg(F.sum("links").alias("links"))
        link_counts, metrics = materialize_with_metrics(
            link_counts, "counted", links=F.sum("links")
        )
        stored_sizes = self.spark.read.schema(_SIZES_DDL).parquet(*self._editions())
        total_links = (metrics["links"] or 0) + (
            stored_sizes.agg(F.sum("links")).first()[0] or 0
        )

        prior_sizes = stored_sizes.join(link_counts, _ID_COLUMN, "semi").groupBy(
            _ID_COLUMN
        )
        prior_sizes = prior_sizes.agg(
            F.sum("links").alias("stored"), F.max("shares").alias("had")
        )
        links_per_salt = total_links // (self._buckets * _SALTS_PER_BUCKET) + 1
        num_salts = ceil((col("links") + zeroifnull("stored")) / links_per_salt).cast(
            "int"
        )
        sizes = link_counts.join(prior_sizes, _ID_COLUMN, "left").select(
            _ID_COLUMN,
            "links",
            num_salts.alias("shares"),
            greatest("had", lit(1)).alias("had"),
        )
        return materialize(sizes, "sizes")

    def _offering_shares(self, offerings: DataFrame, sizes: DataFrame) -> DataFrame:
        """Replicate new offerings once per salt, and existing offerings once per added salt."""
        hot_keys = sizes.select(
            _ID_COLUMN, greatest("shares", "had").alias("shares")
        ).filter("shares > 1")
        salts = sequence(lit(0), coalesce("shares", lit(1)) - 1)
        new_df = offerings.join(hot_keys, _ID_COLUMN, "left").withColumn(
            "share", explode(salts)
        )

        existing_df = self._table("course_year").filter("share = 0").drop("share")
        needs_salts_df = existing_df.join(
            broadcast(sizes.filter("shares > had")), _ID_COLUMN
        )
        added_salts_df = needs_salts_df.withColumn(
            "share", explode(sequence("had", col("shares") - 1))
        )
        return new_df.union(added_salts_df.select(new_df.columns))

    def _editions(self) -> list[str]:
        return filesystem.list_completed_dirs(
            self.spark, f"{self._folder}/editions/v*/sizes"
        )

    def _table(self, name: str, editions: list[str] | None = None) -> DataFrame:
        is_committed = col("edition").isin(
            [p.split("/")[-2] for p in editions or self._editions()]
        )
        return self.spark.table(self._name(name)).filter(is_committed).drop("edition")

    def _name(self, name: str) -> str:
        return f"`{self.database}`.{name}"
