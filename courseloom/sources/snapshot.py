"""Read-only access to a data folder of source documents, a store dump and the query timing log.

The folder contains ``catalog_docs.parquet``, ``query_timings.parquet`` and one
``db_<table>.parquet`` for each table of the store except ``academic_year`` and ``teaching_type``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from courseloom.schema import TABLES
from courseloom.sources.catalog import Catalog

DUMPED_TABLES = tuple(
    name for name in TABLES if name not in ("academic_year", "teaching_type")
)

DOCUMENTS_DDL = "doc_seq bigint, academic_year int, faculty_code string, exported_at timestamp_ntz, doc string"
TIMINGS_DDL = (
    "timing_id bigint, run_id bigint, measured_at timestamp_ntz, query_name string, "
    "elapsed_s double"
)


def ensure_parallelism(documents: DataFrame) -> DataFrame:
    """Repartition to one partition per core, skipping the shuffle if there are already enough."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() >= cores:
        return documents
    return documents.repartition(cores, "doc_seq")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per source file, numbered by ``doc_seq``, with its JSON text in ``doc``."""
    return ensure_parallelism(
        spark.read.schema(DOCUMENTS_DDL).parquet(f"{data_dir}/catalog_docs.parquet")
    )


def read_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per timed report execution. Rows with the same ``timing_id`` are duplicates."""
    return spark.read.schema(TIMINGS_DDL).parquet(f"{data_dir}/query_timings.parquet")


class Snapshot(Catalog):
    """A catalogue that exposes all twelve tables, deriving the two missing from the store dump."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        if name == "academic_year":
            offering_years = self._dumped("course_year").select("academic_year")
            semester_years = self._dumped("semester_year").select("academic_year")
            return offering_years.union(semester_years).dropna().distinct()
        if name == "teaching_type":
            teaching_types = (
                self.read("course_hours")
                .select("teaching_type_id", "type_acronym")
                .distinct()
            )
            return teaching_types.withColumn("type_name", lit(None).cast("string"))
        if name == "course_hours":
            # The dump has only acronyms. A 48-bit hash gives each a stable surrogate key without a join.
            type_id = shiftrightunsigned(xxhash64("type_acronym"), 16) + 1
            return self._dumped(name).withColumn("teaching_type_id", type_id)
        return self._dumped(name)

    def _dumped(self, name: str) -> DataFrame:
        path = f"{self.data_dir}/db_{name}.parquet"
        return self.spark.read.schema(TABLES[name].ddl).parquet(path)
