"""Load folders of whole or split documents into a Parquet store, and report per-file results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from courseloom.operators.multisets import union_all
from courseloom.plans.documents import flatten, screening
from courseloom.plans.documents.flatten import DOCUMENT_KEY
from courseloom.plans.loading.integrity import TableDelta
from courseloom.plans.loading.loader import load_documents
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.sources.json_files import read_document_files, read_document_folders
from courseloom.sources.store import ParquetStore
from courseloom.workspace import materialize


def _load(
    documents: DataFrame, target: str, strict: bool = False
) -> dict[str, TableDelta]:
    store = ParquetStore(documents.sparkSession, target)
    return load_documents(documents, store, Quarantine.beside(store), strict=strict)


def load_folder(
    spark: SparkSession, folder: str, year: int, target: str, strict: bool = False
) -> dict[str, TableDelta]:
    """Load a folder of one academic year's JSON files into the store at ``target``."""
    return _load(read_document_files(spark, folder, year), target, strict)


def with_added_row_counts(
    documents: DataFrame, deltas: Mapping[str, TableDelta], **tables: str
) -> DataFrame:
    """Add one column per keyword, counting the rows each document inserted into that table."""
    rows_by_column = {column: deltas[table].rows for column, table in tables.items()}
    return with_document_row_counts(documents, **rows_by_column)


def with_document_row_counts(documents: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add one column per keyword, counting that DataFrame's rows for each document."""
    tagged_rows = union_all(
        rows.select(*DOCUMENT_KEY, lit(column).alias("column"))
        for column, rows in tables.items()
    )
    counts = [count_if(col("column") == column).alias(column) for column in tables]
    with_counts = documents.join(
        tagged_rows.groupBy(*DOCUMENT_KEY).agg(*counts), list(DOCUMENT_KEY), "left"
    )
    return with_counts.select(*documents.columns, *tables).fillna(0, list(tables))


def load_delivery(
    spark: SparkSession, folders: Mapping[int, str], target: str
) -> DataFrame:
    """Load each academic year's folder, and return a load report with one row per file.

    Each row has the file's load order (``file_no``), its ``status``, and the number of offerings
    and placements it inserted.
    """
    documents = read_document_folders(spark, folders)
    deltas = _load(documents, target)
    quarantine = Quarantine.beside(ParquetStore(spark, target))
    status = when(col("quarantined"), "quarantined").otherwise("loaded").alias("status")
    files = quarantine.holds(documents).select(
        "academic_year", "file_name", "doc_seq", status
    )
    count_columns = {
        "offering_rows": "course_year",
        "placement_rows": "semester_course",
    }
    report = with_added_row_counts(files, deltas, **count_columns).withColumnRenamed(
        "doc_seq", "file_no"
    )
    return materialize(report, "receipt")


def split_documents(documents: DataFrame, folder: str, quarantine: Quarantine) -> None:
    """Write valid documents as programme lines, one folder per year, and quarantine the rest."""
    quarantine.keep_rejected(flatten.parse(documents))
    screening.write_programme_lines(documents, folder)


def load_programme_lines(
    spark: SparkSession, folder: str, target: str
) -> dict[str, TableDelta]:
    """Load the output of :func:`split_documents`, regardless of line order or file layout."""
    return _load(screening.read_programme_parts(spark, folder), target)
