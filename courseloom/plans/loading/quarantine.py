"""Quarantine invalid input so that it neither fails a load nor is dropped silently."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from courseloom.functions.json_errors import locate_error
from courseloom.operators.constraints import any_null
from courseloom.operators.joins import lookup_id
from courseloom.operators.multisets import union_all
from courseloom.plans.documents.flatten import DOCUMENT_KEY
from courseloom.plans.loading.staging import SOURCE_BY_TABLE, Incoming
from courseloom.plans.views import SEMESTER_KEY
from courseloom.sources.appending import append_if_absent
from courseloom.sources.store import ParquetStore

_DOCUMENT_IDENTITY_KEY = ["academic_year", "origin", "doc_sha256"]
_ISSUE_COLUMNS = ["table_name", "field_name", "value_text", "problem"]
_FINDING_COLUMNS = [*DOCUMENT_KEY, *_ISSUE_COLUMNS]
_PLACEMENT_KEY_IN_YEAR = [*SEMESTER_KEY, "course_id"]

# Required key columns per table, and the detail columns that help the sender identify a row.
_KEY_AND_DETAIL_COLUMNS = {
    "programme": (
        ["programme_id"],
        ["programme_name", "acronym", "module_name", "level_name"],
    ),
    "semester": (SEMESTER_KEY, ["programme_name", "semester_seq"]),
    "course": (["course_id"], ["course_key", "course"]),
    "staff": (
        ["staff_id"],
        ["holder_key", "first_name", "last_name", "title", "teaching_title"],
    ),
    "semester_course": (_PLACEMENT_KEY_IN_YEAR, ["course_key", "mandatory"]),
}


def _build_finding_columns(
    table: str,
    key_columns: list[str],
    detail_columns: list[str],
    problem: str,
    prefix: str = "",
) -> list[Column | str]:
    values = struct(*[prefix + name for name in (*key_columns, *detail_columns)])
    return [
        *DOCUMENT_KEY,
        lit(table).alias("table_name"),
        lit(", ".join(key_columns)).alias("field_name"),
        to_json(values, {"ignoreNullFields": "false"}).alias("value_text"),
        lit(problem).alias("problem"),
    ]


def _find_duplicate_placements(placements: DataFrame) -> DataFrame:
    """Return one finding per duplicate key, attributed to the last document that contains it."""
    duplicate_counts = placements.groupBy("academic_year", *_PLACEMENT_KEY_IN_YEAR).agg(
        F.max("doc_seq").alias("doc_seq"), (count("*") - 1).alias("occurrences")
    )
    finding_columns = _build_finding_columns(
        "semester_course", _PLACEMENT_KEY_IN_YEAR, [], "repeated_key"
    )
    return (
        duplicate_counts.dropna()
        .filter(col("occurrences") > 0)
        .select(*finding_columns, "occurrences")
    )


def _build_outline_findings(
    incoming: Incoming, tables: Sequence[str]
) -> Iterator[Column]:
    """Yield one finding struct per check on an outline row. It is null if the row passes."""
    if incoming.misfits is not None:
        invalid_value = struct(
            *DOCUMENT_KEY, *[f"misfits.{name}" for name in _ISSUE_COLUMNS]
        )
        yield when(col("misfits.table_name").isin(*tables), invalid_value)
    for table, (key_columns, detail_columns) in _KEY_AND_DETAIL_COLUMNS.items():
        if table in tables and table != "staff":
            source = SOURCE_BY_TABLE[table]
            has_null_key = col(source).isNotNull() & any_null(
                [f"{source}.{name}" for name in key_columns]
            )
            yield when(
                has_null_key,
                struct(
                    *_build_finding_columns(
                        table, key_columns, detail_columns, "null_key", f"{source}."
                    )
                ),
            )


def _findings(incoming: Incoming, tables: Sequence[str]) -> Iterator[DataFrame]:
    occurrences = lit(1).alias("occurrences")
    finding_structs = list(_build_outline_findings(incoming, tables))
    if finding_structs:
        yield incoming.outline.select(
            inline(array(*finding_structs)), occurrences
        ).dropna(subset="problem")
    if "staff" in tables:
        key_columns, detail_columns = _KEY_AND_DETAIL_COLUMNS["staff"]
        null_key_rows = incoming.holders.filter(any_null(key_columns))
        yield null_key_rows.select(
            *_build_finding_columns("staff", key_columns, detail_columns, "null_key"),
            occurrences,
        )
    if "semester_course" in tables:
        yield _find_duplicate_placements(incoming.placements)


def _with_origin(df: DataFrame) -> DataFrame:
    """Add ``origin``: the file name if any, since files are renumbered per load, else ``doc_seq``."""
    file_name_columns = ["file_name"] if "file_name" in df.columns else []
    return df.withColumn(
        "origin", coalesce(*file_name_columns, col("doc_seq").cast("string"))
    )


def _with_document_identity(documents: DataFrame) -> DataFrame:
    return _with_origin(documents).withColumn("doc_sha256", sha2("doc", 256))


class Quarantine:
    """Rejected documents and findings, as two Parquet tables in one folder. Writes are idempotent.

    Each row has an ``origin``: its file name if available, otherwise its ``doc_seq``. Different
    content from an existing origin is appended without overwriting the earlier rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._documents = f"{folder}/documents"
        self._findings = f"{folder}/findings"

    @classmethod
    def beside(cls, store: ParquetStore) -> "Quarantine":
        """Return the quarantine under the store's root folder."""
        return cls(store.spark, f"{store.root}/quarantine")

    def documents(self) -> DataFrame:
        """Return the raw invalid documents with their ``rejection`` reason.

        Malformed documents also have a ``fault``, its position, and an ``error_message``.
        """
        return self.spark.read.parquet(self._documents, mergeSchema=True)

    def findings(self) -> DataFrame:
        """Return the findings for invalid values and for rows with a null or duplicate key."""
        return self.spark.read.parquet(self._findings)

    def faults(self) -> DataFrame:
        """Return the findings plus one row per rejected document, with its reason as ``problem``."""
        problem = col("rejection").alias("problem")
        occurrences = lit(1).alias("occurrences")
        rejected = self.documents().select(
            *DOCUMENT_KEY, "origin", problem, occurrences
        )
        return self.findings().unionByName(rejected, allowMissingColumns=True)

    def holds(self, documents: DataFrame) -> DataFrame:
        """Drop ``doc`` and flag documents already ``quarantined``, by year, origin and content hash."""
        join_key = struct(*_DOCUMENT_IDENTITY_KEY).alias("_key")
        quarantined_keys = (
            self.documents().select(join_key, lit(True).alias("quarantined")).distinct()
        )
        keyed = _with_document_identity(documents).select(
            *documents.drop("doc").columns, join_key
        )
        return (
            keyed.join(quarantined_keys, "_key", "left")
            .drop("_key")
            .fillna(False, ["quarantined"])
        )

    def keep_rejected(self, documents: DataFrame) -> None:
        """Write the documents that have a ``rejection`` reason to the quarantine."""
        rejected = _with_document_identity(documents.dropna(subset="rejection"))
        error = locate_error(when(col("rejection") == "malformed", col("doc")))
        with_error_details = rejected.withColumn("_error", error).select(
            *rejected.columns, "_error.*"
        )
        append_if_absent(with_error_details, self._documents, _DOCUMENT_IDENTITY_KEY)

    def keep_findings(self, incoming: Incoming, tables: Sequence[str]) -> None:
        findings = list(_findings(incoming, tables))
        if not findings:
            return
        totals = union_all(findings).groupBy(_FINDING_COLUMNS).agg(F.sum("occurrences"))
        totals = totals.toDF(*_FINDING_COLUMNS, "occurrences")
        if "file_name" in incoming.documents.columns:
            totals = lookup_id(
                totals, incoming.documents, DOCUMENT_KEY, "file_name", "left"
            )
        append_if_absent(
            _with_origin(totals),
            self._findings,
            ["academic_year", "origin", *_ISSUE_COLUMNS],
        )
