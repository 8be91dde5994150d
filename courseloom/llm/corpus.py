"""Helpers for reading a corpus, building document keys, and sampling and selecting documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    regexp_replace,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from courseloom.operators.multisets import union_all
from courseloom.workspace import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory: documents, labels, benchmark or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def normalize_whitespace() -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces for speed."""
    return regexp_replace(
        text_or_empty(), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def document_key(*extra_cols: str) -> Column:
    """Build a compact, non-null key that identifies a document and sorts by ``doc_id``.

    Documents with a duplicate or null id are distinguished and ordered by a hash of their text
    and ``extra_cols``, so a null id never becomes a hot key.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty(), *extra_cols).alias("content"),
    )


def ensure_parallelism(documents: DataFrame) -> DataFrame:
    """Repartition to one partition per core, skipping the shuffle if there are already enough."""
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() >= parallelism:
        return documents
    return documents.repartition(parallelism, document_key())


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_ids: int,
    per_label: bool = False,
) -> DataFrame:
    """Sample up to ``max_ids`` labelled ids and return their distinct ``text`` and ``label`` pairs.

    With ``per_label``, the limit applies to each class. Ids are sampled by hash, so the result is
    deterministic. Null labels and ids are ignored. Labels are cast to boolean, and an id with
    multiple labels is true if any of them is true.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(col(label_col).cast("boolean")).alias("label")
    ).dropna()
    matched_labels = doc_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    hash_ordered = materialize(matched_labels, "labels").orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    strata = (
        [hash_ordered.filter("label"), hash_ordered.filter("NOT label")]
        if per_label
        else [hash_ordered]
    )
    sampled_labels = broadcast(union_all(stratum.limit(max_ids) for stratum in strata))

    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return (
        texts.select("text", "label")
        .distinct()
        .repartition(parallelism, xxhash64("text"))
    )


def select_documents(
    documents: DataFrame, selection: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the documents whose ``key`` is in ``selection``, each repeated ``copies`` times.

    The input columns are preserved. Rows with the same key are deduplicated deterministically first.
    """
    # Matching the join key types exactly lets the join reuse the window's shuffle of the texts.
    key = document_key(*extra_cols).cast(selection.schema["key"].dataType)
    keyed_rows = documents.select(key.alias("key"), struct("*").alias("row"))
    dedup_window = Window.partitionBy("key").orderBy(
        to_json(col("row").dropFields("text"))
    )
    deduplicated = keyed_rows.withColumn(
        "delivery", row_number().over(dedup_window)
    ).filter("delivery = 1")
    explode_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        deduplicated.join(selection.select("key", "copies"), "key")
        .select("row", explode_copies)
        .select("row.*")
    )
