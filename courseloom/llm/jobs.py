"""Jobs that run each operator with its default settings over a full corpus directory.

A corpus directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels.parquet`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark.parquet`` (``item_id``,
``text``). Each job returns a flat report with one row per document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from courseloom.llm import (
    decontamination,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    simhash,
    toxicity,
)
from courseloom.llm.corpus import read_table
from courseloom.llm.exact_dedup import ExactDeduplicator
from courseloom.llm.flat_files import write_flat_files
from courseloom.llm.token_counts import count_tokens
from courseloom.llm.token_store import TokenStore
from courseloom.llm.tokenizer import Vocabulary
from courseloom.workspace import make_unique_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
END_OF_TEXT_ID = 49407
SOURCE_WEIGHTS = (5, 2, 1)
POOR_QUALITY_WEIGHT = 0.25

# Maps each label to (number of folds, index of the holdout fold).
HOLDOUT_FOLDS = {"toxic": (5, 0), "quality": (3, 1)}


def is_held_out(label: str = "toxic") -> Column:
    """Return whether a document is in the label's holdout fold, reserved for evaluation."""
    num_folds, holdout_fold = HOLDOUT_FOLDS[label]
    return coalesce(
        crc32(col("doc_id").cast("string")) % num_folds == holdout_fold, lit(False)
    )


def train_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels outside the holdout fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(documents, labels.filter(~is_held_out()))


def build_mix_plan(documents: DataFrame, data_dir: str) -> DataFrame:
    """Plan a mix the size of the corpus, downweighting documents labelled as low quality."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    low_quality = labels.filter("quality = 0").select(
        "doc_id", lit(POOR_QUALITY_WEIGHT).alias("quality")
    )
    return mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS), low_quality
    )


def compute_checksums(store: TokenStore) -> DataFrame:
    """Read a token store and return each document's offset, token count and token id checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def build_token_store(
    documents: DataFrame, folder: str | None, epoch_seed: int | None = None
) -> TokenStore:
    """Write a token store to ``folder``, or to a new path in the shared workspace if it is None."""
    spark = documents.sparkSession
    vocabulary = Vocabulary.named(TOKENIZER_FILE, END_ID)
    store = TokenStore(spark, folder or make_unique_path(spark, "tokens"))
    return store.write(documents, vocabulary, epoch_seed=epoch_seed)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of lines from each text and report the removed line numbers."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("bigint").alias("n_removed"),
        array_join("removed_lines", ",").alias("removed_lines"),
        "text",
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as flat token files and count tokens per document from those files."""
    folder = make_unique_path(spark, "flat-tokens")
    vocabulary = Vocabulary.named(TOKENIZER_FILE, END_OF_TEXT_ID, parse_special=False)
    doc_id_lookup = write_flat_files(
        read_table(spark, data_dir, "documents"), folder, vocabulary
    )
    counts = count_tokens(spark, folder, END_OF_TEXT_ID)
    return counts.join(doc_id_lookup, "document_no", "left").select(
        "doc_id", "n_tokens", "terminated"
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, using ``source`` as the owner and ``lang`` as the repository."""
    documents = read_table(spark, data_dir, "documents")
    scanned = secret_scan.find_secrets(
        documents, owner=col("source"), repository=col("lang")
    )

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in secret_scan.RULES if not rule.tentative]
    return scanned.select(
        "doc_id",
        *[count_findings("kind", kind) for kind in base_kinds],
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
        array_join("findings.verdict", ",").alias("verdicts"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents through a new deduplicator and return its decisions."""
    source = f"{data_dir}/documents.parquet"
    folder = make_unique_path(spark, "exact-dedup")
    deduplicator = ExactDeduplicator(spark, source, folder)
    deduplicator.catch_up()
    digest_hex = lower(F.hex("digest")).alias("text_sha256")
    return deduplicator.decisions().select(
        "doc_id", "keep_id", "group_size", "kept", digest_hex
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and its source's target size."""
    plan = build_mix_plan(read_table(spark, data_dir, "documents"), data_dir)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def pack_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Tokenize the documents into a store and return each document's offset and checksum."""
    return compute_checksums(
        build_token_store(read_table(spark, data_dir, "documents"), folder)
    )


def check_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the number of items it matches."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        documents.select("doc_id", "text"), benchmark
    ).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on four fifths of the labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        documents, train_toxicity_model(documents, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out("quality")
    model = quality.train_quality(documents, labels.filter(~held_out))
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
