"""Mix sources to target weights using weighted sampling without replacement.

Based on Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006). A document's
sampling key is an exponential variate divided by its quality weight, so sorting a source by key
samples it without replacement, favouring higher-quality documents. Each source is repeated for as
many full epochs as fit in its target, and the remainder is filled in sampling key order.

Only sizes and keys are shuffled. No source is sorted in a single task, and the number of sources
is unbounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    get,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from courseloom.llm.corpus import document_key, select_documents, text_or_empty
from courseloom.operators.joins import aggregate_for_skew_join
from courseloom.operators.numbering import add_row_numbers
from courseloom.operators.prefix_scan import exclusive_scan
from courseloom.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    sources = materialize(documents.select("source").distinct(), "sources")
    numbered = add_row_numbers(sources, [asc_nulls_last("source")], "number", start=0)
    weight = get(
        lit([float(weight) for weight in weights]), col("number") % len(weights)
    )
    return numbered.select("source", weight.alias("weight"))


def _sampling_key(quality: Column, seed: int) -> Column:
    """Return the sampling key, derived from a document hash so retries and reruns are deterministic."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / 2.0**52
    weight = coalesce(nanvl(quality, lit(1.0)), lit(1.0))
    return when(weight > 0, -log(uniform) / weight).otherwise(float("inf"))


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common level, up to its cap.

    Sources saturate in order of cap-to-weight ratio. Each source gives a candidate level, found by
    capping the sources before it and splitting the remaining budget among the rest. The final
    level is the maximum candidate.
    """
    sources = sources.withColumn("cap", col("source_size") * max_epochs)
    total_words, total_weight = (
        sources.agg(F.sum("source_size"), F.sum("weight")).na.fill(0).first()
    )
    weighted_sources = sources.filter("weight > 0").withColumn(
        "full_at", try_divide("cap", "weight")
    )
    prefix_sums = exclusive_scan(
        weighted_sources,
        ["full_at", "origin"],
        caps=(F.sum, "cap"),
        weights=(F.sum, "weight"),
    )
    candidate_levels = try_divide(
        share * total_words - col("caps"), total_weight - col("weights")
    )
    (level,) = prefix_sums.agg(F.max(candidate_levels)).first()
    return sources.withColumn("target", least("cap", col("weight") * (level or 0.0)))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    qualities: DataFrame | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return a sampling plan with one row per document: ``key``, ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies).

    Sizes are counts of words delimited by ASCII whitespace; a null text has size 0. The mix is
    ``share`` times the corpus size, split according to ``weights`` (``source``, ``weight``). Targets
    are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Each source's sampled size is within half a document of its target. Null is treated as a regular
    source, and a source without a positive weight contributes nothing.

    ``qualities`` (``doc_id``, ``quality``) weights the documents within a source. A missing quality
    defaults to 1, and documents with quality 0 or less are sampled last. Duplicate weights or
    qualities resolve to the maximum. Rows are deduplicated on id, source and text. Sampling ties
    are broken by id. Texts are never truncated, and empty input returns no rows.
    """
    source_key = struct("source").alias("origin")
    word_count = (
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint").alias("size")
    )
    doc_sizes = documents.select(
        document_key("source").alias("key"), source_key, word_count
    ).distinct()
    if qualities is None:
        doc_sizes = doc_sizes.withColumn("quality", lit(1.0))
    else:
        max_qualities = aggregate_for_skew_join(
            qualities, ["doc_id"], quality=F.max("quality").cast("double")
        )
        doc_sizes = doc_sizes.join(
            max_qualities, col("key.doc_id") == col("doc_id"), "left"
        )
    sampling_key = _sampling_key(col("quality"), seed).alias("draw")
    keyed_docs = materialize(
        doc_sizes.select("key", "origin", "size", sampling_key), "draws"
    )

    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(source_key).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = keyed_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").na.fill(0.0), "sources"
    )
    targets = _allocate_targets(sources, float(share), max_epochs)

    ranked = exclusive_scan(
        keyed_docs, ["draw", "key"], per=["origin"], before=(F.sum, "size")
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    copies = full_epochs + (col("before") + col("size") / 2 < remainder).cast("bigint")
    return ranked.join(targets, "origin").select(
        "key",
        "key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus: each document, with its original columns, repeated ``copies`` times."""
    return select_documents(documents, plan.filter("copies > 0"), "source")
