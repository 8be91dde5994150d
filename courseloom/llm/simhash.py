"""Cluster near-duplicate documents by SimHash fingerprint, finding every match within the radius.

Based on Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007). The 64
bits are split into more parts than the radius, so any two neighbors match on some combination of
parts and share that combination's bucket. To handle skew, an oversized bucket is split into strips,
and each pair of strips forms a *tile* that any task can process. Tiles are compared with bit
slicing and produce a spanning forest instead of all matching pairs.

Fingerprints are deduplicated before comparison, so any number of exact duplicates costs one row.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from courseloom.llm.bit_slices import find_hamming_components
from courseloom.llm.corpus import (
    document_key,
    ensure_parallelism,
    select_documents,
    text_or_empty,
)
from courseloom.llm.tasks import iter_batch_ranges, sizes_to_offsets
from courseloom.operators.components import label_components
from courseloom.operators.joins import aggregate_for_skew_join
from courseloom.workspace import materialize

SHINGLE_WORDS = 4
RADIUS = 4

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
_FINGERPRINT_BATCH_SIZE = 2**15
_MAX_MATCHING_PARTS = 3


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle is treated as a single
    shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return fingerprint(text.cast("binary"))


def build_bucket_masks(count: int, radius: int, bucket_size: int) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius match under at least one.

    More parts give more masks but smaller buckets. This uses the fewest parts, up to a cap, that
    keep the expected bucket size for ``count`` fingerprints within ``bucket_size``. The choice
    affects performance only, never the result.
    """
    matching_parts = 1
    while matching_parts < _MAX_MATCHING_PARTS:
        if count <= bucket_size * 2 ** (
            _FINGERPRINT_BITS * matching_parts // (radius + matching_parts)
        ):
            break
        matching_parts += 1
    num_parts = radius + matching_parts
    parts = [
        sum(1 << bit for bit in range(start, _FINGERPRINT_BITS, num_parts))
        for start in range(num_parts)
    ]
    masks = [sum(combination) for combination in combinations(parts, matching_parts)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(fingerprints: DataFrame, radius: int, strip_size: int) -> DataFrame:
    """Return one row per tile.

    The first ``n_left`` of its ``members`` form one strip, and any remaining ones form a second.
    """
    masks = build_bucket_masks(fingerprints.count(), radius, strip_size // 2)
    buckets = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    strip_counts = bucketed.groupBy("bucket").agg(
        ceil(F.count("*") / strip_size).alias("strips")
    )
    skewed_buckets = materialize(strip_counts.filter("strips > 1"), "crowded")

    strip_id = pmod(xxhash64("fingerprint"), "strips").alias("own")
    joined = bucketed.join(skewed_buckets, "bucket", "left").fillna(1, ["strips"])
    aggregations = {"all": collect_list("fingerprint")}
    strips = aggregate_for_skew_join(
        joined.select("*", strip_id), ["bucket", "strips", "own"], **aggregations
    )
    single_strip_tiles = strips.filter(size("all") > 1).select("all", size("all"))

    other_strip_id = explode(
        array_remove(sequence(lit(0), col("strips") - 1), col("own"))
    )
    replicated = strips.filter("strips > 1").withColumn("other", other_strip_id)
    grouped_by_pair = replicated.groupBy(
        "bucket", least("own", "other"), greatest("own", "other")
    )
    strip_pairs = grouped_by_pair.agg(collect_list("all").alias("both"))
    cross_strip_tiles = strip_pairs.select(flatten("both"), size(get("both", 0)))
    return single_strip_tiles.union(cross_strip_tiles).toDF("members", "n_left")


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of each tile's spanning forest.

    Tiles are concatenated so that small ones share bit-sliced blocks and NumPy calls.
    """
    for batch in batches:
        all_sizes = batch["members"].value_lengths().to_numpy()
        for low, high in iter_batch_ranges(all_sizes, _FINGERPRINT_BATCH_SIZE):
            tiles = batch[low:high]
            sizes = all_sizes[low:high]
            members = tiles["members"].flatten().to_numpy()
            index = np.arange(len(members))
            offsets = sizes_to_offsets(sizes)
            left_stops = np.repeat(offsets[:-1] + tiles["n_left"].to_numpy(), sizes)
            stops = np.repeat(offsets[1:], sizes)
            cross_strip_starts = np.where(index < left_stops, left_stops, stops)
            starts = np.where(left_stops == stops, index + 1, cross_strip_starts)
            roots = members[
                find_hamming_components(members.view(np.uint64), starts, stops, radius)
            ]
            is_non_root = roots != members
            yield pa.record_batch(
                {"one": members[is_non_root], "other": roots[is_non_root]}
            )


def group_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, strip_size: int = 1024
) -> DataFrame:
    """Add a connected component ``label`` to each distinct ``fingerprint``."""
    if not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError(f"The radius must be from 0 to {_FINGERPRINT_BITS - 1}.")
    find_edges = partial(_find_spanning_edges, radius=radius)
    edges = _build_tiles(fingerprints, radius, strip_size).mapInArrow(
        find_edges, "one bigint, other bigint"
    )
    return label_components(fingerprints, edges).toDF("fingerprint", "label")


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for each row.

    Two documents are connected if their fingerprints differ in at most ``radius`` bits. In each
    connected component, the document with the smallest key is kept and its id becomes the component
    id, which is null only if no member has an id. Null and blank texts have fingerprint 0 and are
    matched like any other text. Duplicate rows all get the same result. Long texts are hashed in
    full, and an empty input returns no rows.
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashed = materialize(
        ensure_parallelism(documents).select(document_key().alias("key"), fingerprint),
        "bits",
    )
    min_keys = materialize(
        hashed.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct"
    )
    labelled = group_fingerprints(min_keys.select("fingerprint"), radius)
    members = labelled.join(min_keys, "fingerprint")
    representatives = aggregate_for_skew_join(members, ["label"], keeper=F.min("first"))
    return hashed.join(labelled.join(representatives, "label"), "fingerprint").select(
        "key",
        "key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        (col("key") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per connected component, preserving the input columns."""
    retained_keys = (
        find_near_duplicates(documents, shingle_words, radius)
        .filter("kept")
        .select("key")
    )
    return select_documents(
        documents, retained_keys.distinct().withColumn("copies", lit(1))
    )
