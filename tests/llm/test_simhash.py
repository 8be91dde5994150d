"""Tests for SimHash fingerprints, bit-sliced Hamming distances and grouping against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from courseloom.llm import bit_slices, jobs, simhash
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
)


def fingerprint_of(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    majority = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(majority))


def brute_force_components(values, radius):
    values = np.array(values, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def generate_clustered_fingerprints(seed):
    """Generate fingerprint chains, sparse clusters and one dense cluster that skews a bucket."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    for _ in range(600):
        flips = rng.sample(range(64), rng.randint(1, 7))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flips))
    return sorted({*values, *[rng.getrandbits(22) << 20 for _ in range(330)]})


@pytest.mark.parametrize("radius", [0, 1, 4, 7, 8, 31, 63])
def test_bit_sliced_counters_match_popcount(radius):
    values = np.array(generate_clustered_fingerprints(radius)[:256], np.uint64)
    queries, blocks = np.divmod(np.arange(256 * 4), 4)
    planes = bit_slices.to_bit_planes(values)
    match_indices, lanes = bit_slices.find_lanes_within_radius(
        planes, values[queries], blocks, radius
    )
    expected = np.flatnonzero(np.bitwise_count(values[:, None] ^ values) <= radius)
    assert (match_indices * 64 + lanes).tolist() == expected.tolist()


@pytest.mark.parametrize(("count", "tables"), [(10**5, 5), (10**8, 15), (10**11, 35)])
def test_fingerprints_four_bits_apart_share_a_bucket(count, tables):
    masks = simhash.build_bucket_masks(count, radius=4, bucket_size=512)
    assert len(masks) == tables
    for flips in combinations(range(50, 64), 4):
        assert any(not mask & sum(1 << bit for bit in flips) for mask in masks)


@pytest.mark.parametrize(("radius", "strip_size"), [(4, 1024), (4, 4), (6, 16)])
def test_groups_match_connected_components_for_any_strip_size(
    spark, radius, strip_size
):
    values = generate_clustered_fingerprints(strip_size)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = table(spark, "fingerprint bigint", zip(signed))
    labels = dict(
        simhash.group_fingerprints(fingerprints_df, radius, strip_size).collect()
    )
    ordered_labels = [labels[value] for value in signed]
    assert [
        ordered_labels.index(label) for label in ordered_labels
    ] == brute_force_components(values, radius)


def test_job_matches_brute_force(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    values = list(map(fingerprint_of, texts))
    expected = [
        (doc_id, f"{value:016x}", doc_ids[root], doc_ids[root] == doc_id)
        for doc_id, value, root in zip(
            doc_ids, values, brute_force_components(values, 4)
        )
    ]
    assert (
        collect_sorted_rows(jobs.group_near_duplicates(spark, sample_dir)) == expected
    )


def test_fingerprints_match_reference_for_edge_cases_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b\vC",
        "a b c d e",
        "a " * 70_000 + generate_text(1, 100),
    ]
    result_df = simhash.find_near_duplicates(make_corpus(spark, enumerate(texts)))
    unsigned = [
        value % 2**64
        for _, value in collect_sorted_rows(result_df, "doc_id", "fingerprint")
    ]
    assert unsigned == list(map(fingerprint_of, texts))


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 50)
    rows = [
        (None, long_text),
        (4, long_text + " ba"),
        (4, long_text + " ba"),
        (None, short_text),
        (None, short_text),
    ]
    documents = make_corpus(
        spark, [*rows, (9, None), (8, " "), (8, generate_text(3, 9))]
    )
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    expected = [
        (None, short_text),
        (4, long_text + " ba"),
        (8, " "),
        (8, generate_text(3, 9)),
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected
