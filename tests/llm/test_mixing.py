"""Tests for source mixing: targets against iterative redistribution, and sampling guarantees."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from courseloom.llm import jobs, mixing
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import make_corpus, generate_text, read_sample_rows

DDL = "doc_id bigint, text string, source string"


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        size_per_weight = (
            sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        sources_over_cap = [
            source
            for source in weights
            if size_per_weight * weights[source] > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(plan, rows):
    doc_sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows}
    source_sizes = Counter()
    for doc_id, _, source in rows:
        source_sizes[source] += doc_sizes[doc_id]
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(doc_sizes.items())
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows = [row for row in plan if row.source == source]
        epochs = target // (source_sizes[source] or 1)
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_mix_sources_meets_targets(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(jobs.mix_sources(spark, sample_dir).collect(), rows)


def test_caps_cascade_and_sampling_is_independent_of_partitioning(spark, settings):
    doc_counts = {"Z": 2, "a": 500, "b": 9, "\uffff": 60, "😀": 150, None: 40}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, generate_text(n, n % 23), source) for n, source in enumerate(sources)]
    rows += [(-1, None, ""), (-2, " \n", ""), (-3, generate_text(0, 5000), "a")]
    documents_df = make_corpus(spark, rows, DDL)
    weights_df = mixing.assign_cyclic_weights(documents_df, (5, 2, 1))
    plan = mixing.plan_mix(documents_df, weights_df).orderBy("doc_id").collect()
    assert_meets_targets(plan, rows)

    settings({"spark.sql.shuffle.partitions": 13, "spark.sql.adaptive.enabled": False})
    assert mixing.plan_mix(documents_df, weights_df).orderBy("doc_id").collect() == plan


def test_sampling_is_weighted_by_quality(spark):
    documents_df = make_corpus(spark, [(n, "word", "s") for n in range(6000)], DDL)
    weights_df = table(spark, "source string, weight int", [("s", 1)])
    qualities = [(n, [None, 4.0, 0.0][n % 3]) for n in range(6000)]
    qualities = table(spark, "doc_id bigint, quality double", qualities)
    plan_df = mixing.plan_mix(documents_df, weights_df, qualities, share=0.25)
    unsampled_counts = Counter(
        doc_id % 3
        for (doc_id,) in collect_sorted_rows(plan_df.filter("copies = 0"), "doc_id")
    )
    assert unsampled_counts.total() == 4500 and unsampled_counts[2] == 2000
    assert unsampled_counts[1] / 2000 == pytest.approx(
        (unsampled_counts[0] / 2000) ** 4, abs=0.06
    )


def test_duplicate_rows_count_once_and_unweighted_sources_are_excluded(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (None, "d e f", "unweighted"),
    ]
    documents_df = make_corpus(spark, rows, DDL)
    weights_df = table(
        spark, "source string, weight int", [("s", 1), ("s", None), ("absent", 9)]
    )
    mixed_df = mixing.apply_mix(documents_df, mixing.plan_mix(documents_df, weights_df))
    assert (
        collect_sorted_rows(mixed_df, "doc_id", "text")
        == [(None, "c")] * 2 + [(1, "a b")] * 2
    )


def test_sampling_matches_sort_and_cumulative_sum(spark):
    rows = [(n, generate_text(n, n % 17), "ab"[n % 2]) for n in range(200)]
    documents_df = make_corpus(spark, rows, DDL)
    weights_df = documents_df.withColumn(
        "weight", when(col("source") == "a", 4.0).otherwise(1.0)
    )
    qualities_df = documents_df.withColumn("quality", col("doc_id") % 5 + 0.5)
    plan = mixing.plan_mix(documents_df, weights_df, qualities_df, seed=7)
    plan = plan.withColumn("hash", xxhash64(lit(7), "key")).collect()

    def sampling_key(row):
        return -math.log(((row.hash % 2**64 >> 12) + 0.5) / 2**52) / (
            row.doc_id % 5 + 0.5
        )

    for source, share in ("a", 0.8), ("b", 0.2):
        source_rows = sorted(
            (row for row in plan if row.source == source), key=sampling_key
        )
        epochs, remainder = divmod(
            share * sum(row.size for row in plan), sum(row.size for row in source_rows)
        )
        for row in source_rows:
            assert row.copies == epochs + (row.size / 2 < remainder)
            remainder -= row.size


def test_empty_input_produces_empty_plan(spark):
    documents_df = make_corpus(spark, [], DDL)
    assert mixing.plan_mix(
        documents_df, mixing.assign_cyclic_weights(documents_df, [1])
    ).isEmpty()
