"""Tests for quality scoring: k-NN vs. brute force, the sketch vs. a full SVD, and accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, when

from courseloom.llm import jobs, quality
from courseloom.llm.corpus import read_table
from courseloom.llm.latent_space import LatentSpace, TermVectorizer
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
)

LABELS_DDL = "doc_id bigint, label_value int"


@pytest.fixture(scope="module")
def model(spark, larger_dir):
    documents, labels = (
        read_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    return quality.train_quality(documents, labels, most_labelled=300)


def compute_term_vectors(texts):
    return np.vstack(
        list(TermVectorizer().blocks(pa.array([text or "" for text in texts])))
    )


def brute_force_knn_vote(vector, model):
    similarities = model.voters.astype(np.int64) @ vector.astype(np.int64)
    threshold = max(sorted(similarities, reverse=True)[model.neighbours - 1], 1)
    is_neighbour = similarities >= threshold
    return (
        np.average(model.labels[is_neighbour], weights=similarities[is_neighbour])
        if is_neighbour.any()
        else None
    )


def test_scores_match_brute_force_knn(spark, larger_dir, model):
    texts = [
        text for (text,) in read_sample_rows(larger_dir, "documents", "text")[:200]
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 200_000), texts[0]]
    votes = [
        brute_force_knn_vote(model.space.vectors(compute_term_vectors([t]))[0], model)
        for t in texts
    ]
    expected = [model.labels.mean() if vote is None else vote for vote in votes]
    scored = collect_sorted_rows(
        quality.score_quality(make_corpus(spark, enumerate(texts)), model)
    )
    assert [score for _, score, _ in scored] == pytest.approx(expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    assert len(model.voters) <= 300


def test_knn_includes_tied_neighbours_in_every_block(monkeypatch):
    monkeypatch.setattr(quality, "_PRODUCTS_AT_ONCE", 8)
    train_vectors = np.array([[4, 0], [2, 1], [2, -1], [1, 0]])
    labels = np.array([1, 0, 1, 0])
    queries = np.array([[1, 0], [-1, 0], [0, 1]])
    assert quality.predict_knn(queries, train_vectors, labels, 2).tolist() == [
        0.75,
        0.5,
        0,
    ]


def test_sketch_approximates_svd_regardless_of_partitioning(spark, larger_dir, model):
    rows = read_sample_rows(larger_dir, "documents", "doc_id", "text")
    terms = compute_term_vectors([text for _, text in rows])
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    top_singular_values = np.linalg.svd(terms * idf, compute_uv=False)[:32]
    assert np.sum((terms @ model.space.projection) ** 2) > 0.97 * np.sum(
        top_singular_values**2
    )
    repartitioned_space = LatentSpace.of(make_corpus(spark, rows[::-1]), 32)
    assert (repartitioned_space.projection == model.space.projection).all()


def test_predicts_held_out_labels_without_leakage(spark, larger_dir, tmp_path):
    labels = read_table(spark, larger_dir, "labels")
    scored = jobs.score_quality(spark, larger_dir)
    held_out = scored.filter("held_out").join(labels, "doc_id")
    pass_rates = dict(held_out.groupBy("quality").agg(avg("predicted")).collect())
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.15

    flipped = when(jobs.is_held_out("quality"), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    texts = read_table(spark, larger_dir, "documents").select("doc_id", "text")
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        jobs.score_quality(spark, str(tmp_path))
    ) == collect_sorted_rows(scored)


def test_training_deduplicates_documents_and_ignores_invalid_labels(spark):
    rows = [(n, "buy buy buy") for n in range(50)] + [
        (50, "A calm day."),
        (None, "x"),
        (51, None),
    ]
    labels = [(n, 0) for n in range(50)] + [
        (50, 1),
        (50, 0),
        (None, 1),
        (51, None),
        (99, 1),
    ]
    labels = make_corpus(spark, labels, LABELS_DDL).withColumn(
        "quality", col("label_value")
    )
    documents = make_corpus(spark, rows + rows[-3:])
    trained_model = quality.train_quality(documents, labels)
    assert sorted(trained_model.labels) == [0, 1]
    filtered_df = quality.drop_low_quality(documents, trained_model).filter(
        "doc_id IS NOT NULL"
    )
    assert (
        collect_sorted_rows(filtered_df, "doc_id", "score")
        == [(50, "other")] * 2 + [(51, "other")] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_score_defaults_to_half_without_labels_or_words(spark, rows):
    documents = make_corpus(spark, rows)
    empty_model = quality.train_quality(
        documents, documents.withColumn("quality", lit(None))
    )
    assert collect_sorted_rows(quality.score_quality(documents, empty_model)) == [
        (n, 0.5, 1) for n, _ in rows
    ]
