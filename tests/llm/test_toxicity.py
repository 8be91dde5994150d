"""Tests for string kernel correctness and held-out model accuracy. All insults are synthetic."""

import math
import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql.functions import avg, col, when

from courseloom.llm import jobs, toxicity
from courseloom.llm.corpus import read_table
from courseloom.llm.sentence_svm import BIAS, WindowScorer, extract_windows
from courseloom.llm.sentences import encode_texts, split_normalized_sentences
from courseloom.llm.string_kernel import (
    DECAY,
    WINDOW_RADIUS,
    KERNEL_CONFIGS,
    LandmarkIndex,
    Nystrom,
)
from tests.builders import collect_rows, collect_sorted_rows, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
)


def normalize_text(text):
    return regex.sub(
        r"[^\pL\pM]+", " ", f" {''.join(c.lower()[0] for c in text or '')} "
    )


def enumerate_subsequences(config, text, max_skips):
    """Yield (start, subsequence, weight) for each subsequence of the normalized text."""
    symbols = [
        (pos, c)
        for pos, c in enumerate(normalize_text(text))
        if config.reads_gaps or c != " "
    ]
    for first, (start, _) in enumerate(symbols):
        following = range(
            first + 1, min(first + config.length + max_skips, len(symbols))
        )
        for rest in combinations(following, config.length - 1):
            weight = config.scale * DECAY ** (rest[-1] - first + 1 - config.length)
            yield start, "".join(symbols[pos][1] for pos in (first, *rest)), weight


def compute_landmark_vector(config, passage):
    weights = Counter()
    for _, subsequence, weight in enumerate_subsequences(
        config, passage, config.most_skipped - 1
    ):
        weights[subsequence] += weight
    return {
        key: weight / math.hypot(*weights.values()) for key, weight in weights.items()
    }


def compute_window_products(config, text, vector):
    """Return the dot product of a subsequence vector with the window centred on each symbol."""
    centres = np.arange(len(normalize_text(text)))
    products = np.zeros(len(centres))
    for start, subsequence, weight in enumerate_subsequences(
        config, text, config.most_skipped
    ):
        taper = ((WINDOW_RADIUS + 1 - abs(centres - start)) / 8).clip(0, 1)
        products += weight * vector.get(subsequence, 0) * taper
    return products


@pytest.fixture(scope="module")
def model(spark, larger_dir):
    return jobs.train_toxicity_model(
        read_table(spark, larger_dir, "documents"), larger_dir
    )


def predict_texts(spark, model, texts):
    scored = collect_sorted_rows(
        toxicity.score_toxicity(make_corpus(spark, enumerate(texts)), model)
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    return [predicted for *_, predicted in scored]


def train_model(spark, toxic, clean):
    documents = make_corpus(spark, enumerate(toxic + clean))
    labels = documents.withColumn("toxic", col("doc_id") < len(toxic))
    return toxicity.train_toxicity(documents, labels)


@pytest.mark.parametrize("view", KERNEL_CONFIGS)
def test_kernel_matches_reference_and_nystrom_is_within_tolerance(view):
    passages = [
        "idiot",
        "id iot",
        "a",
        "aaaaaaa",
        "aaaaaaaa",
        "go to bed",
        "čudo",
        "𝒜𝒜b𝒜",
    ]
    text = "You ID.IOT, go to-bed 42 aaaaaaaaa ixdiozt Čudo 𝒜𝒜b𝒜 and i d i o t"
    symbols, _ = encode_texts([text], 0)
    actual = LandmarkIndex(view, passages).of_windows(
        extract_windows(symbols, np.arange(len(symbols)))
    )
    expected = [
        compute_window_products(view, text, compute_landmark_vector(view, passage))
        for passage in passages
    ]
    assert np.allclose(actual.T, expected)

    nystrom = Nystrom(view)
    for batch in (passages[:4], passages):
        nystrom.extend(batch, tolerance=0.05, most=99)
    features = nystrom.landmarks.of_passages(passages) @ nystrom.whitening
    exact_kernel = LandmarkIndex(view, passages).of_passages(passages)
    assert np.allclose(features @ features.T, exact_kernel, atol=0.05)
    assert len(nystrom.landmarks.passages) < len(passages) - 1


def test_document_score_is_max_window_score(spark, larger_dir, model):
    vectors = [Counter() for _ in KERNEL_CONFIGS]
    for config, vector, coefficients in zip(
        KERNEL_CONFIGS, vectors, model.coefficients
    ):
        for passage, coefficient in coefficients.items():
            for subsequence, weight in compute_landmark_vector(config, passage).items():
                vector[subsequence] += coefficient * weight

    texts = [
        text
        for (text,) in read_sample_rows(larger_dir, "documents", "text")
        if len(text) < 500
    ]
    texts = [
        *texts[:20],
        *EDGE_CASE_TEXTS,
        "you id iot",
        "what a lo-s.er!",
        "idi",
        "ot",
    ]
    kernel_products = [
        [
            compute_window_products(cfg, text, w)
            for cfg, w in zip(KERNEL_CONFIGS, vectors)
        ]
        for text in texts
    ]
    expected = [
        1 / (1 + math.exp(-3 * (sum(products).max() + BIAS)))
        for products in kernel_products
    ]
    scored = collect_sorted_rows(
        toxicity.score_toxicity(make_corpus(spark, enumerate(texts)), model)
    )
    assert [score for _, score, _ in scored] == pytest.approx(expected, abs=1e-5)


def test_windows_do_not_cross_text_boundaries():
    scorer = WindowScorer([{"idiot": 1.0} for _ in KERNEL_CONFIGS])
    texts = ["well you idiot", "", "hi", "idiot"]
    margins, windows = scorer.worst(texts)
    for text, margin, window in zip(texts, margins, windows):
        (expected_margin,), (expected_window,) = scorer.worst([text])
        assert (margin, window.tolist()) == (expected_margin, expected_window.tolist())


def test_sentences_are_normalized_without_truncation(spark):
    texts = table(
        spark,
        "text string",
        zip(["", "You I. d.iot! f o\nÉ 42", "x" * 50 + " ab" * 30]),
    )
    assert collect_rows(texts.select(split_normalized_sentences(col("text")))) == [
        ([" "],),
        ([" you i d iot ", " f o ", " é "],),
        ([" " + "x" * 50 + " ab" * 30 + " "],),
    ]


def test_predicts_held_out_labels(spark, larger_dir):
    labels = read_table(spark, larger_dir, "labels")
    held_out = (
        jobs.score_toxicity(spark, larger_dir).filter("held_out").join(labels, "doc_id")
    )
    flag_rates = dict(held_out.groupBy("toxic").agg(avg("predicted")).collect())
    assert flag_rates[1] >= 0.8 and flag_rates[0] <= 0.05


def test_held_out_labels_do_not_leak_into_training(spark, larger_dir, model, tmp_path):
    flipped = when(jobs.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_table(spark, larger_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        jobs.train_toxicity_model(
            read_table(spark, larger_dir, "documents"), str(tmp_path)
        )
        == model
    )


def test_detects_obfuscated_insults_at_any_offset(spark, model):
    insults = [
        "you I.D.I.O.T",
        "you i d i o t",
        "lo-ser",
        "pathetiic",
        "worthlless",
        "stuupid",
    ]
    insults += ["you id iot", "you stu pid", "you lo ser", "you xidiot"]
    insults += [
        "you,idiot",
        "hey...idiot",
        "you-idiot",
        f"{generate_text(1, 200_000)} idiot",
    ]
    insults += [
        f"{generate_text(n, n)} you i d i o t {generate_text(0, 30)}" for n in range(50)
    ]
    offsets = [*range(90), *range(16_370, 16_390)]
    insults += [f"{filler * offset}idiot" for filler in ".x" for offset in offsets]
    assert set(predict_texts(spark, model, insults)) == {1}
    assert set(
        predict_texts(spark, model, [generate_text(1, 200_000), *EDGE_CASE_TEXTS])
    ) == {0}
    assert predict_texts(spark, model, []) == []


def test_detects_insults_with_an_inserted_letter(spark, model):
    insults = ["idiot", "loser", "stupid", "worthless"]
    splits = [
        (word[:pos], word[pos:]) for word in insults for pos in range(len(word) + 1)
    ]
    obfuscated = [f"you {letter.join(parts)}" for parts in splits for letter in "xeé"]
    assert set(
        predict_texts(spark, model, [*obfuscated, "idiots", "losers", "a l o s e r"])
    ) == {1}
    assert set(
        predict_texts(spark, model, ["idiom", "close", "lower", "studio", "moon"])
    ) == {0}


def test_distinguishes_toxic_phrases_from_similar_benign_text(spark):
    def make_text(seed, *parts):
        return " ".join(
            f"{generate_text(seed * 9 + n, 4)} {part}"
            for n, part in enumerate([*parts, "."])
        )

    toxic = [make_text(n, "nobody wants you" if n % 3 else "loser") for n in range(150)]
    clean = [make_text(n, "you", "nobody", "closer", "wants") for n in range(150, 300)]
    queries = [
        "so nobody wants you",
        "NOBODY... wants-you!",
        "no body wants you",
        "xloser",
    ]
    queries += ["nobody ba ke wants li mu you", "you", "wants nobody", "come closer"]
    assert (
        predict_texts(spark, train_model(spark, toxic, clean), queries)
        == [1] * 4 + [0] * 4
    )


def test_learns_large_insult_vocabulary(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(620)]
    toxic = [
        f"{generate_text(n, 5)} {insults[n % 600]} {generate_text(-n, 5)}"
        for n in range(8 * 600)
    ]
    trained_model = train_model(
        spark, toxic, [generate_text(n, 11) for n in range(10_000, 14_000)]
    )
    assert predict_texts(spark, trained_model, insults) == [1] * 600 + [0] * 20


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1), (None, 0), (3, None)]])
def test_flags_nothing_when_a_training_class_is_missing(spark, labels):
    documents = make_corpus(
        spark, [(1, "vile a"), (2, "vile b"), (2, "vile b"), (3, None), (None, "x")]
    )
    empty_model = toxicity.train_toxicity(
        documents, table(spark, "doc_id bigint, toxic int", labels)
    )
    assert toxicity.drop_toxic(documents, empty_model).count() == 5
