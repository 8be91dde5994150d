"""Tests for the NTT against direct arithmetic, and periodic run detection against brute force."""

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from courseloom.llm import ntt, reports
from courseloom.llm.corpus import read_table
from courseloom.llm.periodic_runs import find_runs, compute_runs
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
)

# Short strings over a small alphabet, recursively concatenated and repeated.
NESTED_REPEATS_STRATEGY = strategies.recursive(
    strategies.text("abc", max_size=4),
    lambda inner: strategies.builds(
        lambda parts, repeats: ("".join(parts) * repeats)[:300],
        strategies.lists(inner, max_size=3),
        strategies.integers(1, 7),
    ),
)


def brute_force_runs(words, min_repeats=4, min_length=6):
    period_by_span = {}
    words = np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(words[period:] == words[:-period])
        for match in re.finditer(b"\1+", match_mask):
            if (length := len(match[0]) + period) >= max(
                min_length, min_repeats * period
            ):
                period_by_span.setdefault((match.start(), length), period)
    return sorted(
        [(*span, period) for span, period in period_by_span.items()],
        key=lambda r: r[::2],
    )


def brute_force_report(doc_id, words):
    runs = brute_force_runs(words)
    dropped_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    serialized_runs = "".join("%d,%d,%d\n" % run for run in runs)
    collapsed_text = " ".join(
        word for n, word in enumerate(words) if n not in dropped_indices
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed_text)
    ]
    return doc_id, len(runs), *top_run_stats, *digests


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def detect_runs(texts, min_repeats=4, min_length=6):
    runs = compute_runs(
        pa.array(map(list, texts), pa.list_(pa.string())), min_repeats, min_length
    )
    return [
        [tuple(run.values()) for run in text_runs] for text_runs in runs.to_pylist()
    ]


@pytest.mark.parametrize("prime", ntt.PRIMES)
def test_ntt_computes_sums_of_squared_differences(prime):
    rng = np.random.default_rng(prime)
    blocks, windows = (
        rng.integers(prime, size=(n, 3), dtype=np.uint64) for n in (24, 64)
    )
    exact_sums = [
        ((blocks.astype(object) - windows[n : n + 24]) ** 2).sum(axis=0)
        for n in range(40)
    ]
    assert (
        ntt.squared_differences(blocks, windows, prime) == np.array(exact_sums) % prime
    ).all()


def test_sum_divisible_by_first_prime_is_not_a_false_match():
    prime = next(iter(ntt.PRIMES))
    candidate_pairs = ((a, math.isqrt(prime - a**2)) for a in range(math.isqrt(prime)))
    differences = next((a, b) for a, b in candidate_pairs if a**2 + b**2 == prime)
    block = np.zeros((2, 1), np.uint64)
    window = np.array([*differences, 0, 0], np.uint64)[:, None]
    assert ntt.squared_differences(block, window, prime)[0] == 0
    assert not ntt.find_exact_matches(block, window).any()


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    strategies.lists(NESTED_REPEATS_STRATEGY, max_size=4),
    strategies.integers(4, 5),
    strategies.integers(1, 9),
)
def test_finds_all_runs_without_crossing_text_boundaries(
    texts, min_repeats, min_length
):
    expected = [brute_force_runs(list(text), min_repeats, min_length) for text in texts]
    assert detect_runs(texts, min_repeats, min_length) == expected


def test_finds_run_of_exactly_four_periods_at_every_offset():
    rng, texts = random.Random(0), []
    for period in range(1, 35):
        patterns = "a" * (period - 1) + "b", "".join(rng.choices("ab", k=period))
        for offset in range(0, 70):
            prefix = "".join(map(chr, range(200, 200 + offset)))
            texts += [
                prefix + (patterns[offset % 2] * 4)[: 4 * period - trim]
                for trim in (0, 1)
            ]
    assert detect_runs(texts) == [brute_force_runs(list(text)) for text in texts]


def test_searches_long_texts_in_full_and_preserves_whitespace_outside_runs(spark):
    passage = " ".join(f"w{n}" for n in range(9_000))
    texts = [
        "la " * 100_000,
        " ".join([passage] * 4),
        " Hi!\n\nno\tno no no no no\n end \n",
    ]
    assert collect_sorted_rows(find_runs(make_corpus(spark, enumerate(texts)))) == [
        (0, 100_000, [(0, 100_000, 1)], "la "),
        (1, 36_000, [(0, 36_000, 9_000)], passage),
        (2, 8, [(1, 6, 1)], " Hi!\n\nno\n end \n"),
    ]


def test_report_matches_brute_force_on_sample_and_edge_case_rows(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a b " * 6 + "c " * 6,
        "😀  " * 7,
        generate_text(1, 3_000),
    ]
    rows += [*enumerate(edge_cases, -20), *[(-1, "x " * 8)] * 2]
    expected = sorted(
        brute_force_report(doc_id, split_words(text)) for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(reports.summarize_repetitions(make_corpus(spark, rows)))
        == expected
    )
    assert collect_sorted_rows(find_runs(make_corpus(spark, [(None, None)]))) == [
        (None, 0, [], "")
    ]
    assert reports.summarize_repetitions(make_corpus(spark, [])).collect() == []


def test_scans_texts_once_without_shuffle(spark, settings, sample_dir, capsys):
    settings({"spark.sql.files.maxPartitionBytes": 999})
    reports.summarize_repetitions(read_table(spark, sample_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (0, 1)
    with pytest.raises(ValueError, match="fewer than 4"):
        find_runs(make_corpus(spark, []), fewest_repeats=3)
