"""Tests for winnowing-based line deduplication against a brute-force search of all line runs."""

import random

import pytest
import xxhash

from courseloom.llm import line_dedup
from courseloom.llm.line_dedup import remove_repeated_lines
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text


def brute_force_line_dedup(texts, min_lines, min_chars):
    seen_runs = set()
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        trimmed_lines = [line.strip(" \t\r\f\v") for line in lines]
        non_blank_indices, removed_indices = [
            i for i, line in enumerate(trimmed_lines) if line
        ], set()
        for position, first in enumerate(non_blank_indices):
            for last in non_blank_indices[position:]:
                run = tuple(filter(None, trimmed_lines[first : last + 1]))
                if run in seen_runs and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed_indices.update(range(first, last + 1))
                seen_runs.add(run)
        kept_lines = [line for i, line in enumerate(lines) if i not in removed_indices]
        yield doc_id, "\n".join(kept_lines), len(lines), sorted(removed_indices)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(2, 1000), (3, 12), (5, 24)])
def test_removes_only_later_occurrences_of_long_runs(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b", "ć", "dddd", "eeeeeeee", "f" * 12, ""]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(120)]
    texts += EDGE_CASE_TEXTS
    result_df = remove_repeated_lines(
        make_corpus(spark, enumerate(texts)), min_lines, min_chars
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_line_dedup(texts, min_lines, min_chars)
    )


def test_preserves_duplicate_rows_and_orders_null_ids_last(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BROADCAST_BYTES", 0)
    passage = generate_text(1, 51)
    rows = [
        (None, f"{passage}\nown"),
        (5, passage),
        (5, passage),
        (7, f"x\n{passage}\ny"),
    ]
    assert collect_sorted_rows(
        remove_repeated_lines(make_corpus(spark, rows)), "doc_id", "text"
    ) == [
        (None, "own"),
        (5, passage),
        (5, passage),
        (7, "x\ny"),
    ]


def test_handles_very_long_texts_and_empty_input(spark):
    unique_lines_text = "\n".join(map(str, range(30_000)))
    texts = [unique_lines_text, unique_lines_text, "again\n" * 30_000]
    result_df = remove_repeated_lines(make_corpus(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (0, unique_lines_text),
        (1, ""),
        (2, "again\n"),
    ]
    assert remove_repeated_lines(make_corpus(spark, [])).collect() == []


def test_keeps_distinct_lines_on_64_bit_hash_collision(spark):
    # The second line is crafted so that its hash collides with the first.
    texts = ["an ordinary line", "001591477h0zbCiN", "an ordinary line"]
    assert len({xxhash.xxh64(text.encode(), seed=42).digest() for text in texts}) == 1
    result_df = remove_repeated_lines(
        make_corpus(spark, enumerate(texts)), min_chars=16
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, texts[1]),
        (2, ""),
    ]
