"""Tests for the decontamination automaton against a brute-force n-gram search."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from courseloom.llm.decontamination import drop_contaminated, find_contamination
from courseloom.workspace import fresh_paths_in
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text

BENCHMARK_DDL = "item_id bigint, text string"

# Limits that make a small benchmark too large to broadcast, and too large for a single automaton.
JOIN_OPTIONS = {"most_bytes": 0}
SHARDED_OPTIONS = {"most_bytes": 0, "most_pieces": 20}


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(text, items, window_size):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        for window in [
            item_words[n : n + window_size]
            for n in range(max(len(item_words) - window_size + 1, bool(item_words)))
        ]:
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "size, bounds",
    [(13, {}), (8, {}), (3, {}), (13, JOIN_OPTIONS), (8, SHARDED_OPTIONS)],
)
def test_contamination_matches_brute_force(spark, size, bounds):
    rng = random.Random(size)

    def random_text(length):
        return "".join(rng.choices(["a ", "A, ", "É-", "É\n"], k=length))

    items = [(n % 12, random_text(length)) for n, length in enumerate(range(4, 40, 2))]
    items += [
        (20, None),
        (21, "?!"),
        (22, "X"),
        (23, random_text(7)),
        (24, random_text(5)),
        *items[:9],
    ]
    texts = [random_text(rng.randrange(90)) for _ in range(60)] + EDGE_CASE_TEXTS
    documents_df = make_corpus(spark, enumerate(texts))
    benchmark_df = make_corpus(spark, items, BENCHMARK_DDL)
    result_df = find_contamination(
        documents_df, benchmark_df, window_words=size, **bounds
    )
    assert collect_sorted_rows(
        result_df, "row.doc_id", "n_words", "n_hit", "items", "contaminated"
    ) == [
        (doc_id, *brute_force_contamination(text, items, size))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("bounds", [{}, JOIN_OPTIONS])
def test_question_and_answer_spans_use_original_text_offsets(spark, bounds):
    items = [("q1", "who wrote čarobni brijeg", "Thomas Mann"), (None, None, "the end")]
    benchmark_df = table(spark, "item_id string, question string, answer string", items)
    text = f"😀 WHO  wrote: 'čarobni\nbrijeg'? {generate_text(1, 100_000)} (thomas-MANN) ba the end"
    fields = ["question", "answer"]
    result = find_contamination(
        make_corpus(spark, [(1, text)]), benchmark_df, fields, **bounds
    ).first()
    passages = [text[span.start : span.end] for span in result.spans]
    assert passages == ["WHO  wrote: 'čarobni\nbrijeg", "thomas-MANN", "the end"]
    assert (result.n_hit, result["items"], result.contaminated) == (
        8,
        ["", "q1"],
        False,
    )


def test_drops_at_five_percent_overlap_and_handles_empty_inputs(spark):
    clean_row = (None, "leak" + " ba" * 20)
    documents_df = make_corpus(spark, [clean_row, clean_row, (1, "leak" + " ba" * 19)])
    clean_df = drop_contaminated(
        documents_df, table(spark, BENCHMARK_DDL, [(1, "leak")])
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [clean_row, clean_row]
    assert drop_contaminated(documents_df, table(spark, BENCHMARK_DDL, [])).count() == 3
    assert drop_contaminated(
        make_corpus(spark, []), table(spark, BENCHMARK_DDL, [(1, "a")])
    ).isEmpty()


def test_join_strategy_keeps_duplicate_rows_and_handles_benchmark_without_words(spark):
    clean_rows = [(None, "leak" + " ba" * 20)] * 2 + [(2, None)]
    documents_df = make_corpus(spark, [*clean_rows, *[(1, "leak" + " ba" * 19)] * 2])
    benchmark_df, no_words_df = (
        make_corpus(spark, [(1, text)], BENCHMARK_DDL) for text in ("leak", "?!")
    )
    clean_df = drop_contaminated(documents_df, benchmark_df, **JOIN_OPTIONS)
    assert clean_df.columns == documents_df.columns
    assert Counter(collect_sorted_rows(clean_df, "doc_id", "text")) == Counter(
        clean_rows
    )
    assert drop_contaminated(documents_df, no_words_df, **JOIN_OPTIONS).count() == 5
    assert drop_contaminated(
        make_corpus(spark, []), benchmark_df, **JOIN_OPTIONS
    ).isEmpty()


def test_two_million_word_benchmark_needs_one_scan_and_no_materialization(
    spark, tmp_path, capsys
):
    word_ids = np.random.default_rng(0).integers(50_000, size=(20_000, 100))
    items = [
        (n, " ".join(map(str, words))) for n, words in enumerate(word_ids.tolist())
    ]
    excerpts = [
        (n, " ".join(items[n * 333][1].split()[n : n + 12 + n % 3])) for n in range(60)
    ]
    documents_df = make_corpus(spark, excerpts)
    benchmark_df = table(spark, BENCHMARK_DDL, items)
    with fresh_paths_in(spark, str(tmp_path)):
        result_df = find_contamination(documents_df, benchmark_df)
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1 and not any(
        tmp_path.iterdir()
    )
    expected = [
        (n, 12 + n % 3, [str(n * 333)]) if n % 3 else (n, 0, []) for n in range(60)
    ]
    assert collect_sorted_rows(result_df, "row.doc_id", "n_hit", "items") == expected
    join_result_df = find_contamination(documents_df, benchmark_df, most_bytes=10**6)
    assert (
        collect_sorted_rows(join_result_df, "row.doc_id", "n_hit", "items") == expected
    )
