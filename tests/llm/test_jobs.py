"""Tests for the jobs against their reference SQL, and end-to-end pipeline tests."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from courseloom.llm import decontamination, jobs, toxicity
from courseloom.llm.corpus import document_key, read_table, select_documents
from courseloom.workspace import fresh_paths_in, materialize
from tests.builders import collect_sorted_rows
from tests.comparison import assert_tables_equal, run_reference_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
)

DDL = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def odd_corpus_dir(sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    extra_rows = {
        "documents": [
            {"doc_id": -1 - n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "benchmark": [
            {"item_id": -1 - n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
    }
    for name, rows in extra_rows.items():
        sample_table = pq.read_table(Path(sample_dir) / f"{name}.parquet")
        combined_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(rows, sample_table.schema)]
        )
        pq.write_table(combined_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "job", [jobs.dedup_lines, jobs.dedup_exact, jobs.check_contamination]
)
def test_job_matches_reference_query(spark, odd_corpus_dir, job):
    assert_tables_equal(
        job(spark, odd_corpus_dir), run_reference_query(odd_corpus_dir, job.__name__)
    )


def test_filters_avoid_shuffle_and_select_documents_shuffles_text_once(
    spark, settings, sample_dir, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.files.maxPartitionBytes": 999,
        }
    )
    documents_df, benchmark_df = (
        read_table(spark, sample_dir, t) for t in ("documents", "benchmark")
    )
    selection_df = documents_df.select(
        document_key().alias("key"), lit(1).alias("copies")
    )
    result_dfs = [
        toxicity.drop_toxic(documents_df, toxicity.ToxicityModel([])),
        decontamination.drop_contaminated(documents_df, benchmark_df),
        select_documents(documents_df, materialize(selection_df, "chosen")),
    ]
    plans = [df.explain() or capsys.readouterr().out for df in result_dfs]
    operator_counts = [
        (plan.count("Exchange"), plan.count("ArrowEvalPython")) for plan in plans
    ]
    assert operator_counts == [(0, 1), (0, 1), (2, 0)]


def run_stages(spark, documents_df, data_dir):
    """Run the pipeline stages in order and return each stage's row counts by doc_id."""
    stage_counts = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, documents_df, data_dir), name)
        assert name == "token_output" or result_df.dtypes == documents_df.dtypes
        stage_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id"))
        )
        documents_df = result_df
    return stage_counts


def test_each_stage_consumes_previous_stage_output(spark, larger_dir):
    sample_rows = read_sample_rows(larger_dir, "documents", "doc_id", "text", "source")
    (question,), *_ = read_sample_rows(larger_dir, "benchmark", "text")
    # The insults are synthetic test data.
    injected_docs = {
        -4: f"{generate_text(1, 60)}. You stupid idiot, you worthless clown.",
        -3: generate_text(2, 50_000),
        -2: generate_text(2, 50_000).upper() + " more",
        -1: f"{generate_text(3, 40)} {question}",
    }
    edge_case_rows = [
        (None, text, None) for text in [*EDGE_CASE_TEXTS, generate_text(4, 30)]
    ] * 2
    rows = (
        sample_rows
        + sample_rows[:5]
        + edge_case_rows
        + [(doc_id, text, "new") for doc_id, text in injected_docs.items()]
    )
    non_toxic, deduplicated, decontaminated, mixed, packed = run_stages(
        spark, make_corpus(spark, rows, DDL), larger_dir
    )

    assert [
        [counts[doc_id] for doc_id in injected_docs]
        for counts in (non_toxic, deduplicated, decontaminated)
    ] == [
        [0, 1, 1, 1],
        [0, 1, 0, 1],
        [0, 1, 0, 0],
    ]
    assert non_toxic[None] == len(edge_case_rows) and deduplicated[None] == 5
    assert all(
        count == 1 for doc_id, count in deduplicated.items() if doc_id is not None
    )
    assert decontaminated < deduplicated < non_toxic and set(mixed) < set(
        decontaminated
    )
    assert {mixed[doc_id] for doc_id in decontaminated if doc_id is not None} == {
        0,
        1,
        2,
        3,
    }
    assert packed == mixed


def test_all_stages_handle_empty_input(spark, sample_dir):
    assert not any(run_stages(spark, make_corpus(spark, [], DDL), sample_dir))


def test_interrupted_run_resumes_and_publishes_token_store(
    spark, sample_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    output_dir = f"{tmp_path}/output"
    failing_stages = [(name, interrupt) for name, _ in stages]
    with fresh_paths_in(spark, f"{tmp_path}/scratch"):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
        with pytest.raises(InterruptedError):
            corpus_pipeline.run(spark, sample_dir, output_dir)
        with pytest.raises(FileNotFoundError):
            corpus_pipeline.open_token_store(spark, output_dir)
        Path(output_dir, "stages", "source_mixing", "v000001").mkdir(parents=True)

        monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
        packed_rows = collect_sorted_rows(
            corpus_pipeline.run(spark, sample_dir, output_dir, epoch_seed=1)
        )
    assert not any((tmp_path / "scratch").iterdir())
    store = corpus_pipeline.open_token_store(spark.newSession(), output_dir)
    assert collect_sorted_rows(jobs.compute_checksums(store)) == packed_rows

    doc_ids = [doc_id for doc_id, *_ in sorted(packed_rows, key=lambda row: row[1])]
    epochs = [doc_ids[:index].count(doc_id) for index, doc_id in enumerate(doc_ids)]
    assert (
        epochs == sorted(epochs)
        and epochs[-1] > 0
        and doc_ids[:20] != sorted(doc_ids[:20])
    )
