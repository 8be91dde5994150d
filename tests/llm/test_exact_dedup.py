"""Tests for streaming deduplication across restarts, replays and hash collisions."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from courseloom.llm import exact_dedup
from courseloom.llm.exact_dedup import ExactDeduplicator
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text


@pytest.fixture
def deliver(spark, settings, tmp_path):
    """Return a function that appends rows, restarts the deduplicator and collects its decisions."""
    settings({"spark.sql.shuffle.partitions": 2})
    source_path = str(tmp_path / "the source")

    def append_and_deduplicate(rows, digest_bytes=32):
        make_corpus(spark, rows).write.mode("append").parquet(source_path)
        deduplicator = ExactDeduplicator(
            spark, source_path, str(tmp_path / "work"), digest_bytes
        )
        deduplicator.catch_up()
        return collect_sorted_rows(deduplicator.decisions().drop("digest", "locator"))

    return append_and_deduplicate


def test_late_arriving_smaller_id_becomes_canonical_and_replay_is_idempotent(
    deliver, tmp_path
):
    assert deliver([]) == []
    assert deliver([(5, "a  b"), (6, "a\tb"), (7, " a b")]) == [
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 1, True),
    ]
    expected = [(1, 1, 3, True), (5, 1, 3, False), (6, 1, 3, False), (7, 7, 1, True)]
    assert deliver([(1, "a \r\nb")]) == expected

    commits_dir = tmp_path / "work" / "state" / "commits"
    for commit_file in commits_dir.glob(
        f"*{max(path.name for path in commits_dir.glob('[0-9]'))}*"
    ):
        commit_file.unlink()
    assert deliver([]) == expected


def test_keeps_one_of_duplicate_rows_and_orders_null_ids_last(spark, deliver, tmp_path):
    long_text = generate_text(1, 200_000)
    assert deliver(
        [(None, long_text), (3, long_text), (3, long_text), (None, None), (None, "")]
    ) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 3, 3, False),
        (3, 3, 3, False),
        (3, 3, 3, True),
    ]
    deduplicated_df = ExactDeduplicator(
        spark, f"{tmp_path}/the source", f"{tmp_path}/work"
    ).kept_documents()
    assert collect_sorted_rows(deduplicated_df, "doc_id", "_metadata") == [
        (None, "other"),
        (3, "other"),
    ]


def test_hash_collisions_are_resolved_by_comparing_bytes(deliver, monkeypatch):
    rows = list(enumerate([str(n % 150) for n in range(400)] + EDGE_CASE_TEXTS))
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = [
        (n, ids[0], len(ids), n == ids[0]) for ids in ids_by_text.values() for n in ids
    ]

    deliver(rows[200:], digest_bytes=1)
    monkeypatch.setattr(exact_dedup, "_NAMED_FILES", 1)
    assert deliver(rows[:200], digest_bytes=1) == sorted(expected)


def test_reads_partitioned_source_across_restart(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": 2})
    ddl = "doc_id bigint, text string, lang string"
    source_path = f"{tmp_path}/source"
    for rows in [(3, "a b", "en"), (4, "c", None)], [(1, "a  b", "hr"), (5, "c", "en")]:
        make_corpus(spark, rows, ddl).write.partitionBy("lang").mode("append").parquet(
            source_path
        )
        deduplicator = ExactDeduplicator(spark, source_path, f"{tmp_path}/work")
        deduplicator.catch_up(bytes_per_batch=2**20)
    decisions = collect_sorted_rows(deduplicator.decisions(), "doc_id", "keep_id")
    assert decisions == [(1, 1), (3, 1), (4, 4), (5, 4)]
    assert collect_sorted_rows(deduplicator.kept_documents(), "doc_id", "lang") == [
        (1, "hr"),
        (4, None),
    ]


def test_fetch_avoids_shuffle_above_file_and_broadcast_limits(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(exact_dedup, "_NAMED_FILES", 1)
    monkeypatch.setattr(exact_dedup, "_BROADCAST_LOCATORS", 3)
    make_corpus(spark, [(n, str(n)) for n in range(100)]).write.parquet(
        f"{tmp_path}/source"
    )
    subset_df = spark.read.parquet(f"{tmp_path}/source").filter("doc_id % 10 = 0")
    locator = exact_dedup._build_locator(subset_df.metadataColumn("_metadata"))
    hits_df = subset_df.select(locator).withColumn("original", col("locator"))
    fetched_df = ExactDeduplicator(
        spark, f"{tmp_path}/source", f"{tmp_path}/work"
    )._fetch(hits_df)
    fetched_df.explain()
    assert not re.search(r"\bExchange", capsys.readouterr().out)
    assert collect_sorted_rows(fetched_df, "text") == [
        (str(n),) for n in range(0, 100, 10)
    ]


def test_compaction_preserves_decisions_and_reads_fewer_records(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_RECORDS_PER_FOLD", 2)
    for start_id in range(160, -1, -40):
        decisions = deliver(
            [(n, str(n % 50)) for n in range(start_id, start_id + 40)], digest_bytes=1
        )
    assert decisions == [(n, n % 50, 4, n < 50) for n in range(200)]

    deduplicator = ExactDeduplicator(
        spark, f"{tmp_path}/the source", f"{tmp_path}/work", 1
    )
    input_files = " ".join(deduplicator.decisions().inputFiles())
    assert set(re.findall(r"/records/(\d+/\d+)/", input_files)) == {"4/0", "1/4"}

    # Remove the _SUCCESS marker to simulate an interrupted compaction.
    next((tmp_path / "work/records/4/0").glob("*/collisions/_SUCCESS")).unlink()
    assert (
        collect_sorted_rows(deduplicator.decisions().drop("digest", "locator"))
        == decisions
    )
