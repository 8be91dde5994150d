"""Tests that Python workers receive documents in small batches regardless of partition size."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, repeat, struct, to_json

from courseloom.functions import json_reader
from courseloom.functions.json_reader import TEXT, Step
from courseloom.plans.documents import flatten
from courseloom.plans.loading.loader import load_documents
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.session import BATCH_BYTES_SETTING
from courseloom.sources.json_files import write_document_files
from courseloom.sources.store import ParquetStore
from courseloom.streaming.documents import build_load_writer
from courseloom.streaming.inbox import run_available_now, read_inbox

MEGABYTE = 2**20


@pytest.fixture
def bulky(spark):
    """Return 80 documents of 256 KiB each in one partition, in a session with no batch limit."""
    doc = to_json(struct("id", repeat(lit("x"), MEGABYTE // 4).alias("text")))
    ids_df = spark.newSession().range(80, numPartitions=1)
    return ids_df.select(col("id").alias("doc_seq"), doc.alias("doc"))


@pytest.fixture
def decoded_batches(monkeypatch, tmp_path):
    """Return a function that lists the size in bytes of each batch passed to the decoder."""
    log_path = tmp_path / "batches"
    original_in_groups = json_reader._in_groups

    def log_batch_size(batch):
        with log_path.open("a") as file:
            file.write(f"{batch.nbytes}\n")
        return batch

    monkeypatch.setattr(
        json_reader,
        "_in_groups",
        lambda batches: original_in_groups(map(log_batch_size, batches)),
    )
    return lambda: [int(size) for size in log_path.read_text().split()]


def get_max_batch_size(documents_df):
    def measure_batches(batches):
        for batch in batches:
            yield batch.from_pydict({"size": [batch.nbytes]})

    return (
        documents_df.mapInArrow(measure_batches, "size bigint")
        .agg(F.max("size"))
        .first()[0]
    )


def test_worker_limits_decoded_documents_in_memory(bulky):
    class LiveInstanceCounter:
        count = 0

        def __init__(self):
            type(self).count += 1

        def __del__(self):
            type(self).count -= 1

    def count_live_documents(root):
        root["held"] = LiveInstanceCounter()
        return [(None, str(LiveInstanceCounter.count))]

    parsed_df = flatten.parse(
        bulky, held=(Step(count_live_documents, any_kind=True).value_as("n", TEXT),)
    )
    counts = [int(count) for (count,) in parsed_df.select(explode("held.n")).collect()]
    assert len(counts) == 80 and max(counts) <= 12


def test_decode_groups_stay_small_with_large_session_batch_limit(bulky):
    def record_group_position(root):
        pending_ids.append(root["id"])
        return [(None, {"number": str(len(pending_ids))})]

    def end_group(node):
        pending_ids.clear()
        return node.items()

    pending_ids = []
    bulky.sparkSession.conf.set(BATCH_BYTES_SETTING, "64m")
    path = Step(record_group_position), Step(end_group, any_kind=True).value_as(
        "n", TEXT
    )
    parsed_df = flatten.parse(bulky, held=path)
    positions = [
        int(position) for (position,) in parsed_df.select(explode("held.n")).collect()
    ]
    assert len(positions) == 80 and max(positions) <= 4


def test_parse_preserves_existing_session_batch_limit(bulky):
    bulky.sparkSession.conf.set(BATCH_BYTES_SETTING, "9m")
    flatten.parse(bulky)
    assert bulky.sparkSession.conf.get(BATCH_BYTES_SETTING) == "9m"


def test_document_files_are_written_in_small_batches(bulky, tmp_path):
    write_document_files(bulky, f"{tmp_path}/files")
    assert len(list(tmp_path.glob("files/*.json"))) == 80
    assert get_max_batch_size(bulky) < 3 * MEGABYTE


def test_stream_decodes_small_batches_in_its_own_session(
    spark, bulky, decoded_batches, tmp_path
):
    documents_df = bulky.withColumn("academic_year", lit(2023))
    inbox_path = f"{tmp_path}/inbox"
    documents_df.write.parquet(inbox_path)
    stream_df = read_inbox(spark.newSession(), inbox_path, documents_df.schema)
    store = ParquetStore(bulky.sparkSession, f"{tmp_path}/store")
    run_available_now(
        build_load_writer(stream_df, store, Quarantine.beside(store), ["level"]),
        f"{tmp_path}/progress",
    )
    batch_sizes = decoded_batches()
    assert sum(batch_sizes) >= 20 * MEGABYTE and max(batch_sizes) < 3 * MEGABYTE


def test_strict_load_decodes_small_batches(bulky, decoded_batches, tmp_path):
    documents_df = bulky.withColumn("academic_year", lit(2023))
    store = ParquetStore(bulky.sparkSession, f"{tmp_path}/store")
    load_documents(
        documents_df, store, Quarantine.beside(store), ["level"], strict=True
    )
    batch_sizes = decoded_batches()
    assert sum(batch_sizes) >= 20 * MEGABYTE and max(batch_sizes) < 3 * MEGABYTE
