"""Round-trip tests for tokenization, bit packing, the token store and flat-file token counts."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from courseloom.llm import bit_packing, jobs
from courseloom.llm.tasks import WordCache
from courseloom.llm.token_counts import count_tokens
from courseloom.llm.token_store import TokenStore
from courseloom.llm.tokenizer import Encoder, Vocabulary
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
)

# Characters that normalization composes, decomposes, reorders or treats as whitespace.
EDGE_CASE_CHARS = [
    *" \t\n\v\x1c\x85\u00a0aJİΣ1.'s\u0301\u030c\u0323\u0344\u1100\u1161\u212b\ufb2c😀"
]
EDGE_CASE_CHARS.append("<|endoftext|>")


def load_tokenizer(name=jobs.TOKENIZER_FILE):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(tokenizer, text, end_id=jobs.END_ID):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer = load_tokenizer()
    encoder = Encoder(tokenizer.to_str(), jobs.END_ID, parse_special=True)
    fragments = strategies.sampled_from(EDGE_CASE_CHARS) | strategies.characters(
        codec="utf-8"
    )

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        strategies.lists(
            strategies.lists(fragments, max_size=30).map("".join), max_size=5
        )
    )
    def check_encoding(texts):
        ((ids, lengths),) = encoder.encode(pa.array(texts, pa.string()))
        expected = [encode_text(tokenizer, text) for text in texts]
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    check_encoding()


def test_word_cache_eviction_does_not_change_results():
    computed = []

    def reverse(words):
        computed.extend(words.to_pylist())
        return pc.utf8_reverse(words)

    cache = WordCache(reverse, most_bytes=2000)
    for seed in range(30):
        words = ["always", *generate_text(seed, 40).split()]
        assert cache(pa.array(words)).to_pylist() == [word[::-1] for word in words]
    assert computed.count("always") == 1 and len(computed) > len(set(computed))


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_uses_exact_bit_width(bits):
    values = [
        2**bits - 1,
        *np.random.default_rng(bits).integers(2**bits, size=26).tolist(),
    ]
    packed = bit_packing.pack(np.array(values, np.uint32), bits)
    expected_int = sum(value << index * bits for index, value in enumerate(values))
    assert packed == expected_int.to_bytes(4 * bits, "little")
    assert bit_packing.unpack(packed, bits).tolist() == values + [0] * 5
    with pytest.raises(ValueError, match="cannot be packed"):
        bit_packing.pack(np.array([2**bits]), bits)


@pytest.mark.parametrize(
    ("name", "end_id", "bits"),
    [(jobs.TOKENIZER_FILE, 2, 16), ("byte_bpe_50k.json", 70_000, 17)],
)
def test_token_store_round_trips_documents_and_spans(
    spark, tmp_path, name, end_id, bits
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *[generate_text(n, n) for n in range(60)],
    ]
    rows = [(7 * n - 50, text) for n, text in enumerate(texts)]
    rows += [rows[-1], (None, "no id")]
    tokenizer = load_tokenizer(name)
    store = TokenStore(spark, str(tmp_path / "the store"))
    store.write(
        make_corpus(spark, rows[::-1]), Vocabulary.named(name, end_id), block_tokens=100
    )
    shards_dir = Path(store.folder) / "shards"
    total_bytes = sum(shard.stat().st_size for shard in shards_dir.iterdir())
    (shards_dir / "left by a lost task.bin").write_bytes(b"\xff" * 99)

    ids = [encode_text(tokenizer, text, end_id) for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    stream = sum(ids, [])
    assert collect_sorted_rows(
        store.documents(), "start", "doc_id", "n_tokens", "ids"
    ) == [
        (start, doc_id, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for (doc_id, _), doc_tokens, start in zip(rows, ids, starts)
    ]
    assert total_bytes <= len(stream) * bits / 8 + store.index().count() * bits
    for start, count in [
        (0, 1),
        (1234, 7),
        (len(stream) - 999, 2000),
        (len(stream), 5),
    ]:
        assert store.span(start, count).tolist() == stream[start : start + count]
    with pytest.raises(FileExistsError):
        store.write(make_corpus(spark, []), Vocabulary.named(name, end_id))


def test_pack_tokens_job_matches_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    tokenizer = load_tokenizer()
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    ids = [np.array(encode_text(tokenizer, text), "<u4") for text in texts]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert collect_sorted_rows(jobs.pack_tokens(session, sample_dir)) == list(expected)


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "tail"), [("<u2", 7, 0), (">u4", 64, 150)]
)
def test_counts_tokens_across_block_and_file_boundaries(
    spark, tmp_path, dtype, block_tokens, tail
):
    # Adjacent ids 0x0200 and 0x0300 contain the bytes of end id 2 at an unaligned offset.
    lengths = [1, 1, 7, 5, 900, *range(1, 40)]
    sequences = [[0x0200, 0x0300] * length for length in lengths]
    stream = sum([[*seq[: len(seq) // 2 - 1], 2] for seq in sequences], []) + [9] * tail
    for index, part in enumerate(np.split(np.array(stream, dtype), [9, 9, 500, 1300])):
        part.tofile(tmp_path / f"part {index}.bin")

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    sizes = lengths + [tail] * bool(tail)
    assert collect_sorted_rows(
        count_tokens(session, str(tmp_path), 2, dtype, block_tokens)
    ) == [
        (index, start, size, index < len(lengths))
        for index, (start, size) in enumerate(zip(accumulate(sizes, initial=0), sizes))
    ]


def test_count_tokens_handles_empty_input_and_reports_truncated_file(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 2).collect() == []
    (tmp_path / "torn.bin").write_bytes(b"\x02\x00\x01")
    with pytest.raises(PySparkException, match="torn.bin is no sequence of 2-byte ids"):
        count_tokens(spark, str(tmp_path), 2)


def test_exported_file_counts_match_reference_tokenizer(spark, sample_dir, tmp_path):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    rows += [(-2, None), (-1, "a <|endoftext|> b")] * 2
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = load_tokenizer()
    tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, len(encode_text(tokenizer, text)), True) for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        jobs.count_document_tokens(spark, str(tmp_path))
    ) == sorted(expected)


@pytest.mark.parametrize("job", [jobs.count_document_tokens, jobs.pack_tokens])
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert job(spark, str(tmp_path)).collect() == []
