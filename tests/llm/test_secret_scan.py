"""Tests for secret scanning against reference regexes. All credentials are fake."""

import hashlib
import re

from courseloom.llm import jobs
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
)

DDL = "doc_id bigint, text string, source string, lang string"
SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def by_plain_patterns(text):
    spans = sorted(
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(span for *_, span in spans)
    return (
        *map(serialized.count, PATTERNS),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_job_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    texts = [
        text for (text,) in read_sample_rows(sample_dir, "documents", "text")
    ] + EDGE_CASE_TEXTS
    texts += [
        f"😀 'API_Key' : \"{'ab12' * 6}\", passwd=12345 Secret:123456",
        "token=token = abcdefgh to\u212aen=abcdefgh ſecret=abcdefgh token\t=abcdefgh",
        f"AKIA{'Z' * 15} AKIAAKIA{'1' * 24} apikey=AKIA{'Q' * 16} {'f' * 23}",
        f"{generate_text(1, 200_000)} {'0' * 100_000}",
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    make_corpus(spark, rows, DDL).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_rows(jobs.scan_secrets(spark, str(tmp_path)))
    assert [row[1:6] for row in actual] == list(map(by_plain_patterns, texts))
