"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

# Column names that the operators use internally.
CLASHING_NAMES = """
    key row lines size copies count draw origin found fingerprint label score words example toxic
    digest owner quality weight target delivery col _run _group _metadata
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\f\v",
    "\n\n",
    "x",
    "\x00\u00a0\u2028",
    "İ ẞ Σ 😀 e\u0301 \u0301",
]


def make_corpus(
    spark: SparkSession, rows, ddl: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that clash with internal names."""
    clashing_columns = {name: lit("other") for name in CLASHING_NAMES}
    return table(spark, ddl, list(rows)).withColumns(clashing_columns).repartition(3)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pronounceable words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    syllables = "ba ke li mu no pe ra su ti vo".split()
    syllable_counts = rng.choices([1, 2, 3], k=num_words)
    return " ".join(
        "".join(rng.choices(syllables, k=count)) for count in syllable_counts
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
