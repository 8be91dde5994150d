"""Training data pipeline: filter toxic documents, deduplicate, decontaminate, mix and pack tokens.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the labels and the benchmark. All stages except the last preserve the input schema. Every stage
treats null text as empty, returns no rows for empty input, and processes text of any length without
truncation, provided it fits in a task's memory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courseloom.llm import decontamination, jobs, mixing, simhash, toxicity
from courseloom.llm.corpus import read_table
from courseloom.llm.token_store import TokenStore
from courseloom.sources import filesystem
from courseloom.workspace import make_unique_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the document labels and drop the rows it flags."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the text overlaps the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each distinct document appears 0 to 3 times."""
    return mixing.apply_mix(docs, jobs.build_mix_plan(docs, sf_dir))


def pack_tokens(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    folder: str | None = None,
    epoch_seed: int | None = None,
) -> DataFrame:
    """Write token IDs to the token files and return each row's location and checksum."""
    return jobs.compute_checksums(jobs.build_token_store(docs, folder, epoch_seed))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    epoch_seed: int | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to ``stages/<name>`` under ``output``, which defaults to a new directory in
    the shared workspace. Use :func:`open_token_store` to read the token files. Each stage deletes
    its intermediate tables on exit. Rerunning with the same ``output`` reuses completed stages and
    resumes from the first incomplete one.

    Tokens are ordered by ``doc_id``, or shuffled per epoch if ``epoch_seed`` is set.
    """
    output = output or make_unique_path(spark, "corpus")
    tokens_dir = filesystem.get_next_version_path(spark, f"{output}/tokens")
    stage_overrides = {
        pack_tokens: partial(pack_tokens, folder=tokens_dir, epoch_seed=epoch_seed)
    }
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = filesystem.get_latest_completed_dir(
            spark, f"{output}/stages/{name}/v*"
        )
        if stage_dir is None:
            stage_dir = filesystem.get_next_version_path(
                spark, f"{output}/stages/{name}"
            )
            with filesystem.scratch_scope(spark, name):
                result_df = stage_overrides.get(stage, stage)(spark, docs, sf_dir)
                result_df.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
                    stage_dir
                )
        docs = spark.read.parquet(stage_dir)
    return docs


def open_token_store(spark: SparkSession, output: str) -> TokenStore:
    """Open the token store that :func:`run` wrote to ``output``, in this or any other session."""
    index_dir = filesystem.get_latest_completed_dir(spark, f"{output}/tokens/v*/index")
    if index_dir is None:
        raise FileNotFoundError(f"No pipeline has written its tokens to {output}.")
    return TokenStore(spark, index_dir.removesuffix("/index"))
