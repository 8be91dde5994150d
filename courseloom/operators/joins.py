"""Skew-aware joins for looking up and comparing keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    least,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from courseloom.operators.constraints import any_null
from courseloom.workspace import materialize

BLOCK_ROWS = 256

_MAX_PAIRS_PER_TASK = 20_000_000


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a table with skewed keys.

    Adaptive query execution splits a skewed partition only when both sides of the join come
    directly from a shuffle. Grouping by a struct prevents the join from reusing this aggregate's
    partitioning.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(struct(*keys).alias("_key"))
        .agg(*agg_exprs)
        .select("_key.*", *aggregates)
    )


def lookup_id(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    id_column: str,
    how: str = "inner",
) -> DataFrame:
    """Add the smallest ``id_column`` in ``dimension`` that matches each row's keys.

    Duplicate dimension keys never multiply rows, and null keys never match. Unmatched rows are
    dropped, or get a null id with ``how="left"``.
    """
    ids = aggregate_for_skew_join(dimension, keys, **{id_column: F.min(id_column)})
    return rows.join(ids, list(keys), how)


def lookup_id_or_fail(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Like :func:`lookup_id`, but fail the job on an unmatched key and report that key.

    A key that contains a null is not treated as a reference, and gets a null id.
    """
    missing_key_error = raise_error(
        concat(lit(f"No {id_column} for "), to_json(struct(*keys)))
    )
    joined = lookup_id(rows, dimension, keys, id_column, "left")
    return joined.withColumn(
        id_column, when(~any_null(keys), coalesce(id_column, missing_key_error))
    )


def null_safe_anti_join(
    rows: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``target``. Nulls compare equal; duplicates are kept.

    Spark can split a skewed key only on the left side of an anti join, so the right side is
    deduplicated.
    """
    target_keys = target.select(struct(*keys).alias("_known")).distinct()
    return rows.join(
        target_keys, [col(key).eqNullSafe(col("_known")[key]) for key in keys], "anti"
    )


def anti_join_unique_keys(
    rows: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`null_safe_anti_join`, with fewer shuffles, for rows with unique, non-null keys."""
    return rows.join(target.select(*keys).distinct(), list(keys), "anti")


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Inner join two tables, spreading keys with many rows on both sides across tasks.

    Adaptive query execution detects skew by input bytes, so it misses a small key that produces
    many pairs. Here each side of a key is salted into a number of blocks proportional to its row
    count, and each pair of blocks becomes a separate join key. Both sides are read twice, and must
    have only the ``keys`` columns in common.
    """
    sides = {"_left": left, "_right": right}
    tagged = left.select(*keys, lit("_left").alias("_side")).union(
        right.select(*keys, lit("_right"))
    )
    key_counts = tagged.groupBy(*keys).agg(
        *[count_if(col("_side") == s).alias(s) for s in sides]
    )
    key_counts = materialize(key_counts.filter(least(*sides) > 0), "join-sizes")
    (num_pairs,) = key_counts.agg(
        F.sum(col("_left").cast("double") * col("_right"))
    ).first()
    # Set the partition count explicitly, or Spark would coalesce these small input partitions.
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions, int((num_pairs or 0) / _MAX_PAIRS_PER_TASK)
    )

    def salt_side(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        block_id = pmod(xxhash64(*df.columns), ceil(col(side) / block_rows))
        other_block_ids = explode(
            sequence(lit(0), ceil(col(other_side) / block_rows) - 1)
        )
        salted = df.join(key_counts, list(keys)).withColumns(
            {side: block_id, other_side: other_block_ids}
        )
        return salted.repartition(num_partitions, *keys, *sides)

    joined = salt_side("_left", "_right").join(
        salt_side("_right", "_left"), [*keys, *sides]
    )
    return joined.drop(*sides)
