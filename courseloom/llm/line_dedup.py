"""Remove runs of lines that occur earlier in the corpus, detected by winnowing line hashes.

Based on Schleimer, Wilkerson and Aiken, "Winnowing" (SIGMOD 2003). Each window of lines selects its
minimum hash as a fingerprint. The choice depends only on the window, so all copies of a repeated
run are guaranteed to share one. Each selected position, a *seed*, is joined only to the earliest
seed with the same fingerprint, and the match is extended in both directions.

A seed carries only the hashes of the lines that can share a window with it. Longer runs have more
seeds, whose matches overlap. No text is shuffled before the final removal step.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_min,
    array_position,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from courseloom.llm.corpus import document_key, text_or_empty
from courseloom.operators.joins import aggregate_for_skew_join
from courseloom.workspace import materialize, materialize_with_metrics

_WHITESPACE_CHARS = " \t\r\f\v"

# Broadcast the removed line numbers up to this size. Above it, the join shuffles the texts.
_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ROW = 160


def _line_hash(line: Column) -> Column:
    """Return a 128-bit hash from two hash seeds; 64 bits would collide over billions of lines."""
    return struct(xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low"))


def _slice_around_seed(values: str, left: Column, right: Column) -> Column:
    """Slice ``values`` from ``left`` lines before the seed to ``right`` lines after it."""
    return F.slice(values, col("at") - left + 1, left + right + 1)


def _expand_line_numbers(left: Column, right: Column) -> Column:
    """Return the line numbers of a span around the seed, including interior blank lines."""
    return sequence(get("numbers", col("at") - left), get("numbers", col("at") + right))


@dataclass(frozen=True)
class _Winnowing:
    """Winnowing over windows: spans of at most ``min_lines`` lines that are long enough to remove."""

    min_lines: int
    min_chars: int

    def long_enough(self, left: Column, right: Column) -> Column:
        num_chars = aggregate(
            _slice_around_seed("sizes", left, right),
            lit(0),
            lambda acc, size: acc + size,
        )
        return (left + right + 1 >= self.min_lines) | (num_chars >= self.min_chars)

    def shapes(self) -> Column:
        """Return all possible ``(left, right)`` bounds of a window around a line."""
        return array(
            *[
                struct(lit(left).alias("left"), lit(right).alias("right"))
                for left in range(self.min_lines)
                for right in range(self.min_lines - left)
            ]
        )

    def selects(self, bounds: Column) -> Column:
        """Return whether ``bounds`` form a valid window whose leftmost minimum hash is this line."""
        left, right = bounds["left"], bounds["right"]
        in_range = (left <= col("at")) & (col("at") + right < F.size("hashes"))
        hashes = _slice_around_seed("hashes", left, right)
        is_leftmost_min = array_position(hashes, array_min(hashes)) == left + 1
        return when(
            in_range, is_leftmost_min & self.long_enough(left, right)
        ).otherwise(False)

    def seeds(self, texts: DataFrame) -> DataFrame:
        """Return the seed lines. ``at`` is each seed's index in its arrays of surrounding lines."""
        radius = self.min_lines - 1

        def describe_line(line: Column, line_number: Column) -> Column:
            line_hash = _line_hash(line).alias("hash")
            size = length(line).alias("size")
            return struct(line_number.alias("number"), line_hash, size)

        def attach_context(line: Column, index: Column) -> Column:
            offset = least(index, lit(radius))
            context = F.slice("filled", index - offset + 1, offset + radius + 1)
            return struct(
                line.alias("line"), offset.alias("at"), context.alias("around")
            )

        trimmed = transform(
            split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
        )
        non_blank = F.filter(
            transform(trimmed, describe_line), lambda line: line["size"] > 0
        )
        lines = texts.select("key", non_blank.alias("filled"))
        positions = lines.select(
            "key", inline(transform("filled", attach_context))
        ).select(
            struct("key", "line.number").alias("place"),
            struct("line.hash", "line.size").alias("fingerprint"),
            "at",
            col("around.number").alias("numbers"),
            col("around.hash").alias("hashes"),
            col("around.size").alias("sizes"),
        )
        return positions.filter(exists(self.shapes(), self.selects))

    def extension(self, direction: int) -> Column:
        """Count consecutive lines matching the seed's ``origin``, to the left (-1) or right (1)."""

        def hashes_match(distance: Column) -> Column:
            line_hash = get("hashes", col("at") + direction * distance)
            origin_hash = get("origin.hashes", col("origin.at") + direction * distance)
            return coalesce(line_hash == origin_hash, lit(False))

        match_flags = transform(sequence(lit(1), lit(self.min_lines)), hashes_match)
        return (array_position(match_flags, False) - 1).cast("int")


def _join_first_occurrence(rows: DataFrame, key: str, *extra_columns: str) -> DataFrame:
    """Return rows whose key also occurs at an earlier ``place``, with the earliest as ``origin``."""
    first_occurrences = aggregate_for_skew_join(
        rows, [key], origin=F.min(struct("place", *extra_columns)), places=count("*")
    )
    joined = rows.join(first_occurrences.filter("places > 1"), key)
    return joined.filter(col("place") != col("origin.place"))


def _find_repeated_lines(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return ``key`` and sorted ``removed_lines`` for each document with lines to remove."""
    left, right = col("left"), col("right")
    seeds = materialize(winnowing.seeds(texts), "seeds")
    extensions = {"left": winnowing.extension(-1), "right": winnowing.extension(1)}
    joined = _join_first_occurrence(seeds, "fingerprint", "at", "hashes").withColumns(
        extensions
    )
    matches = materialize(joined.drop("fingerprint", "origin"), "matches")
    long_matches = matches.filter(winnowing.long_enough(left, right))
    runs = long_matches.select("place", _expand_line_numbers(left, right).alias("run"))

    # Later seeds may share surrounding lines with each other but not with the earliest seed.
    # Windows not covered by the match are therefore joined again, on all of their line hashes.
    uncovered = F.filter(
        winnowing.shapes(),
        lambda bounds: ((bounds["left"] > left) | (bounds["right"] > right))
        & winnowing.selects(bounds),
    )
    windows = matches.select(
        "place", "at", "numbers", "hashes", inline(uncovered)
    ).select(
        "place",
        _slice_around_seed("hashes", left, right).alias("window"),
        _expand_line_numbers(left, right).alias("run"),
    )
    runs = runs.union(_join_first_occurrence(windows, "window").select("place", "run"))

    lines = runs.select("place.key", explode("run").alias("number"))
    return lines.groupBy("key").agg(
        sort_array(collect_set("number")).alias("removed_lines")
    )


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Return ``doc_id``, cleaned ``text``, ``n_lines`` and zero-based ``removed_lines`` per row.

    A run of lines is removed if it has at least ``min_lines`` lines or ``min_chars`` characters
    and also starts earlier in the same document or in one with a smaller id. The first occurrence
    of a line is therefore always kept. Lines are trimmed and compared by a 128-bit hash. Blank
    lines are ignored when matching, and are removed only from inside a removed run.

    A null text is treated as one empty line. A document with every line removed is kept with an
    empty text. Duplicate rows count as one document and all get the same result. Texts are never
    truncated, and empty input returns no rows.
    """
    if min_lines < 2:
        raise ValueError("A window has at least two lines.")
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    repeated = _find_repeated_lines(texts, _Winnowing(min_lines, min_chars))
    estimated_bytes = zeroifnull(F.sum(_BYTES_PER_ROW + 4 * F.size("removed_lines")))
    removals, metrics = materialize_with_metrics(
        repeated, "removals", size=estimated_bytes
    )
    if metrics["size"] <= _BROADCAST_BYTES:
        removals = broadcast(removals)
    joined = texts.join(removals, "key", "left").select(
        "key.doc_id",
        split("text", "\n").alias("lines"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )
    retained_indices = array_except(
        sequence(lit(0), F.size("lines") - 1), "removed_lines"
    )
    return joined.select(
        "doc_id",
        array_join(
            transform(retained_indices, lambda index: get("lines", index)), "\n"
        ).alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        "removed_lines",
    )
