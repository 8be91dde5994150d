"""Format conversations for training with any chat template, and compute the spans for loss masking.

The template is treated as a black-box function from turns to text. Each prefix of a conversation is
rendered, and the text it adds to the previous rendering is the new turn's span. Two more renderings
with placeholder text separate the turn's own text from the template's markup.

Some templates rewrite history, for example by dropping the reasoning from earlier answers, so a
rendering no longer starts with the previous one. The previous rendering is then emitted as a
separate training example, so every turn is trained on once, in the same context the model would
have when generating it.

Rendering every prefix is quadratic in the number of turns. The prefixes of a long conversation are
therefore split into chunks and distributed across tasks, each with all the preceding history. Only
the resulting offsets are merged afterwards.
"""

from collections.abc import Callable, Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from courseloom.llm.chat_template import Turn, render_chatml
from courseloom.llm.corpus import text_or_empty
from courseloom.operators.numbering import add_row_numbers_per_group
from courseloom.workspace import materialize

Template = Callable[[Sequence[Turn]], str]

# Per rendered prefix: length shared with the previous one, total length, last turn's text start and end.
Observation = tuple[int, int, int, int]

_PLACEHOLDERS = ("x", "y")

# Cap the chunks per conversation, because each one carries a copy of the history.
_MAX_CHUNKS = 64

_OFFSET_FIELDS = dict.fromkeys(["start", "end", "text_start", "text_end"], pa.int64())
_SPAN_TYPE = pa.struct({"role": pa.string(), **_OFFSET_FIELDS, "loss": pa.bool_()})
_EXAMPLES_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "spans": pa.list_(_SPAN_TYPE),
            "rewrites_history": pa.bool_(),
        }
    )
)


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the common prefix, using binary search so the comparisons run in C."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if right.startswith(left[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _find_last_text_span(
    template: Template, turns: list[Turn], rendered: str
) -> tuple[int, int]:
    """Return the span of the last turn's text, which is empty if the template omits the text."""
    probe_x, probe_y = (
        template([*turns[:-1], Turn(turns[-1].role, text)]) for text in _PLACEHOLDERS
    )
    header_len = _common_prefix_length(probe_x, probe_y)
    footer_len = _common_prefix_length(
        probe_x[header_len:][::-1], probe_y[header_len:][::-1]
    )
    start = _common_prefix_length(probe_x[:header_len], rendered)
    return start, len(rendered) - _common_prefix_length(
        probe_x[::-1][:footer_len], rendered[start:][::-1]
    )


def _compare_rendered_prefixes(
    turns: list[Turn], template: Template, skip_turns: int = 0
) -> Iterator[Observation]:
    """Render each prefix longer than ``skip_turns`` turns and compare it with the previous one."""
    previous = template(turns[:skip_turns]) if skip_turns else ""
    for n_turns in range(skip_turns + 1, len(turns) + 1):
        rendered = template(turns[:n_turns])
        text_span = _find_last_text_span(template, turns[:n_turns], rendered)
        yield _common_prefix_length(previous, rendered), len(rendered), *text_span
        previous = rendered


def render_incrementally(
    turns: list[Turn],
    template: Template,
    loss_roles: Collection[str],
    observations: Sequence[Observation] | None = None,
) -> list[dict]:
    """Render the turns as one training example, or several if the template rewrites history."""
    examples, spans, committed_end = [], [], 0
    for turn_index, observation in enumerate(
        observations or _compare_rendered_prefixes(turns, template)
    ):
        common_len, end, text_start, text_end = observation
        role, start = turns[turn_index].role, min(common_len, text_start)
        if start < committed_end:
            examples.append({"text": template(turns[:turn_index]), "spans": spans})
            spans, start, committed_end = [], text_start, text_start
        for span in spans[-1:]:
            # Clip the previous span: an end marker added only to the last turn moves without rewriting text.
            span |= {field: min(span[field], start) for field in _OFFSET_FIELDS}
        offsets = dict(zip(_OFFSET_FIELDS, (start, end, text_start, text_end)))
        spans.append({"role": role, **offsets, "loss": role in loss_roles})
        committed_end = text_end if text_end > text_start else committed_end
    examples.append({"text": template(turns), "spans": spans})
    return [example | {"rewrites_history": len(examples) > 1} for example in examples]


def _to_turns(turns: pa.ListScalar) -> list[Turn]:
    return [Turn(turn["role"], turn["text"]) for turn in turns.as_py()]


def _group_turns_by_segment(
    conversations: DataFrame, segment_turns: int | None
) -> DataFrame:
    """Collect the sorted ``turns`` for each ``talk`` key, a struct of ``conv_id`` and ``segment``."""
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    turns = conversations.select("conv_id", turn.alias("turn"))
    segment = lit(0).cast("bigint")
    if segment_turns:
        turns = materialize(
            turns.withColumn("row", monotonically_increasing_id()), "turns"
        )
        turns = add_row_numbers_per_group(turns, ["conv_id"], ["turn", "row"], "number")
        segment = expr(f"(number - 1) div {segment_turns:d}")
    by_segment = turns.groupBy(
        struct("conv_id", segment.alias("segment")).alias("talk")
    )
    return by_segment.agg(sort_array(collect_list("turn")).alias("turns"))


def _compare_prefixes_in_chunks(
    segments: DataFrame, template: Template, prefixes_per_task: int
) -> DataFrame:
    """Compute the ``observed`` offsets for each segment with more than ``prefixes_per_task`` turns."""

    @arrow_udf("array<array<bigint>>")
    def compare_prefixes(histories: pa.Array, skip_counts: pa.Array) -> pa.Array:
        pairs = zip(map(_to_turns, histories), skip_counts.to_pylist())
        observations = [
            list(_compare_rendered_prefixes(turns, template, count))
            for turns, count in pairs
        ]
        return pa.array(observations, pa.list_(pa.list_(pa.int64())))

    n_turns = size("turns")
    chunk_size = greatest(
        lit(prefixes_per_task), ceil(n_turns / _MAX_CHUNKS).cast("int")
    )
    chunk_start = explode(sequence(lit(0), n_turns - 1, chunk_size))
    chunks = segments.where(n_turns > prefixes_per_task).withColumn(
        "skipped", chunk_start
    )
    chunks = chunks.withColumn(
        "turns", F.slice("turns", 1, col("skipped") + chunk_size)
    )

    # Set the partition count explicitly, or Spark would coalesce these small partitions.
    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_result = struct(
        "skipped", compare_prefixes("turns", "skipped").alias("observed")
    ).alias("share")
    by_segment = (
        chunks.repartition(n_partitions, "talk", "skipped")
        .select("talk", chunk_result)
        .groupBy("talk")
    )
    return by_segment.agg(
        flatten(sort_array(collect_list("share")).observed).alias("observed")
    )


def format_conversations(
    conversations: DataFrame,
    template: Template = render_chatml,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int | None = None,
    prefixes_per_task: int = 512,
) -> DataFrame:
    """Return one row per training example, with ``conv_id``, ``segment``, ``example``, the
    formatted ``text``, ``spans`` and ``rewrites_history``.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Each input
    row produces exactly one span, with offsets in code points: ``[start, end)`` covers the turn,
    ``[text_start, text_end)`` covers its text, and ``loss`` is true if its role is in ``loss_roles``.

    By default, a conversation of any length is rendered in full as segment 0. The result is a single
    string, so it must fit in a task's memory. ``prefixes_per_task`` only affects parallelism. Set
    ``segment_turns`` to split conversations to fit a context window; each segment is then rendered
    as a new conversation. A segment's examples are returned consecutively and in order.

    Turns are ordered by ``turn`` (nulls last), then by role and text, and are not deduplicated. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Empty input returns no rows.
    """

    @arrow_udf(from_arrow_type(_EXAMPLES_TYPE))
    def render(turn_lists: pa.Array, observations: pa.Array) -> pa.Array:
        pairs = zip(map(_to_turns, turn_lists), observations)
        rendered = (
            render_incrementally(turns, template, loss_roles, obs.as_py())
            for turns, obs in pairs
        )
        return pa.array(rendered, _EXAMPLES_TYPE)

    segments = _group_turns_by_segment(conversations, segment_turns)
    segments = segments.join(
        _compare_prefixes_in_chunks(segments, template, prefixes_per_task),
        "talk",
        "left",
    )
    examples = posexplode(render("turns", "observed")).alias("example", "content")
    return segments.select("talk", examples).select("talk.*", "example", "content.*")
