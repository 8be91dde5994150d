"""Tests for spans and loss masks across chat templates. All conversations are synthetic."""

import hashlib
import json
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings, strategies

from courseloom.llm import reports
from courseloom.llm.chat_formatting import format_conversations, render_incrementally
from courseloom.llm.chat_template import Turn, parse_chatml, render_chatml, unescape
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_corpus, generate_text, read_sample_rows

DDL = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [*"<|>\\\nxy %😀", "<|im_start|>", "<|im_end|>", "assistant"]
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(TEXT_FRAGMENTS), max_size=8
).map("".join)
CONVERSATION = [
    Turn("user", "x?"),
    Turn("assistant", '<think>hm</think> say "y" '),
    Turn("user", ""),
    Turn("assistant", "<think>oh</think>x"),
]


def texts_of(example):
    return [
        example["text"][span["text_start"] : span["text_end"]]
        for span in example["spans"]
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.builds(Turn, TEXT_STRATEGY, TEXT_STRATEGY), min_size=1, max_size=5
    )
)
def test_role_and_text_cannot_inject_turns(turns):
    (example,) = render_incrementally(turns, render_chatml, ["assistant"])
    assert parse_chatml(example["text"]) == turns
    assert list(map(unescape, texts_of(example))) == [turn.text for turn in turns]
    rendered_turns = [
        example["text"][span["start"] : span["end"]] for span in example["spans"]
    ]
    assert rendered_turns == [render_chatml([turn]) for turn in turns]


@pytest.mark.parametrize(
    ("template", "written"),
    [
        (json.dumps, lambda text: json.dumps(text)[1:-1]),
        (
            lambda turns: "\n".join(f"{r}: {t.strip()}" for r, t in turns) + "</s>",
            str.strip,
        ),
    ],
)
def test_trailing_terminator_is_not_a_history_rewrite(template, written):
    (example,) = render_incrementally(CONVERSATION, template, ["assistant"])
    assert example["text"] == template(CONVERSATION) and not example["rewrites_history"]
    assert texts_of(example) == [written(turn.text) for turn in CONVERSATION]


def test_template_that_strips_earlier_reasoning_yields_one_example_per_answer():
    def strip_reasoning(turns):
        history = [
            Turn(role, re.sub("<think>.*</think>", "", text))
            for role, text in turns[:-1]
        ]
        return render_chatml([*history, turns[-1]])

    examples = render_incrementally(CONVERSATION, strip_reasoning, ["assistant"])
    assert [example["text"] for example in examples] == [
        strip_reasoning(CONVERSATION[:2]),
        strip_reasoning(CONVERSATION),
    ]
    assert sum(map(texts_of, examples), []) == [turn.text for turn in CONVERSATION]
    assert all(example["rewrites_history"] for example in examples)


def test_handles_nulls_ties_and_duplicate_turns(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", long_text),
        (1, 0, "assistant", None),
    ]
    rows += [(None, 5, None, "again")] * 2
    actual = collect_sorted_rows(
        format_conversations(make_corpus(spark, rows, DDL)), "conv_id", "text", "spans"
    )
    assert [(conv_id, parse_chatml(text)) for conv_id, text, _ in actual] == [
        (None, [("", "again")] * 2),
        (1, [("assistant", ""), ("user", long_text), ("user", "last")]),
    ]
    assert [span.loss for span in actual[1][2]] == [True, False, False]
    assert format_conversations(make_corpus(spark, [], DDL)).collect() == []


def test_segment_turns_splits_conversations_without_losing_turns(spark):
    rows = [(7, n**3, "user", str(n)) for n in range(-50, 45)] + [
        (8, 0, "user", "short")
    ]
    formatted_df = format_conversations(make_corpus(spark, rows, DDL), segment_turns=10)
    actual = collect_sorted_rows(formatted_df, "conv_id", "segment", "text")
    assert [row[:2] for row in actual] == [
        *[(7, segment) for segment in range(10)],
        (8, 0),
    ]
    assert "".join(text for *_, text in actual) == render_chatml(
        [row[2:] for row in rows]
    )


def test_downstream_filter_is_pushed_down_before_rendering(spark):
    def render_or_raise(turns):
        if any(turn.text == "long" for turn in turns):
            raise ValueError(turns)
        return render_chatml(turns)

    rows = [(7, n, "user", "long") for n in range(3)] + [(8, 0, "user", "short")]
    formatted_df = format_conversations(make_corpus(spark, rows, DDL), render_or_raise)
    assert collect_sorted_rows(
        formatted_df.filter("conv_id = 8"), "conv_id", "segment"
    ) == [(8, 0)]


@pytest.mark.parametrize("prefixes_per_task", [512, 37])
def test_long_conversation_is_rendered_with_full_history(spark, prefixes_per_task):
    turns = [Turn("assistant" if n % 2 else "user", f"said {n}") for n in range(300)]
    turns_df = make_corpus(
        spark, [(None, n, *turn) for n, turn in enumerate(turns)], DDL
    )

    def collect_examples(template):
        formatted_df = format_conversations(
            turns_df, template, prefixes_per_task=prefixes_per_task
        )
        return [row.asDict(recursive=True) for row in formatted_df.collect()]

    def render_numbered(turns):
        return "<s>" + "".join(
            f"[{n}] {role}: {text}\n" for n, (role, text) in enumerate(turns)
        )

    (example,) = collect_examples(render_numbered)
    assert example["text"] == render_numbered(turns) and not example["rewrites_history"]
    assert texts_of(example) == [turn.text for turn in turns]

    truncated_examples = collect_examples(lambda turns: render_numbered(turns[-290:]))
    assert len(truncated_examples) == 11 and all(
        example["rewrites_history"] for example in truncated_examples
    )
    assert sum(map(texts_of, truncated_examples), []) == [turn.text for turn in turns]


def test_round_trip_preserves_conversations(spark, sample_dir):
    rows = read_sample_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    rows += [(-2, n, "assistant" if n % 2 else "user", f"<\\|{n}") for n in range(600)]
    conversations, expected = defaultdict(list), []
    for conv_id, _, *turn in sorted(rows):
        conversations[conv_id].append(turn)
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_sha256, loss_sha256 = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
        )
        rendered_length = len(render_chatml(turns))
        expected.append(
            (
                conv_id,
                len(turns),
                transcript_sha256,
                len(loss_text),
                loss_sha256,
                rendered_length,
                False,
            )
        )
    assert (
        collect_sorted_rows(reports.chat_round_trip(make_corpus(spark, rows, DDL)))
        == expected
    )
