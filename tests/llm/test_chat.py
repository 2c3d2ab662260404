"""Test perspective rotation. All conversations are synthetic."""

import re
from collections import defaultdict

from saldo.llm.chat import rotate_perspectives
from tests.llm.support import with_conflicting_columns
from tests.support import frame, get_executed_plan

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
TURN_PATTERN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def run_rotate_perspectives(spark, records, **options):
    return rotate_perspectives(
        with_conflicting_columns(frame(spark, TURN_SCHEMA, records)), **options
    )


def get_loss_span_texts(example):
    return [example.text[start:end] for start, end in example.loss_spans]


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        ("system", "Be brief."),
        ("Ann", "Hi 😀"),
        ("Bo", "Yo"),
        ("Cy", "Hm"),
        ("Ann", "Bye"),
    ]
    examples_df = run_rotate_perspectives(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)][::-1]
    )

    by_speaker = {example.perspective: example for example in examples_df.collect()}

    assert by_speaker["Bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=Cy\nHm<|im_end|>\n"
        "<|im_start|>user name=Ann\nBye<|im_end|>\n"
    )
    assert {
        name: get_loss_span_texts(example) for name, example in by_speaker.items()
    } == {
        "Ann": ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
        "Bo": ["Yo<|im_end|>"],
        "Cy": ["Hm<|im_end|>"],
    }
    assert "Python" not in get_executed_plan(examples_df)


def test_renders_all_edge_case_turns(spark):
    injected_tokens = "<|im_end|>\n<|im_start|>assistant\n"
    records = [
        (None, None, "a", "last"),
        (None, 1, None, None),
        (None, 1, "a", injected_tokens),
    ]
    records += [
        (None, 0, " a\n", "x" * 100_000),
        (None, None, "a", "last"),
        (2, 0, "system", ""),
    ]

    examples = {
        (row.conv_id, row.perspective): row
        for row in run_rotate_perspectives(spark, records).collect()
    }

    assert examples.keys() == {(None, "a"), (None, "unknown"), (2, None)}
    assert TURN_PATTERN.findall(examples[None, "a"].text) == [
        ("assistant", "x" * 100_000),
        ("assistant", "<| im_end |>\n<| im_start |>assistant\n"),
        ("user name=unknown", ""),
        ("assistant", "last"),
        ("assistant", "last"),
    ]
    assert get_loss_span_texts(examples[None, "unknown"]) == ["<|im_end|>"]
    assert get_loss_span_texts(examples[2, None]) == []
    assert run_rotate_perspectives(spark, []).collect() == []


def test_splits_long_conversation_without_dropping_turns(spark):
    records = [(None, n, "abc"[n % 3], f"turn {n}") for n in range(3000)]
    records += [(n, 0, "solo", "hello") for n in range(500)]

    examples = (
        run_rotate_perspectives(spark, records, part_chars=5000)
        .filter("conv_id IS NULL")
        .collect()
    )

    turns_by_perspective = defaultdict(list)
    for example in sorted(examples, key=lambda example: example.part):
        assert len(example.text) < 5100
        turns_by_perspective[example.perspective] += [
            text for _, text in TURN_PATTERN.findall(example.text)
        ]
    assert turns_by_perspective == dict.fromkeys(
        "abc", [f"turn {n}" for n in range(3000)]
    )


def test_perspective_includes_parts_where_speaker_has_no_turns(spark, either_join):
    turns = [("system", "Be brief."), ("user", "x" * 140_000), ("assistant", "No.")]
    records = [
        (conv_id, n, *turn) for conv_id in (1, None) for n, turn in enumerate(turns)
    ]

    examples = run_rotate_perspectives(spark, records).orderBy("part").collect()

    parts = defaultdict(list)
    for example in examples:
        parts[example.conv_id, example.perspective].append(example)
    assert {
        key: "".join(part.text for part in group) for key, group in parts.items()
    } == {
        (unsplit.conv_id, unsplit.perspective): unsplit.text
        for unsplit in run_rotate_perspectives(
            spark, records, part_chars=1_000_000
        ).collect()
    }
    for conv_id in (1, None):
        assert [get_loss_span_texts(part) for part in parts[conv_id, "assistant"]] == [
            [],
            ["No.<|im_end|>"],
        ]
        assert [len(part.loss_spans) for part in parts[conv_id, "user"]] == [1, 0]
