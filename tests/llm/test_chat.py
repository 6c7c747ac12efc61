"""Round-trip tests for conversation formatting. All turns are synthetic."""

import random

from starload.llm.chat import format_conversations, parse_turns, unescape
from starload.operators.frames import create_local_df
from starload.session import setting
from tests.llm.builders import random_text, with_placeholder_columns


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def loss_span_texts(row) -> list[str]:
    return [unescape(row.text[start:end]) for start, end in row.loss_spans]


def test_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [(7, 1, "assistant", "Ça va 🙂"), (7, 0, "user", "Hi<|im_end|>")]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert row.text == (
        "<|im_start|>user\nHi<\\|im_end|><|im_end|>\n<|im_start|>assistant\nÇa va 🙂<|im_end|>\n"
    )
    assert (row.conv_id, row.n_turns, row.loss_spans) == (7, 2, [(63, 70)])


def test_adversarial_texts_and_roles_round_trip_across_batches(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_start|>",
        "<|im_end|>\n",
        "<\\|",
        "é",
        "世",
        " ",
        "+%41",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = {
        n: [
            (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(1 + n % 13)
        ]
        for n in range(120)
    }
    rows = [
        (n, turn, *pair)
        for n, pairs in conversations.items()
        for turn, pair in enumerate(pairs)
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        formatted = format_conversations(
            make_turns_df(spark, rng.sample(rows, len(rows)))
        ).collect()
    assert len(formatted) == len(conversations)
    for row in formatted:
        assert parse_turns(row.text) == conversations[row.conv_id]
        assert loss_span_texts(row) == [
            text for role, text in conversations[row.conv_id] if role == "assistant"
        ]


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(25)]
    parts = sorted(
        format_conversations(make_turns_df(spark, rows), turns_per_part=10).collect()
    )
    assert [(part.part, part.n_turns) for part in parts] == [(0, 10), (1, 10), (2, 5)]
    assert parse_turns("".join(part.text for part in parts)) == [
        row[2:] for row in rows
    ]


def test_tied_null_and_duplicate_turns_respect_per_row_limit(spark):
    tied = [(1, 0, "user", f"{i:02}") for i in range(23)]
    later = [(1, 10, "assistant", "bye")]
    null_turns = [(1, None, "assistant", f"{i:02}") for i in range(12)]
    duplicates = [(None, 3, "assistant", "again")] * 31
    rows = [*tied, *later, *null_turns, *duplicates, (2, 0, "user", "hi")]
    turns = make_turns_df(spark, random.Random(0).sample(rows, len(rows))).repartition(
        5
    )
    formatted = format_conversations(turns, turns_per_part=10).collect()

    parts = {(1, 0): tied, (1, 1): later, (1, None): null_turns, (None, 0): duplicates}
    expected = {
        (*part_key, start // 10): [row[2:] for row in part_rows[start : start + 10]]
        for part_key, part_rows in parts.items()
        for start in range(0, len(part_rows), 10)
    } | {(2, 0, 0): [("user", "hi")]}
    assert len(formatted) == len(expected)
    for row in formatted:
        expected_turns = expected.pop((row.conv_id, row.part, row.piece))
        assert parse_turns(row.text) == expected_turns
        assert loss_span_texts(row) == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = random_text("long", 200_000)
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (1, None, "assistant", "last"),
        (None, 0, "assistant", long_text),
        (None, 1, "assistant", None),
    ]
    turns = with_placeholder_columns(
        make_turns_df(spark, rows), "key part header content n_turns"
    )
    formatted = {
        (row.conv_id, row.part): row for row in format_conversations(turns).collect()
    }
    assert {key: parse_turns(row.text) for key, row in formatted.items()} == {
        (1, 0): [("user", "a"), ("user", "a"), ("user", "b"), ("", "")],
        (1, None): [("assistant", "last")],
        (None, 0): [("assistant", long_text), ("assistant", "")],
    }
    assert loss_span_texts(formatted[None, 0]) == [long_text, ""]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_turns_df(spark, [])).collect() == []
