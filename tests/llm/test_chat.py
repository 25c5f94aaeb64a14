"""All chat turns in these tests are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from termloom.llm.chat_audit import audit_formatting, build_conversation_parts
from termloom.llm.chat_layouts import (
    TURNS_SCHEMA,
    Layout,
    Turn,
    extract_canonical_turns,
    fingerprint_of,
)
from termloom.llm.chat_template import (
    format_chats,
    group_turns,
    extract_loss_text,
    parse_turns,
)
from tests.llm.chats import (
    EDGE_CASE_TURNS,
    TURN_COLUMNS,
    TURN_SCHEMA,
    assert_digests_match,
)
from tests.llm.corpus import sort_rows, read_rows

EXCHANGE = [("user", "Q"), ("assistant", "A")]
ANSWER = {"role": "assistant", "content": "A"}
RECORDS = [
    ({"prompt": "Q", "completion": "A"}, "prompt", EXCHANGE),
    (
        {"completion": "A", "id": {"of": [1]}, "prompt": "Q", "system": None},
        "prompt",
        EXCHANGE,
    ),
    ({"prompt": None, "completion": 7}, "prompt", [("user", ""), ("assistant", "7")]),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
    (
        {"system": "S", "instruction": "Q", "input": "more", "output": "A"},
        "instruction",
        [("system", "S"), ("user", "Q\n\nmore"), ("assistant", "A")],
    ),
    (
        {"question": {"text": "Q", "n": 1}, "answer": {"text": "A"}},
        "question",
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "dialogue",
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"type": "text", "text": "Q"}, {"text": "?"}],
                },
                {"role": "tool", "content": "[1]"},
                {"role": None, "content": None},
            ]
        },
        "messages",
        [("user", "Q?"), ("tool", "[1]"), ("", "")],
    ),
    ({"messages": [{"role": "user", "content": ["Q"]}, ANSWER]}, "messages", EXCHANGE),
    (
        {"messages": [{"role": "user", "content": ["Q", "?"]}]},
        "messages",
        [("user", "Q?")],
    ),
    (
        {"prompt": "Q", "messages": [{"role": "user", "content": "Q"}, ANSWER]},
        "messages",
        EXCHANGE,
    ),
    (
        {"prompt": "Q", "input": "I", "completion": "A"},
        "prompt",
        [("user", "Q\n\nI"), EXCHANGE[1]],
    ),
    ({"messages": [{"role": "user", "text": "Q"}]}, None, None),
    ({"messages": [{"role": "user", "text": "Q"}, ANSWER]}, None, None),
    (
        {"messages": [{"role": "user", "content": ["a", {"value": "Q"}]}, ANSWER]},
        None,
        None,
    ),
    ({"messages": ["Q", ANSWER]}, None, None),
    (
        {
            "conversations": [
                {"from": "human", "said": "Q"},
                {"from": "gpt", "value": ""},
            ]
        },
        None,
        None,
    ),
    ({"prompt": "Q"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def _make_records_df(spark, texts):
    rows = [(index, text, "own", "own") for index, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "number int, record string, turns string, row string"
    )


def test_extracts_canonical_turns_from_each_layout(spark):
    texts = [json.dumps(record) for record, _, _ in RECORDS] + [None, "", "{not json"]
    actual = (
        extract_canonical_turns(_make_records_df(spark, texts))
        .orderBy("row.number")
        .collect()
    )
    expected = [case[1:] for case in RECORDS] + [(None, None)] * 3
    assert [
        (row.layout, row.turns and list(map(tuple, row.turns))) for row in actual
    ] == expected
    assert actual[1].paths == ["completion", "id.of[]", "prompt", "system"]
    assert actual[1].unread == ["id.of[]"] and actual[10].unread == ["prompt"]
    assert all(row.unread == row.paths for row in actual if not row.layout)
    assert actual[0].fingerprint == fingerprint_of(["prompt", "completion"])
    assert {row.row.turns for row in actual} == {"own"}


def test_accepts_custom_layout_and_rejects_duplicate_layouts(spark):
    layout = Layout("ticket", (Turn("user", "ticket.body"), Turn("assistant", "reply")))
    records = _make_records_df(spark, ['{"ticket": {"body": "Q"}, "reply": "A"}'])
    assert (
        list(
            map(tuple, extract_canonical_turns(records, layouts=[layout]).first().turns)
        )
        == EXCHANGE
    )
    with pytest.raises(ValueError, match="same fields"):
        extract_canonical_turns(records, layouts=[layout, layout])


def test_template_round_trips_arbitrary_turns(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "###",
        "</turn>",
        "</turn",
        "\n",
        ": ",
        " ",
        "\ufeff",
        "😀",
        *"shec",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turn_counts = [0, 1, 256, 257, 700, *(rng.randrange(6) for _ in range(200))]
    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(n_turns)
        ]
        for n_turns in turn_counts
    ]
    chats.append(
        [("assistant", "é" * 300_000), ("assistant", "\\### Assistant: </turn> ok")]
    )
    example = F.col("example")
    df = spark.createDataFrame(
        list(enumerate(chats)), f"number int, turns {TURNS_SCHEMA}"
    )
    actual = (
        format_chats(df)
        .select("*", parse_turns(example), extract_loss_text(example))
        .collect()
    )
    for index, _, (text, spans), turns, loss_text in actual:
        chat = chats[index]
        assert list(map(tuple, turns)) == chat
        assert loss_text == "".join(
            content for role, content in chat if role == "assistant"
        )
        assert text.count("</turn>") == text.count("###") == len(chat)
        for start, length in spans:
            assert text.endswith("### assistant: ", 0, start)
            assert text.startswith("</turn>\n", start + length)


def test_null_turns_render_as_null_and_null_fields_as_empty(spark):
    df = spark.createDataFrame(
        [(0, None), (1, [(None, None)])], f"example int, turns {TURNS_SCHEMA}"
    )
    actual = [row.example and row.example.text for row in format_chats(df).collect()]
    assert actual == [None, "### : </turn>\n"]


def test_groups_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "b"),
        (1, 2, "assistant", None),
        (1, 0, None, "first"),
        (1, 3, "user", "c"),
        (None, 0, "user", "no id"),
    ]
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    assert sort_rows(group_turns(df, turns_per_part=3).collect()) == [
        (1, 0, [("", "first"), ("assistant", ""), ("user", "b"), ("user", "b")]),
        (1, 1, [("user", "c")]),
        (1, None, [("user", "last")]),
        (None, 0, [("user", "no id")]),
    ]
    assert group_turns(df.limit(0)).count() == 0


def test_formatting_uses_no_python_udfs_and_handles_empty_input(spark):
    formatted = format_chats(
        extract_canonical_turns(spark.range(0).select(F.lit("").alias("record")))
    )
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and formatted.count() == 0


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_TURNS, []], ids=["sample", "odd", "empty"]
)
def test_conversations_round_trip_through_formatted_text(spark, sample_dir, rows):
    rows = (
        read_rows(sample_dir, "conversations", *TURN_COLUMNS) if rows is None else rows
    )
    df = spark.createDataFrame(rows, TURN_SCHEMA).withColumn("part", F.lit("own"))
    messages = (
        F.col("turns")
        .cast("array<struct<role string, content string>>")
        .alias("messages")
    )
    records = build_conversation_parts(df).withColumn(
        "record", F.to_json(F.struct(messages))
    )
    assert_digests_match(audit_formatting(records).collect(), rows)


def test_conversation_with_unparseable_record_has_null_metrics(spark):
    valid_record = json.dumps(RECORDS[0][0])
    rows = [(1, 0, True, "{}"), (2, 0, False, valid_record), (2, 1, False, "{}")]
    records = spark.createDataFrame(rows, ["conv_id", "part", "is_whole", "record"])
    assert sort_rows(audit_formatting(records).collect()) == [
        (n, *[None] * 6) for n in (1, 2)
    ]
