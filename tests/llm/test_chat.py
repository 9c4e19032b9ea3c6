"""Tests for chat formatting. All conversations are synthetic."""

import re
from hashlib import sha256
from itertools import groupby
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scenelake.llm import queries
from scenelake.llm.chat import PART_TYPE, ChatTemplate, format_conversations, text_parts
from tests.llm.support import LONG_TEXT, collect_sorted_by_id, with_clashing_columns
from tests.support import physical_plan

DIGEST_COLUMNS = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")
INJECTION_FRAGMENTS = [
    "<s>",
    "</s>",
    "<\\/s>",
    "<\\\\s>",
    "[INST]",
    "<|content|>",
    "<|image|>",
    "<",
    "\\",
    "s>",
    "$1",
    "\n",
    "🛰",
]


def make_plain_turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string"
    )


def make_typed_turns(spark, *turns):
    rows = [(1, index, role, parts) for index, (role, parts) in enumerate(turns)]
    return spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts array<{PART_TYPE}>"
    )


def expected_digests(ordered_rows):
    expected = []
    for _, turns in groupby(ordered_rows, key=lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                len(turns),
                sha256(transcript.encode()).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    return expected


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "🛰 Compare "},
        {"type": "image", "uri": "lake.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "note.wav", "seconds": 1.01},
        {"type": None, "text": " please"},
    ]
    assistant_parts = [
        {"type": "text", "text": "See "},
        {"type": "document", "uri": "map.pdf"},
        {"text": "."},
        None,
    ]
    [row] = format_conversations(
        make_typed_turns(
            spark, ("user", user_parts), ("assistant", assistant_parts), (None, None)
        )
    ).collect()
    assert row["text"] == (
        "<s>user<|content|>🛰 Compare <|image|><|audio|> please</s>"
        "<s>assistant<|content|>See <|document|>.</s>"
        "<s><|content|></s>"
    )
    attachments = [(kind, uri, tokens) for kind, uri, _, tokens in row["attachments"]]
    assert attachments == [
        ("image", "lake.png", 3),
        ("audio", "note.wav", 26),
        ("document", "map.pdf", 256),
    ]
    assert all(
        row["text"].startswith(f"<|{kind}|>", start)
        for kind, _, start, _ in row["attachments"]
    )
    assert [row["text"][start:end] for start, end in row["loss_spans"]] == ["See ", "."]
    assert row["attachment_tokens"] == 285


def test_special_tokens_cannot_be_injected_across_adjacent_parts(spark):
    parts = [
        {"type": "text", "text": "<|ima"},
        {"type": "text", "text": "ge|></"},
        {"type": "text", "text": "s>"},
    ]
    [row] = format_conversations(make_typed_turns(spark, ("user", parts))).collect()
    assert (
        row["text"].count("</s>"),
        row["text"].count("<|image|>"),
        row["attachments"],
    ) == (1, 0, [])


def test_round_trip_preserves_special_tokens_in_texts_and_roles(spark):
    rng = Random(3)
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "<s>"]),
            "".join(rng.choices(INJECTION_FRAGMENTS, k=turn * 3)),
        )
        for conv_id in range(60)
        for turn in range(5)
    ]
    report = queries.chat_round_trip(
        make_plain_turns(spark, rng.sample(rows, len(rows)))
    )
    assert collect_sorted_by_id(
        report, *DIGEST_COLUMNS, key="conv_id"
    ) == expected_digests(rows)


def test_round_trip_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (1, -3, "system", ""),
        (1, 0, None, "no role"),
        (1, 0, "assistant", "twice"),
        (1, 0, "assistant", "twice"),
        (1, 0, "user", None),
        (1, None, "assistant", "no number"),
        (2, 7, "assistant", LONG_TEXT),
        (2, 2**31 - 1, "user", "far"),
        (2, None, "assistant", "last"),
        (None, 0, "user", "no conversation"),
    ]
    report = queries.chat_round_trip(
        with_clashing_columns(make_plain_turns(spark, rows[::-1]))
    )
    assert collect_sorted_by_id(
        report, *DIGEST_COLUMNS, key="conv_id"
    ) == expected_digests(rows)
    assert queries.chat_round_trip(make_plain_turns(spark, [])).collect() == []


def test_long_conversation_is_split_into_segments(spark, as_if_large):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"line {turn}")
        for turn in range(700)
    ] + [(2, 0, "user", "hi")]
    turns = make_plain_turns(spark, rows)
    segments = format_conversations(
        turns.withColumn("parts", text_parts(F.col("text")))
    ).collect()
    sizes = sorted(
        (row["conv_id"], row["segment"], row["is_split"], row["text"].count("<s>"))
        for row in segments
    )
    assert sizes == [
        (1, 0, True, 256),
        (1, 1, True, 256),
        (1, 2, True, 188),
        (2, 0, False, 1),
    ]
    assert collect_sorted_by_id(
        queries.chat_round_trip(turns), *DIGEST_COLUMNS, key="conv_id"
    ) == expected_digests(rows)


@pytest.mark.parametrize(
    "bad", [{"turn_end": "<s>"}, {"image": "IMAGE"}, {"reserved": ("<a<b>",)}]
)
def test_rejects_templates_that_cannot_round_trip(bad):
    with pytest.raises(ValueError):
        ChatTemplate(**bad)


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/conversations.parquet",
        columns=["conv_id", "turn", "role", "text"],
    )
    report = queries.chat_round_trip(
        queries.read_table(spark, sample_dir, "conversations")
    )
    expected = expected_digests(
        sorted(tuple(row.values()) for row in table.to_pylist())
    )
    assert collect_sorted_by_id(report, *DIGEST_COLUMNS, key="conv_id") == expected
    assert not re.search("Python|Pandas|Arrow", physical_plan(report))
