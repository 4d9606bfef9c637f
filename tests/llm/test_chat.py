"""Tests for conversation formatting and round-trip parsing. All turns are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from coverlake.llm.chat import (
    PartVisitor,
    escape,
    format_conversations,
    extract_loss_texts,
    unescape,
)
from coverlake.llm.chat_digests import compute_conversation_digests
from tests.llm.corpus import get_executed_plan, generate_prose, stored_rows
from tests.support import evaluate, sort_rows, collect_sorted_rows

FRAGMENTS = [
    *[
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|turn|>",
        "<|content|>",
        "<|image|>",
        "&lt;",
        "&amp;",
    ],
    *[
        "&lsqb;",
        "&",
        "<",
        "|",
        ">",
        "[",
        "/",
        "s",
        "lt;",
        "amp;",
        "\n",
        "\\",
        "$1",
        "🙂",
    ],
]


def generate_adversarial_text(seed: int) -> str:
    return "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 12))


def make_turns_df(spark, rows):
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = dict.fromkeys(
        ["parts", "segment", "place", "pieces", "formatted"], lit("extra")
    )
    return spark.createDataFrame(table).withColumns(conflicting_columns)


def expected_digests(rows) -> list[tuple]:
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return sort_rows(expected)


def test_escaping_is_reversible_and_leaves_no_special_tokens(spark):
    texts = [generate_adversarial_text(seed) for seed in range(2_000)]
    assert evaluate(spark, lambda column: unescape(escape(col(column))), texts) == texts
    escaped = evaluate(
        spark, lambda column: escape(col(column)), [*texts, "a < b && c[0]"]
    )
    assert not any(re.search(r"</?s>|<\||\[/?INST\]", text) for text in escaped)
    assert escaped[-1] == "a < b && c[0]"


@pytest.mark.parametrize(
    "row_bytes", [16 << 20, 2_000, 0], ids=["gathered", "mixed", "streamed"]
)
def test_stored_adversarial_long_and_edge_case_conversations_round_trip(
    spark, row_bytes
):
    roles = ["user", "assistant", "<|content|>", None]
    rows = [
        *stored_rows("conversations", "conv_id", "turn", "role", "text"),
        *(
            (-1, turn - 5, roles[turn % 4], generate_adversarial_text(turn))
            for turn in range(1_500)
        ),
        (-2, 0, "assistant", generate_prose(1, 100_000)),
        *[
            (-3, 1, "assistant", "b"),
            (-3, 1, "assistant", "a"),
            (-3, 1, "assistant", "a"),
        ],
        *[
            (-3, None, "user", "last"),
            (-3, 0, "assistant", None),
            (None, None, None, None),
        ],
    ]
    actual = compute_conversation_digests(make_turns_df(spark, rows), row_bytes).drop(
        "formatted_chars"
    )
    assert collect_sorted_rows(actual) == expected_digests(rows)


def test_only_oversized_conversations_are_hashed_outside_the_jvm(spark):
    turns = make_turns_df(
        spark, [(n % 3 or None, n, "assistant", "hello") for n in range(900)]
    )
    jvm_digests = compute_conversation_digests(turns)
    arrow_digests = compute_conversation_digests(turns, row_bytes=1_000)
    assert re.findall("Python|Arrow|Exchange", get_executed_plan(jvm_digests)) == [
        "Exchange"
    ]
    assert "Arrow" in get_executed_plan(arrow_digests)
    assert collect_sorted_rows(arrow_digests) == collect_sorted_rows(jvm_digests)


def test_typed_parts_become_ordered_placeholders_with_token_costs(spark):
    user_parts = [
        {"type": "text", "text": "Compare <|image|>"},
        {"type": "image", "uri": "a.png", "width": 1025, "height": 512},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "video", "uri": "c.mp4"},
    ]
    assistant_parts = [
        {"text": "See"},
        {"type": "document", "uri": "d.pdf", "pages": 2},
    ]
    assistant_parts += [None, {"type": "IMAGE"}]
    columns = {
        "conv_id": [1] * 3,
        "turn": [0, 1, 2],
        "role": ["user", "assistant", "user"],
    }
    turns = spark.createDataFrame(
        pa.table({**columns, "parts": [user_parts, assistant_parts, []]})
    )
    loss_texts = extract_loss_texts(col("formatted"), col("loss_spans"))
    (row,) = format_conversations(turns).withColumn("masked", loss_texts).collect()

    assert row.formatted == (
        "<s><|turn|>user<|content|>Compare &lt;|image|>\n<|image|>\n<|audio|>\n<|unknown|></s>"
        "<|turn|>assistant<|content|>See\n<|document|>\n\n<|image|></s><|turn|>user<|content|></s>"
    )
    assert [tuple(attachment)[1:] for attachment in row.attachments] == [
        (0, "image", "a.png", 768),
        (0, "audio", "b.wav", 38),
        (0, "unknown", "c.mp4", 1),
        (1, "document", "d.pdf", 1536),
        (1, "image", None, 256),
    ]
    assert all(
        row.formatted.startswith(f"<|{attachment.kind}|>", attachment.start)
        for attachment in row.attachments
    )
    assert (row.n_turns, row.attachment_tokens, row.masked) == (3, 2599, ["See", ""])


def test_visitor_subclass_can_add_part_type(spark):
    class WithVideo(PartVisitor):
        def visit_video(self, part):
            return self.attachment(
                "video", part, part["seconds"] * self.tokens_per_tile
            )

    video_turn = {
        "conv_id": 1,
        "turn": 0,
        "role": "user",
        "parts": [{"type": "video", "seconds": 2}],
    }
    turns = spark.createDataFrame(pa.Table.from_pylist([video_turn]))
    assert collect_sorted_rows(
        format_conversations(turns, WithVideo()), "attachment_tokens"
    ) == [(512,)]


def test_long_conversation_is_segmented_with_one_shuffle_and_no_python_udf(spark):
    turns = make_turns_df(spark, [(1, turn, "user", "hello") for turn in range(25)])
    formatted = format_conversations(turns, segment_turns=10)
    assert re.findall("Python|Arrow|Exchange", get_executed_plan(formatted)) == [
        "Exchange"
    ]
    assert collect_sorted_rows(formatted, "segment", "n_turns") == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]


def test_splitting_skewed_conversation_with_ties_and_duplicates_preserves_output(spark):
    rows = [
        (None if n % 3 else n, n % 4 or None, "assistant", str(n % 5))
        for n in range(600)
    ]
    unsplit, split = (
        format_conversations(
            make_turns_df(spark, rows), segment_turns=7, task_turns=task_turns
        )
        for task_turns in (600, 50)
    )
    columns = ("conv_id", "segment", "formatted", "n_turns")
    assert collect_sorted_rows(split, *columns) == collect_sorted_rows(
        unsplit, *columns
    )
    assert max(collect_sorted_rows(split, "n_turns")) == (7,)


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(make_turns_df(spark, [])).collect() == []
