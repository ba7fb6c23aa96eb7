"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimhouse.llm.chat import (
    format_conversations,
    summarize_conversations,
    with_text_parts,
)
from claimhouse.llm.chat_template import (
    TokenExpansionConfig,
    Text,
    escape,
    parse_turns,
    render_turn,
)
from claimhouse.llm.corpus import read_table
from claimhouse.runtime.scratch import materialize
from tests.llm.corpora import CLASHING_COLUMNS
from tests.support import assert_same_rows, rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = "type string, text string, uri string, width int, height int, seconds double, pages int"
TRICKY_TEXT = st.lists(
    st.sampled_from([*"<|\\>\n%é", "<|im_end|>", "<|im_start|>"])
).map("".join)


def digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    hashes = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return conv_id, len(turns), hashes[0], len(assistant_text), hashes[1]


def round_trip(turns):
    return summarize_conversations(format_conversations(with_text_parts(turns))).drop(
        "formatted_chars"
    )


@given(
    turns=st.lists(
        st.tuples(TRICKY_TEXT, st.lists(TRICKY_TEXT, max_size=3)), max_size=3
    )
)
def test_role_and_text_cannot_inject_turn_delimiters_even_across_parts(turns):
    rendered = "".join(
        render_turn(role, map(Text, texts), TokenExpansionConfig()).text
        for role, texts in turns
    )
    assert parse_turns(rendered) == [(role, "".join(texts)) for role, texts in turns]
    assert rendered.count("<|") == 2 * len(turns)


def test_ordinary_text_is_not_escaped():
    assert escape(r"a < b | c \n <\ 100%") == r"a < b | c \n <\ 100%"


def test_multimodal_parts_render_as_ordered_placeholders_with_attachments(spark):
    user_parts = [
        {"type": "text", "text": "Compare \U0001f600 "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"text": " with <|image|>"},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "image"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (2, 0, "user", None),
    ]
    schema = f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
    first, second = sorted(
        format_conversations(spark.createDataFrame(rows, schema)).collect()
    )

    assert first.text == (
        "<|im_start|>user\nCompare \U0001f600 <|image|> with <\\|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|><|image|><|im_end|>\n"
    )
    token_counts = [
        (attachment.uri, attachment.tokens) for attachment in first.attachments
    ]
    assert token_counts == [("a.png", 3), ("b.wav", 38), ("c.pdf", 512), (None, 1)]
    assert all(
        first.text.startswith(f"<|{attachment.kind}|>", attachment.offset)
        for attachment in first.attachments
    )
    assert [first.text[start:end] for start, end in first.loss_spans] == [
        "<|document|><|image|>"
    ]
    assert (first.attachment_tokens, second.attachment_tokens) == (554, 0)
    assert second.text == "<|im_start|>user\n<|im_end|>\n"


def test_sample_conversations_round_trip(spark, small_dir):
    df = read_table(spark, small_dir, "conversations")
    turns = {}
    for conv_id, _, role, text in sorted(rows_of(df)):
        turns.setdefault(conv_id, []).append((role, text))
    assert_same_rows(
        round_trip(df), [digests(*conversation) for conversation in turns.items()]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_long_conversation_is_segmented_at_turn_boundaries(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n} <|") for n in range(200)]
    df = spark.createDataFrame(
        [(5, n, *turn) for n, turn in enumerate(turns)][::-1], TURNS_SCHEMA
    )
    formatted = materialize(
        format_conversations(with_text_parts(df), segment_chars=500)
    )
    assert formatted.count() > 10 and formatted.filter(F.length("text") > 560).isEmpty()
    assert_same_rows(
        summarize_conversations(formatted).drop("formatted_chars"), [digests(5, turns)]
    )


def test_handles_edge_cases_and_empty_input(spark):
    long_text = "<|" * 200_000
    rows = [
        *[(1, 0, "assistant", "again")] * 2,
        (1, None, "assistant", "unnumbered"),
        (1, 1, "user", "b"),
        (1, 1, "user", "b c"),
        (1, 1, None, None),
        (None, 0, "assistant", long_text),
    ]
    df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {c: F.lit(1) for c in CLASHING_COLUMNS}
    )
    ordered = [*[("assistant", "again")] * 2, ("", ""), ("user", "b"), ("user", "b c")]
    expected = [
        digests(1, [*ordered, rows[2][2:]]),
        digests(None, [("assistant", long_text)]),
    ]
    assert_same_rows(round_trip(df), expected)
    assert round_trip(df.limit(0)).collect() == []
