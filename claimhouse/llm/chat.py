"""Format conversations as training text with a loss mask and attachment metadata.

Turns are rendered before the shuffle and then sorted. A conversation longer than one *segment* is
split into several rows at turn boundaries, so it never has to fit in a single task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.llm.chat_template import (
    TokenExpansionConfig,
    parse_turns,
    part_from,
    render_turn,
    unescape,
)
from claimhouse.llm.corpus import decodable_text
from claimhouse.llm.tasks import ColumnBatch, map_batches, map_partitions
from claimhouse.operators.ordered import OrderedGroups, running_sum
from claimhouse.operators.skew import find_hot_keys

_ATTACHMENTS_TYPE = (
    "array<struct<kind: string, uri: string, offset: long, tokens: long>>"
)
_DIGESTS_PER_BATCH = 1024


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Wrap each turn's plain ``text`` in a single-element ``parts`` array."""
    part = F.struct(F.lit("text").alias("type"), decodable_text())
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_conversations(
    turns: DataFrame,
    expansion: TokenExpansionConfig = TokenExpansionConfig(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_chars: int = 2**20,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    A part is a struct with a ``type`` and any of that type's fields in ``chat_template``. Returns
    one row per conversation segment, with its character offset in ``start`` and these columns:

    - ``text``: the rendered text, with one placeholder per image, audio clip or document;
    - ``loss_spans``: the content ranges of ``loss_roles`` turns, as code point offsets in ``text``;
    - ``attachments``: ``kind``, ``uri``, ``offset`` and ``tokens``, in placeholder order;
    - ``attachment_tokens``: the total number of tokens the attachments expand to.

    Null turn numbers sort last, ties are broken by role and content, and duplicate rows are kept.
    Null ids form one conversation. A null role, text or parts array is treated as empty, a null
    part is skipped, and a missing size defaults to one patch, token or page. Other columns are
    ignored, and empty input returns no rows.
    """
    turns = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        "parts",
    )
    rendered_df = map_batches(
        turns,
        partial(_render_batch, expansion),
        "conv_id long, turn long, role string, text string, content_start long, content_end long, "
        f"attachments {_ATTACHMENTS_TYPE}",
    )
    header_and_content = F.substring("text", 1, F.col("content_end").cast("int"))
    sort_keys = [F.asc_nulls_last("turn"), "role", header_and_content, "attachments"]
    length = F.length("text").cast("long")
    turns_with_offsets = (
        OrderedGroups.of(
            rendered_df, ["conv_id"], sort_keys, find_hot_keys(turns, "conv_id")
        )
        .add(end=running_sum(length))
        .rows()
        .withColumn("start", F.col("end") - length)
    )
    turn = F.struct(
        "start", "role", "text", "content_start", "content_end", "attachments"
    )
    segments = turns_with_offsets.groupBy(
        "conv_id", F.floor(F.col("start") / segment_chars)
    ).agg(
        F.min("start").alias("start"), F.sort_array(F.collect_list(turn)).alias("turns")
    )
    total_tokens = F.aggregate(
        "attachments.tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return segments.select(
        "conv_id",
        "start",
        F.array_join("turns.text", "").alias("text"),
        _loss_spans(loss_roles).alias("loss_spans"),
        F.flatten(F.transform("turns", _shift_attachment_offsets)).alias("attachments"),
    ).withColumn("attachment_tokens", total_tokens)


def summarize_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse the formatted text and compute counts and SHA-256 digests for each conversation.

    ``turns_sha256`` hashes each turn's role and content, both newline-terminated. ``loss_sha256``
    hashes the unescaped text under the loss mask. Both match the source if nothing was lost or
    injected. Hashing is sequential, so a conversation's segments stream through one task in order.
    """
    segments = formatted_df.select(
        "conv_id", "start", "text", "loss_spans"
    ).repartition("conv_id")
    return map_partitions(
        segments.sortWithinPartitions("conv_id", "start"),
        _digest_partition,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )


def _loss_spans(roles: Sequence[str]) -> Column:
    def to_content_span(turn: Column) -> Column:
        turn_offset = turn["start"] - F.col("start")
        start = turn_offset + turn["content_start"]
        end = turn_offset + turn["content_end"]
        return F.struct(start.alias("start"), end.alias("end"))

    return F.transform(
        F.filter("turns", lambda turn: turn["role"].isin(*roles)), to_content_span
    )


def _shift_attachment_offsets(turn: Column) -> Column:
    turn_offset = turn["start"] - F.col("start")
    return F.transform(
        turn["attachments"], lambda x: x.withField("offset", x["offset"] + turn_offset)
    )


def _render_batch(
    expansion: TokenExpansionConfig, batch: pa.RecordBatch
) -> ColumnBatch:
    rendered = [
        render_turn(role, map(part_from, filter(None, parts or ())), expansion)
        for role, parts in zip(
            batch["role"].to_pylist(), batch["parts"].to_pylist(), strict=True
        )
    ]
    passthrough_cols = {name: batch[name] for name in ("conv_id", "turn", "role")}
    return passthrough_cols | dict(
        zip(rendered[0]._fields, zip(*rendered), strict=True)
    )


def _digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(segments, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _digest_conversation(
    conv_id: int | None, segments: Iterable[dict[str, Any]]
) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for segment in segments:
        text = segment["text"]
        counts["formatted_chars"] += len(text)
        for role, content in parse_turns(text):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in segment["loss_spans"]:
            loss_text = unescape(text[span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | counts | digests
