"""PII detection using validated formats and context patterns bootstrapped from their matches.
No Python runs on the executors.

Addresses and numbers that pass format validation are the seeds. Every identifier-like token in the
corpus is an *instance*, and its surrounding words form its *patterns*. Scores are propagated
iteratively over this bipartite graph: a pattern's confidence is the smoothed mean score of its
distinct instances, and an instance's score is the noisy-OR of its trusted patterns' confidences.
For example, "call me on" is learned from numbers with a country code and then matches numbers
without one, which may in turn yield new patterns.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.llm.corpus import (
    document_key,
    join_document_results,
    with_document_key,
    text_or_empty,
    replace_document_text,
)
from claimhouse.llm.expressions import let, prefix_scan
from claimhouse.llm.quality import STOP_WORDS
from claimhouse.runtime.scratch import materialize

LEARNED_KIND = "identifier"


class PiiFormat(NamedTuple):
    """A PII format: a regular expression and a validator that its matches must pass."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(16, 19) & F.call_function(
        "luhn_check", _extract_digits(value)
    )


_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# and avoid recursion on very long runs of letters or digits.
PII_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": PiiFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    "card": PiiFormat(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}

# Matches digit groups, or one token of letters, digits and separators containing a digit or an @.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9._%+@/-])(?:[+(]?[0-9]++(?:[ ().-]{1,2}+[0-9]++(?![A-Za-z@_]))++"
    r"|(?=[A-Za-z._%+/-]*+[0-9@])[+@]?[A-Za-z0-9]++(?:[._%+@/-][A-Za-z0-9]++)*+)"
)
_CONTEXT_CHARS = 60
_BLOCK_CHARS = 1024

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern is trusted when the smoothed mean of its instance scores reaches ``min_confidence``
    and their sum reaches ``min_support``. A token counts as an instance if it contains an @ or at
    least ``min_digits`` digits.
    """

    min_confidence: float = 0.7
    min_support: float = 5.0
    iterations: int = 3
    min_digits: int = 5


def detect_pii(
    documents: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, exclusive ``end``).

    Offsets are zero-based and measured in code points. Spans are ordered by kind (``PII_FORMATS``
    order, then ``LEARNED_KIND``) and then by start; spans of different kinds may overlap. ``known``
    can supply extra seeds, such as account numbers, in a ``value`` column. These are reported as
    ``LEARNED_KIND``.

    Null text is treated as empty and has no spans. Duplicate rows and rows that share an id each
    get their own result, but duplicates do not increase a pattern's support. Other columns are
    ignored, and empty input returns no rows.
    """
    return _detect_spans(documents, known, settings).select("key.doc_id", "spans")


def redact(
    documents: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the
    longest. ``n_chars`` is updated if present. All rows, other columns and null texts are preserved.
    """
    detected = materialize(
        _detect_spans(documents, known, settings).filter(F.size("spans") > 0).distinct()
    )
    joined = join_document_results(with_document_key(documents), detected, "left")
    spans = F.col("spans")
    return replace_document_text(
        joined, F.when(spans.isNotNull(), _mask_spans(F.col("document.text"), spans))
    )


def learn_patterns(
    documents: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the trusted patterns with their ``confidence`` and ``support``, for review."""
    return _bootstrap(_extract_mentions(_scan(documents, settings)), known, settings)[0]


def _detect_spans(
    documents: DataFrame, known: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    scanned = _scan(documents, settings)
    mentions = _extract_mentions(scanned)
    _, instances = _bootstrap(mentions, known, settings)
    span = F.struct(F.lit(LEARNED_KIND).alias("kind"), "start", "end")
    learned = (
        mentions.filter(~F.col("is_seed"))
        .join(instances, "value", "left_semi")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(span)).alias("learned"))
    )
    spans = F.concat("validated", F.coalesce("learned", F.array())).alias("spans")
    return scanned.join(learned, "key", "left").select("key", spans)


def _scan(documents: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Extract each row's ``validated`` spans and ``mentions`` in a single pass over the corpus."""
    text = text_or_empty()
    may_match = text.rlike("[0-9@]")

    def is_instance(value: Column) -> Column:
        return value.contains("@") | (
            F.length(_extract_digits(value)) >= settings.min_digits
        )

    validated = (
        F.when(may_match, _find_validated_spans(text))
        .otherwise(F.array())
        .alias("validated")
    )
    mentions = F.when(
        may_match, _find_valid_matches(text, PiiFormat(_CANDIDATE_PATTERN, is_instance))
    ).alias("mentions")
    return materialize(documents.select(document_key(), validated, mentions))


def _find_validated_spans(text: Column) -> Column:
    def find_spans(kind: str) -> Column:
        matches = _find_valid_matches(text, PII_FORMATS[kind])
        return F.transform(
            matches, lambda match: F.struct(F.lit(kind), match["start"], match["end"])
        )

    return F.concat(*(find_spans(kind).cast(_SPANS_TYPE) for kind in PII_FORMATS))


def _find_valid_matches(text: Column, pii_format: PiiFormat) -> Column:
    """Return the leftmost non-overlapping matches that pass validation, with offsets and context.

    Splitting the text on the same regex gives the gaps between matches. Offsets are the prefix
    sums of the gap and match lengths.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps_expr = F.when(F.size(values) > 0, F.split(text, pii_format.pattern))
        return let(gaps_expr, lambda gaps: build_match_structs(values, gaps))

    matches = let(
        F.regexp_extract_all(text, F.lit(pii_format.pattern), 0), locate_matches
    )
    return F.filter(matches, lambda match: pii_format.is_valid(match["value"]))


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return one row per occurrence of an instance, with its ``patterns`` and ``is_seed`` flag."""
    words_before, words_after = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    tokenized = scanned.select("key", F.inline("mentions")).withColumns(
        {"before": F.reverse(words_before), "after": words_after}
    )
    left = F.get("before", 0)
    second_left = F.get("before", 1)
    right = F.get("after", 0)
    second_right = F.get("after", 1)
    placeholder = F.lit("_")
    contexts = F.array(
        F.array(left, placeholder),
        F.array(second_left, left, placeholder),
        F.array(left, placeholder, right),
        F.array(placeholder, right, second_right),
    )

    def is_informative(context: Column) -> Column:
        has_content_word = F.exists(context, lambda word: ~word.isin("_", *STOP_WORDS))
        return F.forall(context, lambda word: word.isNotNull()) & has_content_word

    patterns = F.transform(
        F.filter(contexts, is_informative), lambda words: F.array_join(words, " ")
    )
    format_checks = (
        F.exists(F.regexp_extract_all("value", F.lit(pattern), 0), is_valid)
        for pattern, is_valid in PII_FORMATS.values()
    )
    is_seed = F.greatest(*format_checks)
    columns = (
        "key",
        "start",
        "end",
        "value",
        patterns.alias("patterns"),
        is_seed.alias("is_seed"),
    )
    return materialize(tokenized.select(*columns))


def _bootstrap(
    mentions: DataFrame, known: DataFrame | None, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the ``score`` of every seed and discovered ``value``."""
    edges = materialize(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    seeds = mentions.filter("is_seed").select("value")
    if known is not None:
        seeds = seeds.union(known.select(F.col("value").cast("string")))
    instances = seeds = materialize(seeds.distinct().withColumn("score", F.lit(1.0)))
    count = seeds.count()
    for _ in range(settings.iterations):
        error_probability = F.product(1 - F.col("confidence"))
        trusted_edges = edges.join(
            _select_trusted_patterns(edges, instances, settings), "pattern"
        )
        seed_evidence = seeds.withColumnRenamed("score", "confidence")
        evidence = trusted_edges.select("value", "confidence").union(seed_evidence)
        instances = materialize(
            evidence.groupBy("value").agg((1 - error_probability).alias("score"))
        )
        count, previous_count = instances.count(), count
        if count == previous_count:
            break
    return _select_trusted_patterns(edges, instances, settings), instances


def _select_trusted_patterns(
    edges: DataFrame, instances: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    # Sum as decimals so the result is order-independent. Adding one to the denominator lowers the
    # confidence of rare patterns.
    support = F.sum(F.col("score").cast("decimal(7,6)")).cast("double")
    confidence = support / (F.count("*") + 1)
    return (
        edges.join(instances, "value", "left")
        .groupBy("pattern")
        .agg(confidence.alias("confidence"), support.alias("support"))
        .filter(F.col("confidence") >= settings.min_confidence)
        .filter(F.col("support") >= settings.min_support)
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the spans with placeholders. The text is split into blocks first, because Spark
    resolves a character offset by scanning from the start of the string."""

    def slice_text(blocks: Column, start: Column, end: Column) -> Column:
        first_block, last_block = (
            (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
        )
        covering_blocks = F.transform(
            F.sequence(first_block, last_block), lambda i: F.get(blocks, i)
        )
        return F.substring(
            F.concat_ws("", covering_blocks), start % _BLOCK_CHARS + 1, end - start
        )

    def build_masked_text(
        sorted_spans: Column, max_ends: Column, blocks: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            parts = (
                slice_text(blocks, previous_end, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
            )
            return F.when(span["start"] >= previous_end, F.concat(*parts, F.lit("]")))

        suffix = slice_text(blocks, F.array_max(max_ends), F.length(text))
        return F.concat_ws("", F.transform(sorted_spans, build_segment), suffix)

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        blocks_expr = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            max_ends,
            lambda ends: let(
                blocks_expr,
                lambda blocks: build_masked_text(sorted_spans, ends, blocks),
            ),
        )

    def sort_key(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(start, (-span["end"]).alias("longest_first"), end, kind)

    return let(F.sort_array(F.transform(spans, sort_key)), mask_sorted_spans)
