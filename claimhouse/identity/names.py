"""Resolve payer name variants to a canonical insurer name.

Spellings that differ only in case, accents, spacing or punctuation normalize to the same name.
Fuzzy matching then links a name to a higher-priority one if it differs by a single typo, truncation
or a trailing annotation. Distinct insurers can also differ by one letter, so the established name
of a payer id is never treated as a variant.

Blocking avoids an all-pairs comparison. Each name generates blocking keys that its variants share,
and is compared only with the highest-priority name in each of its blocks.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.defaults import UNKNOWN, or_unknown
from claimhouse.functions.money import total
from claimhouse.operators.combine import union_all
from claimhouse.operators.components import with_component_aggregates
from claimhouse.operators.skew import find_hot_keys, skew_join
from claimhouse.runtime.scratch import materialize

# Minimum remittance count for a payer id's most frequent name to be considered established.
ESTABLISHED_REMITTANCES = 3

# Without a shared payer id, a recurring name only matches one at least this many times as frequent.
CROSS_PAYER_DOMINANCE = 20

# Shorter names and prefixes are too ambiguous for fuzzy matching.
MIN_MATCH_LENGTH = 8

# An annotation starts at a dash surrounded by spaces, an opening bracket or a semicolon.
_ANNOTATION_PATTERN = r"(?s)(?<=\S)(\s+[-–—]+\s|\s*[(\[;]).*"

_ACCENTED = "".join(
    c for c in map(chr, range(0xC0, 0x250)) if unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def normalize_name(text: Column) -> Column:
    """Uppercase the text, strip accents and punctuation, and collapse whitespace."""
    unaccented = F.translate(F.upper(text), _ACCENTED, _UNACCENTED)
    cleaned = F.regexp_replace(
        F.replace(unaccented, F.lit("&"), F.lit(" AND ")), r"[\p{M}'’.]", ""
    )
    return F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{N}]+", " "))


def resolve_payer_names(
    remittances: DataFrame, min_length: int = MIN_MATCH_LENGTH
) -> DataFrame:
    """Return one row per distinct ``eobpayername`` with its canonical ``insurer_name``.

    ``variation`` classifies the difference: ``none``, ``formatting``, ``annotated``, ``shortened``
    or ``misspelt``. Null, blank and unknown names are classified as ``missing`` and mapped to
    ``'unknown'``, so ``remittances`` and ``paid`` reconcile with the source totals. Names and
    prefixes shorter than ``min_length`` characters require an exact match.
    """
    usage = _aggregate_name_usage(remittances)
    valid_usage = usage.filter(~F.col("name").isin("", UNKNOWN.upper()))
    names = materialize(_compute_name_priorities(valid_usage))
    links = materialize(_build_variant_links(names, valid_usage, min_length))
    insurers = with_component_aggregates(
        names, links, "name", "link", insurer=F.max("standing")
    )
    return (
        skew_join(usage, [insurers], "name", find_hot_keys(usage, "name"))
        .groupBy(
            "eobpayername",
            or_unknown("insurer.spelling").alias("insurer_name"),
            _classify_variation().alias("variation"),
        )
        .agg(F.sum("remittances").alias("remittances"), total("paid").alias("paid"))
    )


def rank_insurers(resolved_names: DataFrame, limit: int) -> DataFrame:
    """Return the top insurers by total paid, given the output of ``resolve_payer_names``."""
    return (
        resolved_names.filter(F.col("variation") != "missing")
        .groupBy("insurer_name")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("remittances").alias("remittances"),
            total("paid").alias("paid"),
        )
        .orderBy(F.desc("paid"), "insurer_name")
        .limit(limit)
    )


def _aggregate_name_usage(remittances: DataFrame) -> DataFrame:
    """Aggregate by payer id and spelling, adding the normalized ``plain`` and match key ``name``.

    Annotations are stripped from ``name`` unless the full spelling is ``established``. For example,
    if ``ACME - TEXAS`` is a payer id's established name, it is not reduced to ``ACME``.
    """
    raw_name = F.col("eobpayername")
    spellings = materialize(
        remittances.groupBy("eobpayerid", raw_name)
        .agg(F.count("*").alias("remittances"), F.sum("paidamount").alias("paid"))
        .withColumn("plain", normalize_name(raw_name))
    )
    established_names = (
        spellings.dropna(subset=["eobpayerid", "plain"])
        .groupBy("eobpayerid", "plain")
        .agg(F.sum("remittances").alias("uses"))
        .filter(F.col("uses") >= ESTABLISHED_REMITTANCES)
        .groupBy("eobpayerid")
        .agg(F.max(F.struct("uses", "plain")).alias("usual"))
        .select("usual.plain", F.lit(True).alias("established"))
        .distinct()
    )
    base_name = normalize_name(F.regexp_replace(raw_name, _ANNOTATION_PATTERN, ""))
    return materialize(
        spellings.join(established_names, "plain", "left")
        .fillna({"established": False})
        .withColumn(
            "name", F.when(F.col("established"), F.col("plain")).otherwise(base_name)
        )
    )


def _compute_name_priorities(usage: DataFrame) -> DataFrame:
    """Return each ``name`` with ``standing``, a sortable struct where greater is higher priority."""
    is_full_name = F.col("name") == F.col("plain")
    priority = F.struct(
        F.bool_or("established").alias("established"),
        F.sum("uses").alias("uses"),
        F.length("name").alias("length"),
        "name",
        F.max(F.struct(is_full_name, "uses", "eobpayername"))["eobpayername"].alias(
            "spelling"
        ),
    )
    return (
        usage.groupBy("name", "plain", "established", "eobpayername")
        .agg(F.sum("remittances").alias("uses"))
        .groupBy("name")
        .agg(priority.alias("standing"))
    )


def _build_variant_links(
    names: DataFrame, usage: DataFrame, min_length: int
) -> DataFrame:
    """Build (``name``, ``link``) edges that connect each variant to its best match.

    Names are blocked once per payer id that uses them and once globally, under a null id. Matches
    within the variant's own payer ids take precedence. Only established names are global candidates.
    """
    name = F.col("name")
    payer_usage = usage.groupBy("name", "eobpayerid").agg(
        F.sum("remittances").alias("evidence")
    )
    scoped_names = union_all(
        [names.join(payer_usage.dropna(subset="eobpayerid"), "name"), names]
    )

    deletion_keys = _deletion_keys(name, min_length)
    prefix_keys = _prefix_keys(name, min_length)
    candidates = scoped_names.filter(
        F.col("eobpayerid").isNotNull() | F.col("standing.established")
    )
    best_candidates = (
        candidates.withColumn("key", F.explode(F.concat(deletion_keys, prefix_keys)))
        .groupBy("key")
        .agg(F.max("standing").alias("winner"))
    )
    return (
        scoped_names.filter(~F.col("standing.established"))
        .withColumn("key", F.explode(deletion_keys))
        .join(best_candidates, "key")
        .filter(
            _is_variant(
                F.col("standing"), F.col("winner"), F.col("eobpayerid").isNotNull()
            )
        )
        .groupBy(name.alias("link"))
        .agg(F.max_by("winner.name", F.struct("evidence", "winner")).alias("original"))
        .select(F.explode(F.array("link", "original")).alias("name"), "link")
    )


def _is_variant(source: Column, target: Column, same_payer: Column) -> Column:
    """Check whether ``source`` is a variant of ``target``. Both are ``standing`` structs."""
    name = source["name"]
    target_name = target["name"]
    frequency = source["uses"]
    is_typo = (F.levenshtein(name, target_name, 2) >= 0) & (
        _extract_digits(name) == _extract_digits(target_name)
    )
    is_target_preferred = (target > source) & (target["uses"] >= frequency)
    is_rare = (frequency < ESTABLISHED_REMITTANCES) | (
        frequency * CROSS_PAYER_DOMINANCE <= target["uses"]
    )
    return (
        (is_typo | target_name.startswith(name))
        & is_target_preferred
        & (same_payer | is_rare)
    )


def _deletion_keys(name: Column, min_length: int) -> Column:
    """Return blocking keys for the name and, if it is long enough, each one-character deletion."""
    length = F.length(name)
    positions = F.sequence(
        F.when(length >= min_length, 1).otherwise(length + 1), length + 1
    )
    return F.transform(
        positions, lambda pos: _blocking_key(F.overlay(name, F.lit(""), pos, 1))
    )


def _prefix_keys(name: Column, min_length: int) -> Column:
    """Return blocking keys for the name and each prefix of at least ``min_length`` characters."""
    length = F.length(name)
    prefix_lengths = F.sequence(F.least(F.lit(min_length), length), length)
    return F.transform(prefix_lengths, lambda n: _blocking_key(F.left(name, n)))


def _blocking_key(text: Column) -> Column:
    """Hash the text with the payer id, to avoid holding all variants of a long name in memory."""
    return F.xxhash64("eobpayerid", text)


def _extract_digits(name: Column) -> Column:
    return F.regexp_replace(name, r"\D", "")


def _classify_variation() -> Column:
    insurer = F.col("insurer")
    return (
        F.when(insurer.isNull(), "missing")
        .when(F.col("eobpayername") == insurer["spelling"], "none")
        .when(F.col("plain") == insurer["name"], "formatting")
        .when(F.col("plain") != F.col("name"), "annotated")
        .when(insurer["name"].startswith(F.col("name")), "shortened")
        .otherwise("misspelt")
    )
