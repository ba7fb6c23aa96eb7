"""Rank claims for review by their deviation from their peer group."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimhouse.functions.defaults import or_zero
from claimhouse.functions.money import safe_divide
from claimhouse.functions.parsing import whole_number
from claimhouse.learning.features import normalize_label
from claimhouse.operators.numbering import number_rows
from claimhouse.operators.quantiles import exact_percentiles
from claimhouse.operators.skew import NO_HOT_KEYS, join_small_table
from claimhouse.operators.weights import ROW_WEIGHT
from claimhouse.runtime.scratch import materialize

HEADER_INPUTS = ("providerid", "totalcharges", "admissiontype")

MIN_PEERS = 30

# A normal distribution's interquartile range, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bound on the scale, so tiny differences in low-variance groups don't get extreme z-scores.
_MIN_SCALE = 0.05

# Positive amounts are compared on a log scale. Other states have no log and are scored by rarity.
_AMOUNT_NAMES = ("charges", "units", "paid", "adjusted")
_NON_POSITIVE_STATES = ("missing", "negative", "zero")

_OUTPUT_COLUMNS = (
    "claimid",
    "providerid",
    "totalcharges",
    "total_units",
    "paid",
    "adjusted",
)


def score_anomalies(ledger: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Return each claim in a full ledger with its ``review_rank``, ``score`` and main ``reason``.

    Peer groups are defined by hospital type and admission type. A group with fewer than
    ``min_peers`` values for a measure falls back to global statistics. ``<measure>_z`` is a robust
    z-score based on the median and IQR, so outliers cannot inflate the scale. A zero, negative or
    missing amount gets the z-score of an equally rare value in a normal distribution, so denials
    that are common in the peer group contribute little.

    The score is the L2 norm of the z-scores. Payment measures are ignored until a claim has a
    remittance. If the charge is missing or zero, payment ratios use the geometric mean charge.
    """
    admission_type = or_zero(whole_number("admissiontype"))
    peer_group = F.concat_ws(
        " / ", normalize_label("hospitaltype"), admission_type
    ).alias("peer_group")
    base_df = materialize(ledger.select(*_OUTPUT_COLUMNS, "remittances", peer_group))
    (typical_charge,) = base_df.agg(F.ceil(F.exp(F.avg(F.ln("totalcharges"))))).first()

    amounts = _amount_columns()
    measures = {
        name: F.ln(amount) for name, amount in amounts.items()
    } | _ratio_columns(typical_charge)
    claims = base_df.withColumns(
        {f"{name}_state": _state(name, amount) for name, amount in amounts.items()}
        | {f"{name}_value": value for name, value in measures.items()}
    )
    peer_stats = _compute_peer_stats(claims, list(measures), min_peers)
    peers = materialize(
        _compute_state_frequencies(claims, min_peers).join(
            peer_stats, "peer_group", "left"
        )
    )

    z_scores = {f"{name}_z": _z_score(name) for name in measures}
    score = F.sqrt(reduce(operator.add, (or_zero(F.pow(z, 2)) for z in z_scores)))
    reason = F.greatest(*map(_deviation, measures))["reason"]
    scored_df = (
        join_small_table(claims, peers, "peer_group")
        .withColumns(z_scores)
        .select(
            *_OUTPUT_COLUMNS,
            "peer_group",
            score.alias("score"),
            reason.alias("reason"),
            *z_scores,
        )
    )
    return number_rows(scored_df, [F.desc("score"), "claimid"], "review_rank").rows


def _amount_columns() -> dict[str, Column]:
    remittance_amounts = (
        F.when(F.col("remittances") > 0, F.col(name)) for name in ("paid", "adjusted")
    )
    return dict(
        zip(
            _AMOUNT_NAMES,
            (F.col("totalcharges"), F.col("total_units"), *remittance_amounts),
        )
    )


def _ratio_columns(typical_charge: int | None) -> dict[str, Column]:
    """Build ratios on absolute charges, skipping zeros, so sign errors and denials count only once."""
    charges = F.abs("totalcharges")
    billed_amount = F.coalesce(F.nullifzero(charges), F.lit(typical_charge))

    def compute_scaled_ratio(amount: str) -> Column:
        # asinh compresses long tails like a logarithm, but supports negative values (reversals).
        ratio = safe_divide(F.nullifzero(amount), billed_amount)
        return F.signum(ratio) * F.asinh(F.abs(ratio))

    return {
        "unit_price": F.ln(safe_divide(charges, F.abs("total_units"))),
        "paid_share": compute_scaled_ratio("paid"),
        "adjusted_share": compute_scaled_ratio("adjusted"),
    }


def _state(name: str, amount: Column) -> Column:
    """Classify an amount by sign. Only charges are required, so only they can be ``missing``."""
    state = (
        F.when(amount > 0, "positive")
        .when(amount == 0, "zero")
        .when(amount < 0, "negative")
    )
    return state.otherwise("missing") if name == "charges" else state


def _compute_state_frequencies(claims: DataFrame, min_peers: int) -> DataFrame:
    """Return ``<amount>_shares`` maps of non-positive state frequencies for each ``peer_group``."""
    count_exprs = [
        F.array(
            *(F.count_if(F.col(state_col) == s) for s in _NON_POSITIVE_STATES),
            F.count(state_col),
        )
        for state_col in (f"{name}_state" for name in _AMOUNT_NAMES)
    ]
    global_counts = claims.agg(*count_exprs).first()

    def build_frequency_map(name: str, fallback_counts: list[int]) -> Column:
        num_states = len(_NON_POSITIVE_STATES)
        counts = F.when(F.col(name)[num_states] >= min_peers, F.col(name)).otherwise(
            F.lit(fallback_counts)
        )
        frequencies = F.transform(
            F.slice(counts, 1, num_states), lambda n: safe_divide(n, counts[num_states])
        )
        return F.map_from_arrays(F.lit(list(_NON_POSITIVE_STATES)), frequencies).alias(
            f"{name}_shares"
        )

    group_counts = (
        claims.groupBy("peer_group")
        .agg(*count_exprs)
        .toDF("peer_group", *_AMOUNT_NAMES)
    )
    return group_counts.select(
        "peer_group", *map(build_frequency_map, _AMOUNT_NAMES, global_counts)
    )


def _compute_peer_stats(
    claims: DataFrame, measures: list[str], min_peers: int
) -> DataFrame:
    """Return each measure's median and scale as ``<measure>_norm``, one row per ``peer_group``.

    Values are binned to the nearest 0.01, which limits each histogram to a few thousand rows.
    """
    histograms = (
        claims.unpivot(
            "peer_group", [f"{name}_value" for name in measures], "measure", "value"
        )
        .groupBy(
            "peer_group", "measure", (F.rint(F.col("value") * 100) / 100).alias("value")
        )
        .agg(F.count("*").alias(ROW_WEIGHT))
        .withColumn("peer_group", F.explode(F.array("peer_group", F.lit(None))))
    )
    percentiles = {"q1": 25, "median": 50, "q3": 75}
    group_keys = ["measure", "peer_group"]
    quartiles = exact_percentiles(
        histograms, group_keys, "value", percentiles, NO_HOT_KEYS
    )

    scale = F.greatest((F.col("q3") - F.col("q1")) / _NORMAL_IQR, F.lit(_MIN_SCALE))
    group_stats = F.struct("median", scale.alias("spread"))
    global_stats = F.max(F.when(F.col("peer_group").isNull(), group_stats)).over(
        Window.partitionBy("measure")
    )
    stats = F.when(F.col("value_count") >= min_peers, group_stats).otherwise(
        global_stats
    )
    return (
        quartiles.withColumn("norm", stats)
        .groupBy("peer_group")
        .agg(*map(_pivot_measure_stats, measures))
    )


def _pivot_measure_stats(measure: str) -> Column:
    matches_measure = F.col("measure") == f"{measure}_value"
    return F.max(F.when(matches_measure, F.col("norm"))).alias(f"{measure}_norm")


def _z_score(measure: str) -> Column:
    stats = F.col(f"{measure}_norm")
    robust_z = (F.col(f"{measure}_value") - stats["median"]) / stats["spread"]
    if measure not in _AMOUNT_NAMES:
        return robust_z
    # Invert the Gaussian tail bound P(Z > z) <= exp(-z^2 / 2) / 2.
    frequency = F.try_element_at(f"{measure}_shares", f"{measure}_state")
    rarity_z = F.when(frequency < 0.5, -F.sqrt(-2 * F.ln(2 * frequency))).when(
        frequency >= 0.5, 0.0
    )
    return F.coalesce(robust_z, rarity_z)


def _deviation(measure: str) -> Column:
    z = F.col(f"{measure}_z")
    direction = F.when(z > 0, "high").otherwise("low")
    if measure in _AMOUNT_NAMES:
        state = F.col(f"{measure}_state")
        direction = F.when(state == "positive", direction).otherwise(state)
    reason = F.concat(direction, F.lit(f"_{measure}"))
    return F.when(z != 0, F.struct(F.abs(z).alias("size"), reason.alias("reason")))
