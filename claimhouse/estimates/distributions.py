"""Sketch-based quantiles and frequent items that avoid a full sort or high-cardinality shuffle."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.money import AMOUNT_TYPE
from claimhouse.functions.parsing import whole_number
from claimhouse.operators.skew import join_small_table
from claimhouse.runtime.scratch import materialize

PAYMENT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size uses about 50 KB, with a worst-case rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2048

FREQUENT_ITEM_THRESHOLD = 0.001

# Expected count per counter from infrequent items, as a fraction of the frequency threshold.
_COUNTER_LOAD_FACTOR = 1 / 8


def estimate_payment_quantiles(remittances: DataFrame) -> DataFrame:
    """Count each payer's positive ``payments`` and estimate their quantiles.

    The sketch stores integer cents, so every estimate is an actual payment amount.
    """

    def get_quantile(rank: float) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        return (cents.cast("decimal(18,0)") / 100).cast(AMOUNT_TYPE)

    paid_cents = (F.col("paidamount") * 100).cast("bigint")
    sketch = F.kll_sketch_agg_bigint(paid_cents, QUANTILE_SKETCH_SIZE)
    return (
        remittances.filter(F.col("eobpayerid").isNotNull() & (F.col("paidamount") > 0))
        .groupBy("eobpayerid")
        .agg(F.count("*").alias("payments"), sketch.alias("sketch"))
        .withColumns(
            {name: get_quantile(rank) for name, rank in PAYMENT_QUANTILES.items()}
        )
        .drop("sketch")
    )


def frequent_physicians(
    claims: DataFrame, share: float = FREQUENT_ITEM_THRESHOLD
) -> DataFrame:
    """Return attending physician NPIs found on at least ``share`` of the headers that have one.

    The first pass hashes NPIs into a fixed array of counters, as in a count-min sketch. A frequent
    NPI's counter always reaches the threshold, and at most 1 / ``share`` counters can do so. The
    second pass counts only the NPIs in those counters, so the long tail is never shuffled.
    """
    if not 0 < share <= 1:
        raise ValueError("The share must be above 0 and at most 1")
    npi = F.col("attending_npi")
    num_counters = min(math.ceil(1 / share / _COUNTER_LOAD_FACTOR), 2**62)
    hashed_npis = (
        claims.select(whole_number("attendingphysiciannpi").alias("attending_npi"))
        .filter(npi != 0)
        .withColumn("counter", F.pmod(F.xxhash64(npi), F.lit(num_counters)))
    )
    sketch = materialize(hashed_npis.groupBy("counter").count())
    min_count = math.ceil(
        (sketch.agg(F.sum("count")).first()[0] or 0) * Decimal(str(share))
    )
    candidate_counters = sketch.filter(F.col("count") >= min_count).select("counter")
    return (
        join_small_table(hashed_npis, candidate_counters, "counter", "left_semi")
        .groupBy(npi)
        .agg(F.count("*").alias("header_rows"))
        .filter(F.col("header_rows") >= min_count)
    )
