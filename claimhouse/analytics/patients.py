"""Patient-level analytics, with claims linked across hospitals by unique patient key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimhouse.functions.defaults import is_known_key
from claimhouse.functions.money import SUBTOTAL_TYPE, safe_divide, total
from claimhouse.model.ledger import current_claims
from claimhouse.operators.numbering import number_rows
from claimhouse.operators.ordered import OrderedGroups, previous_non_null, running_sum
from claimhouse.operators.skew import find_hot_keys

EPISODE_GAP_DAYS = 30

_PATIENT_KEY = "uniquepatient_key"


def build_episodes(claims: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Sessionize each patient's claims into episodes of care, split at gaps over ``gap_days``."""
    has_required_fields = F.col("billeddate").isNotNull() & is_known_key(_PATIENT_KEY)
    visits = (
        current_claims(claims, ["providerid", _PATIENT_KEY, "totalcharges"])
        .filter(has_required_fields)
        .select(_PATIENT_KEY, "billed_date", "providerid", "totalcharges")
    )
    hot_keys = find_hot_keys(claims.filter(has_required_fields), _PATIENT_KEY)
    is_same_episode = F.datediff("billed_date", "previous_day") <= gap_days
    return (
        OrderedGroups.of(visits, [_PATIENT_KEY], ["billed_date"], hot_keys)
        .add(previous_day=previous_non_null("billed_date"))
        .add(episode=running_sum(F.when(is_same_episode, 0).otherwise(1)))
        .rows()
        .groupBy(_PATIENT_KEY, F.col("episode").cast("int").alias("episode"))
        .agg(
            F.min("billed_date").alias("first_day"),
            F.max("billed_date").alias("last_day"),
            F.count("*").alias("claims"),
            F.count_distinct("providerid").alias("providers"),
            total("totalcharges").alias("billed"),
        )
    )


def compute_cost_deciles(claims: DataFrame) -> DataFrame:
    """Group patients into cost deciles, highest first, with each decile's share of charges."""
    costs = (
        current_claims(claims, [_PATIENT_KEY, "totalcharges"])
        .filter((F.col("totalcharges") > 0) & is_known_key(_PATIENT_KEY))
        .groupBy(_PATIENT_KEY)
        .agg(F.sum("totalcharges").cast(SUBTOTAL_TYPE).alias("cost"))
        .select("cost")
    )
    ranked, patient_count = number_rows(
        costs, [F.desc("cost")], "people_ahead", first=0
    )
    decile = (
        F.call_function("div", F.col("people_ahead") * 10, F.lit(max(patient_count, 1)))
        + 1
    )
    global_window = Window.partitionBy()
    return (
        ranked.groupBy(decile.cast("int").alias("decile"))
        .agg(
            F.count("*").alias("patients"),
            F.min("cost").alias("min_cost"),
            F.max("cost").alias("max_cost"),
            total("cost").alias("billed"),
        )
        .withColumn(
            "billed_share",
            safe_divide(F.col("billed"), F.sum("billed").over(global_window)),
        )
    )
