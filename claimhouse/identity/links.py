"""Cluster ids that are linked, directly or transitively, by a shared token or name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.defaults import is_known_key
from claimhouse.functions.money import total
from claimhouse.operators.components import with_component_aggregates
from claimhouse.runtime.scratch import materialize


def cluster_patients(claims: DataFrame) -> DataFrame:
    """Return each patient account with its cluster's key (the minimum account key) and size."""
    edges = materialize(
        claims.filter(is_known_key("patient_key"))
        .select("patient_key", _link_key("uniquepatient_key"))
        .distinct()
    )
    return with_component_aggregates(
        edges.select("patient_key").distinct(),
        edges.dropna(),
        "patient_key",
        "link",
        cluster_key=F.min("patient_key"),
        cluster_size=F.count("*"),
    )


def payer_families(remittances: DataFrame) -> DataFrame:
    """Return each payer id with its family's id (the minimum payer id), size and total paid."""
    edges = materialize(
        remittances.filter(F.col("eobpayerid").isNotNull())
        .groupBy("eobpayerid", _link_key("eobpayername"))
        .agg(F.sum("paidamount").alias("paid"))
    )
    families = with_component_aggregates(
        edges.groupBy("eobpayerid").agg(total("paid").alias("paid")),
        edges.select("eobpayerid", "link").dropna(),
        "eobpayerid",
        "link",
        family_id=F.min("eobpayerid"),
        family_size=F.count("*"),
        family_paid=F.sum("paid"),
    )
    return families.drop("paid")


def _link_key(column: str) -> Column:
    return F.when(is_known_key(column), F.col(column)).alias("link")
