"""Weighted PageRank with one join and one aggregation per iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.operators.combine import union_all
from claimhouse.operators.skew import find_hot_keys, skew_join
from claimhouse.runtime.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def page_rank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute weighted PageRank, starting from a score of 1/N per node.

    ``edges`` must have non-null ``source``, ``target`` and ``weight`` columns. Returns ``node``,
    ``weight_in``, ``weight_out`` and ``score``. Dangling nodes (those with no outgoing edges)
    distribute their score evenly across all nodes.

    The total dangling score is tracked in a virtual node with a null id, which receives a copy of
    every contribution to a dangling node and redistributes it to all nodes. This avoids a separate
    global sum per iteration, and no scores are collected to the driver.
    """
    edges = materialize(edges)
    nodes = materialize(_compute_degrees(edges))
    transitions = materialize(_build_transitions(edges, nodes))
    hot_keys = find_hot_keys(transitions, "source")

    is_virtual = F.col("source").isNull()
    damped_score = damping * F.col("score") + F.when(is_virtual, 1 - damping).otherwise(
        0.0
    )
    new_score = F.sum(F.col("share") * damped_score).alias("score")
    scores = (
        transitions.filter(is_virtual)
        .groupBy("node")
        .agg(F.sum("share").alias("score"))
    )
    for iteration in range(1, iterations + 1):
        source_scores = scores.toDF("source", "score")
        contributions = skew_join(
            transitions, [source_scores], "source", hot_keys, "inner", match_nulls=True
        )
        scores = contributions.groupBy("node").agg(new_score)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node")


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the score ``share`` from each ``source`` to each ``node``, virtual node included."""
    source_weights = nodes.select(F.col("node").alias("source"), "weight_out")
    target_weights = nodes.select(
        F.col("node").alias("target"), F.col("weight_out").alias("passes_on")
    )
    joined = skew_join(
        edges, [source_weights], "source", find_hot_keys(edges, "source")
    )
    normalized_edges = skew_join(
        joined, [target_weights], "target", find_hot_keys(edges, "target")
    ).select(
        "source",
        "target",
        "passes_on",
        (F.col("weight") / F.col("weight_out")).alias("share"),
    )
    virtual_edges = target_weights.withColumn("share", F.lit(1 / max(nodes.count(), 1)))
    # Ensure the virtual node still has a score row (0) when the graph has no dangling nodes.
    virtual_self_loop = edges.sparkSession.range(1).select(F.lit(0.0).alias("share"))

    target_and_virtual = F.array("target", F.lit(None))
    targets = F.when(F.col("passes_on") == 0, target_and_virtual).otherwise(
        F.array("target")
    )
    transitions = union_all([normalized_edges, virtual_edges, virtual_self_loop])
    return transitions.select("source", F.explode(targets).alias("node"), "share")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    weight = F.col("weight")
    zero = F.col("weight") * 0
    endpoints = F.stack(F.lit(2), "source", zero, weight, "target", weight, zero)
    return (
        edges.select(endpoints.alias("node", "weight_in", "weight_out"))
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
    )
