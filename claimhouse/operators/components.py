"""Connected components using iterative graph contraction.

Each iteration merges every node into its minimum neighbour (including itself) under a pseudo-random
ordering. The graph shrinks by a constant factor on average, so the iteration count is logarithmic
in the size of the largest component, regardless of its diameter. Fully contracted components drop
out. See Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    get_hot_key_threshold,
    skew_join,
    with_group_aggregates,
)
from claimhouse.runtime.scratch import materialize

COMPONENT_ID = "_component"

# Reusing a seed for a few iterations lets a high-degree node merge with all of its neighbours.
_ITERATIONS_PER_SEED = 3


def with_component_aggregates(
    nodes: DataFrame, links: DataFrame, node: str, link: str, **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` computed over each node's connected component.

    ``nodes`` has one row per ``node``. ``links`` has distinct non-null pairs of ``node`` and
    ``link`` and should be cheap to rescan. Nodes that share a link are connected through a single
    representative node, so a link shared by n nodes produces n - 1 edges.
    """
    anchored = with_group_aggregates(
        links, link, find_hot_keys(links, link), anchor=F.min(node)
    )
    edges = materialize(
        _deduplicate_edges(anchored.select("anchor", node).toDF("a", "b"))
    )
    edge_count = edges.count()
    labels = _label_components(edges, edge_count).withColumnRenamed("node", node)
    labelled = nodes.join(labels, node, "left").withColumn(
        COMPONENT_ID, F.coalesce(COMPONENT_ID, node)
    )

    hot_components = NO_HOT_KEYS
    if edge_count >= get_hot_key_threshold(nodes.sparkSession):
        labelled = materialize(labelled)
        hot_components = find_hot_keys(labelled, COMPONENT_ID)
    return with_group_aggregates(
        labelled, COMPONENT_ID, hot_components, **aggregates
    ).drop(COMPONENT_ID)


def _label_components(edges: DataFrame, edge_count: int) -> DataFrame:
    """Assign a ``COMPONENT_ID`` to every ``node`` with at least one edge."""
    contractions: list[tuple[DataFrame, HotKeys]] = []
    while edge_count:
        neighbours = _symmetrize_edges(edges)
        may_be_skewed = edge_count >= get_hot_key_threshold(edges.sparkSession)
        hot_keys = find_hot_keys(neighbours, "node") if may_be_skewed else NO_HOT_KEYS
        parents = _find_min_neighbours(
            neighbours, seed=len(contractions) // _ITERATIONS_PER_SEED
        )
        contractions.append((parents, hot_keys))
        contracted = _relabel(
            _relabel(edges, "a", parents, hot_keys), "b", parents, hot_keys
        )
        edges = materialize(_deduplicate_edges(contracted))
        edge_count = edges.count()

    labels = contractions.pop()[0] if contractions else edges.toDF("node", COMPONENT_ID)
    for parents, hot_keys in reversed(contractions):
        labels = _relabel(parents, COMPONENT_ID, labels, hot_keys)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized.filter(F.col("a") != F.col("b")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )


def _find_min_neighbours(neighbours: DataFrame, seed: int) -> DataFrame:
    node_rank, neighbour_rank = (
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("turn"), F.col(column).alias("label")
        )
        for column in ("node", "neighbour")
    )
    return neighbours.groupBy("node").agg(
        F.min(F.least(node_rank, neighbour_rank))["label"].alias(COMPONENT_ID)
    )


def _relabel(
    rows: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col(COMPONENT_ID).alias("_label")
    )
    joined = skew_join(rows, [lookup], column, hot_keys)
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
