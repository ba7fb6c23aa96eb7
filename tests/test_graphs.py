"""Compare connected components and PageRank with pure Python reference implementations."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from claimhouse.analytics.queries import facility_flow_rank
from claimhouse.operators import components
from claimhouse.operators.pagerank import page_rank
from tests.support import assert_same_rows, query_reference_rows, make_df


def compute_components(spark, nodes, links):
    members, link_keys = zip(*links)
    return components.with_component_aggregates(
        make_df(spark, member=nodes),
        make_df(spark, member=members, name=link_keys),
        "member",
        "name",
        smallest=F.min("member"),
        size=F.count("*"),
    )


def reference_components(nodes, links):
    component = {node: frozenset([node]) for node in nodes}
    for link_key in {key for _, key in links}:
        merged = frozenset().union(
            *(component[node] for node, key in links if key == link_key)
        )
        component.update(dict.fromkeys(merged, merged))
    return [(node, min(component[node]), len(component[node])) for node in nodes]


def reference_page_rank(edges, iterations):
    weight_in, weight_out = Counter(), Counter()
    for source, target, weight in edges:
        weight_out[source] += weight
        weight_in[target] += weight
    nodes = {*weight_in, *weight_out}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not weight_out[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / weight_out[source]
        scores = next_scores
    return [(node, weight_in[node], weight_out[node], scores[node]) for node in nodes]


@pytest.mark.usefixtures("like_a_cluster")
def test_components_with_hub_chains_and_isolated_nodes(spark):
    rng = random.Random(3)
    nodes = list(range(300))
    random_links = {(rng.choice(nodes), rng.randrange(1, 160)) for _ in range(190)}
    links = [*random_links, *((node, 0) for node in range(200, 300))]
    assert_same_rows(
        compute_components(spark, nodes, links), reference_components(nodes, links)
    )


def test_long_chain_converges_in_logarithmic_steps(spark, monkeypatch):
    materialize_spy = Mock(wraps=components.materialize)
    monkeypatch.setattr(components, "materialize", materialize_spy)
    nodes = list(range(2000))
    chain = [(node, key) for node in nodes for key in (node, node + 1)]
    assert_same_rows(
        compute_components(spark, nodes, chain), [(node, 0, 2000) for node in nodes]
    )
    assert materialize_spy.call_count < 30


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(1, 2, 3), (2, 3, 1), (3, 1, 1), (3, 2, 4)], id="no dead end"),
        pytest.param(
            [(0, n, n) for n in range(1, 9)] + [(1, 2, 1), (9, 0, 2)], id="dead ends"
        ),
    ],
)
def test_page_rank_of_small_graphs(spark, edges):
    source, target, weight = zip(*edges)
    ranked = page_rank(
        make_df(spark, source=source, target=target, weight=weight), iterations=6
    )
    assert_same_rows(ranked, reference_page_rank(edges, 6))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_facility_flow_rank(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = reference_page_rank(query_reference_rows(folder, "patient_moves"), 20)
    assert_same_rows(facility_flow_rank(spark, folder), expected)
