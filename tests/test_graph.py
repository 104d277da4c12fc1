import random
from collections import Counter

import pytest

from forecourt.operators.graph import connected_components, compute_pagerank
from forecourt.plans.dealers import dealer_flow_rank
from tests.builders import make_df
from tests.compare import assert_same_rows, query_statement


def test_connected_components_handles_long_chains_star_and_isolated_nodes(spark):
    rng = random.Random(0)
    shuffled_chain = rng.sample(range(150), 150)
    sorted_chain = list(range(200, 300))
    star_nodes = list(range(400, 600))
    edges = [
        *zip(shuffled_chain, shuffled_chain[1:]),
        *zip(sorted_chain, sorted_chain[1:]),
        *((500, n) for n in star_nodes),
    ]
    edges += [(700, 701), (701, 700), (700, 701), (800, 800), (None, 801)]
    components = [shuffled_chain, sorted_chain, star_nodes, [700, 701], [800], [801]]
    nodes_df = make_df(
        spark, "node int", [(node,) for component in components for node in component]
    )
    result = connected_components(nodes_df, make_df(spark, "a int, b int", edges))
    assert_same_rows(
        result,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


def compute_reference_pagerank(edges, iterations, damping):
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_weights)) / len(nodes)
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores.items()


def test_pagerank_handles_dangling_and_unreachable_nodes(spark):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "a", 1),
        ("b", "end", 2),
        ("start", "c", 5),
        ("x", "y", 1),
    ]
    result = compute_pagerank(
        make_df(spark, "source string, target string, weight int", edges),
        iterations=7,
        damping=0.7,
    )
    assert_same_rows(result, compute_reference_pagerank(edges, 7, 0.7))


@pytest.mark.parametrize(
    ("moves", "scores"),
    [
        (["ab", "ba"], {"a": 0.5, "b": 0.5}),
        (["ab", "bc", "cd", "da"], dict.fromkeys("abcd", 0.25)),
        (["ab", "bc", "ca", "xa"], {"a": 0.3125, "b": 0.3125, "c": 0.25, "x": 0.125}),
    ],
)
def test_pagerank_without_dangling_nodes_keeps_all_nodes_and_sums_to_one(
    spark, moves, scores
):
    edges_df = make_df(
        spark,
        "source string, target string, weight int",
        [(*edge, 1) for edge in moves],
    )
    assert_same_rows(
        compute_pagerank(edges_df, iterations=2, damping=0.5), scores.items()
    )


def test_dealer_flow_rank_matches_reference_pagerank_of_transfers(
    spark, awkward_folder
):
    edges = query_statement(
        "dealer_transfers",
        awkward_folder,
        "SELECT FromDealer, ToDealer, Moves FROM stated",
    )
    assert_same_rows(
        dealer_flow_rank(spark, awkward_folder),
        compute_reference_pagerank(edges, 20, 0.85),
    )
