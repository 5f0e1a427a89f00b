import random

import pytest

from caregraph.networks.referrals import referral_rank
from caregraph.operators.chains import find_roots
from caregraph.operators.components import connected_components
from caregraph.operators.pagerank import pagerank
from caregraph.sqltext import read_sql
from tests.comparison import run_sql
from tests.exports import create_df
from tests.helpers import to_multiset, collect_tuples


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 700)
    chain_nodes = nodes[:300]
    star_nodes = nodes[300:400]
    random_nodes = nodes[400:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:], strict=False),
        *((max(star_nodes), node) for node in star_nodes),
        *((rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(200)),
    ]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        create_df(spark, "n bigint", [(node,) for node in nodes]),
        create_df(spark, "a bigint, b bigint", edges),
    )
    assert to_multiset(result_df) == to_multiset(
        [(node, min(component)) for node, component in components.items()]
    )


def test_find_roots_handles_long_chains_and_cycles(spark):
    rng = random.Random(6)
    parents = {node: node - 1 for node in range(1, 131)}
    parents |= {200: 200, 201: 202, 202: 203, 203: 201} | {
        node: node - 1 for node in range(204, 500)
    }
    parents |= {node: rng.randrange(1000, 1300) for node in range(1000, 1280)}

    def traverse_to_root(node: int) -> tuple:
        root, hops = node, 0
        while root in parents and hops <= len(parents):
            root, hops = parents[root], hops + 1
        return (node, None, None) if root in parents else (node, root, hops)

    result_df = find_roots(
        create_df(spark, "node bigint, parent bigint", list(parents.items()))
    )
    assert to_multiset(result_df) == to_multiset(
        [traverse_to_root(node) for node in parents]
    )


def compute_reference_scores(nodes: list, edges: list[tuple], iterations: int) -> dict:
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    out_weights = {
        node: sum(weight for src, _, weight in edges if src == node) for node in nodes
    }
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.mark.parametrize(
    ("edges", "iterations"),
    [([("a", "b", 3), ("a", "c", 1), ("b", "a", 1)], 5), ([], 2)],
)
def test_pagerank_matches_reference_power_iteration(spark, edges, iterations):
    nodes_df = create_df(spark, "id", [(node,) for node in "abcd"])
    scores_df = pagerank(
        nodes_df, create_df(spark, "src, dst, weight bigint", edges), iterations
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        compute_reference_scores(list("abcd"), edges, iterations), rel=1e-12
    )


@pytest.mark.parametrize("export", ["sample_dir", "messy_dir"])
def test_referral_rank_matches_reference_power_iteration(spark, request, export):
    export_dir = request.getfixturevalue(export)
    providers = (
        run_sql("SELECT upper(id) FROM providers", export_dir).column(0).to_pylist()
    )
    edges = [
        (row["src"], row["dst"], 1)
        for row in run_sql(read_sql("referrals"), export_dir).to_pylist()
    ]

    ranks = collect_tuples(referral_rank(spark, export_dir))
    assert {provider: score for provider, _, score in ranks} == pytest.approx(
        compute_reference_scores(providers, edges, 20), rel=1e-12
    )
    assert all(
        n_received == sum(dst == provider for _, dst, _ in edges)
        for provider, n_received, _ in ranks
    )
