import random

from caregraph.operators.paths import shortest_paths
from tests.exports import create_df
from tests.helpers import collect_tuples


def find_reference_paths(origin: int, edges: list[tuple]) -> list[tuple]:
    paths, frontier = {}, [[origin]]
    while frontier:
        new_paths = [
            path
            for path in sorted(frontier)
            if paths.setdefault(path[-1], path) is path
        ]
        frontier = [
            [*path, dst]
            for path in new_paths
            for src, dst in edges
            if src == path[-1] and dst is not None
        ]
    return [(origin, node, len(path) - 1, path) for node, path in paths.items()]


def test_shortest_paths_matches_bfs_on_graph_with_hub_cycles_and_chain(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(160)]
    edges += [(7, spoke) for spoke in range(100, 400)] + [
        (spoke, 500) for spoke in range(100, 400)
    ]
    edges += [(node, node + 1) for node in range(500, 506)] + [(None, 1), (1, None)]
    origins_df = create_df(spark, "id bigint", [(0,), (0,), (9,), (999,), (None,)])
    paths_df = shortest_paths(
        origins_df, create_df(spark, "src bigint, dst bigint", edges)
    )
    assert sorted(collect_tuples(paths_df)) == sorted(
        row for origin in (0, 9, 999) for row in find_reference_paths(origin, edges)
    )


def test_shortest_paths_is_empty_without_origins(spark):
    assert (
        shortest_paths(
            create_df(spark, "id", []), create_df(spark, "src, dst", [("a", "b")])
        ).collect()
        == []
    )
