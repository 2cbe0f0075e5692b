import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.builders import create_df
from tests.comparison import assert_same_rows
from tillhouse.operators.graph import (
    connected_components,
    find_nearest_origins,
    find_reachable_pairs,
)


def _generate_edges(seed: int) -> list[tuple[str, str]]:
    """Generate random edges, a long chain ending in a cycle, a hub, an isolated cycle and a self-loop."""
    rng = random.Random(seed)
    nodes = [f"n{number}" for number in range(60)] + [
        "origin a",
        "origin b",
        "origin c",
    ]
    chain = ["origin c"] + [f"c{number}" for number in range(70)] + ["c60"]
    return [
        *((rng.choice(nodes), rng.choice(nodes)) for _ in range(90)),
        *((origin, rng.choice(nodes)) for origin in nodes[-3:] * 2),
        *pairwise(chain),
        *(("c5", f"leaf{number}") for number in range(40)),
        *pairwise(["x", "y", "z", "x"]),
        ("self", "self"),
    ]


def _bfs_distances(edges) -> dict[str, dict[str, int]]:
    """Compute shortest hop counts from every source node using breadth-first search."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    distances = {}
    for start in list(successors):
        hops_by_node, queue = {start: 0}, [start]
        for node in queue:
            for successor in successors[node] - hops_by_node.keys():
                hops_by_node[successor] = hops_by_node[node] + 1
                queue.append(successor)
        distances[start] = hops_by_node
    return distances


def _create_edges_df(spark, edges):
    return create_df(spark, "src string, dst string", edges)


def test_reachable_pairs_have_minimum_hop_counts(spark):
    edges = _generate_edges(1)
    expected = [
        (src, dst, hops)
        for src, hops_by_node in _bfs_distances(edges).items()
        for dst, hops in hops_by_node.items()
        if hops
    ]
    assert_same_rows(
        find_reachable_pairs(_create_edges_df(spark, edges)).collect(), expected
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_selects_nearest_origin_and_breaks_ties_by_smallest_name(spark, seed):
    edges = _generate_edges(seed)
    candidates_by_node = defaultdict(list)
    for src, hops_by_node in _bfs_distances(edges).items():
        for dst, hops in hops_by_node.items():
            if src.startswith("origin") and not dst.startswith("origin"):
                candidates_by_node[dst].append((hops, src))
    nearest_df = find_nearest_origins(
        _create_edges_df(spark, edges), lambda name: name.startswith("origin")
    )
    assert_same_rows(
        nearest_df.collect(),
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()],
    )


def test_connected_components_ignore_edge_direction(spark):
    edges = _generate_edges(3)
    distances = _bfs_distances(edges + [edge[::-1] for edge in edges])
    expected = [
        (node, min(reachable), len(reachable))
        for node, reachable in distances.items()
        if len(reachable) > 1
    ]
    assert_same_rows(
        connected_components(_create_edges_df(spark, edges)).collect(), expected
    )
