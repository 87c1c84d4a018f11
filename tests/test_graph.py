"""Tests for graph traversals on long paths, cycles, a high-degree hub and a random graph."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest

from firmtree.operators import breadth_first as search
from firmtree.operators import graph
from tests.brute_force.networks import hop_distances
from tests.support import final_plan, settings, collect_multiset

pytestmark = pytest.mark.usefixtures("either_size")


def build_adjacency(memberships):
    nodes_by_hub = defaultdict(set)
    neighbours = defaultdict(set)
    for node, hub in memberships:
        nodes_by_hub[hub].add(node)
    for nodes in nodes_by_hub.values():
        for src, dst in permutations(nodes, 2):
            neighbours[src].add(dst)
    return neighbours


def test_find_roots_handles_any_depth_and_returns_null_for_cycles(spark):
    path = [(node, node - 1) for node in range(1, 130)]
    cycle_edges = [(500, 501), (501, 502), (502, 500), (503, 500), (504, 504)]
    edges_df = spark.createDataFrame(path + cycle_edges, "node INT, parent INT")
    expected = [(*edge, 0, edge[0]) for edge in path] + [
        (*edge, None, None) for edge in cycle_edges
    ]
    assert collect_multiset(graph.find_roots(edges_df)) == Counter(expected)


def test_connected_components_merge_across_small_chunks(spark, monkeypatch):
    rng = Random(6)
    path = [(node + offset, node) for node in range(400) for offset in (0, 1)]
    large_hub_edges = [(node, -1) for node in range(500, 600)] * 2
    random_edges = [
        (rng.randrange(590, 999), rng.randrange(500, 800)) for _ in range(400)
    ]
    memberships = path + large_hub_edges + random_edges
    monkeypatch.setattr(graph, "_BATCHES_PER_CHUNK", 2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        actual_df = graph.connected_components(
            spark.range(1000).toDF("node"),
            spark.createDataFrame(memberships, "node BIGINT, hub BIGINT"),
        )
    neighbours = build_adjacency(memberships)
    reachable = {node: hop_distances(node, neighbours) for node in range(1000)}
    assert collect_multiset(actual_df) == Counter(
        (node, min(members), len(members)) for node, members in reachable.items()
    )


@pytest.mark.parametrize("narrow_step", [0, 40, 4096])
def test_bfs_returns_shortest_distance_and_smallest_predecessor(
    spark, monkeypatch, narrow_step
):
    monkeypatch.setattr(search, "NARROW_STEP", narrow_step)
    monkeypatch.setattr(search, "LINKS_PER_SHARD", 100)
    rng = Random(7)
    memberships = [(rng.randrange(150), rng.randrange(50)) for _ in range(220)]
    memberships.append((0, 0))
    actual_df = search.breadth_first_search(
        spark.range(1).toDF("node"),
        spark.createDataFrame(memberships, "node BIGINT, hub BIGINT"),
    )
    neighbours = build_adjacency(memberships)
    hops = hop_distances(0, neighbours)
    assert max(hops.values()) > 3
    assert collect_multiset(actual_df) == Counter(
        (
            node,
            distance,
            min((n for n in neighbours[node] if hops[n] == distance - 1), default=None),
        )
        for node, distance in hops.items()
    )


def test_bfs_traverses_long_path_and_result_uses_single_file_scan(spark):
    path = [(node + offset, node) for node in range(60) for offset in (0, 1)]
    unreachable = [(node, -1) for node in range(100, 5000)]
    memberships_df = spark.createDataFrame(
        path + unreachable, "node BIGINT, hub BIGINT"
    )
    actual_df = search.breadth_first_search(spark.range(1).toDF("node"), memberships_df)
    assert collect_multiset(actual_df) == Counter(
        (node, node, node - 1 if node else None) for node in range(61)
    )
    assert final_plan(actual_df).count("FileScan") == 1
