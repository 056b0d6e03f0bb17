import random
from collections import defaultdict

import pytest

from loanloom.operators.graph import connected_components, find_nearest_sources
from tests.support import settings, spark_work, to_sorted_tuples

# A large block size solves each component within one task; a tiny one solves almost none that way.
BLOCK_SIZES = [100_000, 25]
MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}


def make_graph() -> tuple[list[tuple[str, str]], list[str]]:
    """Return the edges and source nodes of a test graph.

    The graph has a hub with chains attached, a random subgraph with cycles and a few small
    components. One source node is isolated.
    """
    rng = random.Random(7)
    node_ids = iter(f"n{i}" for i in rng.sample(range(10_000), 2_000))
    hub = next(node_ids)
    edges = []
    sources = ["alone"]
    for length in [1] * 40 + [3, 9, 20]:
        chain = [hub, *(next(node_ids) for _ in range(length))]
        edges += zip(chain, chain[1:])
        if length == 3:
            sources.append(chain[-1])
    subgraph_nodes = [next(node_ids) for _ in range(80)]
    edges += [tuple(rng.sample(subgraph_nodes, 2)) for _ in range(100)]
    edges += [
        ("\U0001f600", "middle"),
        ("middle", "￮"),
        ("far", "away"),
        ("away", "far"),
    ]
    return edges, [*sources, *subgraph_nodes[:4], "\U0001f600", "￮"]


def search(edges, sources) -> dict[str, tuple[int, str]]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    nearest = {}
    for source in sources:
        visited, frontier, hops = set(), {source}, 0
        while frontier:
            for node in frontier:
                nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
            visited |= frontier
            frontier, hops = (
                set().union(*(neighbours[node] for node in frontier)) - visited,
                hops + 1,
            )
    return nearest


@pytest.mark.parametrize("block", BLOCK_SIZES)
def test_connected_components_match_bfs_reachability(spark, block):
    chain = [f"k{i}" for i in random.Random(1).sample(range(300), 300)]
    edges = make_graph()[0] + list(zip(chain, chain[1:]))
    with settings(spark, MULTI_PARTITION_SETTINGS):
        actual = to_sorted_tuples(
            connected_components(spark.createDataFrame(edges, ["src", "dst"]), block)
        )
    members = defaultdict(set)
    for node, component in actual:
        members[component].add(node)
    assert [node for node, _ in actual] == sorted(
        {node for edge in edges for node in edge}
    )
    assert members == {
        component: set(search(edges, [component])) for component in members
    }


@pytest.mark.parametrize("block", BLOCK_SIZES)
def test_nearest_sources_match_bfs_from_each_source(spark, block):
    edges, sources = make_graph()
    with settings(spark, MULTI_PARTITION_SETTINGS):
        actual = find_nearest_sources(
            spark.createDataFrame(edges, ["src", "dst"]),
            spark.createDataFrame(sources, "string"),
            block,
        )
        expected = [
            (node, *nearest) for node, nearest in search(edges, sources).items()
        ]
        assert to_sorted_tuples(actual) == sorted(expected)


def test_multi_block_chain_runs_far_fewer_jobs_than_hops(spark):
    edges = spark.range(4000).selectExpr("string(id) AS src", "string(id + 1) AS dst")
    with spark_work(spark) as metrics:
        actual = to_sorted_tuples(
            find_nearest_sources(
                edges, spark.createDataFrame(["0"], "string"), block=5000
            )
        )
    assert actual == sorted((str(node), node, "0") for node in range(4001))
    assert metrics["jobs"] < 400
