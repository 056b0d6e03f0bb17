"""Task-local graph algorithms that operate on blocks of edges."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _iter_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield tables of `size` rows, followed by any remaining rows."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct nodes and the node indices of each edge's endpoints."""
    nodes = pc.unique(
        pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    ).sort()
    src, dst = (pc.index_in(edges[end], nodes).to_numpy() for end in ("src", "dst"))
    return nodes, src, dst


def min_connected_nodes(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def label_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Label each `src` with the lowest-priority node connected to it within its block."""
    for edges in _iter_blocks(batches, size):
        nodes, src, dst = _index_nodes(edges)
        priority = np.empty(len(nodes), np.int64)
        priority[src], priority[dst] = edges["src_priority"], edges["dst_priority"]
        by_priority = np.argsort(priority, kind="stable")
        rank = np.argsort(by_priority)
        sources = np.unique(src)
        labels = by_priority[
            min_connected_nodes(len(nodes), rank[src], rank[dst])[rank[sources]]
        ]
        yield pa.record_batch(
            {"node": nodes.take(sources), "label": nodes.take(labels)}
        )


def _propagate_distances(edges: pa.Table) -> pa.RecordBatch:
    """Propagate known `hops` and `source` values from `src` nodes to all reachable nodes.

    A node is marked `pending` if it has edges outside this block.
    """
    edges = edges.sort_by("src")
    nodes, src, dst = _index_nodes(edges)
    edge_offsets = np.searchsorted(src, np.arange(len(nodes) + 1))
    # Encode distance and source rank as one integer that sorts by distance, then by source.
    sources = pc.unique(edges["source"]).drop_null().sort()
    hop_cost = len(sources)
    unreached = np.iinfo(np.int64).max
    initial_costs = pc.add(
        pc.multiply(edges["hops"], pa.scalar(hop_cost)),
        pc.index_in(edges["source"], sources),
    )
    costs = np.full(len(nodes), unreached)
    costs[src] = initial_costs.cast(pa.int64()).fill_null(unreached)
    frontier = np.flatnonzero(costs < unreached)
    while len(frontier):
        degrees = edge_offsets[frontier + 1] - edge_offsets[frontier]
        base_offsets = edge_offsets[frontier + 1] - np.cumsum(degrees)
        outgoing = np.repeat(base_offsets, degrees) + np.arange(degrees.sum())
        outgoing = outgoing[costs[src[outgoing]] + hop_cost < costs[dst[outgoing]]]
        np.minimum.at(costs, dst[outgoing], costs[src[outgoing]] + hop_cost)
        frontier = np.unique(dst[outgoing])
    pending = np.ones(len(nodes), bool)
    pending[src] = pc.invert(edges["whole"])
    reached = np.flatnonzero(costs < unreached)
    hops, rank = np.divmod(costs[reached], hop_cost)
    columns = [
        nodes.take(reached),
        hops.astype(np.int32),
        sources.take(rank),
        pending[reached],
    ]
    return pa.record_batch(columns, ["node", "hops", "source", "pending"])


def search_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Propagate distances over edges sorted by `part`, without splitting a graph partition."""
    remainder = None
    for edges in _iter_blocks(batches, size):
        if remainder is not None:
            edges = pa.concat_tables([remainder, edges])
        split_index = pc.index(edges["part"], edges["part"][-1]).as_py()
        remainder = edges.slice(split_index)
        if split_index:
            yield _propagate_distances(edges.slice(0, split_index))
    if remainder is not None:
        yield _propagate_distances(remainder)
