"""Hamming distance search over 64-bit fingerprints using pivot tables (Micó et al., 1994).

A pivot table stores each fingerprint's distance to a set of fixed pivots. By the triangle
inequality, the largest difference between two table rows is a lower bound on the distance between
their fingerprints. Candidate pairs are pruned by this bound before exact distances are computed.

A single table over the whole corpus would still take quadratic time, so fingerprints are first
partitioned into overlapping cells of bounded size. Any pair within the threshold shares a cell.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.selection import join_lookup_by_size
from loanloom.operators.graph_blocks import min_connected_nodes
from loanloom.operators.reshape import union_all
from loanloom.sources.scratch import materialize

CELL_SIZE = 4096

# Pivots are grouped in eights so that each group's distances pack into one 64-bit word.
_PIVOTS = np.random.default_rng(0).integers(0, 2**64, (4, 8), dtype=np.uint64)


def _split_bits_into_masks(varying_bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of `varying_bits` round-robin across `num_masks` bitmasks."""
    bit_values = F.array(
        *[F.shiftleft(F.lit(1).cast("long"), shift) for shift in range(64)]
    )
    set_bits = F.filter(bit_values, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(mask_idx: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_idx)
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return `cell` and `bits` rows, with at most `cell_size` fingerprints per cell.

    The bits that vary within an oversized cell are split into `max_distance` + 1 masks. By the
    pigeonhole principle, two fingerprints within `max_distance` match under at least one mask, so
    the cell is replaced by one subcell per mask and masked value. Dense clusters of near-duplicates
    are split repeatedly until they fit, without losing any pair.
    """
    cells_df = fingerprints.select(F.lit(0).cast("long").alias("cell"), "bits")
    final_dfs = []
    varying_bits = F.bit_or("bits").bitwiseXOR(F.bit_and("bits")).alias("varying")
    masks = _split_bits_into_masks(F.col("varying"), max_distance + 1).alias("masks")
    subcell = F.xxhash64("cell", "mask", F.col("bits").bitwiseAND(F.col("mask"))).alias(
        "cell"
    )
    while True:
        cells_df = materialize(cells_df, "cells")
        stats_df = cells_df.groupBy("cell").agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized_df = materialize(
            stats_df.filter(F.col("size") > cell_size).select("cell", masks), "crowded"
        )
        if oversized_df.isEmpty():
            return union_all([*final_dfs, cells_df])
        joined_df = join_lookup_by_size(cells_df, oversized_df, "cell", "left")
        final_dfs.append(
            joined_df.filter(F.col("masks").isNull()).select("cell", "bits")
        )
        cells_df = joined_df.withColumn("mask", F.explode("masks")).select(
            subcell, "bits"
        )


def find_close_pairs(
    cells: np.ndarray, bits: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs that share a cell number and are within `max_distance`."""
    pivot_distances = np.bitwise_count(
        bits[None, :, None] ^ _PIVOTS[:, None, :]
    ).astype(np.int8)
    # Sort by cell and distance to the first pivot, so a fingerprint's candidates directly follow it.
    sort_key = cells * 256 + pivot_distances[0, :, 0]
    order = np.argsort(sort_key)
    window_ends = np.searchsorted(
        sort_key[order], sort_key[order] + max_distance, "right"
    )
    packed_distances = np.ascontiguousarray(pivot_distances[:, order]).view(np.int64)[
        :, :, 0
    ]
    active_idx = np.arange(len(bits))
    for offset in count(1):
        idx = active_idx = active_idx[active_idx + offset < window_ends[active_idx]]
        if not len(active_idx):
            return
        for packed in packed_distances:
            lower_bounds = np.abs(
                packed[idx].view(np.int8) - packed[idx + offset].view(np.int8)
            )
            idx = idx[(lower_bounds > max_distance).view(np.int64) == 0]
        left, right = order[idx], order[idx + offset]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        yield left[is_match], right[is_match]


def _link_cells(
    cells: np.ndarray, bits: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each fingerprint in these cells to the smallest one in its connected component."""
    unique_bits, node_ids = np.unique(bits, return_inverse=True)
    cell_idx = np.unique(cells, return_inverse=True)[1]
    roots = np.arange(len(unique_bits))
    for left, right in find_close_pairs(cell_idx, bits.view(np.uint64), max_distance):
        left = roots[node_ids[left]]
        right = roots[node_ids[right]]
        if (left != right).any():
            roots = min_connected_nodes(len(unique_bits), left, right)[roots]
    is_child = roots != np.arange(len(unique_bits))
    return pa.record_batch(
        {"src": unique_bits[is_child], "dst": unique_bits[roots[is_child]]}
    )


def _link_partition(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for a partition sorted by `cell`, buffering each cell until it is complete."""
    cells = bits = np.empty(0, np.int64)
    for batch in filter(len, batches):
        cells = np.append(cells, batch["cell"])
        bits = np.append(bits, batch["bits"])
        last_cell_start = np.searchsorted(cells, cells[-1])
        if last_cell_start:
            yield _link_cells(
                cells[:last_cell_start], bits[:last_cell_start], max_distance
            )
        cells = cells[last_cell_start:]
        bits = bits[last_cell_start:]
    if len(cells):
        yield _link_cells(cells, bits, max_distance)


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return `src`, `dst` edges spanning the components formed by close pairs of distinct `bits`.

    Each cell emits fewer edges than it has fingerprints, regardless of how many pairs match.
    """
    if max_distance < 0 or cell_size < 2**max_distance:
        raise ValueError(
            "cell_size must be at least 2 ** max_distance, which can't be negative"
        )
    return (
        _partition_into_cells(fingerprints, max_distance, cell_size)
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_link_partition, max_distance=max_distance), "src long, dst long"
        )
    )
