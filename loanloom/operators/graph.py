"""Connected components and shortest paths in undirected graphs with supernodes or long chains.

A graph is a DataFrame with string columns `src` and `dst`. Tasks process edges in bounded blocks.
Each iteration is materialized in shared scratch space, so losing an executor only requires
recomputing part of one iteration.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.graph_blocks import label_blocks, search_blocks
from loanloom.operators.skew import lookup_join
from loanloom.sources.scratch import materialize

EDGES_PER_BLOCK = 500_000


def _bidirectional_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reversed_edge)))


def _local_labels(edges: DataFrame, seed: int, block: int) -> DataFrame:
    """Label each `node` with a node from its component. Neighbours likely share a `label`."""
    priorities = {
        f"{end}_priority": F.xxhash64(F.lit(seed), end) for end in ("src", "dst")
    }
    return (
        _bidirectional_edges(edges)
        .hint("rebalance", "src")
        .sortWithinPartitions("src")
        .withColumns(priorities)
        .mapInArrow(partial(label_blocks, size=block), "node string, label string")
        .groupBy("node")
        .agg(F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup_join(df, labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(df.columns)


def _contract_graph(edges: DataFrame, block: int) -> list[DataFrame]:
    """Contract the graph and return the `node` to `label` mapping from each iteration.

    Each iteration merges nodes connected within a block into the one with the lowest random
    priority. The labels become the next iteration's nodes, and self-loops are dropped. This is at
    least as effective as randomised contraction (Bögeholz, Brand and Todor, 2020), so the number
    of iterations is logarithmic in the size of the graph, regardless of its diameter.
    """
    label_levels = []
    for seed in count():
        label_levels.append(materialize(_local_labels(edges, seed, block), "labels"))
        merged = _relabel_nodes(
            _relabel_nodes(edges, "src", label_levels[-1]), "dst", label_levels[-1]
        )
        remaining = merged.filter(F.col("src") != F.col("dst")).select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        edges = materialize(remaining.distinct(), "edges")
        if edges.isEmpty():
            return label_levels


def connected_components(edges: DataFrame, block: int = EDGES_PER_BLOCK) -> DataFrame:
    """Assign each `node` with an edge to a `component`, identified by an arbitrary member node."""
    *label_levels, labels = _contract_graph(edges, block)
    for previous_labels in reversed(label_levels):
        labels = materialize(_relabel_nodes(previous_labels, "label", labels), "labels")
    return labels.toDF("node", "component")


def _partition_edges(edges: DataFrame, block: int) -> DataFrame:
    """Partition bidirectional edges by `src` into connected subgraphs of up to about `block` edges.

    A node's `part` is the largest contracted group that contains it and fits in a block. A node
    whose degree exceeds `block` is split across dedicated partitions, with `whole` set to false.
    """
    directed = _bidirectional_edges(edges)
    degrees = directed.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("size")
    )
    sizes, eligible_levels = degrees, []
    for labels in _contract_graph(edges, block):
        sizes = (
            labels.join(sizes, "node").groupBy("label").sum("size").toDF("node", "size")
        )
        sizes = materialize(sizes, "sizes")
        small_groups = sizes.filter(F.col("size") <= block).select(
            F.col("node").alias("label")
        )
        eligible_levels.append(lookup_join(labels, small_groups, "label", "semi"))
    partitions = None
    for level, labels in reversed(list(enumerate(eligible_levels))):
        partition_id = F.xxhash64(F.lit(level), "label")
        if partitions is not None:
            labels = lookup_join(
                labels, partitions.toDF("label", "part"), "label", "left"
            )
            partition_id = F.coalesce("part", partition_id)
        partitions = labels.select("node", partition_id.alias("part"))

    assignments = degrees.join(partitions, "node", "left").withColumnRenamed(
        "node", "src"
    )
    salted_partition_id = F.xxhash64(
        "src", F.pmod(F.xxhash64("dst"), F.ceil(F.col("size") / block))
    )
    partitioned_edges = lookup_join(directed, assignments, "src").select(
        "src",
        "dst",
        F.coalesce("part", salted_partition_id).alias("part"),
        (F.col("size") <= block).alias("whole"),
    )
    return materialize(partitioned_edges, "neighbourhoods")


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return the nearest `source` and its distance in `hops` for each reachable `node`.

    `sources` has one column of distinct nodes. Ties go to the smallest source. Tasks search
    connected graph partitions to any depth and propagate only improved distances across partition
    boundaries. A shortest path therefore takes one iteration per partition it crosses, and a
    component that fits in a block takes just one.
    """
    partitioned_edges = _partition_edges(edges, block)
    initial_state = {"hops": F.lit(0), "source": F.col("node"), "pending": F.lit(True)}
    distances = sources.toDF("node").withColumns(initial_state)
    while True:
        distances = materialize(distances, "distances")
        frontier = distances.filter("pending").select(
            F.col("node").alias("src"), "hops", "source"
        )
        if frontier.isEmpty():
            return distances.drop("pending")
        active_partitions = (
            lookup_join(partitioned_edges, frontier, "src", "semi")
            .select("part")
            .distinct()
        )
        reached = (
            lookup_join(
                lookup_join(partitioned_edges, active_partitions, "part", "semi"),
                frontier,
                "src",
                "left",
            )
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(partial(search_blocks, size=block), distances.schema)
        )
        nearest = F.min(F.struct("hops", "source", "pending")).alias("nearest")
        candidates = distances.withColumn("pending", F.lit(False)).unionByName(reached)
        distances = candidates.groupBy("node").agg(nearest).select("node", "nearest.*")
