"""Size-balanced sharding using sampled splitters (based on Harsh, Kale and Solomonik, 2019).

Keys are sampled with probability proportional to record size, and the sample quantiles partition
the key space into ranges. Exact range sizes are then computed. Any range that is too large for a
task or overflows its shard is resampled and split. Each shard is a contiguous run of whole ranges.

Samples, splitters and range statistics scale with the number of ranges, initially 16 per shard or
one per million records, whichever is greater. Only a few aggregates are collected to the driver.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.corpus import uniform
from loanloom.llm.selection import join_lookup_by_size
from loanloom.operators.reshape import with_columns_computed_once
from loanloom.sources.scratch import materialize

RECORD_OVERHEAD_BYTES = 16

_RANGES_PER_SHARD = 16
_ROWS_PER_RANGE = 1_000_000
_BOUNDARY_SUBRANGES = 64
_SAMPLES_PER_SUBRANGE = 8
_MAX_LONG = 2**63 - 1


class _SizeLimits(NamedTuple):
    """Total size, target range size and maximum unsplit group size, all in bytes."""

    total: int
    range: float
    group: float


def record_bytes() -> Column:
    """Return a document's stored size: its UTF-8 text length (0 if null) plus a fixed overhead."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_OVERHEAD_BYTES).cast(
        "long"
    )


def _sample_splitters(df: DataFrame, iteration: int) -> DataFrame:
    """Sample splitters that divide each oversized range into subranges of about `part` bytes.

    Splitters bracket the `depth`-element prefix of a sampled key, so an oversized group is first
    isolated in its own range and is only split in the next iteration.
    """
    stride = F.col("part") / _SAMPLES_PER_SUBRANGE
    weight = F.greatest("size", stride)
    cumsum = F.sum(weight).over(Window.partitionBy("range").orderBy("key"))
    at_quantile = F.floor(cumsum / F.col("part")) > F.floor(
        (cumsum - weight) / F.col("part")
    )
    prefix = F.slice("key", 1, F.col("depth"))
    return (
        df.filter(uniform(F.lit(iteration), "key") * stride < F.col("size"))
        .withColumn("at_quantile", at_quantile)
        .filter("at_quantile")
        .select(
            F.explode(F.array(prefix, F.array_append(prefix, _MAX_LONG))).alias(
                "splitter"
            )
        )
    )


def _locate(keyed_df: DataFrame, splitters_df: DataFrame) -> DataFrame:
    """Add `range`, the number of splitters <= the key, using an unrolled binary search."""
    splitters = splitters_df.scalar()
    position = F.col("passed")
    search_df = keyed_df.withColumn("passed", F.lit(0))
    for bit in reversed(
        range(splitters_df.select(F.size("splitters")).first()[0].bit_length())
    ):
        probe = position + (1 << bit)
        can_advance = F.try_element_at(splitters, probe) <= F.col("key")
        search_df = search_df.withColumn(
            "passed", F.when(can_advance, probe).otherwise(position)
        )
    # Stop Spark from inlining the join key expression, which would triple in size at every step.
    return with_columns_computed_once(search_df, range=position).drop("passed")


def _compute_range_stats(
    bucketed_df: DataFrame, num_shards: int, limits: _SizeLimits
) -> DataFrame:
    """Compute each range's `shard`, `first_slot`, `overfull` flag and split parameters."""
    size, offset = F.col("bytes"), F.col("before")
    group, member = F.col("key")[0], F.col("key")[1]
    depth = F.when(F.min(group) < F.max(group), 1).when(
        F.min(member) < F.max(member), 2
    )

    def get_shard(doubled_offset: Column) -> Column:
        scaled = doubled_offset.cast("decimal(20,0)") * num_shards
        return F.call_function("div", scaled, F.lit(2 * limits.total)).cast("int")

    spans_shards = get_shard(2 * offset + 1) != get_shard(2 * (offset + size) - 1)
    can_split = (F.col("rows") > 1) & ((F.col("depth") == 1) | (size > limits.group))
    subrange_bytes = F.least(
        F.lit(limits.range), F.when(spans_shards, size / _BOUNDARY_SUBRANGES)
    )
    shard_window = Window.partitionBy("shard").orderBy("range")
    return (
        bucketed_df.groupBy("range")
        .agg(
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            depth.otherwise(3).alias("depth"),
        )
        .withColumn("before", F.sum(size).over(Window.orderBy("range")) - size)
        .withColumn("shard", get_shard(2 * offset + size))
        .withColumn("first_slot", F.sum("rows").over(shard_window) - F.col("rows"))
        .withColumn("overfull", can_split & (spans_shards | (size > 3 * limits.range)))
        .withColumn("part", subrange_bytes)
    )


def _partition_into_ranges(
    keyed_df: DataFrame, num_shards: int, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Split until no range is oversized; return the records with `range`, and the range stats."""
    num_rows, total, max_size = keyed_df.agg(
        F.count("*"), F.sum("size"), F.max("size")
    ).first()
    total = total or 1
    num_ranges = max(num_shards * _RANGES_PER_SHARD, num_rows // _ROWS_PER_RANGE)
    limits = _SizeLimits(
        total, total / num_ranges, max(max_size or 0, tolerance * total / num_shards)
    )

    initial_range = {"range": F.lit(0), "part": F.lit(limits.range), "depth": F.lit(1)}
    pending_df = keyed_df.withColumns(initial_range)
    splitters_df = None
    for iteration in count():
        sampled_df = _sample_splitters(pending_df, iteration)
        if splitters_df is not None:
            sampled_df = sampled_df.union(splitters_df.select(F.explode("splitters")))
        sorted_splitters = F.sort_array(F.collect_set("splitter")).alias("splitters")
        splitters_df = materialize(sampled_df.agg(sorted_splitters), "splitters")
        bucketed_df = _locate(keyed_df, splitters_df)
        ranges_df = materialize(
            _compute_range_stats(bucketed_df, num_shards, limits), "ranges"
        )
        oversized_df = ranges_df.filter("overfull").select("range", "part", "depth")
        if oversized_df.isEmpty():
            return bucketed_df, ranges_df
        pending_df = join_lookup_by_size(bucketed_df, oversized_df, "range")


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    size: Column,
    group: Column,
    member: Column,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `shard` (0 to `num_shards` - 1) and `slot`, the zero-based position within the shard.

    Records are ordered pseudorandomly by the hashes of `group` and then `member`. A group stays in
    one shard unless it exceeds both the largest record and `tolerance` times the mean shard size.
    A shard's total `size` deviates from the mean by at most the greater of these two. Sampling
    only affects how quickly the boundaries converge, so the result is deterministic.

    A null group or member is treated as a regular value, and a size that is null or below 1 counts
    as 1. Duplicate rows get consecutive slots. With fewer records than shards, some shards are
    empty. Existing `shard` and `slot` columns are overwritten, and all others are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.array(
        F.xxhash64(group), F.xxhash64(member), F.monotonically_increasing_id()
    )
    weight = F.greatest(size.cast("long"), F.lit(1))
    keyed_df = rows.select(
        F.struct("*").alias("row"), key.alias("key"), weight.alias("size")
    )
    bucketed_df, ranges_df = _partition_into_ranges(
        materialize(keyed_df, "keys"), num_shards, tolerance
    )

    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("range").orderBy("key"))
        - 1
    )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return (
        join_lookup_by_size(
            bucketed_df, ranges_df.select("range", "shard", "first_slot"), "range"
        )
        .withColumn("slot", slot)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, rows_per_file: int = 200_000
) -> None:
    """Write documents as Parquet to new `shard=<n>` partitions, co-locating identical texts.

    Rows in each file are sorted by slot. Large shards are written by multiple tasks.
    """
    shard_cols = {
        "size": record_bytes(),
        "group": F.col("text"),
        "member": F.col("doc_id"),
    }
    chunk_id = F.floor(F.col("slot") / rows_per_file)
    sharded_df = assign_shards(docs, num_shards, **shard_cols).repartition(
        "shard", chunk_id
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
