"""Running totals and exact quantiles over groups of any size."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.numbers import ceil_divide
from loanloom.sources.scratch import materialize


def with_running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add each measure's running total within its group, and `<measure>_total` for the group.

    A plain window would sort each group in one task. Instead, rows are range-partitioned, a window
    runs within each partition, and groups that span partitions add the other partitions' subtotals.
    `order` must not have ties within a group, and measures must not be null.
    """
    partitioned = rows.repartitionByRange(*groups, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    if not groups:
        partitioned = partitioned.withColumn("_everything", F.lit(0))
        groups = ["_everything"]
    # Range bounds are sampled, so materialize to ensure both branches see the same partitions.
    partitioned = materialize(partitioned, "ranges")
    group_key = F.struct(*groups)

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(group_key.alias("_group"), "_range")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            "_group",
            "_range",
            F.count("*").over(group_window).alias("_spans"),
            F.struct(
                [F.sum(n).over(preceding_window).alias(n) for n in measures]
            ).alias("_earlier"),
            F.struct([F.sum(n).over(group_window).alias(n) for n in measures]).alias(
                "_whole"
            ),
        )
        .filter(F.col("_spans") > 1)
    )

    range_window = Window.partitionBy(*groups, "_range").orderBy(*order)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name, measure in measures.items():
        running = F.sum(measure).over(running_window) + F.coalesce(
            f"_earlier.{name}", F.lit(0)
        )
        total = F.coalesce(f"_whole.{name}", F.sum(measure).over(unbounded_window))
        totals += [running.alias(name), total.alias(f"{name}_total")]
    # Only a range's first and last groups can span ranges, so each has at most two offset rows.
    keyed = partitioned.withColumn("_group", group_key)
    joined = keyed.join(F.broadcast(offsets), ["_group", "_range"], "left")
    return joined.select(*rows.columns, *totals)


def exact_percentiles(
    frequencies: DataFrame, groups: Sequence[str], percentiles: Iterable[int]
) -> DataFrame:
    """Compute percentiles per group from one row per distinct non-null `value` and its `frequency`.

    Returns `value_count`, `distinct_count` and a column `p<percentile>` for each percentile: the
    value at position ceil(percentile * value_count / 100), without interpolation.
    """
    cumulative = with_running_totals(
        frequencies, groups, ["value"], reached=F.col("frequency")
    )

    def get_percentile_value(percentile: int) -> Column:
        position = ceil_divide(F.col("reached_total") * percentile, 100)
        return F.min(F.when(F.col("reached") >= position, F.col("value")))

    return cumulative.groupBy(*groups).agg(
        F.sum("frequency").alias("value_count"),
        F.count("*").alias("distinct_count"),
        *[
            get_percentile_value(percentile).alias(f"p{percentile}")
            for percentile in percentiles
        ],
    )
