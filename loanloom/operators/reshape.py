"""Common DataFrame reshaping helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Product and channel catalogues are maintained by hand; exceeding this indicates the wrong table.
MAX_CATALOGUE_ENTRIES = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's name as a new first column."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream steps can reuse them without re-evaluation.

    Spark inlines an ordinary column's expression into every filter that references it. A generator
    prevents this, even if it produces only one row.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`, using partial aggregation before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_last")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(rows.columns)


def top_n_per_group(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group by `order`, numbered in a `rank` column.

    Spark optimises this pattern into a per-task limit, so at most `count` rows per task and group
    are shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= count)


def share_of_group(value: str, *groups: str) -> Column:
    """Return a summary row's fraction of its group total, or null if the total is 0."""
    total = F.sum(value).over(Window.partitionBy(*groups))
    return F.try_divide(F.col(value).cast("double"), total.cast("double"))


def catalogue_entries(catalogue: DataFrame, entry: Column | str) -> Column:
    """Return a scalar subquery holding a catalogue's distinct entries as a sorted array.

    The array is sent to every task, so the job fails if it exceeds `MAX_CATALOGUE_ENTRIES`.
    """
    entries = (
        catalogue.select(entry)
        .toDF("entry")
        .distinct()
        .limit(MAX_CATALOGUE_ENTRIES + 1)
    )
    size_error = F.raise_error(
        f"a catalogue may hold at most {MAX_CATALOGUE_ENTRIES} entries"
    )
    sorted_entries = F.when(F.count("*") > MAX_CATALOGUE_ENTRIES, size_error).otherwise(
        F.sort_array(F.collect_list("entry"))
    )
    return entries.agg(sorted_entries).scalar()
