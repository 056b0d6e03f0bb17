"""Row-level table reconciliation with duplicate counting and null-safe equality."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.reshape import union_all


class ReconciliationError(RuntimeError):
    """Raised when a job's output table doesn't match the expected rows."""


def count_row_occurrences(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct row with one occurrence count column per table. Schemas must match.

    This takes one shuffle for any number of tables, and duplicates are aggregated map-side.
    """
    columns = next(iter(tables.values())).columns
    tagged = union_all(
        df.select(*columns, F.lit(i).alias("_side"))
        for i, df in enumerate(tables.values())
    )
    counts = [
        F.count_if(F.col("_side") == i).alias(name) for i, name in enumerate(tables)
    ]
    return tagged.groupBy(columns).agg(*counts)


def row_hash(df: DataFrame, *seed: Column) -> Column:
    """Hash all columns of a row. Different seeds produce independent hashes."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in df.columns for expr in (F.col(name), F.col(name).isNull())
    ]
    return F.xxhash64(*seed, *hash_inputs)


def checksum(df: DataFrame, *seed: Column) -> Column:
    """Return an aggregate checksum that is independent of row order and partitioning."""
    return F.coalesce(F.sum(row_hash(df, *seed).cast("decimal(28,0)")), F.lit(0))


def table_checksum(df: DataFrame) -> Column:
    """Aggregate the row count and two independent checksums for testing table equality."""
    return F.array(F.count("*"), checksum(df), checksum(df, F.lit(1)))
