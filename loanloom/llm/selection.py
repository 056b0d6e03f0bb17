"""Helpers for lookup joins, stratified sampling and document deduplication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.corpus import row_key
from loanloom.operators.skew import salted_join
from loanloom.sources.scratch import materialize

# Lookup tables up to this many bytes are broadcast to avoid shuffling the document text.
BROADCAST_BYTES_SETTING = "spark.loanloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_OVERSAMPLING_FACTOR = 1.25


def join_lookup_by_size(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table, using a broadcast join if small, else a salted join."""
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    lookup_bytes = lookup_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    if (lookup_bytes or 0) <= int(threshold):
        return df.join(F.broadcast(lookup_df), on, how)
    return salted_join(df, lookup_df, on, how)


def sample_per_class(
    df: DataFrame, counts_df: DataFrame, label: str, rand: Column, size: int
) -> DataFrame:
    """Sample up to `size` rows per class by lowest `rand`, which must be uniform in [0, 1).

    `counts_df` has the `count` of each class to sample, used to prefilter rows before the shuffle.
    """
    joined_df = join_lookup_by_size(
        df.withColumn("draw", rand), counts_df.select(label, "count"), label
    )
    row_number = F.row_number().over(Window.partitionBy(label).orderBy("draw"))
    return (
        joined_df.filter(F.col("draw") * F.col("count") < size * _OVERSAMPLING_FACTOR)
        .withColumn("place", row_number)
        .filter(F.col("place") <= size)
        .select(*df.columns, "place")
    )


def mark_canonical_rows(df: DataFrame, group_col: str) -> DataFrame:
    """Add `keep_id`, `group_size` and a `kept` flag that is true for exactly one row per group.

    The canonical row is the one with the smallest `doc_id`, with nulls ordered last.
    """
    df = materialize(df.withColumn("row", F.monotonically_increasing_id()), "members")
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    groups_df = df.groupBy(group_col).agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    return (
        salted_join(df, groups_df, group_col)
        .withColumn("keep_id", F.col("keeper.doc_id"))
        .withColumn("kept", F.col("row") == F.col("keeper.row"))
        .drop("keeper", "row")
    )


def filter_kept_rows(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Filter documents by the per-row `row_key` and `kept` in `flags_df`, preserving all columns.

    Only keys with a dropped row are joined. At most one row is kept for each id and text pair.
    """
    drop_keys_df = materialize(
        flags_df.groupBy("row_key")
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter(~F.col("all_stay")),
        "losses",
    )
    keyed_df = docs.select(row_key(), F.struct("*").alias("row"))
    result_df = join_lookup_by_size(
        keyed_df, drop_keys_df.select("row_key"), "row_key", "anti"
    )
    duplicate_keys_df = drop_keys_df.filter("one_stays").select("row_key")
    if not duplicate_keys_df.isEmpty():
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        duplicates_df = join_lookup_by_size(
            keyed_df, duplicate_keys_df, "row_key", "semi"
        )
        result_df = result_df.unionByName(
            duplicates_df.groupBy("row_key").agg(canonical_row)
        )
    return result_df.select("row.*")
