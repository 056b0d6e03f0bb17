"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer ID
(the `name` column). Adjacent IDs are then paired and assigned new IDs the same way, level by level,
until each document has one. IDs come from comparing actual values, so different texts never
collide; hashes only determine partitioning. Texts are shuffled once, and later levels shuffle only
integers.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.corpus import row_key, uniform
from loanloom.llm.selection import mark_canonical_rows, filter_kept_rows
from loanloom.operators.reshape import union_all
from loanloom.operators.skew import lookup_join
from loanloom.sources.scratch import materialize

BLOCK_BYTES = 2048

# Sample this many documents per partition. Values that reach the threshold would skew their task.
_SAMPLE_PER_PARTITION = 40
_HOT_KEY_SAMPLE_THRESHOLD = 10
_MAX_HOT_KEYS = 10_000
_BUCKETS_PER_PARTITION = 64

_TEXT_KEY_COLUMNS = ["row_key", "digest"]


def collapse_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. Null becomes an empty string."""
    # Single spaces are left unmatched, which saves a replacement per word.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\s(?:\s+|(?<! ))", " ")


def _split_into_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Explode each text into `width` rows, each holding one block's `position` and `value`."""
    content = F.col("content")
    num_blocks = F.greatest(F.ceil(F.length(content) / size), F.lit(1)).cast("int")
    block = F.substring(content, F.col("position") * size + 1, size)
    return (
        docs.select(
            "row_key", collapse_spaces(F.col("text")).cast("binary").alias("content")
        )
        .withColumns({"digest": F.unhex(F.sha2(content, 256)), "width": num_blocks})
        .withColumn(
            "position", F.explode_outer(F.sequence(F.lit(0), F.col("width") - 1))
        )
        .select(*_TEXT_KEY_COLUMNS, "width", "position", block.alias("value"))
    )


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Pair adjacent IDs into one `value`. An unpaired last ID is padded with 0, never a valid ID."""
    halved_columns = {
        "width": F.shiftright(F.col("width") + 1, 1),
        "position": F.shiftright("position", 1),
    }
    left, right = (
        F.max(F.when(F.col("side") == side, F.col("name"))) for side in (0, 1)
    )
    pair = F.struct(left.alias("left"), F.coalesce(right, F.lit(0)).alias("right"))
    with_side_df = names.withColumns({"side": F.col("position") % 2, **halved_columns})
    return with_side_df.groupBy(*_TEXT_KEY_COLUMNS, "width", "position").agg(
        pair.alias("value")
    )


def _assign_hot_key_ids(sample_df: DataFrame) -> DataFrame:
    """Assign negative IDs, in sorted order, to a capped number of the most frequent values."""
    return (
        sample_df.groupBy("value")
        .count()
        .filter(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
        .orderBy(F.desc("count"), "value")
        .limit(_MAX_HOT_KEYS)
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
        .select(F.posexplode("values").alias("rank", "value"))
        .select("value", (-1 - F.col("rank")).cast("long").alias("known"))
    )


def _assign_value_ids(
    df: DataFrame, num_docs: int, to_values: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace each value from the `num_docs` documents in `df` with an ID (`name`) and materialize.

    Hot keys get their IDs up front from a sample and are then spread across tasks, so duplicates
    don't cause skew. Sampling only affects where an ID is assigned, not which values are equal.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    sample_df = df.filter(
        uniform("row_key") * num_docs < num_partitions * _SAMPLE_PER_PARTITION
    )
    hot_keys_df = F.broadcast(_assign_hot_key_ids(to_values(sample_df)))

    needs_id = F.col("known").isNull()
    bucket_hash = F.when(needs_id, F.xxhash64("value")).otherwise(
        F.xxhash64("row_key", "position")
    )
    rank = (
        F.dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("long")
    )
    value_id = F.coalesce("known", rank * num_buckets + F.col("bucket"))
    ids_df = (
        to_values(df)
        .join(hot_keys_df, "value", "left")
        .withColumn("bucket", F.pmod(bucket_hash, F.lit(num_buckets)))
        .withColumn("value", F.when(needs_id, F.col("value")))
        .select(*_TEXT_KEY_COLUMNS, "width", "position", value_id.alias("name"))
    )
    return materialize(ids_df, "names")


def compute_text_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's `row_key`, SHA-256 `digest`, and an `identity` shared only by equal texts.

    An identity is a text's final ID and the level that produced it. It is valid within one run only.
    """
    if block_bytes < 1:
        raise ValueError("a block must hold at least one byte")

    def select_resolved(names: DataFrame, level: int) -> DataFrame:
        identity = F.struct(F.lit(level).alias("level"), "name")
        return names.filter("width = 1").select(
            *_TEXT_KEY_COLUMNS, identity.alias("identity")
        )

    keyed_df = docs.select(row_key(), "text")
    ids_df = block_ids_df = _assign_value_ids(
        keyed_df, docs.count(), partial(_split_into_blocks, size=block_bytes)
    )
    resolved_dfs = []
    for level in count(1):
        unresolved_df = ids_df.filter("width > 1")
        num_docs = unresolved_df.filter("position = 0").count()
        if not num_docs:
            break
        ids_df = _assign_value_ids(unresolved_df, num_docs, _pair_adjacent_ids)
        resolved_dfs.append(select_resolved(ids_df, level))
    if not resolved_dfs:
        return select_resolved(block_ids_df, 0)
    # Pairing collapses duplicate rows, so join the identities back to restore them.
    multi_block_df = block_ids_df.filter("width > 1 AND position = 0").select(
        _TEXT_KEY_COLUMNS
    )
    return select_resolved(block_ids_df, 0).unionByName(
        lookup_join(multi_block_df, union_all(resolved_dfs), _TEXT_KEY_COLUMNS)
    )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose full texts are equal after `collapse_spaces`.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the collapsed text) and
    `row_key` for every row. The row with the smallest ID is kept, with nulls ordered last. Duplicate
    rows all count toward the group size, but only one is kept. Null text is treated as empty. Other
    columns are ignored, and empty input returns no rows.
    """
    identities_df = compute_text_identities(docs, block_bytes).withColumn(
        "doc_id", F.col("row_key.doc_id")
    )
    checksum = F.lower(F.hex("digest")).alias("text_sha256")
    groups_df = mark_canonical_rows(identities_df, "identity")
    return groups_df.select(
        "doc_id", "keep_id", "group_size", "kept", checksum, "row_key"
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, block_bytes))
