"""Detect duplicate customers by exact birth date and fuzzy name matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.text import ascii_lower
from loanloom.operators.loans import filter_not_null
from loanloom.operators.skew import lookup_join, many_to_many_join
from loanloom.sources.scratch import materialize

_NAME_SEGMENTS = 32


def _build_blocking_keys(names: DataFrame) -> DataFrame:
    """Build blocking keys by hashing the birth date and the name with each segment removed in turn.

    Keys are built for both the name's length and that length minus one, to cover insertions and
    deletions. Names one edit apart match before and after the segment containing the edit. The
    segment count is capped, so long names get wider segments and the cost is linear in name length.
    """
    name = F.col("name")
    length = F.col("length")
    start = F.col("start")
    width = F.ceil(length / _NAME_SEGMENTS).cast("int")
    affixes = F.left(name, start), F.right(
        name, F.greatest(length - start - width, F.lit(0))
    )
    return (
        names.withColumn("shortened", F.explode(F.lit([False, True])))
        .withColumn("length", F.length(name) - F.col("shortened").cast("int"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - 1, width)))
        .select(
            F.xxhash64("date_of_birth", length, start, *affixes).alias("form"),
            "key",
            "shortened",
        )
    )


def _find_candidate_pairs(customers: DataFrame) -> DataFrame:
    """Return candidate (`key`, `other_key`) pairs, with no false negatives.

    Each blocking key (`form`) covers only a few distinct names, however many customers share a
    birth date, and only two hashes per blocking key row are shuffled. The blocking keys must not be
    broadcast: Spark's size estimate ignores that each name explodes into dozens of them.
    """
    left_df = _build_blocking_keys(
        customers.select("key", "date_of_birth", "name").distinct()
    )
    right_df = left_df.filter("NOT shortened").select(
        "form", F.col("key").alias("other_key")
    )
    fuzzy_pairs = left_df.join(right_df.hint("merge"), "form").filter(
        "shortened OR key < other_key"
    )
    exact_pairs = (
        customers.groupBy("key").count().filter("count > 1").select("key", "key")
    )
    return fuzzy_pairs.select("key", "other_key").distinct().union(exact_pairs)


def _bounded_edit_distance(name: Column, other: Column) -> Column:
    """Return 0 for equal names, 1 for names one edit apart, and null otherwise.

    Spark's `levenshtein` takes quadratic time even with a threshold. Instead, binary search for the
    common prefix length, then check that the suffixes after the first difference match.
    """

    def extend_prefix(acc: Column, bit: Column) -> Column:
        next_len = acc + F.pow(2, bit).cast("int")
        return F.when(
            F.left(name, next_len) == F.left(other, next_len), next_len
        ).otherwise(acc)

    max_len = F.greatest(F.length(name), F.length(other))
    prefix_len = F.aggregate(
        F.sequence(F.floor(F.log2(max_len)), F.lit(0)), F.lit(0), extend_prefix
    )
    same_suffix = F.right(name, max_len - prefix_len - 1) == F.right(
        other, max_len - prefix_len - 1
    )
    similar_length = F.abs(F.length(name) - F.length(other)) <= 1
    return F.when(name == other, 0).when(similar_length & same_suffix, 1)


def find_duplicate_pairs(customers: DataFrame) -> DataFrame:
    """Return customer ID pairs with the same birth date and names at most one edit apart.

    Name comparison ignores ASCII case.
    """
    first_name = F.trim("first_name")
    last_name = F.trim("last_name")
    name = ascii_lower(F.concat(first_name, F.lit(" "), last_name)).alias("name")
    normalised_df = (
        filter_not_null(customers, "customer_id", "date_of_birth")
        .filter((first_name != "") & (last_name != ""))
        .select("customer_id", "date_of_birth", name)
        .distinct()
        .withColumn("key", F.xxhash64("date_of_birth", "name"))
    )
    # Use sort-merge joins here too: customer rows need far more memory than their compressed file
    # size suggests, so they are unsafe to broadcast.
    candidates_df = lookup_join(
        normalised_df.hint("merge"), _find_candidate_pairs(normalised_df), "key"
    )
    right_df = normalised_df.toDF(
        "other_id", "other_birth", "other_name", "other_key"
    ).hint("merge")
    return (
        many_to_many_join(materialize(candidates_df, "suspects"), right_df, "other_key")
        .filter(F.col("date_of_birth") == F.col("other_birth"))
        .withColumn(
            "distance", _bounded_edit_distance(F.col("name"), F.col("other_name"))
        )
        .filter(
            (F.col("customer_id") != F.col("other_id")) & F.col("distance").isNotNull()
        )
        .groupBy(
            F.least("customer_id", "other_id").alias("customer_a"),
            F.greatest("customer_id", "other_id").alias("customer_b"),
        )
        .agg(F.min("distance").alias("name_distance"))
    )
