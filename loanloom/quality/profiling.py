"""Column-level data profiling for the portfolio tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from loanloom.functions.numbers import ratio
from loanloom.functions.sketches import distinct_sketch, sketch_key
from loanloom.functions.text import ascii_lower
from loanloom.operators.profile import (
    compute_column_metrics,
    columns_of_type,
    metric_for_type,
    row_counts,
    value_frequencies,
)
from loanloom.operators.reshape import union_with_label, top_n_per_group

# The approximate median has a relative rank error of at most 1 / accuracy.
_MEDIAN_ACCURACY = 1_000


def approximate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column in one scan per table, with approximate distinct counts and medians."""

    def estimate_distinct_count(field: StructField) -> Column:
        return F.hll_sketch_estimate(distinct_sketch(sketch_key(F.col(field.name))))

    def estimate_median(value: Column) -> Column:
        return F.percentile_approx(value.cast("double"), 0.5, _MEDIAN_ACCURACY)

    metrics = {
        "min_value": metric_for_type(
            NumericType, lambda value: F.min(value).cast("double")
        ),
        "max_value": metric_for_type(
            NumericType, lambda value: F.max(value).cast("double")
        ),
        "mean": metric_for_type(
            NumericType, lambda value: ratio(F.sum(value), F.count(value))
        ),
        "distinct_estimate": estimate_distinct_count,
        "median_estimate": metric_for_type(NumericType, estimate_median),
    }
    profiles = {
        table: compute_column_metrics(df, **metrics) for table, df in tables.items()
    }
    return union_with_label("table_name", profiles)


def top_text_values(tables: Mapping[str, DataFrame], top_n: int = 10) -> DataFrame:
    """Return the most frequent values of each string column, with exact counts and shares."""
    frequencies = {
        table: value_frequencies(df.select(columns_of_type(df, StringType)), "string")
        for table, df in tables.items()
    }
    group_keys = ["table_name", "column_name"]
    order_by = [F.desc("frequency"), "value"]
    ranked_df = top_n_per_group(
        union_with_label("table_name", frequencies), group_keys, order_by, top_n
    )
    return ranked_df.join(row_counts(tables), "table_name").select(
        *group_keys,
        "rank",
        "value",
        F.col("frequency").alias("row_count"),
        ratio(F.col("frequency"), F.col("row_count")).alias("share"),
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Return exact counts of values in more than `min_share` of the rows, without a full shuffle.

    The first scan finds candidates with `freqItems`, which has no false negatives. The second scan
    counts only those candidates. There are at most 2 / min_share, which bounds the broadcast size.
    """
    keys_df = df.select(F.col(column).alias("key"))
    freq_items_df = keys_df.stat.freqItems(["key"], min_share / 2)
    candidates_df = freq_items_df.select(F.explode("key_freqItems").alias("key_value"))
    counts_df = (
        keys_df.join(F.broadcast(candidates_df), F.col("key") == F.col("key_value"))
        .groupBy(F.lit(column).alias("key_column"), "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("table_rows", df.agg(F.count("*")).scalar())
    )
    return counts_df.filter(F.col("estimated_rows") > F.col("table_rows") * min_share)


def audit_spellings(
    df: DataFrame, column: str, canonical_values: Sequence[str]
) -> DataFrame:
    """Count each spelling in a status column and flag which literal comparisons match it."""
    spelling = F.col("spelling")
    canonical = F.col("canonical")
    normalized = ascii_lower(F.trim(spelling))
    comparisons = {
        "matches_title": spelling == canonical,
        "matches_upper": spelling == F.upper(canonical),
        "matches_any_case": ascii_lower(spelling) == F.lower(canonical),
    }
    return (
        df.groupBy(F.lit(column).alias("column_name"), F.col(column).alias("spelling"))
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "canonical",
            F.coalesce(*[F.when(normalized == v.lower(), v) for v in canonical_values]),
        )
        .withColumns(
            {
                name: canonical.isNotNull() & matches
                for name, matches in comparisons.items()
            }
        )
    )
