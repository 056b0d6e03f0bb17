"""Infer join keys from column values for tables without declared keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanloom.functions.numbers import ratio
from loanloom.operators.profile import columns_of_type
from loanloom.operators.reshape import union_with_label

# Minimum containment and parent uniqueness, in tenths, for a column to qualify as a foreign key.
FOREIGN_KEY_MIN_MATCH_TENTHS = 9

_DIGEST_LENGTH = 64


def _unpivot_text_columns(df: DataFrame) -> DataFrame:
    """Unpivot string columns, dropping nulls and replacing long values with their SHA-256 digest."""
    unpivoted_df = df.unpivot(
        [], columns_of_type(df, StringType), "column_name", "value"
    )
    short_value = F.when(F.octet_length("value") < _DIGEST_LENGTH, F.col("value"))
    return unpivoted_df.filter("value IS NOT NULL").withColumn(
        "value", F.coalesce(short_value, F.sha2("value", 256))
    )


def find_column_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every ordered pair of string columns from different tables that share a value.

    Each pair includes distinct and shared value counts, the join cardinality, and whether the
    child is a likely foreign key to the parent. All columns are grouped by value together, with
    at most one entry per column for each value, so no join is executed.
    """
    values_df = union_with_label(
        "table_name", {name: _unpivot_text_columns(df) for name, df in tables.items()}
    )
    column_frequency = F.struct(
        F.struct("table_name", "column_name").alias("column"), "count"
    )
    join_rows_per_value = F.col("child.count").cast("decimal(17,0)") * F.col(
        "parent.count"
    )
    pairs_df = (
        values_df.groupBy("value", "table_name", "column_name")
        .count()
        .groupBy("value")
        .agg(F.collect_list(column_frequency).alias("holders"))
        .withColumn("child", F.explode("holders"))
        .withColumn("parent", F.explode("holders"))
        .groupBy(
            F.col("child.column").alias("of_child"),
            F.col("parent.column").alias("of_parent"),
        )
        .agg(
            F.count("*").alias("shared_values"),
            F.sum(join_rows_per_value).alias("join_rows"),
            F.sum("parent.count").alias("parent_rows"),
        )
    )

    def get_column_metric(metric: str, side: str) -> Column:
        """Look up a column's metric from the row that pairs the column with itself."""
        self_pair_metric = F.when(
            F.col("of_child") == F.col("of_parent"), F.col(metric)
        )
        return F.max(self_pair_metric).over(Window.partitionBy(f"of_{side}"))

    distinct_counts = {
        f"{side}_values": get_column_metric("shared_values", side)
        for side in ("child", "parent")
    }
    ratios = {
        "containment": (F.col("shared_values"), F.col("child_values")),
        "parent_uniqueness": (F.col("parent_values"), F.col("parent_rows")),
    }
    is_contained, is_unique = (
        10 * count >= FOREIGN_KEY_MIN_MATCH_TENTHS * total
        for count, total in ratios.values()
    )
    name_columns = [
        F.col(f"of_{side}.{level}_name").alias(f"{side}_{level}")
        for side in ("child", "parent")
        for level in ("table", "column")
    ]
    return (
        pairs_df.withColumns(
            {
                **distinct_counts,
                "parent_rows": get_column_metric("parent_rows", "parent"),
            }
        )
        .filter(F.col("of_child.table_name") != F.col("of_parent.table_name"))
        .withColumns({name: ratio(*operands) for name, operands in ratios.items()})
        .withColumn("is_foreign_key", is_contained & is_unique)
        .select(
            *name_columns,
            *distinct_counts,
            "shared_values",
            "join_rows",
            *ratios,
            "is_foreign_key",
        )
    )
