"""Infer data quality rules from trusted baseline rows and evaluate them on the remaining rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from loanloom.functions.numbers import sum_counts
from loanloom.operators.ordering import exact_percentiles
from loanloom.operators.reshape import union_with_label
from loanloom.sources.catalog import Database
from loanloom.sources.scratch import materialize

RULES_TABLE = "suggested_rules"

MIN_NON_NULL_PERCENT = 99
MIN_DISTINCT_PERCENT = 95
MAX_ALLOWED_VALUES = 50
RANGE_PERCENTILES = {"low": 1, "high": 99}

_COLUMN_KEY = ["table_name", "column_name"]
_NUMERIC_TYPE = "decimal(38,9)"


def _value_struct(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    text = (
        value if isinstance(field.dataType, StringType) else F.lit(None).cast("string")
    )
    number = value if isinstance(field.dataType, NumericType) else F.lit(None)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        value.isNotNull().alias("filled"),
        text.alias("text"),
        number.try_cast(_NUMERIC_TYPE).alias("number"),
    )


def _value_counts(
    database: Database, baseline_filters: Mapping[str, Column]
) -> DataFrame:
    """Count `baseline` and `trial` rows per string or number; other types as null or non-null."""
    counts_by_table = {}
    is_baseline = F.col("trusted")
    for table, baseline_filter in baseline_filters.items():
        df = database.read(table)
        unpivoted_values = F.inline(F.array(*map(_value_struct, df.schema)))
        counts_by_table[table] = (
            df.select(
                baseline_filter.eqNullSafe(True).alias("trusted"), unpivoted_values
            )
            .groupBy("column_name", "filled", "text", "number")
            .agg(
                F.count_if(is_baseline).alias("baseline"),
                F.count_if(~is_baseline).alias("trial"),
            )
        )
    return union_with_label("table_name", counts_by_table)


def _derive_rules(counts_df: DataFrame) -> DataFrame:
    baseline_df = counts_df.filter("baseline > 0")
    non_null_count = F.col("values")
    distinct_count = F.col("texts")
    stats_df = baseline_df.groupBy(_COLUMN_KEY).agg(
        F.sum("baseline").alias("rows"),
        F.sum(F.when(F.col("filled"), F.col("baseline"))).alias("values"),
        F.count("text").alias("texts"),
    )
    low_cardinality_df = F.broadcast(
        stats_df.filter(distinct_count.between(1, MAX_ALLOWED_VALUES))
    )
    allowed_values = F.sort_array(F.collect_list("text")).alias("allowed")
    numeric_df = baseline_df.filter("number IS NOT NULL").select(
        *_COLUMN_KEY, "number", "baseline"
    )
    ranges_df = exact_percentiles(
        numeric_df.toDF(*_COLUMN_KEY, "value", "frequency"),
        _COLUMN_KEY,
        RANGE_PERCENTILES.values(),
    )
    rules = {
        "not_null": stats_df.filter(
            100 * non_null_count >= MIN_NON_NULL_PERCENT * F.col("rows")
        ),
        "unique": stats_df.filter(
            100 * distinct_count >= MIN_DISTINCT_PERCENT * non_null_count
        ),
        "value_set": baseline_df.join(low_cardinality_df, _COLUMN_KEY, "semi")
        .groupBy(_COLUMN_KEY)
        .agg(allowed_values),
        "range": ranges_df.withColumnsRenamed(
            {f"p{percentile}": bound for bound, percentile in RANGE_PERCENTILES.items()}
        ),
    }
    return union_with_label("rule", rules).select(
        *_COLUMN_KEY, "rule", *RANGE_PERCENTILES, "allowed"
    )


def _evaluate_rules(rules_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    rule, is_not_null = F.col("rule"), F.col("filled")
    is_violation = (
        F.when(rule == "not_null", ~is_not_null)
        .when(rule == "unique", F.col("baseline") + F.col("trial") > 1)
        .when(rule == "value_set", ~F.array_contains("allowed", F.col("text")))
        .otherwise(
            ~F.col("number").between(F.col("low"), F.col("high")).eqNullSafe(True)
        )
    )
    tested_count = F.when(is_not_null | (rule == "not_null"), F.col("trial"))
    # The rules are small enough to broadcast: at most four per column.
    return (
        counts_df.join(F.broadcast(rules_df), _COLUMN_KEY)
        .groupBy(*_COLUMN_KEY, "rule", *RANGE_PERCENTILES)
        .agg(
            sum_counts(tested_count).alias("tested"),
            sum_counts(F.when(is_violation, tested_count)).alias("failed"),
        )
    )


def suggest_rules(
    database: Database,
    baseline_filters: Mapping[str, Column],
    rules_table: str = RULES_TABLE,
) -> DataFrame:
    """Infer and store rules from each table's baseline rows, then evaluate them on the other rows.

    `baseline_filters` maps each table name to the predicate that selects its baseline. Suggests
    `not_null` for columns with almost no nulls, `unique` for nearly unique strings, `value_set`
    for low-cardinality strings, and a `range` excluding the extreme percentiles for numbers.
    """
    counts_df = materialize(_value_counts(database, baseline_filters), "value_counts")
    return _evaluate_rules(
        database.replace(rules_table, _derive_rules(counts_df)), counts_df
    )


def apply_rules(database: Database, rules_table: str = RULES_TABLE) -> DataFrame:
    """Evaluate each stored rule on the current data and return `tested` and `failed` row counts."""
    rules_df = database.read(rules_table)
    tables = [table for (table,) in rules_df.select("table_name").distinct().collect()]
    return _evaluate_rules(
        rules_df,
        _value_counts(database, dict.fromkeys(tables or [rules_table], F.lit(False))),
    )
