"""Column profiling for arbitrary tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from loanloom.functions.numbers import sum_counts, ratio
from loanloom.operators.ordering import exact_percentiles
from loanloom.operators.reshape import union_with_label, union_all

# Builds the aggregate expression for one metric of a column.
ColumnMetric = Callable[[StructField], Column]


def metric_for_type(
    dtype: type[DataType], aggregate: Callable[[Column], Column]
) -> ColumnMetric:
    """Build a metric that applies to columns of the given type and is null for all others."""

    def metric(field: StructField) -> Column:
        return (
            aggregate(F.col(field.name))
            if isinstance(field.dataType, dtype)
            else F.lit(None)
        )

    return metric


def columns_of_type(rows: DataFrame, dtype: type[DataType]) -> list[str]:
    """Return the names of the columns of the given type."""
    return [field.name for field in rows.schema if isinstance(field.dataType, dtype)]


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label("table_name", counts)


def compute_column_metrics(rows: DataFrame, **metrics: ColumnMetric) -> DataFrame:
    """Compute `row_count`, `null_count` and the given metrics in one scan, one row per column."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
            *[metric(field).alias(name) for name, metric in metrics.items()],
        )
        for field in rows.schema
    ]
    return rows.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def value_frequencies(rows: DataFrame, dtype: DataType | str) -> DataFrame:
    """Return the `frequency` of each non-null `value` per `column_name`, cast to `dtype` first."""
    cast_df = rows.select([F.col(name).cast(dtype) for name in rows.columns])
    values = cast_df.unpivot([], cast_df.columns, "column_name", "value").filter(
        "value IS NOT NULL"
    )
    return values.groupBy("column_name", "value").agg(F.count("*").alias("frequency"))


def exact_profile(rows: DataFrame) -> DataFrame:
    """Compute each column's null and distinct counts, min, max, mean, stddev and exact quartiles."""
    numeric_columns = columns_of_type(rows, NumericType)
    other_columns = [name for name in rows.columns if name not in numeric_columns]

    def numeric_metric(aggregate: Callable[[Column], Column]) -> ColumnMetric:
        return metric_for_type(
            NumericType, lambda value: aggregate(value.cast("double"))
        )

    metrics = compute_column_metrics(
        rows,
        min_text=metric_for_type(StringType, F.min),
        max_text=metric_for_type(StringType, F.max),
        min_value=numeric_metric(F.min),
        max_value=numeric_metric(F.max),
        mean=numeric_metric(F.avg),
        stddev=numeric_metric(F.stddev_samp),
    )
    quartiles = {"q1": 25, "median": 50, "q3": 75}
    distributions = []
    if numeric_columns:
        frequencies = value_frequencies(rows.select(numeric_columns), "double")
        distributions.append(
            exact_percentiles(frequencies, ["column_name"], quartiles.values())
        )
    if other_columns:
        distinct = value_frequencies(rows.select(other_columns), "string").groupBy(
            "column_name"
        )
        null_quartiles = [
            F.lit(None).alias(f"p{percentile}") for percentile in quartiles.values()
        ]
        distributions.append(
            distinct.agg(F.count("*").alias("distinct_count"), *null_quartiles)
        )
    return metrics.join(union_all(distributions), "column_name", "left").select(
        "column_name",
        "row_count",
        "null_count",
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
        *[F.col(name).cast("string") for name in ("min_text", "max_text")],
        *[
            F.col(name).cast("double")
            for name in ("min_value", "max_value", "mean", "stddev")
        ],
        *[
            F.col(f"p{percentile}").cast("double").alias(name)
            for name, percentile in quartiles.items()
        ],
    )


def count_rule_results(
    rows: DataFrame, rules: Mapping[str, Column], weight: Column | int = 1
) -> DataFrame:
    """Count in one scan how many rows pass (true), fail (false) or skip (null) each rule."""
    results = rows.select(
        F.lit(weight).alias("_weight"),
        *[check.alias(rule) for rule, check in rules.items()],
    )

    def count_where(condition: Column) -> Column:
        return sum_counts(F.when(condition, F.col("_weight")))

    aggregates = [
        F.struct(
            F.lit(rule).alias("rule"),
            count_where(F.col(rule)).alias("passed"),
            count_where(~F.col(rule)).alias("failed"),
            count_where(F.col(rule).isNull()).alias("skipped"),
        )
        for rule in rules
    ]
    counts = results.agg(F.array(*aggregates).alias("rules")).select(F.inline("rules"))
    evaluated_count = F.col("passed") + F.col("failed")
    return counts.withColumn("pass_ratio", ratio(F.col("passed"), evaluated_count))
