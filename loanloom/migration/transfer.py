"""Copy the main tables between any two systems and verify each copy by checksum."""

from collections.abc import Mapping, Sequence
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from loanloom import layouts
from loanloom.functions.numbers import sum_columns, sum_counts, null_cells
from loanloom.migration.warehouse import amount_column
from loanloom.operators.compare import ReconciliationError, table_checksum
from loanloom.operators.profile import columns_of_type
from loanloom.operators.reshape import union_with_label
from loanloom.session import run_concurrently
from loanloom.sources.systems import System


def _control_totals(table: str, df: DataFrame) -> dict[str, Column]:
    """Build the aggregate expressions for a table's control totals."""
    string_cols, date_cols = (
        columns_of_type(df, data_type) for data_type in (StringType, DateType)
    )
    empty_cells = sum_columns(
        F.col(name).eqNullSafe("").cast("int") for name in string_cols
    )
    text_length = sum_columns(
        F.zeroifnull(F.length(name)).cast("long") for name in string_cols
    )
    return {
        "row_count": F.count("*"),
        "null_cells": sum_counts(null_cells(df.columns)),
        "empty_cells": sum_counts(empty_cells),
        "text_length": sum_counts(text_length),
        "amount_total": F.sum(amount_column(table)),
        "first_date": F.min(F.array_min(F.array(*date_cols))),
        "last_date": F.max(F.array_max(F.array(*date_cols))),
    }


def _summary_aggregates(
    df: DataFrame, control_totals: Mapping[str, Column]
) -> list[Column]:
    """Build the `checksum` aggregate, plus the totals cast to string to avoid calendar rebasing."""
    string_exprs = [
        expr.cast("string").alias(name) for name, expr in control_totals.items()
    ]
    return [table_checksum(df).alias("checksum"), *string_exprs]


def _collect_summary(df: DataFrame, agg_exprs: Sequence[Column]) -> dict:
    return df.agg(*agg_exprs).first().asDict()


def _copy_table(
    table: str, df: DataFrame, target: System, agg_exprs: Sequence[Column]
) -> tuple[dict, DataFrame]:
    """Overwrite the target table and return the input's summary and the copy as read back."""
    if not target.is_files():
        # A connector may run the plan more than once, or where Spark can't observe it.
        return _collect_summary(df, agg_exprs), target.overwrite(table, df)
    observation = Observation()
    copied_df = target.overwrite(table, df.observe(observation, *agg_exprs))
    return observation.get, copied_df


def _to_dataframe(
    spark: SparkSession, summary: Mapping[str, str], schema: StructType
) -> DataFrame:
    columns = {name: pa.array([summary[name]], pa.string()) for name in schema.names}
    return layouts.conform_to_schema(spark.createDataFrame(pa.table(columns)), schema)


def transfer_warehouse(
    spark: SparkSession, source: System, stages: Mapping[str, System]
) -> DataFrame:
    """Overwrite the three tables in each stage from the previous stage, and return control totals.

    Totals are computed per `table_name` and `stage` on the data read back. The job fails at the
    first copy that doesn't match the source exactly. When the next stage is file-based, a stage is
    validated by the same scan that copies it, so the stage after a failed one is also overwritten.
    """
    systems = [source, *stages.values()]
    if len({system.places() for system in systems}) < len(systems):
        raise ValueError("a copy would overwrite the tables that it comes from")
    first_system, *downstream_systems = stages.values()

    def transfer_table(table: str) -> DataFrame:
        df = source.read(spark, table, layouts.LOAN_BOOK_SCHEMAS[table])
        totals_by_stage = {}
        control_totals = _control_totals(table, df)
        schema = df.agg(*control_totals.values()).toDF(*control_totals).schema
        agg_exprs = _summary_aggregates(df, control_totals)
        expected, df = _copy_table(table, df, first_system, _summary_aggregates(df, {}))
        for stage, next_system in zip_longest(stages, downstream_systems):
            if next_system is None:
                actual = _collect_summary(df, agg_exprs)
            else:
                actual, df = _copy_table(table, df, next_system, agg_exprs)
            if actual["checksum"] != expected["checksum"]:
                raise ReconciliationError(
                    f"{table} has changed on its way to the stage {stage}"
                )
            totals_by_stage[stage] = _to_dataframe(spark, actual, schema)
        return union_with_label("stage", totals_by_stage)

    return union_with_label(
        "table_name", run_concurrently(spark, layouts.LOAN_BOOK_SCHEMAS, transfer_table)
    )
