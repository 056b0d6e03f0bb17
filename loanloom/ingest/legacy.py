"""Rebuild the legacy warehouse from delivered CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loanloom import layouts
from loanloom.ingest.records import parse_legacy_records
from loanloom.operators.profile import (
    compute_column_metrics,
    metric_for_type,
    value_frequencies,
)
from loanloom.operators.reshape import union_with_label
from loanloom.session import run_concurrently
from loanloom.sources.catalog import Database
from loanloom.sources.deliveries import data_lines, read_deliveries
from loanloom.sources.scratch import unique_name


def load_legacy_warehouse(
    spark: SparkSession,
    input_folder: str,
    database_name: str,
    location: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the three legacy tables from a delivery folder and return the written tables.

    The database is created if it doesn't exist. Each table is loaded through a typed staging view,
    which doesn't copy the data and is dropped afterwards.
    """
    database = Database.open(spark, database_name, location)
    lines = data_lines(read_deliveries(spark, input_folder, "legacy_csv_lines"))

    def load_table(table: str) -> DataFrame:
        staging_view = unique_name(f"staging_{table}")
        parse_legacy_records(lines, table).select(
            layouts.LEGACY_SCHEMAS[table].names
        ).createTempView(staging_view)
        try:
            return database.replace(table, spark.table(staging_view))
        finally:
            spark.catalog.dropTempView(staging_view)

    tables = run_concurrently(spark, layouts.LEGACY_SCHEMAS, load_table)
    missing_tables = set(tables) - set(database.tables())
    if missing_tables:
        raise RuntimeError(
            f"{database_name} doesn't list the loaded tables {sorted(missing_tables)}"
        )
    return tables


def profile_loaded_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count, distinct count and numeric total for every column."""
    sum_metric = metric_for_type(
        NumericType, lambda col: F.sum(col).cast(layouts.MONEY_TOTAL)
    )
    profiles = {
        table: compute_column_metrics(df, total=sum_metric)
        for table, df in tables.items()
    }
    frequencies = {
        table: value_frequencies(df, "string") for table, df in tables.items()
    }
    join_keys = ["table_name", "column_name"]
    distinct_counts = (
        union_with_label("table_name", frequencies).groupBy(join_keys).count()
    )
    return (
        union_with_label("table_name", profiles)
        .join(distinct_counts, join_keys, "left")
        .select(
            *join_keys,
            "row_count",
            "null_count",
            F.coalesce("count", F.lit(0)).alias("distinct_count"),
            F.col("total").cast(layouts.MONEY_TOTAL),
        )
    )
