"""Incrementally load legacy deliveries into the migrated warehouse, appending each exactly once.

A delivery is one table's lines for one UTC day. A managed table has one partition per delivery,
plus a null-day partition for its initial load, so its partitions track which deliveries are loaded.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.functions.dates import utc_day
from loanloom.ingest.records import parse_legacy_records
from loanloom.migration.warehouse import amount_column, managed_name
from loanloom.operators.loans import filter_not_null
from loanloom.operators.reshape import union_with_label, union_all
from loanloom.session import run_concurrently
from loanloom.sources import folders
from loanloom.sources.catalog import Database
from loanloom.sources.deliveries import data_lines

DELIVERY_DAY_COLUMN = "delivery_day"


def _land_deliveries(
    database: Database, table: str, deliveries_df: DataFrame, folder: str
) -> DataFrame:
    """Write each delivery to its partition, and return all landed rows from the external table."""
    writer = deliveries_df.hint("rebalance", DELIVERY_DAY_COLUMN).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").partitionBy(DELIVERY_DAY_COLUMN).parquet(folder)
    pattern = f"{folder}/{DELIVERY_DAY_COLUMN}=*"
    if not folders.glob_exists(database.spark, pattern):
        return deliveries_df.limit(0)
    delivery_day = F.regexp_extract(
        "_metadata.file_path", rf"/{DELIVERY_DAY_COLUMN}=([\d-]+)/[^/]+$", 1
    ).cast("date")
    return database.register(table, pattern, layouts.LEGACY_SCHEMAS[table]).withColumn(
        DELIVERY_DAY_COLUMN, delivery_day
    )


def _cumulative_table_stats(
    table: str, external_df: DataFrame, managed_df: DataFrame
) -> DataFrame:
    """Compute running totals for the external and managed tables as of each delivery."""
    key = layouts.PRIMARY_KEYS[table]
    first_seen_df = (
        filter_not_null(managed_df, key)
        .groupBy(key)
        .agg(
            F.min(F.struct(DELIVERY_DAY_COLUMN))[DELIVERY_DAY_COLUMN].alias(
                DELIVERY_DAY_COLUMN
            )
        )
    )
    increment_dfs = [
        external_df.groupBy(DELIVERY_DAY_COLUMN).agg(F.count("*").alias("landed")),
        managed_df.groupBy(DELIVERY_DAY_COLUMN).agg(
            F.count("*").alias("rows"), F.sum(amount_column(table)).alias("amount")
        ),
        first_seen_df.groupBy(DELIVERY_DAY_COLUMN).agg(F.count("*").alias("ids")),
    ]
    daily_df = union_all(increment_dfs)
    daily_df = daily_df.groupBy(DELIVERY_DAY_COLUMN).agg(
        *[F.sum(name).alias(name) for name in daily_df.columns[1:]]
    )
    cumulative_window = Window.orderBy(DELIVERY_DAY_COLUMN)
    totals_df = daily_df.select(
        DELIVERY_DAY_COLUMN,
        F.col("rows").alias("appended_rows"),
        F.sum("landed").over(cumulative_window).alias("external_rows"),
        F.sum("rows").over(cumulative_window).alias("managed_rows"),
        F.zeroifnull(F.sum("ids").over(cumulative_window)).alias("managed_ids"),
        F.sum("amount").over(cumulative_window).alias("amount_total"),
    )
    return filter_not_null(totals_df, DELIVERY_DAY_COLUMN, "appended_rows")


def append_deliveries(
    database: Database,
    initial_tables: Mapping[str, DataFrame],
    lines_df: DataFrame,
    landing_folder: str,
) -> DataFrame:
    """Land and append new deliveries, and return cumulative table statistics after each.

    A missing managed table is created from `initial_tables`. Days already loaded into a table are
    skipped on later runs, so submit a day only after all its files have arrived.
    """

    def append_to_table(table: str) -> DataFrame:
        managed_table = managed_name(table)
        if managed_table not in database.tables():
            initial_df = layouts.conform_to_schema(
                initial_tables[table], layouts.MANAGED[table]
            )
            database.replace(
                managed_table,
                initial_df.withColumn(DELIVERY_DAY_COLUMN, F.lit(None).cast("date")),
                [DELIVERY_DAY_COLUMN],
            )
        is_new = (
            ~F.col(DELIVERY_DAY_COLUMN)
            .cast("string")
            .isin(database.partitions(managed_table))
        )
        records_df = parse_legacy_records(data_lines(lines_df), table).withColumn(
            DELIVERY_DAY_COLUMN, utc_day("delivered_at")
        )
        deliveries_df = records_df.select(
            *layouts.LEGACY_SCHEMAS[table].names, DELIVERY_DAY_COLUMN
        ).filter(is_new)
        external_df = _land_deliveries(
            database, table, deliveries_df, f"{landing_folder}/{table}"
        )
        return _cumulative_table_stats(
            table,
            external_df,
            database.replace_partitions(managed_table, external_df.filter(is_new)),
        )

    return union_with_label(
        "table_name", run_concurrently(database.spark, layouts.MANAGED, append_to_table)
    )
