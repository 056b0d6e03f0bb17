"""Upsert customers from delivered files and maintain their SCD Type 2 history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.ingest.records import LOADED, QUARANTINE_COLUMNS, parse_export_records
from loanloom.operators.reshape import latest_per_key
from loanloom.operators.skew import lookup_join
from loanloom.sources.deliveries import data_lines
from loanloom.sources.versions import VersionedTable

DELIVERY_ORDER = ("delivered_at", "file_name", "line_no")


def _parse_customer_records(lines: DataFrame) -> DataFrame:
    rename_map = {
        exported: internal
        for internal, exported in layouts.EXPORT_COLUMN_MAPPING.items()
    }
    return parse_export_records(data_lines(lines), "customers").withColumnsRenamed(
        rename_map
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the customer lines that failed validation, with the rejection reason."""
    return (
        _parse_customer_records(lines)
        .filter(F.col("outcome") != LOADED)
        .select(*QUARANTINE_COLUMNS)
    )


def get_delivered_versions(lines: DataFrame) -> DataFrame:
    """Return the valid customer records with their `DELIVERY_ORDER` columns."""
    valid_df = _parse_customer_records(lines).filter(F.col("outcome") == LOADED)
    return valid_df.select(*layouts.CUSTOMERS.names, *DELIVERY_ORDER)


def persist_parsed_lines(
    lines: DataFrame, persist: Callable[[DataFrame], DataFrame]
) -> None:
    """Persist the parsed lines for reuse by `get_rejected_lines` and `get_delivered_versions`."""
    persist(_parse_customer_records(lines))


def apply_customer_upserts(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest record for each customer ID, replacing all existing rows for that ID.

    The `action` column marks each row as kept, replaced or inserted.
    """
    latest_df = latest_per_key(updates, ["customer_id"], DELIVERY_ORDER).drop(
        *DELIVERY_ORDER
    )
    existing_ids = (
        customers.select("customer_id")
        .distinct()
        .withColumn("action", F.lit("replaced"))
    )
    upserts_df = latest_df.join(existing_ids, "customer_id", "left").fillna(
        {"action": "inserted"}
    )
    unchanged_df = lookup_join(
        customers, latest_df.select("customer_id"), "customer_id", "anti"
    )
    return unchanged_df.withColumn("action", F.lit("kept")).unionByName(upserts_df)


def upsert_customers(customers: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Upsert delivered lines into the customers table in `folder` and return the updated table.

    The table is initialised from `customers` on the first run. Each run publishes a full new
    version of the table, and a new quarantine version containing that run's rejected lines.
    """
    spark = customers.sparkSession
    VersionedTable(spark, f"{folder}/quarantine").publish(get_rejected_lines(lines))
    table = VersionedTable(spark, f"{folder}/customers")
    return table.publish(
        apply_customer_upserts(
            table.latest() or customers, get_delivered_versions(lines)
        )
    )


def build_validity_periods(snapshots: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions with `valid_from` and `valid_to`.

    Expects one row per customer ID and delivery time.
    """
    window = Window.partitionBy("customer_id").orderBy("delivered_at")
    attributes = F.struct(*layouts.CUSTOMERS.names)
    return (
        snapshots.withColumn(
            "changed", ~attributes.eqNullSafe(F.lag(attributes).over(window))
        )
        .filter("changed")
        .select(
            "customer_id",
            F.row_number().over(window).alias("version_no"),
            *layouts.CUSTOMERS.names[1:],
            F.col("delivered_at").alias("valid_from"),
            F.lead("delivered_at").over(window).alias("valid_to"),
        )
    )


def extend_customer_history(lines: DataFrame, folder: str) -> DataFrame:
    """Add deliveries to the customer history in `folder` and return the full history.

    Customer snapshots from every delivery are stored alongside the history, even when unchanged.
    This makes loading idempotent and allows incremental and out-of-order deliveries.
    """
    spark = lines.sparkSession
    snapshot_table = VersionedTable(spark, f"{folder}/sightings")
    snapshots = get_delivered_versions(lines)
    existing_snapshots = snapshot_table.latest()
    if existing_snapshots is not None:
        snapshots = snapshots.unionByName(existing_snapshots)
    snapshots = snapshot_table.publish(
        latest_per_key(snapshots, ["customer_id", "delivered_at"], DELIVERY_ORDER)
    )
    return VersionedTable(spark, f"{folder}/history").publish(
        build_validity_periods(snapshots)
    )
