"""Query entry points that run migration jobs on a table folder, writing only to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from loanloom import layouts
from loanloom.migration import applications, deliveries, inventory, transfer, warehouse
from loanloom.reports.delinquency import transfer_delinquency_rates
from loanloom.sources.catalog import (
    create_database_from_folder,
    create_scratch_database,
)
from loanloom.sources.deliveries import read_deliveries
from loanloom.sources.scratch import scratch_folder
from loanloom.sources.systems import System
from loanloom.sources.tables import read_book, read_table, read_tables

_SOURCE_AND_TARGET_TABLES = ("loan_applications", "warehouse_applications")
_TRANSFER_OPTIONS = {
    "orc": {"compression": "zlib"},
    "json": {"compression": "gzip", "dateFormat": "MM/dd/yyyy"},
    "parquet": {},
}


def catalog_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns, row counts and locations of the portfolio tables in the catalog."""
    return inventory.build_inventory(
        create_database_from_folder(spark, folder, layouts.PORTFOLIO_SCHEMAS)
    )


def table_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and order-independent checksum of each portfolio table."""
    return inventory.table_checksums(
        read_tables(spark, folder, layouts.PORTFOLIO_SCHEMAS)
    )


def warehouse_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the three main tables to managed tables, and reconcile every stage."""
    return warehouse.migrate_warehouse(
        create_database_from_folder(spark, folder, layouts.LOAN_BOOK_SCHEMAS),
        create_scratch_database(spark, "migrated"),
        scratch_folder(spark, "copies"),
    )


def warehouse_format_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the main tables through ORC, JSON and Parquet, and return control totals per stage."""
    base_path = scratch_folder(spark, "transfer")
    stages = {
        file_format: System(
            file_format, {"path": f"{base_path}/{file_format}/{{table}}", **options}
        )
        for file_format, options in _TRANSFER_OPTIONS.items()
    }
    # The glob matches paths with or without the .parquet suffix, avoiding an existence check.
    source = System("parquet", {"path": f"{folder}/{{table}}{{,.parquet}}"})
    control_totals_df = transfer.transfer_warehouse(spark, source, stages)
    transfer_delinquency_rates(spark, stages["orc"], stages["orc"])
    return control_totals_df


def warehouse_delivery_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each legacy delivery to the managed tables, and report their size after it."""
    return deliveries.append_deliveries(
        create_scratch_database(spark, "migrated"),
        read_tables(spark, folder, layouts.LOAN_BOOK_SCHEMAS),
        read_deliveries(spark, folder, "legacy_csv_lines"),
        scratch_folder(spark, "landed"),
    )


def warehouse_dates_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Cast migrated application fields to dates and cents, flagging failed conversions."""
    typed_df = applications.cast_application_types(
        read_table(spark, folder, "warehouse_applications")
    )
    return create_scratch_database(spark, "typed").replace(
        "loan_applications", typed_df
    )


def migration_row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row-level differences between the source and migrated applications."""
    return applications.diff_rows(
        *read_tables(spark, folder, _SOURCE_AND_TARGET_TABLES).values()
    )


def warehouse_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync a copy of the migrated applications with the source, and return totals per action."""
    source_df, target_df = read_tables(
        spark, folder, _SOURCE_AND_TARGET_TABLES
    ).values()
    return applications.sync_applications(
        source_df, target_df, scratch_folder(spark, "synced")
    )


def report_migration_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose report differs when run on the migrated applications."""
    migrated_df = read_table(spark, folder, "warehouse_applications")
    return applications.check_report_parity(read_book(spark, folder), migrated_df)
