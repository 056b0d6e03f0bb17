"""Query entry points that run the loaders on a folder of tables and write to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from loanloom import layouts
from loanloom.ingest import customers, exports, legacy, records, repayments
from loanloom.sources.catalog import create_scratch_database
from loanloom.sources.deliveries import read_deliveries
from loanloom.sources.scratch import scratch_folder, unique_name
from loanloom.sources.tables import read_table, read_tables


def legacy_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the legacy tables from delivered lines and return a profile of each column."""
    tables = legacy.load_legacy_warehouse(
        spark, folder, unique_name("legacy"), scratch_folder(spark, "legacy")
    )
    return legacy.profile_loaded_tables(tables)


def export_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the typed tables from exported lines and return each line's outcome."""
    lines = read_deliveries(spark, folder, "export_csv_lines")
    return exports.load_exports(lines, create_scratch_database(spark, "typed"))


def portfolio_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the portfolio to CSV and return control totals computed from the written files."""
    tables = read_tables(spark, folder, layouts.PORTFOLIO_SCHEMAS)
    return exports.compute_export_control_totals(
        exports.export_tables(tables, scratch_folder(spark, "export"))
    )


def application_layout_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union applications delivered in the legacy and export schemas into one typed table."""
    combined_df = records.union_application_layouts(
        read_table(spark, folder, "legacy_csv_lines"),
        read_table(spark, folder, "export_csv_lines"),
    )
    return create_scratch_database(spark, "typed").replace(
        "delivered_applications", combined_df
    )


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered customer files and return the updated customers table."""
    return customers.upsert_customers(
        read_table(spark, folder, "customers"),
        read_deliveries(spark, folder, "export_csv_lines"),
        scratch_folder(spark, "customers"),
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of delivered customers, with each version's validity period."""
    lines = read_deliveries(spark, folder, "export_csv_lines")
    return customers.extend_customer_history(
        lines, scratch_folder(spark, "customer_history")
    )


def repayment_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the repayment change log and return the updated repayments table."""
    return repayments.merge_repayments(
        read_table(spark, folder, "loan_repayments"),
        read_table(spark, folder, "repayment_changes"),
        scratch_folder(spark, "repayments"),
    )
