"""End-to-end migration pipeline that can resume after an interruption."""

from pyspark.sql import DataFrame, SparkSession

from loanloom import layouts
from loanloom.ingest.legacy import load_legacy_warehouse
from loanloom.migration.warehouse import managed_name, migrate_warehouse
from loanloom.plans.stages import run_stages
from loanloom.reports.customers import (
    REPORT_TABLE,
    store_customer_report,
    totals_by_rating,
)
from loanloom.reports.governance import (
    PROFILE_TABLE,
    QUALITY_TABLE,
    profile_report,
    scan_report,
)
from loanloom.session import run_concurrently
from loanloom.sources.catalog import Database

RECONCILIATION_TABLE = "reconciliation"


def run_migration(
    spark: SparkSession, input_dir: str, work_dir: str, db_name: str
) -> DataFrame:
    """Load and migrate the legacy files, then build, profile and validate the customer report.

    Tables are written to the `<db_name>_legacy` and `<db_name>` databases under `work_dir`.
    Rerunning with the same directory resumes after the last completed stage, even in a new session.
    Use a new directory and database name for each delivery. Returns the report totals by rating.
    """
    legacy = Database.open(spark, f"{db_name}_legacy", f"{work_dir}/legacy")
    warehouse = Database.open(spark, db_name, f"{work_dir}/warehouse")
    legacy.attach_folders()
    warehouse.attach_folders()

    def load() -> None:
        load_legacy_warehouse(spark, input_dir, legacy.name)

    def migrate() -> None:
        reconciliation_df = migrate_warehouse(legacy, warehouse, f"{work_dir}/copies")
        warehouse.replace(RECONCILIATION_TABLE, reconciliation_df)

    def build_report() -> None:
        store_customer_report(
            warehouse, [managed_name(table) for table in layouts.LOAN_BOOK_SCHEMAS]
        )

    def run_scans() -> None:
        report_df = warehouse.read(REPORT_TABLE)
        scans = {PROFILE_TABLE: profile_report, QUALITY_TABLE: scan_report}
        run_concurrently(
            spark,
            scans,
            lambda table: warehouse.replace(table, scans[table](report_df)),
        )

    stages = {
        "load": load,
        "migrate": migrate,
        "report": build_report,
        "scan": run_scans,
    }
    run_stages(spark, f"{work_dir}/progress", stages)
    return totals_by_rating(warehouse.read(REPORT_TABLE))
