"""Query entry points that run the resumable pipelines on a data directory, using scratch space."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.cutover import Feeds, run_cutover
from loanloom.plans.migration import run_migration
from loanloom.reports.customers import REPORT_TABLE
from loanloom.sources.scratch import scratch_folder, unique_name
from loanloom.sources.tables import read_book


def migration_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full migration on the legacy files and return the report totals by rating."""
    work_dir = scratch_folder(spark, "migration")
    return run_migration(spark, data_dir, work_dir, unique_name("migration"))


def warehouse_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer report published after syncing all three tables with their feeds."""
    work_dir = scratch_folder(spark, "cutover")
    published_dir = run_cutover(
        read_book(spark, data_dir), Feeds.read(spark, data_dir), work_dir
    )
    return spark.read.parquet(f"{published_dir}/{REPORT_TABLE}")
