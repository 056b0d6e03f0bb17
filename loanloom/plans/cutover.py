"""Migration cutover: apply the change feeds and publish all tables atomically."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.ingest.customers import (
    DELIVERY_ORDER,
    get_delivered_versions,
    persist_parsed_lines,
    get_rejected_lines,
)
from loanloom.operators.changes import CHANGE_ORDER, is_not_deleted, merge_changes
from loanloom.operators.reshape import union_all
from loanloom.operators.skew import lookup_join
from loanloom.reports.customers import REPORT_TABLE, customer_report
from loanloom.reports.delinquency import RATES_TABLE, delinquency_rates
from loanloom.session import run_concurrently
from loanloom.sources.scratch import materialize_parquet
from loanloom.sources.tables import LoanTables, read_book, read_tables
from loanloom.sources.versions import VersionStore

QUARANTINE_TABLE = "customer_quarantine"
REVERSALS_TABLE = "reversed_repayments"

_COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Application columns provided by the status change log.
_CHANGE_LOG_COLUMNS = (
    "customer_id",
    "product_type",
    "loan_amount",
    "application_status",
    "application_channel",
)


class Feeds(NamedTuple):
    """Change feeds covering the period since the extract."""

    customer_lines: DataFrame
    application_changes: DataFrame
    repayment_changes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Feeds":
        """Read the exported CSV lines and both change logs from a table folder."""
        names = ("export_csv_lines", "application_changes", "repayment_changes")
        return cls(*read_tables(spark, folder, names).values())


def upsert_applications(applications: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change per application ID, updating all matching rows or inserting one.

    Each row records its `last_change`, so an older change in a later log has no effect.
    """
    change = F.max(
        F.struct(F.struct(*CHANGE_ORDER).alias("last_change"), *_CHANGE_LOG_COLUMNS)
    ).alias("change")
    latest = changes.groupBy("application_id").agg(change)
    existing_ids = applications.select("application_id").distinct()
    inserts = latest.join(existing_ids, "application_id", "anti").select(
        "application_id", "change.*"
    )
    # Joining on the raw ID would push down a null filter and cause a separate scan of the log.
    changed_id = F.when(F.col("change").isNotNull(), F.col("application_id"))
    lookup = latest.withColumn("application_id", changed_id)
    merged = union_all(
        [lookup_join(applications, lookup, "application_id", "left"), inserts]
    )
    is_newer = F.coalesce(
        F.col("change.last_change") > F.col("last_change"), F.col("change").isNotNull()
    )
    updated_columns = {
        name: F.when(is_newer, F.col("change")[name]).otherwise(F.col(name))
        for name in (*_CHANGE_LOG_COLUMNS, "last_change")
    }
    return merged.withColumns(updated_columns).drop("change")


def latest_published_folder(spark: SparkSession, store: str) -> str | None:
    """Return the table folder of the latest complete version, or None before the first cutover."""
    version_store = VersionStore(spark, store)
    latest_version = version_store.newest()
    return None if latest_version is None else version_store.path(latest_version)


@contextmanager
def _disk_cache(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists DataFrames until exit, on disk only to save task memory."""
    with ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            return df.persist(StorageLevel.DISK_ONLY)

        # Otherwise even a few persisted rows are written as one file per shuffle partition.
        stack.callback(
            spark.conf.set,
            _COALESCE_CACHED_SETTING,
            spark.conf.get(_COALESCE_CACHED_SETTING),
        )
        spark.conf.set(_COALESCE_CACHED_SETTING, True)
        yield persist


def run_cutover(extract: LoanTables, feeds: Feeds, store: str) -> str:
    """Publish the updated tables and both reports as a new version, and return its folder.

    Each version builds on the previous one, or on `extract` for the first run. Readers see it only
    once all its tables are complete. Feeds may be applied in parts, in any order and repeatedly.
    """
    spark, (customers, applications, repayments) = (
        extract.customers.sparkSession,
        extract,
    )
    quarantine = get_rejected_lines(feeds.customer_lines)
    if previous_folder := latest_published_folder(spark, store):
        names = [*extract.by_name(), REVERSALS_TABLE, QUARANTINE_TABLE]
        customers, applications, *stored = (
            spark.read.parquet(f"{previous_folder}/{name}") for name in names
        )
        repayments = union_all(stored[:2])
        quarantine = quarantine.unionByName(stored[2]).distinct()

    version_store = VersionStore(spark, store)
    folder = version_store.begin(version := version_store.unused())

    def write_tables(tables: dict[str, DataFrame]) -> None:
        run_concurrently(
            spark,
            tables,
            lambda name: materialize_parquet(tables[name], f"{folder}/{name}"),
        )

    with _disk_cache(spark) as persist:
        persist_parsed_lines(feeds.customer_lines, persist)
        customer_versions = get_delivered_versions(feeds.customer_lines)
        customers = merge_changes(
            customers, customer_versions, "customer_id", DELIVERY_ORDER
        )
        applications = upsert_applications(applications, feeds.application_changes)
        changes = feeds.repayment_changes.drop("received_at")
        repayments = merge_changes(repayments, changes, "repayment_id", keep=persist)
        # Write the small tables first so that concurrent writes don't compute shared rows twice.
        write_tables(
            {
                REVERSALS_TABLE: repayments.filter(~is_not_deleted()),
                QUARANTINE_TABLE: quarantine,
            }
        )
        write_tables(
            LoanTables(
                customers, applications, repayments.filter(is_not_deleted())
            ).by_name()
        )
    updated = read_book(spark, folder)
    write_tables(
        {
            REPORT_TABLE: customer_report(updated),
            RATES_TABLE: delinquency_rates(updated),
        }
    )
    version_store.finish(version)
    return folder
