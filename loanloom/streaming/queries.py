"""Query entry points that stream a log from a table folder into a table in scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.scratch import scratch_folder
from loanloom.streaming.feeds import open_feed


def _run_feed_to_completion(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    table, stream = open_feed(spark, feed, folder, scratch_folder(spark, feed))
    return table.catch_up(stream)


def stream_csv_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every delivered legacy repayment line exactly once."""
    return _run_feed_to_completion(spark, folder, "csv_landing")


def stream_repayment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each repayment in the change log."""
    return _run_feed_to_completion(spark, folder, "repayment_upsert")


def stream_delinquency_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delinquency rates per product as repayments are posted, corrected and reversed."""
    return _run_feed_to_completion(spark, folder, "delinquency_rates")


def stream_daily_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate newly posted repayments by day, handling duplicate and late messages."""
    return _run_feed_to_completion(spark, folder, "daily_collections")


def stream_default_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find loans that posted two or more consecutive instalments 30 or more days past due."""
    return _run_feed_to_completion(spark, folder, "default_alerts")


def stream_decision_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submitted application with its first decision within 30 days, if any."""
    return _run_feed_to_completion(spark, folder, "decision_times")


def stream_application_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers who submitted multiple applications in quick succession."""
    return _run_feed_to_completion(spark, folder, "application_bursts")
