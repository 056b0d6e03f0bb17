"""Registry of streaming tables and their source streams, by feed name."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.deliveries import stream_file_paths
from loanloom.sources.tables import has_table, read_tables, stream_table
from loanloom.streaming.applications import ApplicationBursts, DecisionTimes
from loanloom.streaming.landing import LandedRepayments
from loanloom.streaming.live import StreamingTable
from loanloom.streaming.repayments import (
    DailyCollections,
    DefaultAlerts,
    LatestRepayments,
    LiveDelinquencyRates,
)

FEEDS = {
    "csv_landing": LandedRepayments,
    "repayment_upsert": LatestRepayments,
    "delinquency_rates": LiveDelinquencyRates,
    "daily_collections": DailyCollections,
    "default_alerts": DefaultAlerts,
    "decision_times": DecisionTimes,
    "application_bursts": ApplicationBursts,
}


def open_feed(
    spark: SparkSession,
    feed: str,
    input_folder: str,
    output_folder: str,
    files_per_batch: int = 1000,
) -> tuple[StreamingTable, DataFrame]:
    """Return the feed's table, stored in `output_folder`, and its stream from `input_folder`.

    The input is a table folder. For `csv_landing` it may also be a landing folder of raw CSV files.
    """
    if feed not in FEEDS:
        raise ValueError(
            f"there is no feed called {feed}; choose from {', '.join(FEEDS)}"
        )
    table_cls = FEEDS[feed]
    table = table_cls(
        spark,
        output_folder,
        *read_tables(spark, input_folder, table_cls.standing_tables).values(),
    )
    if table_cls is LandedRepayments and not has_table(
        spark, input_folder, table_cls.source
    ):
        return table, stream_file_paths(spark, input_folder, files_per_batch)
    return table, stream_table(spark, input_folder, table_cls.source, files_per_batch)
