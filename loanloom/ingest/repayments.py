"""Maintain the repayments table from its change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.operators.changes import CHANGE_ORDER, is_not_deleted, merge_changes
from loanloom.sources.versions import VersionedTable


def merge_repayments(
    repayments_df: DataFrame, change_log_df: DataFrame, table_dir: str
) -> DataFrame:
    """Merge inserts, corrections and reversals into the table at `table_dir` and return it.

    The table is initialized from `repayments_df`. Readers see the previous version until the new
    one is complete. The merge is idempotent, and a log may be applied in batches, in any order.
    """
    table = VersionedTable(repayments_df.sparkSession, table_dir)
    changes_df = change_log_df.select(*layouts.REPAYMENTS.names, *CHANGE_ORDER, "op")
    merged_df = table.publish(
        merge_changes(table.latest() or repayments_df, changes_df, "repayment_id")
    )
    last_change_id = F.col("change_id").alias("last_change_id")
    return merged_df.filter(is_not_deleted()).select(
        *layouts.REPAYMENTS.names, last_change_id
    )
