"""Migrating the legacy tables: copied files, external tables over them, then managed tables."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.functions.numbers import sum_counts, null_cells
from loanloom.operators.compare import (
    ReconciliationError,
    row_hash,
    count_row_occurrences,
    table_checksum,
)
from loanloom.operators.reshape import union_with_label, union_all
from loanloom.session import run_concurrently
from loanloom.sources import folders
from loanloom.sources.catalog import Database
from loanloom.sources.scratch import materialize

_NUM_BUCKETS = 512


def managed_name(table: str) -> str:
    """Return the name of a table's managed copy; the external table keeps the original name."""
    return f"{table}_managed"


def _paths_overlap(first: str, second: str) -> bool:
    return f"{first}/".startswith(f"{second}/") or f"{second}/".startswith(f"{first}/")


def migrate_table(
    source: Database, target: Database, copy_folder: str, table: str
) -> dict[str, DataFrame]:
    """Migrate one table and return its source, external and managed DataFrames.

    Every step overwrites its output, clearing stale files and partial output from interrupted runs.
    """
    spark = source.spark
    source_df = source.read(table)
    source_path = folders.qualify_path(spark, source.table_location(table))
    copy_path = folders.qualify_path(spark, f"{copy_folder}/{table}")
    if source.name.lower() == target.name.lower() or _paths_overlap(
        source_path, copy_path
    ):
        raise ValueError(
            f"migrating {table} would overwrite its source at {source_path}"
        )
    source_df.write.mode("overwrite").parquet(copy_path)
    external_df = target.register(table, copy_path, source_df.schema)
    managed_df = target.replace(
        managed_name(table),
        layouts.conform_to_schema(external_df, layouts.MANAGED[table]),
    )
    return {"source": source_df, "external": external_df, "managed": managed_df}


def _bucket(df: DataFrame) -> Column:
    return F.pmod(row_hash(df), F.lit(_NUM_BUCKETS)).alias("bucket")


def amount_column(table: str) -> Column:
    """Return the monetary amount column of a main table, or null for customers."""
    column_name = layouts.AMOUNT_COLUMNS.get(table)
    return (F.col(column_name) if column_name else F.lit(None)).cast(
        layouts.MONEY_TOTAL
    )


def _bucket_control_totals(table: str, df: DataFrame) -> DataFrame:
    return df.groupBy(_bucket(df)).agg(
        F.count("*").alias("row_count"),
        F.sum(null_cells(df.columns)).alias("null_cells"),
        F.sum(amount_column(table)).alias("amount_total"),
        table_checksum(df).alias("checksum"),
    )


def _count_mismatched_rows(
    stages: Mapping[str, DataFrame], bucket_totals_df: DataFrame
) -> dict[str, int]:
    """Count rows unmatched between each stage and the source, skipping buckets that match."""
    checksums = defaultdict(dict)
    for stage, bucket, checksum in bucket_totals_df.select(
        "stage", "bucket", "checksum"
    ).collect():
        checksums[bucket][stage] = checksum
    mismatched_buckets = [
        bucket
        for bucket, stage_checksums in checksums.items()
        if any(
            stage_checksums.get(stage) != stage_checksums.get("source")
            for stage in stages
        )
    ]
    if not mismatched_buckets:
        return dict.fromkeys(stages, 0)
    candidate_dfs = {
        stage: df.filter(_bucket(df).isin(mismatched_buckets))
        for stage, df in stages.items()
    }
    mismatch_counts = [
        sum_counts(F.abs(F.col(stage) - F.col("source"))).alias(stage)
        for stage in stages
    ]
    return count_row_occurrences(candidate_dfs).agg(*mismatch_counts).first().asDict()


def reconcile(table: str, stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return each stage's control totals and its count of missing or extra rows versus 'source'.

    Rows are aggregated per hash bucket, and compared individually only in buckets whose 128-bit
    checksums differ. For an exact copy, only those aggregates and the key column are shuffled.
    """
    key = layouts.PRIMARY_KEYS[table]
    stages = {
        stage: layouts.conform_to_schema(df, layouts.MANAGED[table])
        for stage, df in stages.items()
    }
    bucket_totals_df = union_with_label(
        "stage",
        {stage: _bucket_control_totals(table, df) for stage, df in stages.items()},
    )
    bucket_totals_df = materialize(bucket_totals_df, "bucket_figures")
    totals_by_stage = {
        stage: stages[stage].agg(
            F.count_distinct(key).alias("distinct_ids"),
            F.lit(mismatch_count).alias("differing_rows"),
        )
        for stage, mismatch_count in _count_mismatched_rows(
            stages, bucket_totals_df
        ).items()
    }
    return (
        union_all([bucket_totals_df, union_with_label("stage", totals_by_stage)])
        .groupBy("stage")
        .agg(
            *[
                sum_counts(name).alias(name)
                for name in ("row_count", "distinct_ids", "null_cells")
            ],
            F.sum("amount_total").alias("amount_total"),
            F.sum("differing_rows").alias("differing_rows"),
        )
    )


def migrate_warehouse(
    source: Database, target: Database, copy_folder: str
) -> DataFrame:
    """Migrate the three tables and return their reconciliation; fail if any row differs."""

    def migrate_and_reconcile(table: str) -> DataFrame:
        return reconcile(table, migrate_table(source, target, copy_folder, table))

    reconciliation_df = union_with_label(
        "table_name",
        run_concurrently(source.spark, layouts.MANAGED, migrate_and_reconcile),
    )
    reconciliation_df = materialize(reconciliation_df, "reconciliation")
    mismatches = reconciliation_df.filter(F.col("differing_rows") > 0).collect()
    if mismatches:
        raise ReconciliationError(
            f"migrated tables differ from their source: {mismatches}"
        )
    return reconciliation_df
