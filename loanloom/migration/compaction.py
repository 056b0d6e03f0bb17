"""Compact table partitions that appends have fragmented into many small files."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanloom.operators.compare import ReconciliationError, table_checksum
from loanloom.sources.catalog import Database
from loanloom.sources.versions import VersionStore

TARGET_FILE_BYTES = 128 << 20


def _partition_name(columns: list[str]) -> Column:
    """Build a null-safe string identifier for a row's partition."""
    return F.to_json(F.struct(*columns)).alias("partition")


def partition_file_stats(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the `files` count and total `bytes` per partition, using only file metadata."""
    files_df = rows.select(
        *keys, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    agg_exprs = F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    return files_df.groupBy(files_df.columns[:-2]).agg(*agg_exprs)


def _in_files(
    rows: DataFrame, partition_col: Column, file_stats: list[Row], target: int
) -> DataFrame:
    """Repartition each table partition's rows evenly, with one task per target-sized file."""
    file_counts = [-(-stat.bytes // target) for stat in file_stats]
    partition_names = F.lit([stat.partition for stat in file_stats])
    num_files, offset = (
        F.map_from_arrays(partition_names, F.lit(values))[partition_col]
        for values in (file_counts, [0, *accumulate(file_counts[:-1])])
    )
    # Hashing the file position spreads duplicate rows and is deterministic across task retries.
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return rows.repartitionById(
        sum(file_counts), (offset + F.pmod(position_hash, num_files)).cast("int")
    )


def _partition_checksums(rows: DataFrame, partition_col: Column) -> dict[str, list]:
    return dict(rows.groupBy(partition_col).agg(table_checksum(rows)).collect())


def compact_table(
    database: Database, table: str, target: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact Parquet partitions into files of about `target` bytes and return the partition names.

    A partition is skipped unless its average file size is under half the target. Its rows are first
    written to a staging copy next to the table and verified, and the copy is retained until the
    partition has been replaced. If the replacement is interrupted, the next run restores the
    partition from that copy. Concurrent writes to the table are not allowed.
    """
    spark = database.spark
    columns = database.partition_columns(table)
    if not columns or database.table_format != "parquet":
        raise ValueError(f"{table} must be a partitioned Parquet table")
    partition_col = _partition_name(columns)
    schema = database.read(table).schema
    staging_store = VersionStore(spark, f"{database.location}/_compaction/{table}")

    def collect_file_stats(rows: DataFrame) -> list[Row]:
        return partition_file_stats(rows, partition_col).collect()

    def commit_staged_partitions(version: int, skip_partitions: set[str]) -> None:
        staged_df = spark.read.schema(schema).parquet(staging_store.path(version))
        # Size the output from the staging copy, which excludes the small-file overhead.
        if file_stats := [
            stat
            for stat in collect_file_stats(staged_df)
            if stat.partition not in skip_partitions
        ]:
            selected_df = staged_df.filter(
                partition_col.isin([stat.partition for stat in file_stats])
            )
            database.replace_partitions(
                table, _in_files(selected_df, partition_col, file_stats, target)
            )
        staging_store.begin(marker_version := staging_store.unused())
        staging_store.finish(marker_version)
        staging_store.discard(version)

    if (latest_version := staging_store.newest()) is not None and staging_store.note(
        latest_version
    ):
        database.sync_partitions(table)
        commit_staged_partitions(
            latest_version,
            {stat.partition for stat in collect_file_stats(database.read(table))},
        )

    rows = database.read(table)
    fragmented = [
        stat
        for stat in collect_file_stats(rows)
        if stat.files > -(-2 * stat.bytes // target)
    ]
    if partition_names := sorted(stat.partition for stat in fragmented):
        rows, path = rows.filter(
            partition_col.isin(partition_names)
        ), staging_store.begin(version := staging_store.unused())
        writer = _in_files(rows, partition_col, fragmented, target).write.partitionBy(
            columns
        )
        writer.mode("append").parquet(path)
        staged_df = spark.read.schema(schema).parquet(path)
        if _partition_checksums(staged_df, partition_col) != _partition_checksums(
            rows, partition_col
        ):
            staging_store.discard(version)
            raise ReconciliationError(
                f"the compacted rows of {table} differ from the stored ones"
            )
        staging_store.finish(version, "verified, and not yet swapped in")
        commit_staged_partitions(version, set())
    return partition_names
