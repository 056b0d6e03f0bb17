"""Tables that let a small batch look up rows by key without a full scan.

Both table types are Parquet folders hash-partitioned by key. The partition count scales with the
row count, so the lookup cost per key stays constant as the table grows.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.operators.prefilter import bloom_prefilter
from loanloom.operators.reshape import union_all
from loanloom.sources import folders
from loanloom.sources.versions import VersionedTable, VersionStore

ROWS_PER_BUCKET_SETTING = "spark.loanloom.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 250_000

# Number of runs of equal batch count compacted into one. Each row is rewritten once per level.
RUNS_PER_MERGE = 4

_BUCKET = "bucket"


class BucketedTable(VersionStore):
    """A versioned table, hash-partitioned by `key` and sorted by `order` within each file."""

    def __init__(
        self, spark: SparkSession, folder: str, key: str, order: Sequence[str] = ()
    ):
        super().__init__(spark, folder)
        self._key, self._order = key, order

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(buckets))

    def size(self, version: int) -> int:
        """Return the estimated row count recorded when the version was written."""
        return json.loads(self.note(version))["size"]

    def write(self, version: int, rows: DataFrame, size: int) -> None:
        """Write a version, deriving the bucket count from the estimated row count `size`."""
        rows_per_bucket = int(
            self.spark.conf.get(ROWS_PER_BUCKET_SETTING, str(DEFAULT_ROWS_PER_BUCKET))
        )
        buckets = 1 << (size // rows_per_bucket).bit_length()
        path = self.begin(version)
        bucketed_df = rows.withColumn(_BUCKET, self._bucket(buckets)).hint(
            "rebalance", _BUCKET
        )
        writer = bucketed_df.sortWithinPartitions(
            _BUCKET, *self._order
        ).write.partitionBy(_BUCKET)
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            path
        )
        bucket_dirs = set(folders.list_subfolders(self.spark, path))
        empty_buckets = [
            bucket
            for bucket in range(buckets)
            if f"{_BUCKET}={bucket}" not in bucket_dirs
        ]
        metadata = {
            "schema": rows.schema.jsonValue(),
            "size": size,
            "buckets": buckets,
            "empty": empty_buckets,
        }
        self.finish(version, json.dumps(metadata))

    def read(self, versions: Sequence[int], keys: DataFrame | None = None) -> DataFrame:
        """Read the given versions, optionally prefiltered by `keys` (false positives may remain).

        `keys` is evaluated more than once, so it should be cheap to scan.
        """
        metadata_by_version = {
            version: json.loads(self.note(version)) for version in versions
        }
        # Bucket counts are powers of two, so a key's bucket at the largest count implies the rest.
        max_buckets = max(
            metadata["buckets"] for metadata in metadata_by_version.values()
        )
        target_buckets, should_prune = (
            range(max_buckets),
            keys is not None and max_buckets > 1,
        )
        if should_prune:
            target_buckets = dict(
                keys.groupBy(self._bucket(max_buckets)).count().collect()
            )
        paths = [
            f"{self.path(version)}/{_BUCKET}={bucket}"
            for version, metadata in metadata_by_version.items()
            for bucket in {target % metadata["buckets"] for target in target_buckets}
            - set(metadata["empty"])
        ]
        schema = StructType.fromJson(metadata_by_version[versions[0]]["schema"])
        df = self.spark.read.schema(schema).parquet(*paths)
        # A large batch hits every bucket, but still matches only a small fraction of their rows.
        return (
            bloom_prefilter(df, keys, self._key, sum(target_buckets.values()))
            if should_prune
            else df
        )


def _get_runs_before(batch_id: int) -> list[int]:
    """Return the runs covering all earlier batches, newest first, each by its last batch ID."""
    run_ids, run_length = [], 1
    while batch_id:
        while batch_id % (run_length * RUNS_PER_MERGE) == 0:
            run_length *= RUNS_PER_MERGE
        run_ids.append(batch_id - 1)
        batch_id -= run_length
    return run_ids


class BatchLog:
    """An append-only log of batches numbered from 0, where each batch writes only its own rows.

    Each append buckets the previous batch by key and periodically compacts it with earlier runs,
    so readers open a logarithmic number of runs. `merge` combines rows from multiple batches and
    must process each key independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        order: Sequence[str] = (),
    ):
        self._batches = VersionedTable(spark, f"{folder}/batches")
        self._runs = BucketedTable(spark, f"{folder}/runs", key, order)
        self._merge = merge

    def length(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        latest_id = self._batches.newest()
        return 0 if latest_id is None else latest_id + 1

    def last_batch(self) -> DataFrame | None:
        """Return the rows of the latest batch, or None if the log is empty."""
        return self._batches.latest()

    def read(self) -> DataFrame | None:
        """Return the merged rows of all batches, or None if the log is empty."""
        latest_id = self._batches.newest()
        if latest_id is None:
            return None
        latest_df = self._batches.read([latest_id])
        history_df = self.before(latest_id)
        return (
            latest_df
            if history_df is None
            else self._merge(history_df.unionByName(latest_df))
        )

    def before(self, batch_id: int, keys: DataFrame | None = None) -> DataFrame | None:
        """Return the unmerged rows preceding the latest batch, `batch_id`, or None for batch 0.

        If `keys` is given, rows are prefiltered by key and may include a few false positives.
        """
        return self._runs.read(_get_runs_before(batch_id), keys) if batch_id else None

    def _file(self, batch_id: int) -> None:
        df = self._batches.read([batch_id])
        prior_runs = _get_runs_before(batch_id)
        runs_to_compact = sorted(set(prior_runs) - set(_get_runs_before(batch_id + 1)))
        size = df.count() + sum(map(self._runs.size, runs_to_compact))
        if runs_to_compact:
            df = self._merge(union_all([df, self._runs.read(runs_to_compact)]))
        self._runs.write(batch_id, df, size)
        # Cleanup of superseded data lags by one batch so that in-flight readers can finish.
        self._batches.expire(batch_id)
        for run_id in set(_get_runs_before(max(batch_id - 1, 0))) - set(prior_runs):
            self._runs.discard(run_id)

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch and read it back. `rows` must already be merged within the batch."""
        # Only the latest batch is ever replayed. Other out-of-order IDs would skip or lose rows.
        if not 0 <= (batches_ahead := self.length() - batch_id) <= 1:
            direction = "ahead of" if batches_ahead > 0 else "behind"
            raise RuntimeError(
                f"{self._batches.folder} is {direction} its stream's checkpoint"
            )
        if batch_id and not self._runs.is_finished(batch_id - 1):
            self._file(batch_id - 1)
        return self._batches.write(batch_id, rows)
