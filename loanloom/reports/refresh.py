"""Incremental refresh of delinquency counts from the change log, avoiding a full recompute."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.functions.dates import month_start, utc_day
from loanloom.functions.numbers import sum_columns
from loanloom.operators.changes import signed_delta, pack_change
from loanloom.operators.reshape import union_all
from loanloom.operators.skew import lookup_join
from loanloom.plans.stages import run_stages
from loanloom.reports.delinquency import (
    GROUP_KEY,
    REPAYMENT_COLUMNS,
    bucket_counts,
    loan_weights,
)
from loanloom.session import run_concurrently
from loanloom.sources import folders
from loanloom.sources.keyed import BatchLog, BucketedTable
from loanloom.sources.scratch import materialize, scratch_folder, tidy_scratch
from loanloom.sources.tables import LoanTables
from loanloom.sources.versions import VersionedTable

MONTH = "refresh_month"

_KEY = "repayment_id"
# The month whose refresh produced a delta. A late-arriving change also produces later-month deltas.
_CREATED_BY = "made_by"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class CachedLoanWeights:
    """A persistent cache of `loan_weights` for static customers and applications."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        applications: DataFrame,
    ):
        self._table = BucketedTable(spark, folder, "loan_id")
        self._customers = customers
        self._applications = applications

    def store(self) -> None:
        """Compute and write the weights, unless they are already stored."""
        if not self._table.is_finished(0):
            weights = loan_weights(self._customers, self._applications)
            self._table.write(0, weights, self._applications.count())

    def full_counts(self, repayments: DataFrame) -> DataFrame:
        """Compute `bucket_counts` for a full repayments table, reading all loans."""
        self.store()
        return bucket_counts(repayments, self._table.read([0]))

    def counts(self, deltas: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
        """Compute `bucket_counts` for repayments with a `weight` column, reading only their loans.

        `deltas` is materialized in scratch space so that the loan lookup doesn't recompute it.
        """
        self.store()
        deltas = materialize(deltas, "moved")
        return bucket_counts(
            deltas, self._table.read([0], keys=deltas), F.col("weight"), group_by
        )


@dataclass
class _RefreshBacklog:
    """State shared across a run: each month's latest changes and the resulting count deltas."""

    changes: DataFrame
    steps: DataFrame | None = None


class DelinquencyRefresh:
    """Maintains month-end delinquency counts for each month in which changes were received.

    A refresh applies one month of changes and is complete once its counts are stored. A run reads
    history only for the affected repayments, and only once for all its months.
    Changes may be replayed or arrive out of order: a change that arrives after its month was
    refreshed corrects that month and all later ones.

    `book` is the base snapshot that the change log applies to, and must be the same in every run.
    """

    def __init__(self, book: LoanTables, folder: str):
        self._spark = book.repayments.sparkSession
        self._folder = folder
        self._extract = book.repayments.select(_KEY, *REPAYMENT_COLUMNS)
        self._filed_extract = BucketedTable(self._spark, f"{folder}/extract", _KEY)
        self._loans = CachedLoanWeights(
            self._spark, f"{folder}/loans", book.customers, book.applications
        )
        self._changes = BatchLog(self._spark, f"{folder}/changes", _KEY)
        self._counts = VersionedTable(self._spark, f"{folder}/counts")
        self._consumed = VersionedTable(self._spark, f"{folder}/consumed_files")

    def refresh(self, changes: DataFrame) -> DataFrame:
        """Apply the changes month by month and return the counts for all refreshed months."""
        with tidy_scratch(self._spark):
            for stage in self._stages(changes).values():
                stage()
        return self.read()

    def catch_up(self, change_log_path: str) -> DataFrame:
        """Refresh from the Parquet files under `change_log_path` that no earlier run has consumed.

        An interrupted run resumes without reapplying the months already completed from these files.
        """
        all_files = self._spark.read.load(
            change_log_path, "binaryFile", recursiveFileLookup=True
        )
        all_files = all_files.select(
            "_metadata.file_path", "length", "modificationTime"
        )
        consumed_files = self._consumed.latest() or all_files.limit(0)
        pending_files = (
            all_files.join(consumed_files, all_files.columns, "anti")
            .toArrow()
            .sort_by("file_path")
        )
        if files := pending_files.to_pylist():
            paths = [folders.uri_to_literal_path(file["file_path"]) for file in files]
            changes = self._spark.read.schema(layouts.REPAYMENT_CHANGES).parquet(*paths)
            checkpoint_path = (
                f"{self._folder}/progress/{sha256(repr(files).encode()).hexdigest()}"
            )
            with tidy_scratch(self._spark):
                run_stages(self._spark, checkpoint_path, self._stages(changes))
            self._consumed.publish(
                consumed_files.union(self._spark.createDataFrame(pending_files))
            )
        return self.read()

    def read(self) -> DataFrame:
        """Return the latest `count` and `delinquency_rate` per month, product and bucket."""
        schema = (
            f"{MONTH} date, product_type string, delinquency_bucket string, count long"
        )
        counts = self._counts.latest() or self._spark.createDataFrame([], schema)
        rate = (
            100
            * F.col("count")
            / F.sum("count").over(Window.partitionBy(MONTH, "product_type"))
        )
        monthly = counts.filter(F.col(MONTH).isNotNull() & (F.col("count") > 0))
        return monthly.select(
            MONTH, *GROUP_KEY, "count", rate.alias("delinquency_rate")
        )

    def _stages(self, changes: DataFrame) -> dict[str, Callable[[], None]]:
        months, latest_changes = _partition_changes_by_month(changes)
        backlog = _RefreshBacklog(latest_changes)
        return {
            str(month): partial(self._refresh_month, backlog, month) for month in months
        }

    def _refresh_month(self, backlog: _RefreshBacklog, month: date) -> None:
        batch_id = self._changes.length()
        if batch_id and not self._counts.is_finished(batch_id - 1):
            interrupted_batch = self._changes.last_batch()
            deltas = self._steps(batch_id - 1, interrupted_batch)
            self._store_counts(
                batch_id - 1, interrupted_batch.select(MONTH).limit(1), deltas
            )
        append_batch = partial(
            self._changes.append,
            batch_id,
            backlog.changes.filter(F.col(MONTH) == month),
        )
        run_concurrently(
            self._spark,
            [append_batch, self._loans.store, self._file_extract],
            lambda job: job(),
        )
        if backlog.steps is None:
            # A resumed run starts at its first incomplete month.
            pending_changes = backlog.changes.filter(F.col(MONTH) >= month)
            backlog.steps = materialize(self._steps(batch_id, pending_changes), "steps")
        month_marker = self._spark.range(1, numPartitions=1).select(
            F.lit(month).alias(MONTH)
        )
        self._store_counts(
            batch_id, month_marker, backlog.steps.filter(F.col(_CREATED_BY) == month)
        )

    def _file_extract(self) -> None:
        if not self._filed_extract.is_finished(0):
            self._filed_extract.write(0, self._extract, self._extract.count())

    def _steps(self, batch_id: int, new_changes: DataFrame) -> DataFrame:
        """Compute the count delta (`step`) per month and group for refreshes from `batch_id` on."""
        self._file_extract()
        snapshot = self._filed_extract.read([0], keys=new_changes)
        deltas = _compute_count_deltas(
            new_changes, self._changes.before(batch_id, keys=new_changes), snapshot
        )
        return self._loans.counts(deltas, [_CREATED_BY, MONTH]).withColumnRenamed(
            "count", "step"
        )

    def _store_counts(
        self, batch_id: int, month_marker: DataFrame, deltas: DataFrame
    ) -> None:
        if batch_id:
            previous_deltas = self._counts.read([batch_id - 1]).drop("count")
        else:
            initial_counts = self._loans.full_counts(self._filed_extract.read([0]))
            previous_deltas = initial_counts.withColumnRenamed("count", "step")
        self._counts.write(
            batch_id,
            _compute_cumulative_counts(
                union_all([month_marker, previous_deltas, deltas])
            ),
        )
        self._counts.expire(batch_id - 1)


def _partition_changes_by_month(changes: DataFrame) -> tuple[list[date], DataFrame]:
    """Return the log's months and each repayment's latest `change` per month, in a single scan.

    Changes are written to scratch space partitioned by month, so reads can use partition pruning.
    """
    spark = changes.sparkSession
    with_month = changes.withColumn(MONTH, month_start(utc_day("received_at")))
    latest_changes = with_month.groupBy(MONTH, _KEY).agg(
        F.max(pack_change(REPAYMENT_COLUMNS)).alias("change")
    )
    folder = scratch_folder(spark, "last_changes")
    latest_changes.write.partitionBy(MONTH).parquet(folder)
    partition_values = [
        name.partition("=")[2]
        for name in folders.list_subfolders(spark, folder)
        if "=" in name
    ]
    months = [
        None if value == _NULL_PARTITION else date.fromisoformat(value)
        for value in partition_values
    ]
    stored = spark.read.schema(latest_changes.schema).parquet(folder)
    return sorted(months), stored.select(_KEY, MONTH, "change")


def _monthly_boundary_states(
    new_changes: DataFrame, applied_changes: DataFrame | None
) -> DataFrame:
    """Return each repayment's latest change at the `start` and `end` of months a refresh affects.

    `start_so_far` and `end_so_far` hold those states before the refresh. Each month of new changes
    is one refresh, which builds on the applied changes and on the new changes of earlier months.
    """
    history = new_changes.withColumn("is_fresh", F.lit(True))
    if applied_changes is not None:
        history = union_all([history, applied_changes])
    # A repayment has at most one row per refresh, so one shuffle by id serves all operations below.
    history = history.repartition(_KEY)
    monthly = history.groupBy(_KEY, MONTH).agg(
        F.max(F.when(F.col("is_fresh"), F.col("change"))).alias("fresh"),
        F.max(F.when(F.col("is_fresh").isNull(), F.col("change"))).alias("applied"),
    )
    cumulative_window = (
        Window.partitionBy(_KEY)
        .orderBy(MONTH)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    monthly = monthly.withColumns(
        {
            "applied_at_start": F.max("applied").over(preceding_window),
            "applied_at_end": F.max("applied").over(cumulative_window),
            "earlier_fresh": F.max("fresh").over(preceding_window),
        }
    )
    # A refresh affects its own month and any later month in which the repayment has a change.
    refresh = F.struct(F.col(MONTH).alias(_CREATED_BY), "fresh", "earlier_fresh")
    refreshes = F.collect_list(F.when(F.col("fresh").isNotNull(), refresh)).over(
        cumulative_window
    )
    new_change_at_start = F.when(F.col(_CREATED_BY) < F.col(MONTH), F.col("fresh"))
    return (
        monthly.withColumn("refreshes", refreshes)
        .select(
            _KEY, MONTH, "applied_at_start", "applied_at_end", F.inline("refreshes")
        )
        .withColumn("start_so_far", F.greatest("applied_at_start", "earlier_fresh"))
        .withColumn("end_so_far", F.greatest("applied_at_end", "earlier_fresh"))
        .withColumn("start", F.greatest("start_so_far", new_change_at_start))
        .withColumn("end", F.greatest("end_so_far", "fresh"))
        .filter("NOT (start <=> start_so_far AND end <=> end_so_far)")
    )


def _compute_count_deltas(
    new_changes: DataFrame, applied_changes: DataFrame | None, snapshot: DataFrame
) -> DataFrame:
    """Return repayments with the signed `weight` each refresh adds to counts from a month on."""
    monthly = _monthly_boundary_states(new_changes, applied_changes)
    # A month's delta is its end state minus its start state. The previous delta is retracted.
    signs = {"end": 1, "start": -1, "end_so_far": -1, "start_so_far": 1}
    signed_states = [(F.col(state), sign) for state, sign in signs.items()]
    change_deltas = F.inline(
        F.array(
            *[
                signed_delta(state, REPAYMENT_COLUMNS, sign)
                for state, sign in signed_states
            ]
        )
    )
    # Until a repayment's first change, its rows in the base snapshot are counted.
    snapshot_weight = sum_columns(
        state.isNull().cast("int") * sign for state, sign in signed_states
    )
    # Null out the other ids instead of filtering them so that both branches share one shuffle.
    join_key = F.when(snapshot_weight != 0, F.col(_KEY)).alias(_KEY)
    first_changes = monthly.select(
        join_key, _CREATED_BY, MONTH, snapshot_weight.alias("weight")
    )
    snapshot_deltas = lookup_join(snapshot, first_changes, _KEY).drop(_KEY)
    return (
        monthly.select(_CREATED_BY, MONTH, change_deltas)
        .filter("weight != 0")
        .unionByName(snapshot_deltas)
    )


def _compute_cumulative_counts(deltas: DataFrame) -> DataFrame:
    """Compute the delta (`step`) and cumulative `count` per month, product and bucket.

    The base snapshot is the delta with a null month. A row with a null group key only marks its
    month as refreshed. The data is as small as the report, so an unpartitioned window is safe.
    """
    deltas = (
        deltas.repartition(1)
        .groupBy(MONTH, *GROUP_KEY)
        .agg(F.sum("step").alias("step"))
    )
    months = F.array_append(F.collect_set(MONTH).over(Window.partitionBy()), None)
    return (
        deltas.withColumn("months", months)
        .withColumn("month", F.explode("months"))
        .filter(F.col(MONTH).isNull() | (F.col(MONTH) <= F.col("month")))
        .groupBy("month", *GROUP_KEY)
        .agg(
            F.sum(F.when(F.col(MONTH).eqNullSafe(F.col("month")), F.col("step"))).alias(
                "step"
            ),
            F.sum("step").alias("count"),
        )
        .withColumnRenamed("month", MONTH)
    )
