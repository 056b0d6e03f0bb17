"""Streaming tables built from the repayment change log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanloom import layouts
from loanloom.functions.dates import MICROS_PER_SECOND, micros_between, utc_day
from loanloom.functions.lending import is_overdue
from loanloom.functions.numbers import sum_money
from loanloom.operators.changes import CHANGE_ORDER, is_not_deleted, changes_to_deltas
from loanloom.operators.loans import filter_not_null
from loanloom.operators.ordering import with_running_totals
from loanloom.operators.reshape import latest_per_key
from loanloom.policy import DEFAULT_DAYS
from loanloom.reports.delinquency import (
    GROUP_KEY,
    REPAYMENT_COLUMNS,
    delinquency_rates,
    with_rates,
)
from loanloom.reports.refresh import CachedLoanWeights
from loanloom.sources.keyed import BatchLog
from loanloom.sources.scratch import tidy_scratch
from loanloom.sources.tables import LoanTables
from loanloom.sources.versions import VersionedTable
from loanloom.streaming.live import StreamingTable, KeyedEventTable, event_order_key

LATE_ARRIVAL_SECONDS = 3600


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, ["repayment_id"], CHANGE_ORDER)


def _filter_inserts(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("op") == "insert")


class LatestRepayments(StreamingTable):
    """Latest state of each repayment. Tombstones are kept so older changes can't undo a delete."""

    source = "repayment_changes"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._changes = BatchLog(
            spark, f"{folder}/changes", "repayment_id", _get_latest_changes
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        self._changes.append(batch_id, _get_latest_changes(changes))

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.drop("received_at").writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        active = (self._changes.read() or self._no_input()).filter(is_not_deleted())
        return active.select(*layouts.REPAYMENTS.names, "change_id", "changed_at")


class LiveDelinquencyRates(StreamingTable):
    """Delinquency rates of streamed repayments, joined to static customer and loan tables.

    Each micro-batch adds the latest changes to the counts and retracts the ones they supersede. It
    looks up only the affected repayments and loans.
    """

    source = "repayment_changes"
    standing_tables = ("customers", "loan_applications")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        applications: DataFrame,
    ):
        super().__init__(spark, folder)
        self._standing = customers, applications
        self._loans = CachedLoanWeights(
            spark, f"{folder}/loans", customers, applications
        )
        self._changes = BatchLog(
            spark, f"{folder}/changes", "repayment_id", _get_latest_changes
        )
        self._rates = VersionedTable(spark, f"{folder}/rates")

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        new_changes = self._changes.append(batch_id, _get_latest_changes(changes))
        applied_changes = self._changes.before(batch_id, keys=new_changes)
        # Aggregate the deltas before storing them: Spark 4.1 can't plan a write of the raw deltas.
        deltas = changes_to_deltas(
            new_changes, applied_changes, "repayment_id", REPAYMENT_COLUMNS
        )
        deltas = deltas.groupBy(*REPAYMENT_COLUMNS).agg(F.sum("weight").alias("weight"))
        with tidy_scratch(self.spark):
            counts = self._loans.counts(deltas)
            if batch_id:
                counts = counts.unionByName(
                    self._rates.read([batch_id - 1]).select(counts.columns)
                )
                counts = (
                    counts.groupBy(*GROUP_KEY)
                    .agg(F.sum("count").alias("count"))
                    .filter("count > 0")
                )
                self._rates.expire(batch_id - 1)
            self._rates.write(batch_id, with_rates(counts))

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        changes = stream.select("repayment_id", *CHANGE_ORDER, "op", *REPAYMENT_COLUMNS)
        return changes.writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        latest_rates = self._rates.latest()
        return latest_rates or delinquency_rates(
            LoanTables(*self._standing, self._no_input())
        )


def _daily_totals(changes: DataFrame) -> DataFrame:
    delay_micros = micros_between("changed_at", "received_at")
    return (
        _filter_inserts(changes)
        .select(
            "change_id",
            utc_day("changed_at").alias("day"),
            "amount_due",
            "amount_paid",
            is_overdue().alias("overdue"),
            (delay_micros > LATE_ARRIVAL_SECONDS * MICROS_PER_SECOND).alias(
                "came_late"
            ),
        )
        .dropDuplicates(["change_id"])
        .groupBy("day")
        .agg(
            F.count("*").alias("postings"),
            sum_money("amount_due").alias("amount_due"),
            sum_money("amount_paid").alias("amount_paid"),
            F.count_if("overdue").alias("delinquent"),
            F.count_if("came_late").alias("late_arrivals"),
        )
    )


class DailyCollections(StreamingTable):
    """Totals of newly posted repayments per UTC posting date, deduplicated by change id.

    Spark's state store holds every change id and the running totals. Ids are never evicted, so
    use the RocksDB state store for long-running streams, as `build_session` does.
    """

    source = "repayment_changes"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = VersionedTable(spark, f"{folder}/totals")

    def _store(self, totals: DataFrame, batch_id: int) -> None:
        # Don't skip replayed batches: the state store requires them to be recomputed.
        self._totals.publish(totals)
        self._totals.expire(self._totals.newest() - 1)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            _daily_totals(stream)
            .writeStream.outputMode("complete")
            .foreachBatch(self._store)
        )

    def read(self) -> DataFrame:
        return self._totals.latest() or _daily_totals(self._no_input())


class DefaultAlerts(KeyedEventTable):
    """One alert for each run of two or more consecutive defaulted postings on a loan."""

    source = "repayment_changes"
    key = "loan_id"
    look_back = timedelta(days=1)

    def events(self, changes: DataFrame) -> DataFrame:
        is_defaulted = F.coalesce(F.col("days_past_due") >= DEFAULT_DAYS, F.lit(False))
        postings = filter_not_null(_filter_inserts(changes), "loan_id")
        return postings.select("loan_id", *CHANGE_ORDER, is_defaulted.alias("serious"))

    def row_position(self) -> Column:
        return event_order_key(F.col("alert_at"), F.col("change_id"))

    def breaks(self, events: DataFrame) -> DataFrame:
        position = event_order_key(F.col("changed_at"), F.col("change_id"))
        return events.filter("NOT serious").select(self.key, position.alias("position"))

    def derive(self, events: DataFrame) -> DataFrame:
        # Gaps and islands: the running count of non-defaulted postings identifies each run.
        non_defaulted_flag = (~F.col("serious")).cast("int")
        defaulted_postings = with_running_totals(
            events.distinct(),
            ["loan_id"],
            CHANGE_ORDER,
            position=F.lit(1),
            run=non_defaulted_flag,
        ).filter("serious")
        runs = defaulted_postings.groupBy("loan_id", "run").agg(
            (F.min("position") + 1).alias("position"),
            F.min("changed_at").alias("run_started_at"),
            F.count("*").alias("run_length"),
        )
        second_postings = defaulted_postings.join(
            runs.filter("run_length > 1"), ["loan_id", "position"]
        )
        return second_postings.select(
            "loan_id",
            "change_id",
            F.col("changed_at").alias("alert_at"),
            "run_started_at",
            "run_length",
        )
