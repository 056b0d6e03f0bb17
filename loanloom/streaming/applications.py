"""Streaming tables built from the application status change log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import MICROS_PER_SECOND, micros_between
from loanloom.functions.lending import has_application_status
from loanloom.functions.numbers import truncating_divide
from loanloom.operators.changes import CHANGE_ORDER
from loanloom.operators.loans import filter_not_null
from loanloom.operators.skew import lookup_join
from loanloom.policy import APPLICATION_STATUSES, PENDING
from loanloom.streaming.live import KeyedEventTable, event_order_key

DECISION_DEADLINE = timedelta(days=30)
BURST_GAP = timedelta(minutes=30)


def _micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


class DecisionTimes(KeyedEventTable):
    """One row per submitted application, with its first decision within the deadline, if any."""

    source = "application_changes"
    key = "application_id"

    def events(self, changes: DataFrame) -> DataFrame:
        status = F.coalesce(
            *[
                F.when(has_application_status(name), name)
                for name in APPLICATION_STATUSES
            ]
        )
        return filter_not_null(
            changes.select(self.key, *CHANGE_ORDER, status.alias("status")), "status"
        )

    def row_position(self) -> Column:
        return event_order_key(F.col("submitted_at"))

    def derive(self, events: DataFrame) -> DataFrame:
        is_submission = F.col("status") == PENDING
        submissions = (
            events.filter(is_submission)
            .groupBy(self.key)
            .agg(F.min("changed_at").alias("submitted_at"))
        )
        delay_micros = micros_between("submitted_at", "changed_at")
        is_timely_decision = ~is_submission & delay_micros.between(
            0, _micros(DECISION_DEADLINE)
        )
        wait_micros = micros_between("submitted_at", "first.changed_at")
        return (
            lookup_join(events, submissions, self.key)
            .groupBy(self.key, "submitted_at")
            .agg(
                F.min(
                    F.when(is_timely_decision, F.struct(*CHANGE_ORDER, "status"))
                ).alias("first")
            )
            .select(
                self.key,
                "submitted_at",
                F.col("first.status").alias("decision"),
                F.col("first.changed_at").alias("decided_at"),
                truncating_divide(wait_micros, MICROS_PER_SECOND).alias("wait_seconds"),
            )
        )


def _time_slot() -> Column:
    event_micros = F.unix_micros("changed_at")
    return (event_micros - F.pmod(event_micros, F.lit(_micros(BURST_GAP)))).alias(
        "slot"
    )


def _sessionize_slots(submissions: DataFrame) -> DataFrame:
    """Bucket each customer's submissions into time slots and assign each slot a `session` number.

    Slots are as wide as the session gap, so a session boundary can't split one. This allows
    sessionizing slots instead of events, and even the busiest customer has only two slots an hour.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap_micros = micros_between(F.lag("last_at").over(customer_window), "first_at")
    return (
        submissions.groupBy("customer_id", _time_slot())
        .agg(
            F.min("changed_at").alias("first_at"), F.max("changed_at").alias("last_at")
        )
        .withColumn("after_pause", gap_micros > _micros(BURST_GAP))
        .withColumn("session", F.count_if("after_pause").over(customer_window))
    )


class ApplicationBursts(KeyedEventTable):
    """Gap-based sessions in which a customer submitted more than one application."""

    source = "application_changes"
    key = "customer_id"
    look_back = timedelta(days=2)

    def events(self, changes: DataFrame) -> DataFrame:
        submissions = filter_not_null(
            changes.filter(has_application_status(PENDING)), self.key
        )
        return submissions.select(
            self.key, *CHANGE_ORDER, "application_id", "loan_amount"
        )

    def row_position(self) -> Column:
        return event_order_key(F.col("first_at"))

    def breaks(self, events: DataFrame) -> DataFrame:
        session_starts = _sessionize_slots(events).filter("after_pause")
        return session_starts.select(self.key, self.row_position().alias("position"))

    def derive(self, events: DataFrame) -> DataFrame:
        sessions = _sessionize_slots(events).select(self.key, "slot", "session")
        return (
            lookup_join(
                events.distinct().select("*", _time_slot()),
                sessions,
                [self.key, "slot"],
            )
            .groupBy(self.key, "session")
            .agg(
                F.min("changed_at").alias("first_at"),
                F.max("changed_at").alias("last_at"),
                F.count("*").alias("submissions"),
                F.count_distinct("application_id").alias("applications"),
                F.max("loan_amount").alias("largest_amount"),
            )
            .filter(F.col("applications") > 1)
            .drop("session")
        )
