"""Base classes for tables maintained incrementally from a stream.

No watermarks are used, because changes can arrive arbitrarily late and must still be applied.
Spark may replay the last micro-batch after a restart, so every write is idempotent.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanloom import layouts
from loanloom.operators.reshape import union_all
from loanloom.operators.skew import lookup_join
from loanloom.sources.keyed import BatchLog
from loanloom.sources.scratch import materialize, tidy_scratch

# Event time in epoch microseconds, so Parquet predicate pushdown works for any timestamp encoding.
_MICROS = "_micros"


class StreamingTable(ABC):
    """A table stored in a folder alongside the checkpoint of the query that writes it."""

    # The streaming source table, and the static tables passed to the constructor after `folder`.
    source: str
    standing_tables: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer that saves the stream to the table's folder."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    def _no_input(self) -> DataFrame:
        """Return an empty source DataFrame, for reads before the first micro-batch."""
        return self.spark.createDataFrame([], layouts.TABLE_SCHEMAS[self.source])

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every `interval` if given, else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the table."""
        self.start(stream).awaitTermination()
        return self.read()


def event_order_key(changed_at: Column, change_id: Column | None = None) -> Column:
    """Build an event sort key. Without an id, it sorts before all events with that timestamp."""
    return F.struct(
        changed_at.cast("timestamp").alias("changed_at"),
        F.lit(change_id).cast("bigint").alias("change_id"),
    )


class KeyedEventTable(StreamingTable):
    """A table whose rows are derived from each key's ordered events.

    A late event can invalidate rows written long ago. Each micro-batch therefore recomputes the
    affected keys, starting at the last boundary (see `breaks`) before their new events. This runs
    as a regular Spark job and can spread a hot key across many tasks, unlike a state store, which
    keeps each key in a single partition.
    """

    key: str
    # Lookback window that usually contains a boundary for a hot key, so older events are skipped.
    look_back: timedelta | None = None

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._events = BatchLog(spark, f"{folder}/events", self.key, order=[_MICROS])
        # Batches also store one marker row per key, with the recompute position in `_reopened`.
        self._rows = BatchLog(spark, f"{folder}/rows", self.key, self._not_reopened)

    @abstractmethod
    def events(self, changes: DataFrame) -> DataFrame:
        """Select the relevant changes, with a non-null key, `changed_at` and `change_id`."""

    @abstractmethod
    def derive(self, events: DataFrame) -> DataFrame:
        """Compute the output rows from `events`, which may contain duplicates."""

    @abstractmethod
    def row_position(self) -> Column:
        """Return the `event_order_key` of a derived row."""

    def breaks(self, events: DataFrame) -> DataFrame:
        """Return the key and `position` of boundaries no row spans, regardless of later events."""
        return events.select(
            self.key, event_order_key(F.lit(None)).alias("position")
        ).limit(0)

    def _reopened(self, new_events: DataFrame, history: DataFrame) -> DataFrame:
        affected_keys = new_events.groupBy(self.key).agg(
            F.min("changed_at").alias("first_fresh")
        )
        prior_events = lookup_join(history, affected_keys, self.key).filter(
            "changed_at < first_fresh"
        )
        default_boundaries = affected_keys.withColumn(
            "position", event_order_key(F.lit(None))
        )
        boundaries = union_all([default_boundaries, self.breaks(prior_events)])
        return boundaries.groupBy(self.key).agg(F.max("position").alias("_reopened"))

    def _earlier(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        """Read a small superset of the stored events that this batch must reprocess."""
        history = self._events.before(batch_id, keys=new_events)
        if self.look_back is None:
            return history
        cutoff = (
            new_events.agg(F.min(_MICROS)).first()[0] or 0
        ) - self.look_back // timedelta.resolution
        recent = history.filter(F.col(_MICROS) >= cutoff)
        keys_without_boundary = self._reopened(new_events, recent).filter(
            "_reopened.changed_at IS NULL"
        )
        keys_without_boundary = materialize(
            keys_without_boundary.select(self.key), "unbroken"
        )
        older = self._events.before(batch_id, keys=keys_without_boundary).filter(
            F.col(_MICROS) < cutoff
        )
        return recent.unionByName(older)

    def _new_rows(self, new_events: DataFrame, history: DataFrame | None) -> DataFrame:
        if history is None:
            null_marker = F.when(F.lit(False), event_order_key(F.lit(None)))
            return self.derive(new_events).withColumn("_reopened", null_marker)
        markers = materialize(self._reopened(new_events, history), "reopened")
        needs_replay = event_order_key(
            F.col("changed_at"), F.col("change_id")
        ) >= F.col("_reopened")
        replay_events = (
            lookup_join(history, markers, self.key)
            .filter(needs_replay)
            .drop("_reopened")
        )
        return union_all([self.derive(new_events.unionByName(replay_events)), markers])

    def _not_reopened(self, df: DataFrame) -> DataFrame:
        """Keep rows that precede every position from which a later batch recomputed their key."""
        later_batches = Window.partitionBy(self.key).orderBy(F.desc("_batch"))
        later_batches = later_batches.rowsBetween(Window.unboundedPreceding, -1)
        limits = (
            df.groupBy(self.key, "_batch")
            .agg(F.min("_reopened").alias("_reopened"))
            .select(
                self.key,
                "_batch",
                F.min("_reopened").over(later_batches).alias("_limit"),
            )
        )
        with_limits = lookup_join(
            df.filter("_reopened IS NULL"), limits, [self.key, "_batch"]
        )
        is_current = F.col("_limit").isNull() | (self.row_position() < F.col("_limit"))
        return with_limits.filter(is_current).select(df.columns)

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        new_events = self._events.append(
            batch_id, events.withColumn(_MICROS, F.unix_micros("changed_at"))
        )
        with tidy_scratch(self.spark):
            df = self._new_rows(
                new_events, self._earlier(new_events, batch_id) if batch_id else None
            )
            self._rows.append(
                batch_id, df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
            )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.events(stream).writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        df = self._rows.read()
        if df is None:
            return self.derive(self.events(self._no_input()))
        return df.filter("_reopened IS NULL").drop("_reopened", "_batch")
