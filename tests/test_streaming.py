"""Tests that streaming tables are correct regardless of arrival order, batching and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanloom.sources import folders, keyed
from loanloom.sources.deliveries import data_lines, read_csv_lines
from loanloom.sources.tables import read_table
from loanloom.streaming.feeds import FEEDS, open_feed
from tests.support import Interrupted, assert_matches_sql, settings, to_sorted_tuples


class FileArrivalSimulator:
    """Write a feed's source rows to a landing directory as a series of files.

    Rows are shuffled by default, or arrive in approximate event-time order if `in_order` is set.
    """

    def __init__(
        self, source_dir: str, feed: str, input_dir: Path, files: int, in_order=False
    ):
        feed_class = FEEDS[feed]
        self.folder = str(input_dir)
        self._landing = input_dir / feed_class.source
        self._landing.mkdir(parents=True)
        for table in feed_class.standing_tables:
            shutil.copy(f"{source_dir}/{table}.parquet", input_dir)
        rows = pq.read_table(f"{source_dir}/{feed_class.source}.parquet")
        if in_order:
            rows = rows.sort_by("changed_at")
        delays = np.random.default_rng(5).exponential(
            10 if in_order else 1e9, len(rows)
        )
        arrival_order = np.argsort(np.arange(len(rows)) + delays)
        self._waiting = [
            rows.take(indices)
            for indices in reversed(np.array_split(arrival_order, files))
        ]

    def land(self, files: int) -> None:
        for _ in range(files):
            temp_file = self._landing / "_unfinished"
            pq.write_table(self._waiting.pop(), temp_file)
            temp_file.rename(self._landing / f"{len(self._waiting)}.parquet")


def restart_feed(spark, feed: str, input_dir: str, store_dir: Path):
    table, stream = open_feed(spark, feed, input_dir, str(store_dir), files_per_batch=1)
    return table.catch_up(stream)


@pytest.fixture(autouse=True)
def small_buckets(spark):
    with settings(spark, {keyed.ROWS_PER_BUCKET_SETTING: 100}):
        yield


@pytest.mark.parametrize("feed", ["default_alerts", "application_bursts"])
def test_slightly_late_events_reprocess_only_recent_history(
    spark, messy, tmp_path, monkeypatch, feed
):
    original_derive = FEEDS[feed].derive
    event_counts = []

    def derive_spy(table, events_df):
        event_counts.append(events_df.count())
        return original_derive(table, events_df)

    monkeypatch.setattr(FEEDS[feed], "derive", derive_spy)
    simulator = FileArrivalSimulator(
        messy, feed, tmp_path / "input", files=5, in_order=True
    )
    simulator.land(5)
    table, stream = open_feed(
        spark, feed, simulator.folder, f"{tmp_path}/store", files_per_batch=1
    )
    assert_matches_sql(table.catch_up(stream), f"stream_{feed}", messy)
    total_events = table.events(read_table(spark, messy, table.source)).count()
    assert len(event_counts) == 5 and event_counts[-1] < total_events / 2


@pytest.mark.parametrize(
    "feed, last_write",
    [
        ("delinquency_rates", "rates"),
        ("default_alerts", "rows"),
        ("daily_collections", "totals"),
    ],
)
def test_recovers_from_mid_batch_failure(
    spark, messy, tmp_path, monkeypatch, feed, last_write
):
    simulator = FileArrivalSimulator(messy, feed, tmp_path / "input", files=2)
    store_dir = tmp_path / "store"
    simulator.land(1)
    rows_before = to_sorted_tuples(
        restart_feed(spark, feed, simulator.folder, store_dir)
    )
    simulator.land(1)
    original_write_note = folders.write_note

    def fail_before_commit(session, path, text):
        if path.startswith(f"{store_dir}/{last_write}/"):
            raise Interrupted
        original_write_note(session, path, text)

    expected_failure = pytest.raises(StreamingQueryException, match="Interrupted")
    with monkeypatch.context() as patch, expected_failure:
        patch.setattr(folders, "write_note", fail_before_commit)
        restart_feed(spark, feed, simulator.folder, store_dir)
    assert (
        to_sorted_tuples(
            open_feed(spark, feed, simulator.folder, str(store_dir))[0].read()
        )
        == rows_before
    )
    assert_matches_sql(
        restart_feed(spark, feed, simulator.folder, store_dir), f"stream_{feed}", messy
    )


def test_running_stream_ingests_new_files(spark, messy, tmp_path):
    simulator = FileArrivalSimulator(
        messy, "repayment_upsert", tmp_path / "input", files=2
    )
    table, stream = open_feed(
        spark, "repayment_upsert", simulator.folder, f"{tmp_path}/store"
    )
    simulator.land(1)
    query = table.start(stream, interval="1 second")
    try:
        query.processAllAvailable()
        assert table.read().count() > 0
        simulator.land(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(table.read(), "stream_repayment_upsert", messy)


def test_batch_log_compacts_older_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "RUNS_PER_MERGE", 2)
    batch_log = keyed.BatchLog(spark, str(tmp_path), "id")
    for batch_id in range(10):
        batch_log.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert to_sorted_tuples(batch_log.read()) == [(batch_id,) for batch_id in range(10)]
    assert to_sorted_tuples(batch_log.before(9)) == [
        (batch_id,) for batch_id in range(9)
    ]
    assert len(list(tmp_path.glob("*/*"))) == 4


def test_lost_checkpoint_raises_instead_of_skipping_rows(spark, tmp_path):
    batch_log = keyed.BatchLog(spark, str(tmp_path), "id")
    for batch_id in (0, 1, 1):
        batch_log.append(batch_id, spark.range(1))
    with pytest.raises(RuntimeError, match="ahead of its stream's checkpoint"):
        batch_log.append(0, spark.range(5))
    assert batch_log.read().count() == 2


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The lines are synthetic and intentionally malformed.
    (landing_dir / "loan_repayments_1.csv").write_text(
        'id,loan\nr1,"a,,1.005\n\nid,loan\n #r2\n'
    )
    (landing_dir / "customers_1.csv").write_text("id\nc1\n")
    restart_feed(spark, "csv_landing", str(landing_dir), tmp_path / "store")
    (landing_dir / "loan_repayments_2.csv").write_text("id\r\nr3,\\N\r\n")
    loaded_df = restart_feed(spark, "csv_landing", str(landing_dir), tmp_path / "store")
    actual_df = loaded_df.selectExpr(
        "file_name", "repayment_id", "loan_id", "string(amount_due)"
    )
    assert to_sorted_tuples(actual_df) == [
        ("loan_repayments_1.csv", " #r2", None, None),
        ("loan_repayments_1.csv", "id", "loan", None),
        ("loan_repayments_1.csv", "r1", '"a', "1.01"),
        ("loan_repayments_2.csv", "r3", None, None),
    ]


def test_stream_and_batch_agree_on_empty_and_whitespace_lines(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The lines are synthetic. An empty first line is still treated as the header.
    (landing_dir / "loan_repayments_[1] %41.csv").write_text(
        "\nr1,a\n   \n\t\n\nr2,b\nr3"
    )
    (landing_dir / "loan_repayments_2.csv").touch()
    loaded_df = restart_feed(spark, "csv_landing", str(landing_dir), tmp_path / "store")
    assert to_sorted_tuples(loaded_df.select("repayment_id")) == [
        ("\t",),
        ("   ",),
        ("r1",),
        ("r2",),
        ("r3",),
    ]
    assert data_lines(read_csv_lines(spark, str(landing_dir))).count() == 5
