"""Tests for warehouse maintenance: transfers, delivery ingestion, compaction and cutover."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.migration import compaction, queries
from loanloom.migration.deliveries import append_deliveries
from loanloom.migration.transfer import transfer_warehouse
from loanloom.operators.compare import ReconciliationError
from loanloom.plans import cutover
from loanloom.reports.delinquency import transfer_delinquency_rates
from loanloom.sources import folders
from loanloom.sources.catalog import Database
from loanloom.sources.scratch import unique_name
from loanloom.sources.systems import System
from loanloom.sources.tables import read_book
from tests.support import (
    Interrupted,
    assert_matches_sql,
    assert_same_rows,
    make_delivery,
    make_dataframe,
    interrupt,
    settings,
    spark_work,
    table_rows,
    to_sorted_tuples,
    write_tables,
)


def reopened(spark, location) -> Database:
    """Open the database at `location`, simulating a new session with no persistent metastore."""
    database = Database.open(spark, unique_name("warehouse"), str(location))
    database.attach_folders()
    return database


def get_table_type(database: Database, table: str) -> str:
    return database.spark.catalog.getTable(database.identifier(table)).tableType


def test_transfer_rejects_lossy_format_and_source_overwrite(spark, messy, tmp_path):
    source = System("parquet", {"path": f"{messy}/{{table}}.parquet"})
    lossy_stage = System.parse(
        f"json 'path={tmp_path}/some copies/{{table}}' dateFormat=yyyy-MM"
    )
    with pytest.raises(ReconciliationError, match="months"):
        transfer_warehouse(spark, source, {"months": lossy_stage})
    with pytest.raises(ValueError, match="overwrite"):
        transfer_warehouse(
            spark, lossy_stage, {"same": System("orc", lossy_stage.options)}
        )


@pytest.mark.parametrize("are_files, passes", [(True, 3), (False, 5)])
def test_transfer_validates_and_copies_stage_in_one_scan_for_file_targets(
    spark, tmp_path, monkeypatch, are_files, passes
):
    # Synthetic rows covering duplicates, all-null values and a date in the Julian-Gregorian gap.
    customers = [
        ("c", "", "1582-10-10"),
        ("c", "", "1582-10-10"),
        (None, " é\n", "9999-12-31"),
        (),
    ]
    folder = write_tables(
        tmp_path,
        customers=table_rows("customer_id first_name date_of_birth", *customers),
        loan_repayments=table_rows("amount_paid", ("99999999.99",), ("0.02",), ()),
    )
    source = System("parquet", {"path": f"{folder}/{{table}}.parquet"})
    formats = ("json", "parquet")
    stages = {
        name: System(name, {"path": f"{folder}/{name}/{{table}}"}) for name in formats
    }
    if not are_files:
        monkeypatch.setattr(System, "is_files", lambda _: False)
    with spark_work(spark) as metrics:
        stats_df = transfer_warehouse(spark, source, stages)
    expected = [
        ("customers", 4, 24, 2, 5, None, date(1582, 10, 10), date.max),
        ("loan_applications", 0, 0, 0, 0, None, None, None),
        ("loan_repayments", 3, 19, 0, 0, Decimal("100000000.01"), None, None),
    ]
    assert to_sorted_tuples(stats_df) == [
        (table, stage, *stats) for table, *stats in expected for stage in stages
    ]
    assert metrics["rows_read"] == passes * 7


def test_transfer_aborts_and_reports_invalid_intermediate_stage(spark, messy, tmp_path):
    source = System("parquet", {"path": f"{messy}/{{table}}.parquet"})
    options_by_stage = {"months": {"dateFormat": "yyyy-MM"}, "next": {}, "last": {}}
    stages = {
        name: System("json", {"path": f"{tmp_path}/{name}/{{table}}", **options})
        for name, options in options_by_stage.items()
    }
    with pytest.raises(ReconciliationError, match="months"):
        transfer_warehouse(spark, source, stages)
    assert not (tmp_path / "last").exists()


def test_delinquency_rates_job_uses_configured_formats(spark, messy, tmp_path):
    source = System("parquet", {"path": f"{messy}/{{table}}.parquet"})
    target = System("json", {"path": f"{tmp_path}/{{table}}", "compression": "gzip"})
    assert_matches_sql(
        transfer_delinquency_rates(spark, source, target), "delinquency_rates", messy
    )
    assert list(tmp_path.glob("delinquency_rates/*.json.gz"))


def test_transfer_does_not_access_filesystem_directly(spark, empty, monkeypatch):
    monkeypatch.setattr(folders, "_locate", interrupt)
    assert queries.warehouse_format_transfer(spark, empty).count() == 9


def test_append_deliveries_is_idempotent_across_interruptions_and_sessions(
    spark, tmp_path, monkeypatch
):
    initial_tables = {
        table: make_dataframe(spark, table, []) for table in layouts.LOAN_BOOK_SCHEMAS
    }
    initial_tables["loan_repayments"] = make_dataframe(
        spark, "loan_repayments", [{"repayment_id": "r1"}]
    )
    first_delivery = make_delivery("loan_repayments", "r1,a,,,5", "r2,a,,,7", day=1)
    second_delivery = make_delivery("loan_repayments", "r3,a,,,1", ",a", day=2)

    def run_append(lines):
        database = reopened(spark, tmp_path / "db")
        lines = make_dataframe(spark, "legacy_csv_lines", lines)
        return database, to_sorted_tuples(
            append_deliveries(database, initial_tables, lines, f"{tmp_path}/landed")
        )

    run_append(first_delivery)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Database, "replace_partitions", interrupt)
        run_append(first_delivery + second_delivery)
    database, stats = run_append(first_delivery + second_delivery)
    assert [row[2:] for row in stats] == [(2, 2, 3, 2, 12), (2, 4, 5, 3, 13)]
    assert get_table_type(database, "loan_repayments_managed") == "MANAGED"
    assert get_table_type(database, "loan_repayments") == "EXTERNAL"


@pytest.fixture
def scattered(spark, tmp_path):
    """Create a table with two fragmented partitions (one null) and one single-file partition."""
    database = reopened(spark, tmp_path)
    df = spark.range(0, 12_000, 1, 30).selectExpr(
        "md5(string(id div 4)) AS id", "nullif(id % 2, 0) AS part"
    )
    database.replace(
        "log", df.union(spark.range(1).selectExpr("'lone'", "2")), ["part"]
    )
    return database, database.read("log").toArrow()


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(scattered):
    (database, expected_rows), target_bytes = scattered, 40_000
    untouched_files = [
        file for file in database.read("log").inputFiles() if "part=2" in file
    ]
    assert len(compaction.compact_table(database, "log", target_bytes)) == 2
    files = database.read("log").inputFiles()
    for _, file_count, total_bytes in to_sorted_tuples(
        compaction.partition_file_stats(database.read("log"), "part")
    ):
        assert file_count <= -(-2 * total_bytes // target_bytes)
    assert set(untouched_files) < set(files) and 3 < len(files) < 15
    assert (
        max(Path(file.removeprefix("file:")).stat().st_size for file in files)
        <= 2 * target_bytes
    )
    assert compaction.compact_table(database, "log", target_bytes) == []
    assert_same_rows(database.read("log"), expected_rows)
    assert get_table_type(database, "log") == "MANAGED"


def test_compaction_restores_missing_partition_after_interrupted_swap(
    spark, scattered, tmp_path, monkeypatch
):
    database, expected_rows = scattered

    def drop_partition_and_interrupt(*_):
        spark.sql(f"ALTER TABLE {database.identifier('log')} DROP PARTITION (part = 1)")
        raise Interrupted

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Database, "replace_partitions", drop_partition_and_interrupt)
        compaction.compact_table(database, "log")
    database = reopened(spark, tmp_path)
    compaction.compact_table(database, "log")
    assert len(database.read("log").inputFiles()) == 3
    assert_same_rows(database.read("log"), expected_rows)


def test_compaction_leaves_table_unchanged_when_reconciliation_fails(
    scattered, monkeypatch
):
    database, expected_rows = scattered
    monkeypatch.setattr(compaction, "_in_files", lambda df, *_: df.distinct())
    with pytest.raises(ReconciliationError):
        compaction.compact_table(database, "log")
    assert_same_rows(database.read("log"), expected_rows)


def test_incremental_cutover_matches_single_run_after_interruption(
    spark, messy, tmp_path, monkeypatch
):
    book = read_book(spark, messy)
    feeds = cutover.Feeds.read(spark, messy)
    store_path = str(tmp_path)

    def filter_feeds(hash_buckets: list[int]) -> cutover.Feeds:
        return cutover.Feeds(
            *(feed.filter(F.pmod(F.hash("*"), 3).isin(hash_buckets)) for feed in feeds)
        )

    first_snapshot = cutover.run_cutover(book, filter_feeds([0, 1]), store_path)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(cutover, "delinquency_rates", interrupt)
        cutover.run_cutover(book, feeds, store_path)
    assert cutover.latest_published_folder(spark, store_path) == first_snapshot
    latest_snapshot = cutover.run_cutover(book, filter_feeds([1, 2]), store_path)
    assert_matches_sql(
        spark.read.parquet(f"{latest_snapshot}/customer_report"),
        "warehouse_cutover",
        messy,
    )
    quarantine_df = spark.read.parquet(f"{latest_snapshot}/{cutover.QUARANTINE_TABLE}")
    assert_same_rows(quarantine_df, cutover.get_rejected_lines(feeds.customer_lines))


def test_cutover_reads_each_feed_once_and_limits_output_file_count(
    spark, empty, tmp_path
):
    # Synthetic feeds with 50 distinct IDs, each repeated many times.
    ids = [str(i % 50) for i in range(5000)]
    folder = write_tables(
        tmp_path,
        export_csv_lines=make_delivery(
            "customers", *[f"{key},,,,,,2025-01-01," for key in ids]
        ),
        application_changes=table_rows("change_id application_id", *enumerate(ids)),
        repayment_changes=table_rows("change_id repayment_id", *enumerate(ids)),
    )
    book = read_book(spark, empty)
    feeds = cutover.Feeds.read(spark, folder)
    persisted_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with settings(spark, {"spark.sql.shuffle.partitions": 40}), spark_work(
        spark
    ) as metrics:
        snapshot = cutover.run_cutover(book, feeds, f"{folder}/store")
    assert metrics["rows_read"] < 3.5 * len(ids)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_rdd_ids
    for df in read_book(spark, snapshot):
        assert df.count() == 50 and len(df.inputFiles()) <= 2


def test_cutover_handles_null_and_duplicate_ids(spark, tmp_path):
    # All rows and CSV lines are synthetic; the last line is intentionally malformed.
    folder = write_tables(
        tmp_path,
        customers=table_rows("customer_id first_name", ("c", "Old"), ("c", "Old"), ()),
        loan_applications=table_rows(
            "application_id customer_id", ("a", "x"), ("a", "y"), ()
        ),
        loan_repayments=table_rows(
            "repayment_id loan_id", ("r", "x"), ("r", "y"), ("s", "a"), ()
        ),
        export_csv_lines=make_delivery(
            "customers", *["c,New,,,,,2025-01-01,"] * 2, "", "c,"
        ),
        application_changes=table_rows(
            "change_id application_id customer_id",
            (1, "a", "c"),
            (2, None, "x"),
            (3, None, "y"),
        ),
        repayment_changes=table_rows(
            "change_id repayment_id loan_id op",
            *[(1, "r", "a", None), (2, "s", None, "delete"), (3, None, "a", "insert")]
            * 2,
        ),
    )
    feeds = cutover.Feeds.read(spark, folder)
    snapshot = cutover.run_cutover(read_book(spark, folder), feeds, f"{folder}/store")

    def read_rows(table: str, *columns: str) -> list[tuple]:
        return to_sorted_tuples(
            spark.read.parquet(f"{snapshot}/{table}").select(*columns)
        )

    null_row = (None, None)
    applications = read_rows("loan_applications", "application_id", "customer_id")
    assert applications == [("a", "c"), ("a", "c"), (None, "y"), null_row]
    assert read_rows("customers", "customer_id", "first_name") == [
        ("c", "New"),
        null_row,
    ]
    assert read_rows("loan_repayments", "repayment_id", "loan_id") == [
        ("r", "a"),
        (None, "a"),
        null_row,
    ]
    assert read_rows(cutover.REVERSALS_TABLE, "repayment_id") == [("s",)]
    assert read_rows(cutover.QUARANTINE_TABLE, "line") == [("c,",)]
