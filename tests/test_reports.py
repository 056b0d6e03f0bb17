"""Tests for the report jobs. All customer data is synthetic."""

import logging
from decimal import Decimal
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.reports import (
    customers,
    delinquency,
    facts,
    monitoring,
    printout,
    queries,
    refresh,
)
from loanloom.reports.insights import report_insights
from loanloom.sources.catalog import create_database_from_folder
from loanloom.sources.tables import LoanTables, read_book, read_table
from loanloom.sources.versions import VersionedTable
from tests.support import (
    Interrupted,
    assert_matches_sql,
    make_dataframe,
    interrupt,
    records,
    table_rows,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def small_book(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("small_book"),
        customers=table_rows(
            "customer_id first_name last_name",
            ("c1", "Ann", "Lee"),
            ("c2", None, "Roe"),
            ("c3", "No", "Repayments"),
            ("c4", "No", "Applications"),
        ),
        loan_applications=table_rows(
            "application_id customer_id product_type loan_amount marketing_cost application_status",
            ("a1", "c1", "Auto", 200, "2.01", "APPROVED"),
            ("a2", "c2", "Auto", 0, 50, "approved"),
            ("a3", "c3", "Auto", None, None, "Approved "),
            ("a4", "c2", "Home", 0, 50, "Rejected"),
        ),
        loan_repayments=table_rows(
            "repayment_id loan_id amount_paid payment_status days_past_due",
            ("r1", "a1", 10, "Late", 20),
            ("r1", "a1", 10, "Late", 20),
            ("r2", "a2", 5, "LATE", 20),
            ("r3", "a2", 5, "Paid", 3),
            ("r4", "a2", 5, "Paid", None),
            ("r5", "a4", 0, "Defaulted", 100),
        ),
    )


def test_customer_report_matches_expected_values(spark, small_book):
    report_df = queries.customer_loan_report(spark, small_book).drop(
        *customers.REPORT_KEY[1:]
    )
    assert [tuple(row) for row in report_df.collect()] == [
        ("c1", 1, 1, 200, Decimal("2.01"), 200.0, 1, 20, 20.0, 2, 1.01, 200.0, "Good"),
        ("c2", 2, 1, 0, 100, 0.0, 4, 15, 41.0, 1, None, 25.0, "Fair"),
        ("c3", 1, 0, *[None] * 9, "Poor"),
    ]


def test_customer_report_is_sorted_by_loan_amount_and_days_past_due(spark, sample):
    def sort_key(row):
        amount = row.total_loan_amount
        days = row.avg_days_past_due
        return amount is None, -(amount or 0), days is not None, days or 0

    sort_keys = [
        sort_key(row) for row in queries.customer_loan_report(spark, sample).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_text_report_matches_expected_output(spark, small_book, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "loanloom"):
        results = delinquency.store_delinquency_results(
            spark, small_book, f"{tmp_path}/results"
        )
    printout.write_report_text(printout.report_lines(results), f"{tmp_path}/text")
    assert "".join(
        part.read_text() for part in sorted(tmp_path.glob("text/part-*"))
    ) == (
        "Delinquency Rates by Product Type:\n"
        "==================================\n"
        "\n"
        "Auto\n"
        "----\n"
        "1-29 Days: 80.0%\n"
        "  Top 3 delinquent customers:\n"
        "    1. Ann Lee (Customer ID: c1, 20 days past due)\n"
        "    2. Ann Lee (Customer ID: c1, 20 days past due)\n"
        "    3.  (Customer ID: c2, 20 days past due)\n"
        "Current: 20.0%\n"
    )
    assert "joined repayments: 5 rows" in caplog.text


def test_rates_job_logs_inputs_and_overwrites_table(spark, small_book, caplog):
    database = create_database_from_folder(spark, small_book, layouts.LOAN_BOOK_SCHEMAS)
    database.replace(delinquency.RATES_TABLE, spark.range(3))
    with caplog.at_level(logging.INFO, "loanloom"):
        delinquency.store_delinquency_rates(database)
    assert to_sorted_tuples(database.read(delinquency.RATES_TABLE)) == [
        ("Auto", "1-29 Days", 4, 5, 80.0),
        ("Auto", "Current", 1, 5, 20.0),
    ]
    assert "loan_repayments: 6 rows, struct<repayment_id:string," in caplog.text


def test_rebuild_month_overwrites_only_target_partition(spark, messy, database):
    def get_other_partition_files():
        files = database.read(facts.FACT_TABLE).inputFiles()
        return {
            file for file in files if "=2025-05" not in file and "=unknown" not in file
        }

    book = read_book(spark, messy)
    facts.store_facts(database, book)
    files_before = get_other_partition_files()
    book_without_repayments = book._replace(repayments=book.repayments.limit(0))
    cleared_df = facts.rebuild_month(database, book_without_repayments, "2025-05")
    assert cleared_df.filter("repayment_month = '2025-05'").count() == 0
    for month in ("2025-05", "2025-05", "unknown"):
        rebuilt_df = facts.rebuild_month(database, book, month)
    assert_matches_sql(rebuilt_df, "repayment_fact_table", messy)
    assert files_before and get_other_partition_files() == files_before
    with pytest.raises(ValueError):
        facts.rebuild_month(database, book, "2025-5")


def test_incremental_refresh_matches_full_recompute(
    spark, messy, tmp_path, monkeypatch
):
    book = read_book(spark, messy)
    changes_df = read_table(spark, messy, "repayment_changes")

    def run_refresh(predicate):
        return refresh.DelinquencyRefresh(book, str(tmp_path)).refresh(
            changes_df.filter(predicate)
        )

    assert run_refresh("false").count() == 0
    run_refresh("received_at < '2025-08-10'")
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(refresh, "bucket_counts", interrupt)
        run_refresh("received_at < '2025-09-20'")
    run_refresh("received_at < '2025-09-01'")
    # Changes that were already applied can be omitted from the change log.
    assert_matches_sql(
        run_refresh("received_at >= '2025-09-01'"),
        "incremental_delinquency_refresh",
        messy,
    )
    assert_matches_sql(run_refresh("true"), "incremental_delinquency_refresh", messy)


def test_catch_up_applies_late_changes_and_skips_completed_months(
    spark, messy, tmp_path, monkeypatch
):
    change_log = pq.read_table(f"{messy}/repayment_changes.parquet")
    attempted_months = []
    refresh_month = refresh.DelinquencyRefresh._refresh_month

    def fail_on_second_call(refresh_job, changes, month):
        attempted_months.append(month)
        (interrupt if len(attempted_months) == 2 else refresh_month)(
            refresh_job, changes, month
        )

    def run_catch_up():
        refresh_job = refresh.DelinquencyRefresh(
            read_book(spark, messy), f"{tmp_path}/store"
        )
        return refresh_job.catch_up(f"{tmp_path}/log")

    monkeypatch.setattr(
        refresh.DelinquencyRefresh, "_refresh_month", fail_on_second_call
    )
    (tmp_path / "log").mkdir()
    pq.write_table(change_log[::2], tmp_path / "log" / "on time.parquet")
    with pytest.raises(Interrupted):
        run_catch_up()
    run_catch_up()
    assert (
        attempted_months.count(attempted_months[0]) == 1
        and attempted_months.count(attempted_months[1]) == 2
    )
    pq.write_table(change_log[1::2], tmp_path / "log" / "late.parquet")
    run_catch_up()
    monkeypatch.setattr(refresh.DelinquencyRefresh, "_refresh_month", interrupt)
    assert_matches_sql(run_catch_up(), "incremental_delinquency_refresh", messy)


def test_multi_month_refresh_matches_single_month_refreshes(
    spark, tmp_path, monkeypatch
):
    # Synthetic rows with null and duplicate IDs, a redelivered change and a no-op month.
    loan = {
        "customer_id": "c",
        "product_type": "Auto",
        "application_status": "Approved",
    }
    snapshot = [
        ("r1", "a", 0),
        ("r1", "a", 5),
        ("r2", "a", None),
        (None, "a", 0),
        ("r3", None, 0),
    ]
    changes = [
        (2, "2025-07-01", "update", "r1", "a", 40),
        (2, "2025-07-01", "update", "r1", "a", 40),
        (3, "2025-07-02", "insert", None, "a", 70),
        (4, "2025-08-01", "update", None, "a", 100),
        (5, "2025-08-02", "update", "r2", "a", 5),
        (8, "2025-08-03", "update", "r1", "a", 70),
        (6, "2025-09-01", "delete", "r2", None, None),
        (7, "2025-09-02", "delete", "r1", None, None),
        (1, "2025-10-01", "update", "r1", "a", 0),
    ]
    columns = "repayment_id loan_id days_past_due"
    book = LoanTables(
        make_dataframe(spark, "customers", [{"customer_id": "c"}]),
        make_dataframe(spark, "loan_applications", [{"application_id": "a", **loan}]),
        make_dataframe(spark, "loan_repayments", table_rows(columns, *snapshot)),
    )
    change_rows = table_rows(f"change_id received_at op {columns}", *changes)
    changes_df = make_dataframe(
        spark,
        "repayment_changes",
        [{"changed_at": "2025-07-01", **row} for row in change_rows],
    )
    monkeypatch.setattr(VersionedTable, "expire", lambda *_: None)

    def build_versions(store_name: str, *month_batches: list[int]) -> list[list[tuple]]:
        refresh_job = refresh.DelinquencyRefresh(book, f"{tmp_path}/{store_name}")
        for months in month_batches:
            refresh_job.refresh(changes_df.filter(F.month("received_at").isin(months)))
        counts_table = VersionedTable(spark, f"{tmp_path}/{store_name}/counts")
        return [
            to_sorted_tuples(counts_table.read([version]))
            for version in counts_table.versions()
        ]

    batched_versions = build_versions("together", [9], [7, 8, 10])
    assert batched_versions == build_versions("singly", [9], [7], [8], [10])
    counts = {
        (day.month, bucket): n
        for day, _, bucket, _, n in batched_versions[-1]
        if day and n
    }
    assert counts == {
        **{
            (7, "Current"): 2,
            (7, "30-59 Days"): 1,
            (7, "60-89 Days"): 1,
            (8, "1-29 Days"): 1,
        },
        **dict.fromkeys(product([8, 9, 10], ["Current", "60-89 Days", "90+ Days"]), 1),
    }


def test_refresh_ignores_changes_with_null_received_at(spark, empty, tmp_path):
    changes_df = make_dataframe(
        spark, "repayment_changes", [{"repayment_id": "r1"}, {}]
    )
    assert (
        refresh.DelinquencyRefresh(read_book(spark, empty), str(tmp_path))
        .refresh(changes_df)
        .isEmpty()
    )


def test_report_insights_suggested_queries_run_in_same_session(spark, small_book):
    suggestions = (
        queries.report_insights(spark, small_book).filter("kind = 'question'").collect()
    )
    assert suggestions and all(spark.sql(row.query).count() for row in suggestions)


def test_column_drift_matches_expected_values(spark):
    baseline = [(1, "a", None), (2, "a", None), (3, "b", None), (4, None, None)]
    current = [(3, "a", 1), (4, "c", 1)]
    snapshots = [
        spark.createDataFrame(rows, "number int, word string, late int")
        for rows in (baseline, current)
    ]
    assert to_sorted_tuples(monitoring.column_drift(*snapshots)) == [
        ("late", 0, 2, 4, 0, None),
        ("number", 4, 2, 0, 0, 0.5),
        ("word", 3, 2, 1, 0, pytest.approx(0.5)),
    ]


def test_monitor_report_does_not_require_source_tables(spark, small_book, database):
    for name in ("old", "new"):
        database.replace(name, customers.customer_report(read_book(spark, small_book)))
    drift_df = monitoring.monitor_report(database, "old", "new")
    assert {row.drift for row in drift_df.collect()} == {0.0, None}
    monitoring_tables = [f"new_{scan}" for scan in (*monitoring.SCANS, "drift")]
    assert database.tables() == sorted(["old", "new", *monitoring_tables])


def test_all_suggested_queries_return_rows(spark, messy):
    database = create_database_from_folder(spark, messy, layouts.LOAN_BOOK_SCHEMAS)
    report_df = customers.store_customer_report(database).filter("life_event LIKE 'M%'")
    insights = records(
        report_insights(database.replace("part", report_df), f"{database.name}.part")
    )
    descriptions = {
        row["subject"]: row["text"] for row in insights if row["kind"] == "column"
    }
    assert sorted(descriptions) == sorted(report_df.columns)
    life_event_count = report_df.agg(F.count_distinct("life_event")).first()[0]
    assert f"{life_event_count} distinct" in descriptions["life_event"]
    questions = [row for row in insights if row["kind"] == "question"]
    assert any("Mother's" in row["text"] for row in questions)
    for question in questions:
        row_count = spark.sql(question["query"]).count()
        assert row_count > 0
        assert (
            not question["text"].startswith("Which")
            or f" {row_count} " in question["text"]
        )
