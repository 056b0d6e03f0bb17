"""Tests for the query plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.analytics import performance
from loanloom.analytics.borrowers import compute_credit_history
from loanloom.ingest.records import validate_export_lines
from loanloom.operators import prefilter
from loanloom.quality.cleanse import classify_repayments
from loanloom.reports import customers, delinquency, facts
from loanloom.reports.refresh import DelinquencyRefresh
from loanloom.sources.keyed import ROWS_PER_BUCKET_SETTING
from loanloom.sources.tables import LoanTables, read_book, read_table
from loanloom.streaming.feeds import FEEDS, open_feed
from loanloom.streaming.live import StreamingTable
from tests.support import (
    get_final_plan,
    make_dataframe,
    settings,
    spark_work,
    to_sorted_tuples,
)


@pytest.fixture
def book(spark, sample):
    """Yield the sample loan tables with automatic broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield read_book(spark, sample)


def get_repayment_scan_columns(plan: str) -> list[list[str]]:
    """Return the columns read by each scan of the repayments table."""
    scans = [
        re.findall(r"(\w+)#", scan)
        for scan in re.findall(r"FileScan \S+ ?\[(.*?)\]", plan)
    ]
    return [columns for columns in scans if "loan_id" in columns]


@pytest.mark.parametrize(
    "report", [delinquency.delinquency_rates, delinquency.rates_with_worst_payments]
)
def test_delinquency_reports_scan_repayments_once_with_column_pruning(book, report):
    assert get_repayment_scan_columns(get_final_plan(report(book))) == [
        ["loan_id", "days_past_due"]
    ]


@pytest.mark.parametrize(
    "job",
    [customers.customer_report, facts.repayment_facts, performance.delinquency_cube],
)
def test_jobs_scan_repayments_once_without_broadcast_or_single_partition(book, job):
    plan = get_final_plan(job(book))
    assert len(get_repayment_scan_columns(plan)) == 1
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_export_validation_uses_single_scan_without_shuffle(spark, sample):
    lines_df = read_table(spark, sample, "export_csv_lines")
    plan = get_final_plan(validate_export_lines(lines_df, list(layouts.EXPORT_SCHEMAS)))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_classify_repayments_reuses_shuffle_exchange(book):
    assert "ReusedExchange" in get_final_plan(
        classify_repayments(book.applications, book.repayments)
    )


def test_duplicates_in_all_tables_are_counted_without_join_explosion(spark):
    def make_duplicates(table_name: str, **row):
        return make_dataframe(spark, table_name, [row] * 10**4)

    loan = {"product_type": "Auto", "application_status": "Approved"}
    book = LoanTables(
        make_duplicates("customers", customer_id="c"),
        make_duplicates(
            "loan_applications", application_id="a", customer_id="c", **loan
        ),
        make_duplicates(
            "loan_repayments",
            repayment_id="r",
            loan_id="a",
            amount_paid=1,
            days_past_due=5,
        ),
    )
    wide_df = delinquency.rates_with_worst_payments(book).select(
        "count", "customer_3_id"
    )
    report_df = customers.customer_report(book).select(
        "total_applications", "total_amount_paid"
    )
    assert to_sorted_tuples(delinquency.delinquency_rates(book).select("count")) == [
        (10**12,)
    ]
    assert to_sorted_tuples(wide_df) == [(10**12, "c")]
    assert to_sorted_tuples(report_df) == [(10**8, 10**8)]
    assert (
        to_sorted_tuples(performance.delinquency_cube(book).select("payments"))
        == [(10**12,)] * 8
    )


def test_hot_loan_key_with_many_customers_avoids_join_explosion(spark):
    size = 60_000
    applications_df = spark.range(size).selectExpr(
        "'pool' AS application_id",
        "string(id) AS customer_id",
        "date'2025-03-01' AS application_date",
    )
    repayments_df = spark.range(2 * size).selectExpr(
        "string(id div 2) AS repayment_id",
        "if(id % 4 = 0, 'other', 'pool') AS loan_id",
        "date'2025-01-01' + int(id % 5) AS repayment_date",
        "decimal(1) AS amount_paid",
        "'Late' AS payment_status",
        "3 AS days_past_due",
    )
    metrics_df = customers.repayment_metrics(applications_df, repayments_df).drop(
        "customer_id"
    )
    assert to_sorted_tuples(metrics_df.distinct()) == [
        (size, 1.5 * size, 3.0, 1.5 * size)
    ]
    history_df = (
        compute_credit_history(applications_df, repayments_df)
        .groupBy("prior_payments")
        .count()
    )
    assert to_sorted_tuples(history_df) == [(1.5 * size, size)]


def make_change_log(spark, start_id: int, num_rows: int):
    """Generate synthetic change events usable in either change log.

    Events are ten minutes apart, and 10% share a single hot key.
    """
    return spark.range(start_id, start_id + num_rows, 1, 1).selectExpr(
        "id AS change_id",
        "timestamp_seconds(1.7e9 + id * 600) AS changed_at",
        "timestamp'2025-07-15' AS received_at",
        "'insert' AS op",
        "'Pending' AS application_status",
        "string(id) AS repayment_id",
        "string(id) AS application_id",
        "if(id % 10 = 0, '0', string(id div 4)) AS loan_id",
        "loan_id AS customer_id",
        "int(id % 7 * 10) AS days_past_due",
    )


@pytest.mark.parametrize(
    "job", [*sorted(set(FEEDS) - {"csv_landing", "daily_collections"}), "refresh"]
)
def test_small_batch_read_volume_is_stable_as_history_grows(spark, tmp_path, job):
    def measure_rows_read(history_size: int) -> int:
        base_dir = f"{tmp_path}/{history_size}"
        history_df = make_change_log(spark, 0, history_size)
        loan_columns = {
            "application_status": F.lit("Approved"),
            "product_type": F.lit("Auto"),
        }
        for table in (
            layouts.LOAN_BOOK_SCHEMAS if job in ("delinquency_rates", "refresh") else ()
        ):
            history_df.withColumns(loan_columns).write.parquet(f"{base_dir}/{table}")
        log_path = (
            f"{base_dir}/{FEEDS[job].source if job in FEEDS else 'repayment_changes'}"
        )
        for changes_df in (
            history_df,
            make_change_log(spark, history_size, 2),
            make_change_log(spark, history_size + 9, 2),
        ):
            changes_df.write.mode("append").parquet(log_path)
            with spark_work(spark) as metrics:
                if job in FEEDS:
                    StreamingTable.catch_up(
                        *open_feed(spark, job, base_dir, f"{base_dir}/store")
                    )
                else:
                    DelinquencyRefresh(
                        read_book(spark, base_dir), f"{base_dir}/store"
                    ).catch_up(log_path)
        return metrics["rows_read"]

    # Scale down bucket and Parquet page sizes to match the small test history.
    with settings(
        spark, {ROWS_PER_BUCKET_SETTING: 1000, "parquet.page.row.count.limit": 100}
    ):
        assert measure_rows_read(39_000) <= 1.5 * measure_rows_read(3_900)


def test_all_bucket_refresh_shuffle_size_is_stable_as_history_grows(spark, tmp_path):
    def measure_shuffle_bytes(history_size: int) -> int:
        history_df = make_change_log(spark, 0, history_size)
        loan_columns = {
            "application_status": F.lit("Approved"),
            "product_type": F.lit("Auto"),
        }
        book = LoanTables(
            history_df.select("customer_id").distinct(),
            history_df.withColumns(loan_columns),
            history_df,
        )
        refresh_job = DelinquencyRefresh(book, f"{tmp_path}/{history_size}")
        refresh_job.refresh(history_df.filter("change_id % 2 = 0"))
        refresh_job.refresh(make_change_log(spark, history_size, 2))
        delete_overrides = {
            "op": F.lit("delete"),
            "change_id": F.col("change_id") + 10**6,
        }
        with spark_work(spark) as metrics:
            refreshed_df = refresh_job.refresh(
                make_change_log(spark, 0, 1000).withColumns(delete_overrides)
            )
        assert to_sorted_tuples(refreshed_df.agg(F.sum("count"))) == [
            (history_size + 2 - 1000,)
        ]
        return metrics["bytes_shuffled"]

    large_table_conf = {
        ROWS_PER_BUCKET_SETTING: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, large_table_conf):
        assert measure_shuffle_bytes(30_000) <= 1.5 * measure_shuffle_bytes(3_000)


def test_refresh_read_volume_is_stable_as_month_count_grows(spark, tmp_path):
    history_df = make_change_log(spark, 0, 10_000)
    loan_columns = {
        "application_status": F.lit("Approved"),
        "product_type": F.lit("Auto"),
    }
    book = LoanTables(
        history_df.select("customer_id").distinct(),
        history_df.withColumns(loan_columns),
        history_df,
    )

    def measure_rows_read(num_months: int) -> int:
        received_at = F.expr(
            f"received_at + make_ym_interval(0, int(change_id % {num_months}))"
        )
        changes_df = make_change_log(spark, 0, 2000).withColumn(
            "received_at", received_at
        )
        with spark_work(spark) as metrics:
            refreshed_df = DelinquencyRefresh(book, f"{tmp_path}/{num_months}").refresh(
                changes_df
            )
        assert to_sorted_tuples(refreshed_df.agg(F.sum("count"))) == [
            (num_months * 10_000,)
        ]
        return metrics["rows_read"]

    with settings(spark, {ROWS_PER_BUCKET_SETTING: 4000}):
        assert measure_rows_read(5) <= 1.2 * measure_rows_read(1)


@pytest.mark.parametrize("max_words, most_others", [(1 << 20, 400), (1, 19_600)])
def test_bloom_prefilter_has_no_false_negatives(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(prefilter, "_MAX_WORDS", max_words)
    df = spark.range(20_000).selectExpr("id", "string(nullif(id div 2, 0)) AS name")
    matching_df = df.filter("id < 400")
    candidates = to_sorted_tuples(
        prefilter.bloom_prefilter(df, matching_df, "name", 200)
    )
    assert (
        candidates[:400] == to_sorted_tuples(matching_df)
        and len(candidates) <= 400 + most_others
    )
