"""Entry points that run each report against a table folder. All writes go to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.reports import (
    customers,
    delinquency,
    facts,
    governance,
    insights,
    printout,
)
from loanloom.reports.monitoring import monitor_report
from loanloom.reports.refresh import DelinquencyRefresh
from loanloom.session import run_concurrently
from loanloom.sources.catalog import (
    create_database_from_folder,
    create_scratch_database,
)
from loanloom.sources.scratch import materialize, scratch_folder
from loanloom.sources.tables import read_book, read_loans, read_table, table_path

_BASELINE_DATE = date(2024, 12, 31)


def _build_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    return customers.store_customer_report(
        create_database_from_folder(spark, folder, layouts.LOAN_BOOK_SCHEMAS)
    )


def customer_loan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return applications, amounts and marketing cost per customer, without reading repayments."""
    applications = read_table(spark, folder, "loan_applications")
    return customers.loan_summary(read_table(spark, folder, "customers"), applications)


def customer_repayment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return repayment metrics per customer id, including ids missing from the customers table."""
    return customers.repayment_metrics(*read_loans(spark, folder))


def customer_loan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return loan totals, repayment metrics and rating per customer, largest borrowers first."""
    return customers.sort_report(_build_customer_report(spark, folder))


def retirement_good_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers with a 'Good' rating and the 'Retirement' life event."""
    return customers.filter_customer_segment(
        _build_customer_report(spark, folder), "Good", "Retirement"
    )


def rating_by_life_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer report's ratings, broken down by life event."""
    return customers.ratings_by_life_event(
        customers.customer_ratings(read_book(spark, folder))
    )


def report_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an exact data profile of every column of the customer report."""
    return governance.profile_report(_build_customer_report(spark, folder))


def report_quality_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return pass and fail counts for the customer report's data quality rules."""
    return governance.scan_report(_build_customer_report(spark, folder))


def report_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Generate column descriptions and suggested questions with SQL for the customer report."""
    database = create_database_from_folder(spark, folder, layouts.LOAN_BOOK_SCHEMAS)
    report = customers.store_customer_report(database)
    return insights.report_insights(report, database.identifier(customers.REPORT_TABLE))


def report_drift_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift of each customer report column from the end-of-2024 baseline."""
    database = create_scratch_database(spark, "reports")
    book = read_book(spark, folder)
    baseline = book._replace(
        applications=book.applications.filter(
            F.col("application_date") <= _BASELINE_DATE
        ),
        repayments=book.repayments.filter(F.col("repayment_date") <= _BASELINE_DATE),
    )
    report_inputs = {"earlier_report": baseline, customers.REPORT_TABLE: book}
    run_concurrently(
        spark,
        report_inputs,
        lambda name: database.replace(
            name, customers.customer_report(report_inputs[name])
        ),
    )
    return monitor_report(database, *report_inputs)


def delinquency_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of each product's repayments in each delinquency bucket."""
    return delinquency.store_delinquency_rates(
        create_database_from_folder(spark, folder, layouts.LOAN_BOOK_SCHEMAS)
    )


def delinquency_results_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return delinquency rates with each bucket's three most overdue payments in wide format."""
    return delinquency.store_delinquency_results(
        spark, folder, scratch_folder(spark, "results")
    )


def delinquency_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the delinquency text report and return its lines in order."""
    results = delinquency.rates_with_worst_payments(read_book(spark, folder))
    lines = materialize(printout.report_lines(results), "report_lines")
    printout.write_report_text(lines, scratch_folder(spark, "report_text"))
    return lines.orderBy("product_type", "line_no")


def top_delinquent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most overdue distinct customers per product and bucket."""
    return delinquency.top_delinquent_customers(read_book(spark, folder))


def repayment_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the fact table of approved loans' repayments, partitioned by month."""
    return facts.store_facts(
        create_scratch_database(spark, "facts"), read_book(spark, folder)
    )


def incremental_delinquency_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delinquency counts after each month of the repayment change log."""
    refresh = DelinquencyRefresh(
        read_book(spark, folder), scratch_folder(spark, "refresh")
    )
    return refresh.catch_up(table_path(spark, folder, "repayment_changes"))
