"""Query entry points that read tables from a folder and run one analysis each."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.analytics import (
    arrears,
    borrowers,
    marketing,
    performance,
    schedule,
    transitions,
)
from loanloom.policy import EXTRACT_DATE
from loanloom.sources.tables import read_book, read_loans, read_table


def monthly_delinquency_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly delinquency and collections per product."""
    return performance.compute_monthly_trend(*read_loans(spark, folder))


def delinquency_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delinquency by product, channel and life event, with all subtotals."""
    return performance.delinquency_cube(read_book(spark, folder))


def vintage_default_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative default rates for each monthly disbursement cohort."""
    return performance.compute_vintage_curves(*read_loans(spark, folder))


def portfolio_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Sum outstanding balances by product and delinquency bucket as of the extract date."""
    return performance.portfolio_ageing(*read_loans(spark, folder))


def days_past_due_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of days past due and shortfall for overdue payments, per product."""
    return performance.compute_delinquency_quantiles(*read_loans(spark, folder))


def roll_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-to-month roll rates between delinquency buckets."""
    return transitions.compute_roll_rates(read_table(spark, folder, "loan_repayments"))


def delinquency_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project loan counts per delinquency bucket over the next twelve months."""
    return transitions.project_buckets(read_table(spark, folder, "loan_repayments"))


def rating_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer rating migration from the previous year end to the extract date."""
    year_end = date(EXTRACT_DATE.year - 1, 12, 31)
    return transitions.compute_rating_migration(
        *read_loans(spark, folder), since=year_end
    )


def running_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each loan's arrears after every due date."""
    return arrears.compute_running_arrears(read_table(spark, folder, "loan_repayments"))


def delinquency_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each loan's continuous delinquency spells and their cure dates."""
    return arrears.find_delinquency_spells(read_table(spark, folder, "loan_repayments"))


def instalment_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Build the twelve-instalment schedule for every approved loan."""
    return schedule.build_instalment_schedule(
        read_table(spark, folder, "loan_applications")
    )


def schedule_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing or unscheduled instalments and amount mismatches up to the extract date."""
    return schedule.reconcile_schedule(*read_loans(spark, folder))


def scheduled_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Project instalments due and collections after the extract date, per product and month."""
    return schedule.project_cash_flow(*read_loans(spark, folder))


def exposure_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all borrowers by approved amount, with cumulative shares and deciles."""
    return borrowers.exposure_concentration(
        read_table(spark, folder, "loan_applications")
    )


def loan_stacking(spark: SparkSession, folder: str) -> DataFrame:
    """Find applications made within 30 days of an earlier one by the same customer."""
    return borrowers.detect_loan_stacking(
        read_table(spark, folder, "loan_applications")
    )


def credit_history_at_application(spark: SparkSession, folder: str) -> DataFrame:
    """Return each application with the customer's repayment history strictly before its date."""
    return borrowers.compute_credit_history(*read_loans(spark, folder))


def active_borrowers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active borrowers per product, monthly and over the trailing twelve months."""
    return borrowers.estimate_active_borrowers(*read_loans(spark, folder))


def application_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly application funnel for each channel."""
    return marketing.application_funnel(read_table(spark, folder, "loan_applications"))


def channel_product_cost_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compare booked marketing cost with list prices across all channels and products."""
    prices = read_table(spark, folder, "marketing_costs")
    return marketing.compare_cost_to_list_price(
        prices, read_table(spark, folder, "loan_applications")
    )


def sub_product_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute demand per sub-product and flag whether each is in the catalogue."""
    catalogue = read_table(spark, folder, "sub_products")
    return marketing.compute_sub_product_mix(
        catalogue, read_table(spark, folder, "loan_applications")
    )


def product_cross_holding(spark: SparkSession, folder: str) -> DataFrame:
    """Find products that customers hold together, as a basis for cross-selling."""
    return marketing.compute_cross_holding(
        read_table(spark, folder, "loan_applications")
    )
