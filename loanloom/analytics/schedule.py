"""Instalment schedule generation, repayment reconciliation and cash flow projection."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import month_start
from loanloom.functions.lending import due_date, explode_instalments, instalment_amount
from loanloom.functions.numbers import sum_money, ratio
from loanloom.operators.loans import (
    approved,
    filter_not_null,
    instalments,
    count_loan_copies,
    loan_terms,
    weighted_sums,
    with_loan_totals,
)
from loanloom.operators.reshape import union_all
from loanloom.policy import EXTRACT_DATE


def build_instalment_schedule(applications: DataFrame) -> DataFrame:
    """Generate twelve equal instalments, 30 days apart, per approved row, without a shuffle."""
    loans = approved(applications).withColumnRenamed("application_id", "loan_id")
    return instalments(loans, "loan_id")


def reconcile_schedule(
    applications: DataFrame, repayments: DataFrame, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find due dates on which a loan's booked repayments don't match its schedule."""
    loans = loan_terms(applications)
    scheduled = instalments(loans, "loan_id").select(
        "loan_id", "due_date", F.col("amount_due").alias("scheduled_amount")
    )
    booked = repayments.select(
        "loan_id", F.col("repayment_date").alias("due_date"), "amount_due"
    )
    finding = (
        F.when(F.col("booked_rows") == 0, "missing")
        .when(F.col("scheduled_amount").isNull(), "unscheduled")
        .when(F.col("booked_amount") != F.col("scheduled_amount"), "amount_differs")
    )
    # A union with a single groupBy replaces an aggregation followed by a full outer join.
    daily_totals = (
        union_all([scheduled, booked])
        .filter(F.col("due_date") <= as_of)
        .groupBy("loan_id", "due_date")
        .agg(
            F.max("scheduled_amount").alias("scheduled_amount"),
            F.count_if(F.col("scheduled_amount").isNull()).alias("booked_rows"),
            sum_money("amount_due").alias("booked_amount"),
        )
    )
    findings = daily_totals.select(
        "loan_id", "due_date", finding.alias("finding"), *daily_totals.columns[2:]
    )
    return filter_not_null(findings, "finding").join(loans.select("loan_id"), "loan_id")


def project_cash_flow(
    applications: DataFrame, repayments: DataFrame, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Project instalments and cash flow per product and month at historical collection rates."""
    loans = approved(applications, "product_type", "disbursement_date", "loan_amount")
    # Loans disbursed on the same day share due dates, so aggregate them before exploding.
    disbursements = loans.groupBy("product_type", "disbursement_date").agg(
        F.count("*").alias("loans"),
        F.sum(instalment_amount(F.col("loan_amount"))).alias("amount"),
    )
    future_instalments = (
        disbursements.withColumn("instalment_no", explode_instalments())
        .withColumn("due_date", due_date("disbursement_date", F.col("instalment_no")))
        .filter(F.col("due_date") > as_of)
        .groupBy("product_type", month_start("due_date").alias("month"))
        .agg(
            F.sum("loans").alias("instalments"),
            sum_money("amount").alias("scheduled_amount"),
        )
    )

    past_repayments = filter_not_null(repayments, "amount_due", "amount_paid").filter(
        F.col("repayment_date") <= as_of
    )
    loan_totals = with_loan_totals(
        count_loan_copies(loans, "product_type"),
        past_repayments,
        due=F.sum("amount_due"),
        paid=F.sum("amount_paid"),
    )
    collection_rates = (
        loan_totals.groupBy("product_type")
        .agg(*weighted_sums("due", "paid"))
        .select(
            "product_type", ratio(F.col("paid"), F.col("due")).alias("collection_rate")
        )
    )
    expected_amount = F.col("scheduled_amount").cast("double") * F.col(
        "collection_rate"
    )
    return future_instalments.join(collection_rates, "product_type", "left").withColumn(
        "expected_amount", expected_amount
    )
