"""Operators for joining repayments to loan applications.

Keys are not guaranteed unique, and every match counts: a repayment whose application is stored
twice counts twice. To avoid join fan-out on hot loans, applications are deduplicated with a
`copies` count, which downstream aggregates use as a weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.lending import (
    has_application_status,
    due_date,
    explode_instalments,
    instalment_amount,
)
from loanloom.operators.skew import lookup_join, salted_join
from loanloom.policy import APPROVED


def approved(applications: DataFrame, *required_columns: str) -> DataFrame:
    """Return approved applications with no nulls in the required columns."""
    loans = applications.filter(has_application_status(APPROVED))
    return filter_not_null(loans, *required_columns)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, this supports filter pushdown."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def count_loan_copies(applications: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by `loan_id` and the given columns, counting occurrences as `copies`."""
    applications_with_id = filter_not_null(applications, "application_id")
    loan_id = F.col("application_id").alias("loan_id")
    return applications_with_id.groupBy(loan_id, *columns).agg(
        F.count("*").alias("copies")
    )


def with_loan_totals(
    loans: DataFrame, repayments: DataFrame, **totals: Column
) -> DataFrame:
    """Join loans to their repayment aggregates, dropping loans with no repayments."""
    aggregates = [total.alias(name) for name, total in totals.items()]
    return lookup_join(loans, repayments.groupBy("loan_id").agg(*aggregates), "loan_id")


def weighted_sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, weighted by `copies`."""
    return [F.sum(F.col(column) * F.col("copies")).alias(column) for column in columns]


def with_product(repayments: DataFrame, applications: DataFrame) -> DataFrame:
    """Join repayments to approved loans of a known product, adding `product_type` and `copies`."""
    loans = count_loan_copies(approved(applications, "product_type"), "product_type")
    return salted_join(repayments, loans, "loan_id")


def loan_disbursement_dates(applications: DataFrame) -> DataFrame:
    """Return the earliest disbursement date of each approved `loan_id` as `paid_out_on`."""
    loans = approved(applications, "application_id", "disbursement_date")
    per_loan = loans.groupBy(F.col("application_id").alias("loan_id"))
    return per_loan.agg(F.min("disbursement_date").alias("paid_out_on"))


def loan_terms(applications: DataFrame) -> DataFrame:
    """Return one `disbursement_date` and `loan_amount` per approved `loan_id` that has both.

    Conflicting rows are resolved by earliest date, then by smallest amount.
    """
    loans = approved(applications, "application_id", "disbursement_date", "loan_amount")
    terms = F.min(F.struct("disbursement_date", "loan_amount")).alias("terms")
    per_loan = loans.groupBy(F.col("application_id").alias("loan_id")).agg(terms)
    return per_loan.select("loan_id", "terms.*")


def instalments(loans: DataFrame, *columns: str) -> DataFrame:
    """Explode loans into rows of `columns`, `instalment_no`, `due_date` and `amount_due`."""
    with_amount_due = loans.withColumn(
        "amount_due", instalment_amount(F.col("loan_amount"))
    )
    return with_amount_due.withColumn("instalment_no", explode_instalments()).select(
        *columns,
        "instalment_no",
        due_date("disbursement_date", F.col("instalment_no")).alias("due_date"),
        "amount_due",
    )
