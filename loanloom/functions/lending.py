"""Column expressions for the lending rules in `loanloom.policy`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.layouts import MONEY
from loanloom.policy import (
    BUCKETS,
    CURRENT,
    DAYS_BETWEEN_INSTALMENTS,
    INSTALMENTS,
    OVERDUE_BUCKETS,
)


def is_in_ignore_case(column: str, *values: str) -> Column:
    """Check whether the column equals any of the values, ignoring case but not whitespace.

    Casing varies across source systems, so a case-sensitive comparison would silently drop rows.
    """
    return F.lower(column).isin([value.lower() for value in values])


def has_application_status(*statuses: str) -> Column:
    """Check whether an application has any of the given statuses."""
    return is_in_ignore_case("application_status", *statuses)


def has_payment_status(*statuses: str) -> Column:
    """Check whether a repayment has any of the given statuses."""
    return is_in_ignore_case("payment_status", *statuses)


def is_overdue() -> Column:
    """Check whether a repayment is past due; null if `days_past_due` is null."""
    return F.col("days_past_due") > 0


def bucket_index(days_past_due: Column) -> Column:
    """Return the index into `BUCKETS`. Zero, negative and null days map to the current bucket."""
    index_expr = F.when(days_past_due.isNull(), 0)
    for index, next_bucket_start in enumerate(OVERDUE_BUCKETS.values()):
        index_expr = index_expr.when(days_past_due < next_bucket_start, index)
    return index_expr.otherwise(len(OVERDUE_BUCKETS))


def bucket_name(index: Column) -> Column:
    """Return the name at `index` in `BUCKETS`, defaulting to the current bucket."""
    return F.coalesce(F.get(F.lit(list(BUCKETS)), index), F.lit(CURRENT))


def delinquency_bucket(days_past_due: Column) -> Column:
    """Return the delinquency bucket name for the given days past due."""
    return bucket_name(bucket_index(days_past_due))


def customer_rating(
    mean_days_past_due: Column, without_history: str = "Poor"
) -> Column:
    """Rate a customer by their average days past due."""
    return (
        F.when(mean_days_past_due.isNull(), without_history)
        .when(mean_days_past_due == 0, "Excellent")
        .when(mean_days_past_due <= 30, "Good")
        .when(mean_days_past_due <= 90, "Fair")
        .otherwise("Poor")
    )


def explode_instalments() -> Column:
    """Explode a loan into one row per instalment, numbered from 1."""
    return F.explode(F.sequence(F.lit(1), F.lit(INSTALMENTS)))


def instalment_amount(loan_amount: Column) -> Column:
    """Return a loan's equal instalment amount, rounded to cents.

    The final instalment is not adjusted for the rounding remainder.
    """
    return (loan_amount / INSTALMENTS).cast(MONEY)


def due_date(disbursement_date: Column | str, instalment_no: Column) -> Column:
    """Return the due date of an instalment."""
    return F.date_add(disbursement_date, instalment_no * DAYS_BETWEEN_INSTALMENTS)
