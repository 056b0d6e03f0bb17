"""Forecast cash collections per product from the data available at a cut-off date.

A monthly forecast has three components:

- instalments due that month on loans already disbursed;
- instalments on future loans, assuming disbursements continue at their recent run rate;
- unscheduled collections, such as those of a pooled facility, at their recent run rate.

The first two are scaled by the recent collection rate on scheduled payments.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import month_start
from loanloom.functions.lending import due_date, explode_instalments, instalment_amount
from loanloom.functions.numbers import sum_money, ratio
from loanloom.operators.loans import approved, filter_not_null
from loanloom.operators.skew import salted_join
from loanloom.policy import DAYS_BETWEEN_INSTALMENTS, INSTALMENTS, LOAN_AMOUNT_RANGE

RECENT_DAYS = 180

_TERM_DAYS = INSTALMENTS * DAYS_BETWEEN_INSTALMENTS


def _following_months(cut_off: date, num_months: int) -> dict[date, list[date]]:
    """Return the dates in each of the next `num_months` calendar months, keyed by month start."""
    days_by_month: dict[date, list[date]] = {}
    for offset in range(1, 31 * (num_months + 1)):
        day = cut_off + timedelta(days=offset)
        days_by_month.setdefault(day.replace(day=1), []).append(day)
    return dict(
        [item for item in days_by_month.items() if item[0] > cut_off][:num_months]
    )


def _loans(applications_df: DataFrame, cut_off: date) -> DataFrame:
    """Return one row per loan and product; `paid_out_on` and `instalment` are null if unscheduled."""
    is_valid_amount = F.col("loan_amount").between(*LOAN_AMOUNT_RANGE)
    has_valid_schedule = is_valid_amount & (F.col("disbursement_date") <= cut_off)
    return (
        approved(applications_df, "application_id", "product_type")
        .groupBy(F.col("application_id").alias("loan_id"), "product_type")
        .agg(
            F.min(F.when(has_valid_schedule, F.col("disbursement_date"))).alias(
                "paid_out_on"
            ),
            instalment_amount(
                F.min(F.when(has_valid_schedule, F.col("loan_amount")))
            ).alias("instalment"),
        )
    )


def _is_recent(date_col: str, cut_off: date) -> Column:
    return F.datediff(F.lit(cut_off), date_col).between(0, RECENT_DAYS - 1)


def _total(condition: Column) -> Column:
    return sum_money(F.when(condition, F.col("amount")))


def _monthly_totals(date_col: str, months: Iterable[date]) -> Column:
    return F.array(*[_total(month_start(date_col) == month) for month in months])


def _aggregate_collections(
    loans_df: DataFrame, repayments_df: DataFrame, cut_off: date, months: Iterable[date]
) -> DataFrame:
    """Sum recent scheduled, recent unscheduled and monthly collections per product with history."""
    payments_df = repayments_df.select(
        "loan_id", "repayment_date", F.col("amount_paid").alias("amount")
    )
    is_recent = _is_recent("repayment_date", cut_off)
    is_scheduled = (
        F.datediff("repayment_date", "paid_out_on") <= _TERM_DAYS
    ).eqNullSafe(True)
    return (
        salted_join(payments_df, loans_df, "loan_id")
        .groupBy("product_type")
        .agg(
            F.min("repayment_date").alias("first_day"),
            _total(is_recent & is_scheduled).alias("recently_paid"),
            _total(is_recent & ~is_scheduled).alias("recently_unscheduled"),
            _monthly_totals("repayment_date", months).alias("actuals"),
        )
        .filter(F.col("first_day") <= cut_off)
    )


def _aggregate_scheduled_payments(
    loans_df: DataFrame, cut_off: date, months: Iterable[date]
) -> DataFrame:
    """Sum instalments per product: recently due, added by recent disbursements, and due by month."""
    is_recent_disbursement = _is_recent("paid_out_on", cut_off) & (
        F.col("instalment_no") == 1
    )
    return (
        filter_not_null(loans_df, "paid_out_on")
        .groupBy("product_type", "paid_out_on")
        .agg(F.sum("instalment").alias("amount"))
        .withColumn("instalment_no", explode_instalments())
        .withColumn("due_date", due_date("paid_out_on", F.col("instalment_no")))
        .groupBy("product_type")
        .agg(
            _total(_is_recent("due_date", cut_off)).alias("recently_due"),
            _total(is_recent_disbursement).alias("recently_added"),
            _monthly_totals("due_date", months).alias("due"),
        )
    )


def _forecast_month(
    scheduled_amount: Column, days: list[date], cut_off: date
) -> Column:
    """Sum the three forecast components for the month covered by `days`."""

    def to_double_or_zero(amount: Column) -> Column:
        return F.coalesce(amount.cast("double"), F.lit(0.0))

    # Each day has one instalment due per future disbursement date 30, 60, ... days before it.
    disbursement_days = sum(
        min(((day - cut_off).days - 1) // DAYS_BETWEEN_INSTALMENTS, INSTALMENTS)
        for day in days
    )
    new_loans_due = to_double_or_zero(F.col("recently_added")) * (
        disbursement_days / RECENT_DAYS
    )
    unscheduled_amount = to_double_or_zero(F.col("recently_unscheduled")) * (
        len(days) / RECENT_DAYS
    )
    collection_rate = F.coalesce(
        ratio(F.col("recently_paid"), F.col("recently_due")), F.lit(1.0)
    )
    return F.greatest(
        collection_rate * (to_double_or_zero(scheduled_amount) + new_loans_due)
        + unscheduled_amount,
        F.lit(0.0),
    )


def forecast_collections(
    applications_df: DataFrame,
    repayments_df: DataFrame,
    cut_off: date,
    num_months: int = 3,
) -> DataFrame:
    """Return the `forecast` and `actual` to date per product for the months after the cut-off."""
    horizon = _following_months(cut_off, num_months)
    loans_df = _loans(applications_df, cut_off)
    month_structs = [
        F.struct(
            F.lit(month).alias("month"),
            F.col("actuals")[index].alias("actual"),
            _forecast_month(F.col("due")[index], days, cut_off).alias("forecast"),
        )
        for index, (month, days) in enumerate(horizon.items())
    ]
    return (
        _aggregate_collections(loans_df, repayments_df, cut_off, horizon)
        .join(
            _aggregate_scheduled_payments(loans_df, cut_off, horizon),
            "product_type",
            "left",
        )
        .select("product_type", F.inline(F.array(*month_structs)))
    )
