"""Borrower analytics: exposure, loan stacking, credit history and active borrower counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import month_number
from loanloom.functions.lending import has_payment_status
from loanloom.functions.numbers import ceil_divide, sum_money, ratio
from loanloom.functions.sketches import distinct_sketch, sketch_key
from loanloom.layouts import MONEY_TOTAL
from loanloom.operators.loans import approved, filter_not_null, count_loan_copies
from loanloom.operators.ordering import with_running_totals
from loanloom.operators.reshape import union_all
from loanloom.operators.skew import lookup_join
from loanloom.policy import DEFAULTED, LATE

_APPLICATION_COLUMNS = ("application_id", "customer_id", "application_date")
_CUSTOMER_DAY_KEYS = ("customer_id", "application_date")


def exposure_concentration(applications: DataFrame) -> DataFrame:
    """Rank all borrowers by approved amount, with their cumulative share of total exposure."""
    exposures = (
        approved(applications, "application_id", "customer_id")
        .filter(F.col("loan_amount") > 0)
        .select("application_id", "customer_id", "loan_amount")
        .distinct()
        .groupBy("customer_id")
        .agg(sum_money("loan_amount").alias("exposure"))
    )
    order_by = [F.desc("exposure"), "customer_id"]
    ranked = with_running_totals(
        exposures, [], order_by, position=F.lit(1), held=F.col("exposure")
    )
    return ranked.select(
        "customer_id",
        "exposure",
        "position",
        ratio(F.col("held"), F.col("held_total")).alias("cumulative_share"),
        ceil_divide(10 * F.col("position"), F.col("position_total"))
        .cast("int")
        .alias("decile"),
    )


def detect_loan_stacking(applications: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Find applications whose customer also applied within the preceding `lookback_days` days.

    The lookback window runs over one row per customer and day, avoiding pairwise comparisons.
    """
    unique_applications = (
        filter_not_null(applications, *_APPLICATION_COLUMNS)
        .groupBy(*_APPLICATION_COLUMNS)
        .agg(F.max("loan_amount").alias("amount"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date("application_date")
    )
    lookback_window = customer_window.rangeBetween(-lookback_days, -1)
    lookback_cols = {
        "earlier_count": F.sum("applications").over(lookback_window),
        "earlier_amount": F.sum("amount").over(lookback_window),
        "days_since_last": F.datediff(
            "application_date", F.lag("application_date").over(customer_window)
        ),
    }
    stacked_days = (
        unique_applications.groupBy(*_CUSTOMER_DAY_KEYS)
        .agg(F.count("*").alias("applications"), sum_money("amount").alias("amount"))
        .withColumns(lookback_cols)
        .filter(F.col("earlier_count") > 0)
    )
    return lookup_join(unique_applications, stacked_days, _CUSTOMER_DAY_KEYS).select(
        *_APPLICATION_COLUMNS, *lookback_cols
    )


def compute_credit_history(applications: DataFrame, repayments: DataFrame) -> DataFrame:
    """Return each application with the customer's repayment history strictly before its date.

    The as-of join is implemented as running totals over a timeline with one row per customer and
    application or due date. Repayments are aggregated per loan and day before being joined to the
    loan's customers.
    """
    valid_applications = filter_not_null(applications, *_APPLICATION_COLUMNS).select(
        *_APPLICATION_COLUMNS
    )
    daily_payments = (
        filter_not_null(repayments, "repayment_date")
        .groupBy("loan_id", F.col("repayment_date").alias("day"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if(has_payment_status(LATE)).alias("late"),
            F.count_if(has_payment_status(DEFAULTED)).alias("defaults"),
            F.sum("amount_paid").alias("paid"),
            F.max("days_past_due").alias("worst_days"),
        )
    )
    loan_customers = count_loan_copies(
        filter_not_null(applications, "customer_id"), "customer_id"
    ).drop("copies")
    application_events = valid_applications.select(
        "customer_id",
        F.col("application_date").alias("day"),
        F.lit(True).alias("applied"),
    )
    timeline = (
        union_all(
            [lookup_join(loan_customers, daily_payments, "loan_id"), application_events]
        )
        .groupBy("customer_id", "day")
        .agg(
            F.bool_or("applied").alias("applied"),
            *[
                F.sum(name).alias(name)
                for name in ("payments", "late", "defaults", "paid")
            ],
            F.max("worst_days").alias("worst_days"),
        )
    )
    prior_window = Window.partitionBy("customer_id").orderBy("day")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_prior(name: str) -> Column:
        return F.coalesce(F.sum(name).over(prior_window), F.lit(0))

    history_cols = {
        "prior_payments": sum_prior("payments"),
        "prior_late": sum_prior("late"),
        "prior_defaults": sum_prior("defaults"),
        "prior_paid": sum_prior("paid").cast(MONEY_TOTAL),
        "worst_days": F.max("worst_days").over(prior_window),
        "last_due_date": F.max(F.when(F.col("payments") > 0, F.col("day"))).over(
            prior_window
        ),
    }
    history = timeline.withColumns(history_cols).filter("applied")
    history = history.withColumnRenamed("day", "application_date")
    return lookup_join(
        valid_applications.distinct(), history, _CUSTOMER_DAY_KEYS
    ).select(*_APPLICATION_COLUMNS, *history_cols)


def estimate_active_borrowers(
    applications: DataFrame, repayments: DataFrame
) -> DataFrame:
    """Estimate distinct borrowers with instalments due per product, monthly and over twelve months.

    One HyperLogLog sketch is built per product and month; the trailing count merges twelve of them.
    """
    loans = approved(applications, "customer_id", "product_type")
    loans = loans.withColumn("borrower", sketch_key(F.col("customer_id")))
    # Encode due months as a bitmask so the join only needs one row per loan and year.
    due_months = (
        filter_not_null(repayments, "repayment_date")
        .groupBy("loan_id", F.year("repayment_date").alias("year"))
        .agg(F.bit_or(F.expr("shiftleft(1, month(repayment_date))")).alias("months"))
    )
    sketches = (
        lookup_join(
            count_loan_copies(loans, "product_type", "borrower"), due_months, "loan_id"
        )
        .withColumn("month_no", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .filter(F.bit_get("months", "month_no") == 1)
        .groupBy(
            "product_type", F.make_date("year", "month_no", F.lit(1)).alias("month")
        )
        .agg(distinct_sketch("borrower").alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("product_type")
        .orderBy(month_number("month"))
        .rangeBetween(-11, 0)
    )
    return sketches.select(
        "product_type",
        "month",
        F.hll_sketch_estimate("sketch").alias("borrowers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "borrowers_12m"
        ),
    )
