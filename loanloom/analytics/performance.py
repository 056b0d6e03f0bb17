"""Credit performance of approved loans over time, by segment and by cohort."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import month_number, month_start
from loanloom.functions.lending import (
    bucket_name,
    bucket_index,
    is_overdue,
    has_payment_status,
)
from loanloom.functions.numbers import sum_money, ratio
from loanloom.operators.loans import (
    approved,
    filter_not_null,
    count_loan_copies,
    loan_disbursement_dates,
    weighted_sums,
    with_loan_totals,
    with_product,
)
from loanloom.operators.ordering import exact_percentiles
from loanloom.operators.reshape import share_of_group
from loanloom.operators.skew import lookup_join
from loanloom.policy import BUCKETS, DEFAULTED, EXTRACT_DATE, INSTALMENTS
from loanloom.sources.tables import LoanTables


def _shortfall() -> Column:
    return F.col("amount_due") - F.col("amount_paid")


def _delinquency_rate() -> Column:
    return ratio(100 * F.col("delinquent"), F.col("payments")).alias("delinquency_rate")


def compute_monthly_trend(applications: DataFrame, repayments: DataFrame) -> DataFrame:
    """Compute monthly delinquency and collections per product, with lagged and rolling rates."""
    dated_repayments = filter_not_null(repayments, "repayment_date").select(
        "loan_id", "repayment_date", "amount_due", "amount_paid", "days_past_due"
    )
    monthly_totals = (
        with_product(dated_repayments, applications)
        .groupBy("product_type", month_start("repayment_date").alias("month"))
        .agg(
            F.sum("copies").alias("payments"),
            F.sum(F.when(is_overdue(), F.col("copies")).otherwise(0)).alias(
                "delinquent"
            ),
            sum_money(F.col("amount_due") * F.col("copies")).alias("amount_due"),
            sum_money(F.col("amount_paid") * F.col("copies")).alias("amount_paid"),
        )
    )
    product_window = Window.partitionBy("product_type").orderBy(month_number("month"))

    def compute_rolling_rate(start_offset: int, end_offset: int) -> Column:
        window = product_window.rangeBetween(start_offset, end_offset)
        return ratio(
            100 * F.sum("delinquent").over(window), F.sum("payments").over(window)
        )

    return monthly_totals.select(
        "*",
        _delinquency_rate(),
        compute_rolling_rate(-1, -1).alias("previous_rate"),
        compute_rolling_rate(-2, 0).alias("three_month_rate"),
    )


def delinquency_cube(book: LoanTables) -> DataFrame:
    """Aggregate delinquency by product, channel and life event, with all subtotals.

    `level` is the grouping ID: it adds 4, 2 and 1, respectively, when those dimensions are rolled
    up. The cube expands its input eightfold, so the input is pre-aggregated by customer, product
    and channel.
    """
    dimensions = ("product_type", "application_channel")
    aggregations = {
        "payments": F.count("*"),
        "delinquent": F.count_if(is_overdue()),
        "unpaid_amount": F.sum(F.when(_shortfall() > 0, _shortfall())),
    }
    loans = count_loan_copies(
        approved(book.applications, "customer_id"), "customer_id", *dimensions
    )
    customer_totals = (
        with_loan_totals(loans, book.repayments, **aggregations)
        .groupBy("customer_id", *dimensions)
        .agg(*weighted_sums(*aggregations))
    )
    customers = book.customers.groupBy("customer_id", "life_event").agg(
        F.count("*").alias("copies")
    )
    cube = (
        lookup_join(customers, customer_totals, "customer_id")
        .cube(*dimensions, "life_event")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *weighted_sums("payments", "delinquent"),
            F.count_distinct("customer_id").alias("borrowers"),
            sum_money(F.col("unpaid_amount") * F.col("copies")).alias("unpaid_amount"),
        )
    )
    return cube.select("level", *cube.drop("level").columns, _delinquency_rate())


def compute_vintage_curves(
    applications: DataFrame, repayments: DataFrame, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the cumulative default rate of each monthly disbursement cohort by months on book."""
    first_defaults = (
        repayments.filter(has_payment_status(DEFAULTED))
        .groupBy("loan_id")
        .agg(F.min("repayment_date").alias("defaulted_on"))
    )
    months_to_default = month_number("defaulted_on") - month_number("paid_out_on")
    cumulative_defaults = F.array(
        *[F.count_if(months_to_default <= months) for months in range(INSTALMENTS + 1)]
    )
    return (
        loan_disbursement_dates(applications)
        .join(first_defaults, "loan_id", "left")
        .groupBy(month_start("paid_out_on").alias("vintage"))
        .agg(F.count("*").alias("loans"), cumulative_defaults.alias("curve"))
        .select("*", F.posexplode("curve").alias("months_on_book", "defaulted_loans"))
        .filter(F.add_months("vintage", "months_on_book") <= as_of)
        .select("vintage", "months_on_book", "loans", "defaulted_loans")
        .withColumn("default_rate", ratio(F.col("defaulted_loans"), F.col("loans")))
    )


def portfolio_ageing(
    applications: DataFrame, repayments: DataFrame, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Sum outstanding balances by product and delinquency bucket at each loan's latest due date."""
    loans = (
        approved(applications, "application_id", "loan_amount")
        .filter(F.col("disbursement_date") <= as_of)
        .select(F.col("application_id").alias("loan_id"), "product_type", "loan_amount")
        .distinct()
    )
    # Pack date and bucket into one integer, since max over a struct would require a sort.
    epoch_day = F.unix_date("repayment_date").cast("bigint")
    packed_date_bucket = epoch_day * len(BUCKETS) + bucket_index(F.col("days_past_due"))
    latest_bucket = F.pmod(F.max(packed_date_bucket), F.lit(len(BUCKETS))).cast("int")
    history = (
        repayments.filter(F.col("repayment_date") <= as_of)
        .groupBy("loan_id")
        .agg(F.sum("amount_paid").alias("paid"), latest_bucket.alias("bucket"))
    )
    bucket = bucket_name(F.col("bucket")).alias("delinquency_bucket")
    return (
        lookup_join(loans, history, "loan_id", "left")
        .withColumn("balance", F.col("loan_amount") - F.coalesce("paid", F.lit(0)))
        .filter(F.col("balance") > 0)
        .groupBy("product_type", bucket)
        .agg(F.count("*").alias("loans"), sum_money("balance").alias("outstanding"))
        .withColumn("balance_share", share_of_group("outstanding", "product_type"))
    )


def compute_delinquency_quantiles(
    applications: DataFrame,
    repayments: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute percentiles of days past due and shortfall for overdue payments, per product.

    Both measures have low cardinality, so percentiles are computed from value frequencies. This is
    exact and, unlike Spark's quantile sketch, can weight a payment by its application's row count.
    """
    overdue = repayments.filter(is_overdue()).select(
        "loan_id",
        F.col("days_past_due").cast("double"),
        _shortfall().cast("double").alias("shortfall"),
    )
    group_keys = ["product_type", "measure"]
    frequencies = (
        with_product(overdue, applications)
        .unpivot(
            ["product_type", "copies"],
            ["days_past_due", "shortfall"],
            "measure",
            "value",
        )
        .filter(F.col("value").isNotNull())
        .groupBy(*group_keys, "value")
        .agg(F.sum("copies").alias("frequency"))
    )
    percentile_structs = [
        F.struct(
            F.lit(p).alias("percentile"),
            "value_count",
            F.col(f"p{p}").alias("estimate"),
        )
        for p in percentiles
    ]
    group_percentiles = exact_percentiles(frequencies, group_keys, percentiles)
    return group_percentiles.select(*group_keys, F.inline(F.array(*percentile_structs)))
