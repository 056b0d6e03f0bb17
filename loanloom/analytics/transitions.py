"""Delinquency bucket transitions and customer rating migration."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import month_start
from loanloom.functions.lending import bucket_name, bucket_index, customer_rating
from loanloom.functions.numbers import sum_columns, sum_counts, ratio
from loanloom.operators.loans import filter_not_null
from loanloom.operators.reshape import share_of_group
from loanloom.policy import BUCKETS, EXTRACT_DATE
from loanloom.reports.customers import mean_days_past_due

_BUCKET_INDICES = range(len(BUCKETS))


def _count_monthly_transitions(repayments: DataFrame) -> DataFrame:
    """Count `loans` per `month`, `start` bucket and next month's `end` bucket.

    `end` is null if the loan has no rows in the next month. Each loan is first aggregated to its
    worst bucket per month, so its window partition has one row per month.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    has_next_month = F.lead("month").over(loan_window) == F.add_months("month", 1)
    return (
        filter_not_null(repayments, "loan_id", "repayment_date")
        .groupBy("loan_id", month_start("repayment_date").alias("month"))
        .agg(bucket_index(F.max("days_past_due")).alias("start"))
        .withColumn("end", F.when(has_next_month, F.lead("start").over(loan_window)))
        .groupBy("month", "start", "end")
        .agg(F.count("*").alias("loans"))
    )


def compute_roll_rates(repayments: DataFrame) -> DataFrame:
    """Compute, per month, the share of each bucket's loans that is in each bucket a month later."""
    return filter_not_null(_count_monthly_transitions(repayments), "end").select(
        "month",
        bucket_name(F.col("start")).alias("from_bucket"),
        bucket_name(F.col("end")).alias("to_bucket"),
        "loans",
        share_of_group("loans", "month", "start").alias("roll_rate"),
    )


def _build_mix_and_transition_matrix(repayments: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the as-of month's bucket counts (`mix`) and pooled transitions (`moves`)."""

    def count_by_bucket(bucket_col: str, condition: Column) -> Column:
        loan_counts = [
            F.when(condition & (F.col(bucket_col) == i), F.col("loans"))
            for i in _BUCKET_INDICES
        ]
        return F.array(*[sum_counts(count).cast("double") for count in loan_counts])

    return _count_monthly_transitions(
        repayments.filter(F.col("repayment_date") <= as_of)
    ).agg(
        count_by_bucket("start", F.col("month") == as_of.replace(day=1)).alias("mix"),
        F.array(
            *[count_by_bucket("end", F.col("start") == i) for i in _BUCKET_INDICES]
        ).alias("moves"),
    )


def _transition_probabilities(moves: Column, start: Column) -> Column:
    """Normalise a bucket's transition counts to probabilities; if all are zero, it is absorbing."""
    total = sum_columns(moves[end] for end in _BUCKET_INDICES)
    identity_row = F.transform(moves, lambda _, end: (end == start).cast("double"))
    return F.when(total == 0, identity_row).otherwise(
        F.transform(moves, lambda n: ratio(n, total))
    )


def _append_next_month(mixes: Column, _month: Column) -> Column:
    mix = F.element_at(mixes, -1)
    probabilities = F.col("chances")
    next_mix = F.transform(
        mix,
        lambda _, j: sum_columns(mix[i] * probabilities[i][j] for i in _BUCKET_INDICES),
    )
    return F.array_append(mixes, next_mix)


def project_buckets(
    repayments: DataFrame, as_of: date = EXTRACT_DATE, months: int = 12
) -> DataFrame:
    """Project monthly loan counts per bucket, assuming the pooled roll rates stay constant."""
    initial_mixes = F.array("mix").cast("array<array<double>>")
    mixes = F.aggregate(
        F.array_repeat(F.lit(0), months), initial_mixes, _append_next_month
    )
    bucket = bucket_name(F.col("bucket")).alias("delinquency_bucket")
    return (
        _build_mix_and_transition_matrix(repayments, as_of)
        .withColumn("chances", F.transform("moves", _transition_probabilities))
        .select(F.posexplode(mixes).alias("months_ahead", "mix"))
        .select("months_ahead", F.posexplode("mix").alias("bucket", "expected_loans"))
        .select("months_ahead", bucket, "expected_loans")
    )


def compute_rating_migration(
    applications: DataFrame,
    repayments: DataFrame,
    since: date,
    until: date = EXTRACT_DATE,
) -> DataFrame:
    """Count applicants by rating transition between `since` and `until`."""
    repayment_date = F.col("repayment_date")
    mean_dpd = mean_days_past_due(
        applications,
        repayments,
        before=repayment_date <= since,
        after=repayment_date <= until,
    )
    return (
        filter_not_null(applications, "customer_id")
        .select("customer_id")
        .distinct()
        .join(mean_dpd, "customer_id", "left")
        .groupBy(
            customer_rating(F.col("before"), without_history="Unrated").alias(
                "from_rating"
            ),
            customer_rating(F.col("after"), without_history="Unrated").alias(
                "to_rating"
            ),
        )
        .agg(F.count("*").alias("customers"))
        .withColumn("share", share_of_group("customers", "from_rating"))
    )
