"""Predict whether a loan's next instalment will be overdue from its payment history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.models.scorecard import fit_scorecard
from loanloom.operators.loans import filter_not_null
from loanloom.policy import DEFAULT_DAYS
from loanloom.sources.scratch import materialize


def score_next_instalments(repayments_df: DataFrame, scoring_start: date) -> DataFrame:
    """Train on instalments due before `scoring_start` and score those due on or after it.

    An instalment is identified by loan and due date; each loan's first instalment is excluded.
    Features use only earlier instalments, which prevents target leakage.
    """
    days_past_due = F.col("days")
    instalments_df = (
        filter_not_null(repayments_df, "loan_id", "repayment_date")
        .groupBy("loan_id", "repayment_date")
        .agg(F.greatest(F.max("days_past_due"), F.lit(0)).alias("days"))
    )
    loan_window = Window.partitionBy("loan_id").orderBy("repayment_date")
    history_window = loan_window.rowsBetween(Window.unboundedPreceding, -1)
    history_count = F.count("*").over(history_window)
    # Smooth the rates towards a typical payment history so that one instalment can't dominate.
    features = {
        "overdue_share": (F.count_if(days_past_due > 0).over(history_window) + 0.6)
        / (history_count + 3),
        "default_share": (
            F.count_if(days_past_due >= DEFAULT_DAYS).over(history_window) + 0.15
        )
        / (history_count + 3),
        "last_overdue": F.lag(days_past_due).over(loan_window) > 0,
        "last_in_default": F.lag(days_past_due).over(loan_window) >= DEFAULT_DAYS,
        "second_last_overdue": F.lag(days_past_due, 2).over(loan_window) > 0,
    }
    samples_df = instalments_df.withColumns(
        {"earlier_instalments": history_count, "overdue": days_past_due > 0}
    )
    samples_df = samples_df.withColumns(features)
    samples_df = materialize(
        samples_df.filter(F.col("earlier_instalments") > 0), "features"
    )
    is_training = F.col("repayment_date") < scoring_start
    scorecard = fit_scorecard(samples_df.filter(is_training), "overdue", list(features))
    return samples_df.filter(~is_training).select(
        "loan_id",
        "repayment_date",
        "earlier_instalments",
        "overdue",
        scorecard.probability(),
    )
