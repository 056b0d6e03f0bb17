"""Running arrears and delinquency spells per loan.

Repayments are aggregated to one row per loan and day before any window function. This limits skew:
even a pooled facility with a third of all rows has at most one row per day in its window partition.
"""

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from loanloom.functions.numbers import sum_money
from loanloom.operators.loans import filter_not_null


def _group_by_loan_and_date(repayments: DataFrame) -> GroupedData:
    return filter_not_null(repayments, "loan_id", "repayment_date").groupBy(
        "loan_id", "repayment_date"
    )


def _loan_date_window() -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy("repayment_date")


def _cumulative_window() -> WindowSpec:
    return _loan_date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def compute_running_arrears(repayments: DataFrame) -> DataFrame:
    """Compute each loan's arrears after every due date, and the date those arrears began.

    An overpayment clears arrears but is not carried forward as credit. This recurrence has a closed
    form: the cumulative shortfall minus its running minimum, with that minimum capped at 0.
    """
    daily_totals = _group_by_loan_and_date(repayments).agg(
        sum_money("amount_due").alias("day_due"),
        sum_money("amount_paid").alias("day_paid"),
    )
    min_shortfall = F.least(F.min("shortfall").over(_cumulative_window()), F.lit(0))
    in_arrears = F.col("arrears") > 0
    enters_arrears = in_arrears & (
        F.lag("arrears", default=0).over(_loan_date_window()) == 0
    )
    return (
        daily_totals.withColumn(
            "shortfall",
            F.sum(F.col("day_due") - F.col("day_paid")).over(_cumulative_window()),
        )
        .withColumn("arrears", F.col("shortfall") - min_shortfall)
        .withColumn("fell_behind_on", F.when(enters_arrears, F.col("repayment_date")))
        .withColumn(
            "arrears_since",
            F.when(in_arrears, F.max("fell_behind_on").over(_cumulative_window())),
        )
        .drop("shortfall", "fell_behind_on")
    )


def find_delinquency_spells(repayments: DataFrame) -> DataFrame:
    """Find each loan's runs of consecutive overdue dates, with max days past due and cure date."""
    daily_dpd = _group_by_loan_and_date(repayments).agg(
        F.greatest(F.max("days_past_due"), F.lit(0)).alias("days")
    )
    return (
        daily_dpd.select(
            "*",
            F.count_if(F.col("days") == 0).over(_cumulative_window()).alias("spell"),
            F.lead("repayment_date").over(_loan_date_window()).alias("next_date"),
        )
        .filter(F.col("days") > 0)
        .groupBy("loan_id", "spell")
        .agg(
            F.min("repayment_date").alias("spell_start"),
            F.max("repayment_date").alias("spell_end"),
            F.count("*").alias("due_dates"),
            F.max("days").alias("worst_days"),
            F.max_by("next_date", "repayment_date").alias("cured_on"),
        )
        .drop("spell")
    )
