"""Data profiling and data quality checks for the stored customer report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.profile import exact_profile, count_rule_results

PROFILE_TABLE = "customer_report_profile"
QUALITY_TABLE = "customer_report_quality"

# Distinct counts are not meaningful for these unrounded averages.
_CONTINUOUS_COLUMNS = ("avg_loan_amount", "avg_days_past_due")


def profile_report(report: DataFrame) -> DataFrame:
    """Compute completeness, distinct counts, ranges and quartiles for every report column."""
    distinct_count = F.when(
        ~F.col("column_name").isin(*_CONTINUOUS_COLUMNS), F.col("distinct_count")
    )
    return exact_profile(report).withColumn("distinct_count", distinct_count)


def _has_text(column: str) -> Column:
    return F.col(column).isNotNull() & (F.col(column) != "")


def scan_report(report: DataFrame) -> DataFrame:
    """Count the report rows that pass, fail or skip each data quality rule."""
    avg_days_past_due = F.col("avg_days_past_due")
    row_rules = {
        "name_present": _has_text("first_name") & _has_text("last_name"),
        "loan_amount_positive": F.col("total_loan_amount") > 0,
        "marketing_share_range": F.col("marketing_cost_percentage").between(0, 100),
        "late_share_range": F.col("late_payment_percentage").between(0, 100),
        "days_not_negative": avg_days_past_due >= 0,
        "rating_has_history": (F.col("customer_rating") != "Poor")
        | avg_days_past_due.isNotNull(),
    }
    rows_per_id = report.groupBy("customer_id").count()
    uniqueness_results = count_rule_results(
        rows_per_id, {"customer_id_unique": F.col("count") == 1}, F.col("count")
    )
    return uniqueness_results.unionByName(count_rule_results(report, row_rules))
