"""Column descriptions and suggested queries generated from the stored customer report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import percentage
from loanloom.functions.text import concat_for_display
from loanloom.operators.reshape import union_with_label, top_n_per_group
from loanloom.reports.governance import profile_report

COLUMN_DESCRIPTIONS = {
    "customer_id": "identifier in the customers table",
    "first_name": "first name",
    "last_name": "last name",
    "life_event": "recorded life event",
    "total_applications": "number of applications of any status",
    "approved_applications": "number of approved applications",
    "total_loan_amount": "total amount applied for",
    "total_marketing_cost": "total marketing cost",
    "avg_loan_amount": "mean amount per application",
    "total_repayments": "number of distinct repayments",
    "total_amount_paid": "total amount repaid",
    "avg_days_past_due": "mean number of days past due",
    "late_payments": "number of late payments",
    "marketing_cost_percentage": "marketing cost as a percentage of the amount applied for",
    "late_payment_percentage": "percentage of late payments",
    "customer_rating": "rating by mean days past due, 'Poor' also without any repayment",
}

LIFE_EVENTS_PER_RATING = 3


def _column_description() -> Column:
    descriptions = F.map_from_arrays(
        F.lit(list(COLUMN_DESCRIPTIONS)), F.lit(list(COLUMN_DESCRIPTIONS.values()))
    )
    return F.coalesce(F.try_element_at(descriptions, "column_name"), "column_name")


def _format_metric(name: str) -> Column:
    return F.format_number(name, 2)


def _sql_string_literal(value: Column) -> Column:
    return concat_for_display("'", F.regexp_replace(value, r"['\\]", r"\\$0"), "'")


def _describe_columns(profile: DataFrame) -> DataFrame:
    non_null_pct = percentage(
        F.col("row_count") - F.col("null_count"), F.col("row_count")
    )
    range_text = concat_for_display(
        "From ", _format_metric("min_value"), " to ", _format_metric("max_value")
    )
    text = F.concat_ws(
        " ",
        concat_for_display("The customer's ", _column_description(), "."),
        F.when(
            non_null_pct.isNotNull(),
            concat_for_display("Filled in ", non_null_pct, "% of rows."),
        ),
        F.when(
            F.col("distinct_count") > 0,
            concat_for_display(F.col("distinct_count"), " distinct values."),
        ),
        F.when(
            F.col("median").isNotNull(),
            concat_for_display(range_text, ", median ", _format_metric("median"), "."),
        ),
    )
    return profile.select(F.col("column_name").alias("subject"), text.alias("text"))


def _top_quartile_questions(profile: DataFrame, table: str) -> DataFrame:
    column = F.col("column_name")
    text = concat_for_display(
        "Whose ",
        _column_description(),
        " is in the top quarter, from ",
        _format_metric("q3"),
        " up?",
    )
    query = concat_for_display(
        f"SELECT * FROM {table} WHERE double(",
        column,
        ") >= ",
        F.col("q3"),
        "D",
        " ORDER BY ",
        column,
        " DESC",
    )
    eligible_columns = profile.filter(F.col("q3") > F.col("min_value"))
    return eligible_columns.select(
        column.alias("subject"), text.alias("text"), query.alias("query")
    )


def _segment_questions(report: DataFrame, table: str) -> DataFrame:
    rating = F.col("customer_rating")
    event = F.col("life_event")
    segment_counts = report.filter(event.isNotNull()).groupBy(rating, event).count()
    order = [F.desc("count"), event]
    top_segments = top_n_per_group(
        segment_counts, ["customer_rating"], order, LIFE_EVENTS_PER_RATING
    )
    text = concat_for_display(
        "Which ", F.col("count"), " customers rated ", rating, " report ", event, "?"
    )
    rating_query = concat_for_display(
        f"SELECT * FROM {table} WHERE customer_rating = ", _sql_string_literal(rating)
    )
    return top_segments.select(
        concat_for_display(rating, " / ", event).alias("subject"),
        text.alias("text"),
        concat_for_display(
            rating_query, " AND life_event = ", _sql_string_literal(event)
        ).alias("query"),
    )


def report_insights(report: DataFrame, table: str) -> DataFrame:
    """Generate column descriptions and suggested questions with the Spark SQL that answers them.

    `table` is the report's fully qualified table name. Thresholds and segments are derived from the
    data, so every suggested query returns rows.
    """
    profile = profile_report(report)
    questions = _top_quartile_questions(profile, table).union(
        _segment_questions(report, table)
    )
    return union_with_label(
        "kind", {"column": _describe_columns(profile), "question": questions}
    )
