"""Customer report with application totals, repayment metrics and a rating for each customer."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.functions.lending import (
    has_application_status,
    customer_rating,
    is_in_ignore_case,
    has_payment_status,
)
from loanloom.functions.numbers import percentage, ratio
from loanloom.operators.loans import (
    filter_not_null,
    count_loan_copies,
    weighted_sums,
    with_loan_totals,
)
from loanloom.operators.reshape import share_of_group
from loanloom.operators.skew import estimate_hot_keys, lookup_join, salt_count
from loanloom.policy import APPROVED, LATE
from loanloom.sources.catalog import Database
from loanloom.sources.tables import LoanTables

REPORT_TABLE = "customer_report"

# A customer id with conflicting attributes gets one report row per distinct combination.
REPORT_KEY = ("customer_id", "first_name", "last_name", "life_event")

_REPORT_MONEY_TYPE = "decimal(20,2)"
_REPAYMENT_SUMS = ("paid", "days", "dated", "late")
_APPLICATION_SUMS = (
    "total_applications",
    "approved_applications",
    "total_loan_amount",
    "total_marketing_cost",
)


def _loan_owners(applications: DataFrame) -> DataFrame:
    return count_loan_copies(
        filter_not_null(applications, "customer_id"), "customer_id"
    )


def _application_totals(applications: DataFrame) -> DataFrame:
    totals_df = applications.groupBy("customer_id").agg(
        F.count("application_id").alias("total_applications"),
        F.count_if(has_application_status(APPROVED)).alias("approved_applications"),
        F.sum("loan_amount").alias("total_loan_amount"),
        F.sum("marketing_cost").alias("total_marketing_cost"),
        ratio(F.sum("loan_amount"), F.count("loan_amount")).alias("avg_loan_amount"),
    )
    return totals_df.filter(F.col("total_applications") > 0)


def _join_customer_metrics(customers: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Join metrics to customers by id, multiplying application totals by each customer's row count."""
    deduplicated_df = customers.groupBy(*REPORT_KEY).agg(F.count("*").alias("copies"))
    scaled_totals = {name: F.col(name) * F.col("copies") for name in _APPLICATION_SUMS}
    return (
        lookup_join(deduplicated_df, metrics_df, "customer_id")
        .withColumns(scaled_totals)
        .drop("copies")
    )


def _cast_money_columns(df: DataFrame) -> DataFrame:
    money_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns(
        {name: F.col(name).cast(_REPORT_MONEY_TYPE) for name in money_columns}
    )


def loan_summary(customers: DataFrame, applications: DataFrame) -> DataFrame:
    """Return application counts, amounts and marketing cost for each customer who has applied."""
    return _cast_money_columns(
        _join_customer_metrics(customers, _application_totals(applications))
    )


def _repayments_per_loan(repayments: DataFrame) -> DataFrame:
    """Aggregate `_REPAYMENT_SUMS` and the distinct id count (`ids`) by `loan_id` and `cohort`.

    A repayment id that appears under several loans must count once for a customer who owns more
    than one of them. Ids shared by the same two loans form one cohort. An id shared by more loans
    gets its own cohort, as does a salted hot key. All other ids have a null cohort.
    """
    repayment_id = F.col("repayment_id")
    days_past_due = F.col("days_past_due")
    num_salts = salt_count(
        "repayment_id", estimate_hot_keys(repayments, "repayment_id")
    )
    salt = F.pmod(F.xxhash64("loan_id", "amount_paid", days_past_due), num_salts)
    id_window = Window.partitionBy(repayment_id, "salt")
    loan_count = F.count("*").over(id_window)
    loan_pair = F.array(
        F.min("loan_id").over(id_window), F.max("loan_id").over(id_window)
    )
    cohort = F.when((num_salts > 1) | (loan_count > 2), F.array(repayment_id)).when(
        loan_count == 2, loan_pair
    )
    sum_exprs = [F.sum(name).alias(name) for name in _REPAYMENT_SUMS]
    return (
        filter_not_null(repayments, "loan_id")
        .withColumn("salt", salt)
        .repartition(repayment_id, "salt")
        .groupBy(repayment_id, "salt", "loan_id")
        .agg(
            F.sum("amount_paid").alias("paid"),
            F.sum(days_past_due).alias("days"),
            F.count(days_past_due).alias("dated"),
            F.count_if(has_payment_status(LATE)).alias("late"),
        )
        .withColumn("cohort", F.when(repayment_id.isNotNull(), cohort))
        .groupBy("loan_id", "cohort")
        .agg(
            F.when(F.size("cohort") == 1, 1)
            .otherwise(F.count(repayment_id))
            .alias("ids"),
            *sum_exprs,
        )
    )


def repayment_metrics(applications: DataFrame, repayments: DataFrame) -> DataFrame:
    """Compute repayment metrics per customer id, across applications of any status.

    Repayments are pre-aggregated per loan before joining to loan owners, which limits join fan-out.
    """
    distinct_id_count = F.when(F.col("cohort").isNull(), F.sum("ids")).otherwise(
        F.max("ids")
    )
    return (
        lookup_join(
            _loan_owners(applications), _repayments_per_loan(repayments), "loan_id"
        )
        .groupBy("customer_id", "cohort")
        .agg(distinct_id_count.alias("ids"), *weighted_sums(*_REPAYMENT_SUMS))
        .groupBy("customer_id")
        .agg(
            F.sum("ids").alias("total_repayments"),
            F.sum("paid").cast(_REPORT_MONEY_TYPE).alias("total_amount_paid"),
            ratio(F.sum("days"), F.sum("dated")).alias("avg_days_past_due"),
            F.sum("late").alias("late_payments"),
        )
    )


def mean_days_past_due(
    applications: DataFrame, repayments: DataFrame, **conditions: Column
) -> DataFrame:
    """Compute mean days past due per customer id, with one column for each repayment condition."""
    agg_exprs = {}
    for name, condition in conditions.items():
        days_past_due = F.when(condition, F.col("days_past_due"))
        agg_exprs |= {
            f"{name}_sum": F.sum(days_past_due),
            f"{name}_count": F.count(days_past_due),
        }
    loans_df = with_loan_totals(_loan_owners(applications), repayments, **agg_exprs)
    mean_exprs = [
        ratio(F.col(f"{name}_sum"), F.col(f"{name}_count")).alias(name)
        for name in conditions
    ]
    return (
        loans_df.groupBy("customer_id")
        .agg(*weighted_sums(*agg_exprs))
        .select("customer_id", *mean_exprs)
    )


def customer_report(book: LoanTables) -> DataFrame:
    """Build the full customer report, unsorted. Customers without repayments are rated 'Poor'."""
    repayment_metrics_df = repayment_metrics(book.applications, book.repayments)
    metrics_df = _application_totals(book.applications).join(
        repayment_metrics_df, "customer_id", "left"
    )
    return _cast_money_columns(
        _join_customer_metrics(book.customers, metrics_df)
    ).withColumns(
        {
            "marketing_cost_percentage": percentage(
                F.col("total_marketing_cost"), F.col("total_loan_amount")
            ),
            "late_payment_percentage": percentage(
                F.col("late_payments"), F.col("total_repayments")
            ),
            "customer_rating": customer_rating(F.col("avg_days_past_due")),
        }
    )


def customer_ratings(book: LoanTables) -> DataFrame:
    """Build the report rows with only application metrics, average days past due and the rating.

    Skipping the distinct repayment count avoids a shuffle on `repayment_id`,
    which makes this much cheaper than the full report.
    """
    days_past_due_df = mean_days_past_due(
        book.applications, book.repayments, avg_days_past_due=F.lit(True)
    )
    metrics_df = _application_totals(book.applications).join(
        days_past_due_df, "customer_id", "left"
    )
    rating = customer_rating(F.col("avg_days_past_due"))
    return _join_customer_metrics(book.customers, metrics_df).withColumn(
        "customer_rating", rating
    )


def store_customer_report(
    database: Database,
    source_tables: Iterable[str] = tuple(layouts.LOAN_BOOK_SCHEMAS),
    report_table: str = REPORT_TABLE,
) -> DataFrame:
    """Create or replace the report table from the given customer, application and repayment tables."""
    return database.replace(
        report_table, customer_report(database.read_book(source_tables))
    )


def sort_report(report_df: DataFrame) -> DataFrame:
    """Sort by total loan amount descending, then by average days past due ascending."""
    return report_df.orderBy(
        F.desc_nulls_last("total_loan_amount"), F.asc_nulls_first("avg_days_past_due")
    )


def filter_customer_segment(
    report_df: DataFrame, rating: str, life_event: str
) -> DataFrame:
    """Filter the report to customers with the given rating and life event."""
    segment_df = report_df.filter(
        (F.col("customer_rating") == rating)
        & is_in_ignore_case("life_event", life_event)
    )
    return segment_df.select(
        *REPORT_KEY, "total_applications", "total_loan_amount", "avg_days_past_due"
    )


def ratings_by_life_event(ratings_df: DataFrame) -> DataFrame:
    """Return the rating distribution per life event, with counts of rows lacking repayment history."""
    counts_df = ratings_df.groupBy("life_event", "customer_rating").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("avg_days_past_due").isNull()).alias("without_history"),
    )
    return counts_df.withColumn("share", share_of_group("customers", "life_event"))


def totals_by_rating(report_df: DataFrame) -> DataFrame:
    """Compute the report's control totals per rating."""

    def sum_column(name: str, dtype=layouts.BIGINT) -> Column:
        return F.sum(name).cast(dtype).alias(name)

    return report_df.groupBy("customer_rating").agg(
        F.count("*").alias("report_rows"),
        sum_column("total_applications"),
        sum_column("approved_applications"),
        sum_column("total_loan_amount", layouts.MONEY_TOTAL),
        sum_column("total_repayments"),
        sum_column("total_amount_paid", layouts.MONEY_TOTAL),
        sum_column("late_payments"),
        F.count_if(is_in_ignore_case("life_event", "Retirement")).alias(
            "retirement_rows"
        ),
    )
