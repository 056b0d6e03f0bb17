"""The repayment fact table: repayments of approved loans, denormalized and partitioned by month."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.functions.lending import delinquency_bucket
from loanloom.operators.loans import approved
from loanloom.operators.skew import salted_join
from loanloom.sources.catalog import Database
from loanloom.sources.tables import LoanTables

FACT_TABLE = "repayment_facts"
MONTH_COLUMN = "repayment_month"
UNKNOWN_MONTH = "unknown"


def repayment_facts(book: LoanTables) -> DataFrame:
    """Return repayments of approved loans, enriched with product, customer, bucket and month."""
    loans = approved(book.applications).select(
        F.col("application_id").alias("loan_id"), "product_type", "customer_id"
    )
    names = book.customers.select("customer_id", "first_name", "last_name")
    facts = salted_join(
        book.repayments, salted_join(loans, names, "customer_id"), "loan_id"
    )
    month = F.substring_index(F.col("repayment_date").cast("string"), "-", 2)
    return facts.select(
        *layouts.REPAYMENTS.names,
        "product_type",
        *names.columns,
        delinquency_bucket(F.col("days_past_due")).alias("delinquency_bucket"),
        F.coalesce(month, F.lit(UNKNOWN_MONTH)).alias(MONTH_COLUMN),
    )


def store_facts(
    database: Database, book: LoanTables, table: str = FACT_TABLE
) -> DataFrame:
    """Create or replace the fact table, rebalancing so only large months span multiple tasks."""
    return database.replace(
        table, repayment_facts(book).hint("rebalance", MONTH_COLUMN), [MONTH_COLUMN]
    )


def _is_in_month(month: str) -> Column:
    repayment_date = F.col("repayment_date")
    if month == UNKNOWN_MONTH:
        return repayment_date.isNull()
    first_day = datetime.strptime(month, "%Y-%m").date()
    if not first_day.isoformat().startswith(f"{month}-"):
        raise ValueError(f"write the month as yyyy-MM, not as {month!r}")
    return repayment_date.between(F.lit(first_day), F.last_day(F.lit(first_day)))


def rebuild_month(
    database: Database, book: LoanTables, month: str, table: str = FACT_TABLE
) -> DataFrame:
    """Overwrite one month's partition (yyyy-MM or 'unknown'), joining only its repayments."""
    facts = repayment_facts(
        book._replace(repayments=book.repayments.filter(_is_in_month(month)))
    )
    return database.replace_partition(table, MONTH_COLUMN, month, facts)
