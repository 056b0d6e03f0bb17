"""Delinquency reports by product: repayment distribution by bucket and most overdue customers.

These reports cover repayments of approved loans that have a product and a known customer.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.functions.lending import bucket_index, delinquency_bucket, is_overdue
from loanloom.functions.numbers import sum_counts, percentage
from loanloom.functions.text import full_name
from loanloom.operators.loans import approved, count_loan_copies, weighted_sums
from loanloom.operators.profile import row_counts
from loanloom.operators.reshape import top_n_per_group
from loanloom.operators.skew import lookup_join
from loanloom.policy import BUCKETS, CURRENT
from loanloom.sources.catalog import Database
from loanloom.sources.scratch import materialize, materialize_parquet
from loanloom.sources.systems import System
from loanloom.sources.tables import LoanTables, read_book

log = logging.getLogger(__name__)

RATES_TABLE = "delinquency_rates"
GROUP_KEY = ("product_type", "delinquency_bucket")
REPAYMENT_COLUMNS = ("loan_id", "days_past_due")
TOP_CUSTOMERS = 3
TOP_RANKS = range(1, TOP_CUSTOMERS + 1)


def rank_columns(rank: int) -> dict[str, str]:
    """Map the customer name, id and days past due columns to their wide-format names for a rank."""
    return {
        "customer_name": f"customer_{rank}_name",
        "customer_id": f"customer_{rank}_id",
        "days_past_due": f"customer_{rank}_days_past_due",
    }


def _count_customer_copies(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(F.count("*").alias("copies"))


def _reported_loans(applications: DataFrame) -> DataFrame:
    loans = approved(applications, "customer_id", "product_type")
    return count_loan_copies(loans, "customer_id", "product_type")


def loan_weights(customers: DataFrame, applications: DataFrame) -> DataFrame:
    """Return the join multiplicity (`copies`) of repayments per `loan_id` and `product_type`."""
    customer_counts = _count_customer_copies(customers).withColumnRenamed(
        "copies", "owners"
    )
    return (
        lookup_join(
            approved(applications, "application_id", "product_type"),
            customer_counts,
            "customer_id",
        )
        .groupBy(F.col("application_id").alias("loan_id"), "product_type")
        .agg(F.sum("owners").alias("copies"))
    )


def bucket_counts(
    repayments: DataFrame,
    loans: DataFrame,
    weight: Column | int = 1,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count repayments per product and bucket, omitting groups whose `count` is zero.

    `loans` is the output of `loan_weights`. Each repayment counts `weight` times; a negative weight
    retracts it. `group_by` lists additional repayment columns to group by. Rows are pre-aggregated
    per loan before the join to avoid skew from pooled facilities.
    """
    index = bucket_index(F.col("days_past_due"))
    return (
        repayments.groupBy("loan_id", *group_by)
        .agg(
            *[
                F.sum(F.when(index == i, weight)).alias(name)
                for i, name in enumerate(BUCKETS)
            ]
        )
        .join(loans, "loan_id")
        .groupBy(*group_by, "product_type")
        .agg(*weighted_sums(*BUCKETS))
        .unpivot(
            [*group_by, "product_type"], list(BUCKETS), "delinquency_bucket", "count"
        )
        .filter(F.col("count") != 0)
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add each product's `total_payments` and each bucket's percentage of that total."""
    total = F.sum("count").over(Window.partitionBy("product_type"))
    rate = percentage(F.col("count"), F.col("total_payments"))
    return counts.withColumn("total_payments", total).withColumn(
        "delinquency_rate", rate
    )


def delinquency_rates(book: LoanTables) -> DataFrame:
    """Return the percentage of each product's repayments in each delinquency bucket."""
    return with_rates(
        bucket_counts(book.repayments, loan_weights(book.customers, book.applications))
    )


def _payments_per_customer(book: LoanTables) -> DataFrame:
    """Count repayments by product, bucket, customer and days past due, adding customer `copies`."""
    days_past_due = F.greatest("days_past_due", F.lit(0)).alias("days_past_due")
    per_loan = book.repayments.groupBy("loan_id", days_past_due).count()
    return (
        lookup_join(_reported_loans(book.applications), per_loan, "loan_id")
        .groupBy("customer_id", "product_type", "days_past_due")
        .agg(*weighted_sums("count"))
        .join(_count_customer_copies(book.customers), "customer_id")
        .withColumn("delinquency_bucket", delinquency_bucket(F.col("days_past_due")))
    )


def _most_overdue_payments(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Return a row with `rank` and `customer_name` for each group's three most overdue payments.

    A top-N filter is applied before each step that fans out rows: joining to customers, which may
    have duplicates, and exploding the count of identical payments.
    """
    order = [F.desc("days_past_due"), F.asc("customer_id")]
    names = customers.select("customer_id", full_name().alias("customer_name"))
    with_names = top_n_per_group(payments, GROUP_KEY, order, TOP_CUSTOMERS).join(
        names, "customer_id"
    )
    order.append(F.asc_nulls_last("customer_name"))
    payment_index = F.explode(
        F.sequence(F.lit(1), F.least("count", F.lit(TOP_CUSTOMERS)))
    )
    exploded = top_n_per_group(with_names, GROUP_KEY, order, TOP_CUSTOMERS).withColumn(
        "nth", payment_index
    )
    return top_n_per_group(exploded, GROUP_KEY, order, TOP_CUSTOMERS)


def rates_with_worst_payments(book: LoanTables) -> DataFrame:
    """Return the rates with each overdue bucket's three most overdue payments pivoted to columns.

    Payments are ranked, not customers, so one customer can appear at several ranks.
    """
    payments = _payments_per_customer(book)
    # Null out the current bucket instead of filtering it so that both branches share one scan.
    overdue = F.col("delinquency_bucket") != CURRENT
    pivot_columns = [
        F.max(F.when(overdue & (F.col("rank") == rank), F.col(source))).alias(name)
        for rank in TOP_RANKS
        for source, name in rank_columns(rank).items()
    ]
    top_payments = (
        _most_overdue_payments(payments, book.customers)
        .groupBy(*GROUP_KEY)
        .agg(*pivot_columns)
    )
    rates = with_rates(payments.groupBy(*GROUP_KEY).agg(*weighted_sums("count")))
    return rates.join(top_payments, list(GROUP_KEY))


def top_delinquent_customers(book: LoanTables, top_n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the `top_n` most overdue distinct customers per product and overdue bucket."""
    max_days_past_due = F.max("days_past_due").alias("days_past_due")
    bucket = delinquency_bucket(F.col("days_past_due")).alias("delinquency_bucket")
    per_loan = (
        book.repayments.filter(is_overdue())
        .groupBy("loan_id", bucket)
        .agg(max_days_past_due)
    )
    names = book.customers.groupBy("customer_id").agg(
        F.min(full_name()).alias("customer_name")
    )
    candidates = (
        lookup_join(_reported_loans(book.applications), per_loan, "loan_id")
        .groupBy("customer_id", *GROUP_KEY)
        .agg(max_days_past_due)
        .join(names, "customer_id")
    )
    ranked = top_n_per_group(
        candidates, GROUP_KEY, [F.desc("days_past_due"), "customer_id"], top_n
    )
    return ranked.select(
        *GROUP_KEY, "rank", "customer_id", "customer_name", "days_past_due"
    )


def _log_inputs(book: LoanTables) -> None:
    tables = book.by_name()
    for table, row_count in row_counts(tables).collect():
        log.info(
            "%s: %d rows, %s", table, row_count, tables[table].schema.simpleString()
        )


def store_delinquency_rates(
    database: Database,
    tables: Iterable[str] = tuple(layouts.LOAN_BOOK_SCHEMAS),
    rates_table: str = RATES_TABLE,
) -> DataFrame:
    """Overwrite the rates table from the named tables, logging their row counts and schemas."""
    book = database.read_book(tables)
    _log_inputs(book)
    return database.replace(rates_table, delinquency_rates(book))


def transfer_delinquency_rates(
    spark: SparkSession, source: System, target: System, rates_table: str = RATES_TABLE
) -> DataFrame:
    """Read the three main tables from `source` and overwrite the rates table in `target`."""
    book = LoanTables(
        *(
            source.read(spark, table, schema)
            for table, schema in layouts.LOAN_BOOK_SCHEMAS.items()
        )
    )
    _log_inputs(book)
    return target.overwrite(rates_table, delinquency_rates(book))


def store_delinquency_results(
    spark: SparkSession, warehouse_folder: str, results_folder: str
) -> DataFrame:
    """Overwrite a Parquet folder with the rates and most overdue payments, logging row counts."""
    book = read_book(spark, warehouse_folder)
    _log_inputs(book)
    results = materialize(rates_with_worst_payments(book), "delinquency_results")
    log.info("joined repayments: %d rows", results.agg(sum_counts("count")).first()[0])
    return materialize_parquet(results.drop("count", "total_payments"), results_folder)
