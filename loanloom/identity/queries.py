"""Query entry points that run identity resolution on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.identity import duplicates, links
from loanloom.sources.tables import read_book, read_table


def duplicate_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer ID pairs with the same birth date and names at most one edit apart."""
    return duplicates.find_duplicate_pairs(read_table(spark, folder, "customers"))


def customer_link_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers transitively linked by email or phone, with each group's approved credit."""
    customers = read_table(spark, folder, "customers")
    return links.find_link_groups(
        customers, read_table(spark, folder, "loan_applications")
    )


def default_link_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Count shared-contact hops from each customer to the nearest one 90 or more days past due."""
    return links.compute_distance_to_default(read_book(spark, folder))
