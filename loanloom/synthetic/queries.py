"""Query entry points that generate synthetic data sized to match the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.catalog import create_scratch_database
from loanloom.sources.scratch import scratch_folder
from loanloom.sources.tables import read_table, read_tables
from loanloom.synthetic import entities, portfolio

_LOOKUP_TABLES = ("marketing_costs", "sub_products")


def synth_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one synthetic customer per row of the customers table."""
    return entities.make_customers(
        spark, read_table(spark, folder, "customers").count()
    )


def synth_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic applications using existing customers, channels and sub-products."""
    customers, count = entities.number_customers(read_table(spark, folder, "customers"))
    lookup_tables = read_tables(spark, folder, _LOOKUP_TABLES).values()
    return entities.make_applications(customers, count, *lookup_tables)


def synth_repayments(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a synthetic repayment history for every approved loan."""
    return entities.make_repayments(read_table(spark, folder, "loan_applications"))


def synth_portfolio_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, export and load a test portfolio as large as the real one, and check its integrity."""
    tables = portfolio.build_portfolio(
        create_scratch_database(spark, "synthetic"),
        scratch_folder(spark, "synthetic_csv"),
        *read_tables(spark, folder, _LOOKUP_TABLES).values(),
        size=read_table(spark, folder, "customers").count(),
    )
    return portfolio.compute_integrity_metrics(tables)
