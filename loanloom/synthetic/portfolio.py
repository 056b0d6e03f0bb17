"""Build a full synthetic portfolio and ingest it like real data, from CSV into typed tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.documents.descriptions import generate_description
from loanloom.functions.draws import DEFAULT_SEED
from loanloom.functions.numbers import sum_counts, null_cells
from loanloom.ingest.exports import export_tables, import_tables
from loanloom.operators.reshape import union_with_label, union_all
from loanloom.quality.constraints import find_orphan_keys
from loanloom.sources.catalog import Database
from loanloom.sources.scratch import materialize
from loanloom.synthetic import entities


def build_portfolio(
    database: Database,
    csv_folder: str,
    price_list: DataFrame,
    sub_products: DataFrame,
    size: int,
    seed: int = DEFAULT_SEED,
    application_count: int | None = None,
) -> dict[str, DataFrame]:
    """Generate a portfolio of `size` customers, export it to CSV, and overwrite the four tables."""
    customers = entities.make_customers(database.spark, size, seed)
    applications = entities.make_applications(
        customers, size, price_list, sub_products, seed, count=application_count
    )
    applications = materialize(applications, "applications")
    tables = {
        "customers": customers,
        "loan_applications": applications.withColumn(
            "description", generate_description(seed)
        ),
        "loan_repayments": entities.make_repayments(applications, seed),
        "marketing_costs": entities.make_marketing_costs(price_list, seed),
    }
    export_tables(tables, csv_folder)
    return import_tables(database, csv_folder)


def compute_integrity_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and constraint violations by type for each table in the export schema."""
    table_metrics = {
        table: df.agg(
            F.count("*").alias("row_count"),
            (F.count("*") - F.count_distinct(layouts.PRIMARY_KEYS[table])).alias(
                "repeated_ids"
            ),
            F.sum(null_cells(layouts.EXPORT_REQUIRED_COLUMNS[table])).alias(
                "required_nulls"
            ),
        )
        for table, df in tables.items()
    }
    orphan_counts = {
        key.child: find_orphan_keys(tables, key).select(
            F.col("child_rows").alias("orphan_rows")
        )
        for key in layouts.FOREIGN_KEYS
    }
    metric_names = ("row_count", "repeated_ids", "orphan_rows", "required_nulls")
    metrics = union_all(
        [
            union_with_label("table_name", table_metrics),
            union_with_label("table_name", orphan_counts),
        ]
    )
    return metrics.groupBy("table_name").agg(
        *[sum_counts(name).alias(name) for name in metric_names]
    )
