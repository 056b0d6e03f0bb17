"""Table inventories and checksums for pre- and post-migration checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.compare import checksum
from loanloom.operators.reshape import union_with_label
from loanloom.sources.catalog import Database

_INVENTORY_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, "
    "row_count bigint, location string"
)


def _describe_table(database: Database, table: str) -> DataFrame:
    df = database.read(table)
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    location = F.lit(database.table_location(table)).cast("string").alias("location")
    row_count_df = df.agg(F.count("*").alias("row_count"))
    return row_count_df.select(
        F.inline(F.array(*column_structs)), "row_count", location
    )


def build_inventory(database: Database) -> DataFrame:
    """Return one row per column of each catalog table, with the table's row count and location."""
    descriptions = {
        table: _describe_table(database, table) for table in database.tables()
    }
    if not descriptions:
        return database.spark.createDataFrame([], _INVENTORY_SCHEMA)
    return union_with_label("table_name", descriptions)


def table_checksums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's row count and checksum in one scan, without shuffling rows.

    Two sites without access to each other's data can compare these values instead.
    """
    checksum_dfs = {
        table: df.agg(F.count("*").alias("row_count"), checksum(df).alias("checksum"))
        for table, df in tables.items()
    }
    return union_with_label("table_name", checksum_dfs)
