"""Read tables from a folder that contains one Parquet file or subfolder per table."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanloom import layouts
from loanloom.sources import folders


class LoanTables(NamedTuple):
    """The three core tables of the loan book."""

    customers: DataFrame
    applications: DataFrame
    repayments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by warehouse table name."""
        return dict(zip(layouts.LOAN_BOOK_SCHEMAS, self))


def _find(spark: SparkSession, folder: str, table: str) -> str | None:
    base_path = f"{str(folder).rstrip('/')}/{table}"
    return next(
        (
            path
            for path in (f"{base_path}.parquet", base_path)
            if folders.exists(spark, path)
        ),
        None,
    )


def has_table(spark: SparkSession, folder: str, table: str) -> bool:
    """Return whether the table exists in the folder."""
    return _find(spark, folder, table) is not None


def table_path(spark: SparkSession, folder: str, table: str) -> str:
    """Resolve a table's path: `<table>.parquet`, or `<table>` as in a warehouse folder."""
    path = _find(spark, folder, table)
    if path is None:
        raise FileNotFoundError(f"{folder} holds no table called {table}")
    return path


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(layouts.TABLE_SCHEMAS[table]).parquet(
        table_path(spark, folder, table)
    )


def read_tables(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by table name."""
    return {table: read_table(spark, folder, table) for table in tables}


def read_book(spark: SparkSession, folder: str) -> LoanTables:
    """Read customers, applications and repayments."""
    return LoanTables(*read_tables(spark, folder, layouts.LOAN_BOOK_SCHEMAS).values())


def read_loans(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read applications and repayments."""
    applications_df = read_table(spark, folder, "loan_applications")
    return applications_df, read_table(spark, folder, "loan_repayments")


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, including files added later."""
    parent, _, name = table_path(spark, folder, table).rpartition("/")
    reader = spark.readStream.schema(layouts.TABLE_SCHEMAS[table])
    # The file stream source rejects a single file's path, but accepts a glob that matches it.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{parent}/{{{name}}}"
    )
