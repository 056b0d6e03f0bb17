"""Export the portfolio to CSV and load delivered CSV exports into typed tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType

from loanloom import layouts
from loanloom.ingest.records import LOADED, QUARANTINE_COLUMNS, validate_export_lines
from loanloom.operators.compare import ReconciliationError
from loanloom.operators.profile import (
    compute_column_metrics,
    metric_for_type,
    row_counts,
)
from loanloom.operators.reshape import union_with_label
from loanloom.session import run_concurrently
from loanloom.sources.catalog import Database
from loanloom.sources.csv_tables import read_csv, write_csv
from loanloom.sources.deliveries import data_lines
from loanloom.sources.scratch import materialize

QUARANTINE_TABLE = "export_quarantine"


def _get_line_outcomes(validated_df: DataFrame) -> DataFrame:
    """Return each line's outcome, plus the primary key and first money column for loaded lines."""
    id_cols = [
        f"{table}.{layouts.PRIMARY_KEYS[table]}" for table in layouts.EXPORT_SCHEMAS
    ]
    amount_cols = [
        f"{table}.{field.name}"
        for table, schema in layouts.EXPORT_SCHEMAS.items()
        for field in [field for field in schema if field.dataType == layouts.MONEY][:1]
    ]
    record_cols = F.coalesce(*id_cols).alias("record_id"), F.coalesce(
        *amount_cols
    ).alias("amount")
    return validated_df.select(
        "file_name", "line_no", "table_name", "outcome", "bad_column", *record_cols
    )


def load_exports(lines: DataFrame, database: Database) -> DataFrame:
    """Overwrite the four typed tables with valid lines and the quarantine with rejected lines.

    Lines are read and parsed once, and each table then reads only its own staged column. Returns
    each line's outcome. Every line must end up in exactly one table: raises `ReconciliationError`
    if the written row count doesn't match the number of data lines.
    """
    is_loaded = F.col("outcome") == LOADED
    record_cols = {
        table: F.when(is_loaded, F.col(table)) for table in layouts.EXPORT_SCHEMAS
    }
    validated_df = validate_export_lines(
        data_lines(lines), list(layouts.EXPORT_SCHEMAS)
    )
    validated_df = validated_df.withColumns(
        {"line": F.when(~is_loaded, F.col("line")), **record_cols}
    )
    validated_df = materialize(validated_df, "checked_lines")
    outputs = {
        table: validated_df.filter(is_loaded & (F.col("table_name") == table)).select(
            f"{table}.*"
        )
        for table in layouts.EXPORT_SCHEMAS
    }
    outputs[QUARANTINE_TABLE] = validated_df.filter(~is_loaded).select(
        *QUARANTINE_COLUMNS
    )
    written_tables = run_concurrently(
        database.spark, outputs, lambda name: database.replace(name, outputs[name])
    )

    counts = dict(row_counts({"delivered": validated_df, **written_tables}).collect())
    if counts.pop("delivered") != sum(counts.values()):
        raise ReconciliationError(
            f"the stored rows don't add up to the delivered lines: {counts}"
        )
    return _get_line_outcomes(validated_df)


def export_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite one CSV folder per portfolio table and return the tables read back from CSV."""

    def export_table(table: str) -> DataFrame:
        df = tables[table]
        schema = layouts.EXPORT_SCHEMAS[table]
        renamed_df = df.withColumnsRenamed(layouts.EXPORT_COLUMN_MAPPING)
        write_csv(layouts.conform_to_schema(renamed_df, schema), f"{folder}/{table}")
        return read_csv(df.sparkSession, f"{folder}/{table}", schema)

    return run_concurrently(
        next(iter(tables.values())).sparkSession, tables, export_table
    )


def import_tables(database: Database, folder: str) -> dict[str, DataFrame]:
    """Overwrite the four typed tables from a folder written by `export_tables`.

    Unlike `load_exports`, this accepts multiline fields and fails on any malformed value.
    """

    def load_table(table: str) -> DataFrame:
        df = read_csv(
            database.spark, f"{folder}/{table}", layouts.EXPORT_SCHEMAS[table]
        )
        return database.replace(table, df)

    return run_concurrently(database.spark, layouts.EXPORT_SCHEMAS, load_table)


def compute_export_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column control totals that downstream consumers can use to verify an export."""

    def sum_as_money(column: Column) -> Column:
        return F.sum(column).cast(layouts.MONEY_TOTAL)

    metrics = {
        "text_length": metric_for_type(
            StringType, lambda column: F.sum(F.length(column))
        ),
        "total": metric_for_type(NumericType, sum_as_money),
        "first_date": metric_for_type(DateType, F.min),
        "last_date": metric_for_type(DateType, F.max),
    }
    profiles = {
        table: compute_column_metrics(df, **metrics) for table, df in tables.items()
    }
    return union_with_label("table_name", profiles)
