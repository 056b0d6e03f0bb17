"""Parse raw CSV lines into typed records, for both the legacy and export dialects."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.functions.parsing import (
    parse,
    parse_unquoted_field,
    quoted_value,
    split_plain,
    split_quoted,
)
from loanloom.operators.reshape import with_columns_computed_once, union_with_label
from loanloom.sources.deliveries import data_lines

LOADED = "loaded"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
MISSING_VALUE = "missing_value"
QUARANTINE_COLUMNS = (*layouts.DELIVERED_LINES.names, "outcome", "bad_column")


def _with_fields(
    lines_df: DataFrame, tables: Sequence[str], split_fn: Callable[[Column], Column]
) -> DataFrame:
    filtered_df = lines_df.filter(F.col("table_name").isin(*tables))
    return with_columns_computed_once(filtered_df, fields=split_fn(F.col("line")))


def parse_legacy_records(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse one table's data lines, adding `field_count` and the legacy schema's columns.

    The legacy warehouse never rejects a row: extra fields are dropped, and missing or unparseable
    ones become null.
    """
    parsed_columns = [
        parse(parse_unquoted_field(F.get("fields", position)), field.dataType).alias(
            field.name
        )
        for position, field in enumerate(layouts.LEGACY_SCHEMAS[table])
    ]
    split_df = _with_fields(lines_df, [table], split_plain)
    return split_df.select(
        *lines_df.columns, F.size("fields").alias("field_count"), *parsed_columns
    )


def _when_table(table: str, value: Column) -> Column:
    return F.when(F.col("table_name") == table, value)


def _parse_record(table: str, raw_values: Sequence[Column]) -> Column:
    field_values = zip(layouts.EXPORT_SCHEMAS[table], raw_values)
    return F.struct(
        *[parse(raw, field.dataType).alias(field.name) for field, raw in field_values]
    )


def _validate_record(table: str, raw_values: Sequence[Column]) -> Column:
    schema = layouts.EXPORT_SCHEMAS[table]
    record = F.col(table)
    cast_fields = [
        (f.name, raw)
        for f, raw in zip(schema, raw_values)
        if f.dataType != layouts.TEXT
    ]
    first_invalid = F.coalesce(
        *[
            F.when(record[name].isNull() & raw.isNotNull(), name)
            for name, raw in cast_fields
        ]
    )
    first_missing = F.coalesce(
        *[F.when(record[n].isNull(), n) for n in layouts.EXPORT_REQUIRED_COLUMNS[table]]
    )
    is_well_formed = F.size("fields").eqNullSafe(len(schema))
    outcome = (
        F.when(~is_well_formed, MALFORMED)
        .when(first_invalid.isNotNull(), BAD_VALUE)
        .when(first_missing.isNotNull(), MISSING_VALUE)
        .otherwise(LOADED)
    )
    bad_column = F.when(is_well_formed, F.coalesce(first_invalid, first_missing))
    return F.struct(outcome.alias("outcome"), bad_column.alias("bad_column"))


def validate_export_lines(lines_df: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Parse and validate the data lines of several tables in one pass.

    Adds `outcome`, the first `bad_column`, and one struct column per table that holds the typed
    record for that table's lines. The outcome is the first that applies: MALFORMED (invalid quoting
    or field count), BAD_VALUE (failed cast), MISSING_VALUE (null required column), or LOADED.
    """
    positions = range(max(len(layouts.EXPORT_SCHEMAS[table]) for table in tables))
    field_columns = {f"field_{i}": F.get("fields", i) for i in positions}
    text_columns = {f"text_{i}": quoted_value(F.col(f"field_{i}")) for i in positions}
    split_df = _with_fields(lines_df, tables, split_quoted).withColumns(field_columns)
    raw_values = [F.col(name) for name in text_columns]
    record_columns = {
        table: _when_table(table, _parse_record(table, raw_values)) for table in tables
    }
    validation_result = F.coalesce(
        *[_when_table(table, _validate_record(table, raw_values)) for table in tables]
    )
    parsed_df = with_columns_computed_once(
        with_columns_computed_once(split_df, **text_columns), **record_columns
    )
    return parsed_df.select(
        *lines_df.columns, F.inline(F.array(validation_result)), *tables
    )


def parse_export_records(lines_df: DataFrame, table: str) -> DataFrame:
    """Run `validate_export_lines` for one table and flatten its record struct into columns."""
    return (
        validate_export_lines(lines_df, [table]).select("*", f"{table}.*").drop(table)
    )


def union_application_layouts(
    legacy_lines_df: DataFrame, export_lines_df: DataFrame
) -> DataFrame:
    """Parse the well-formed application lines of both dialects and union them by column name."""
    table = "loan_applications"
    date_columns = [
        field.name for field in layouts.APPLICATIONS if field.dataType == layouts.DATE
    ]
    legacy_df = (
        parse_legacy_records(data_lines(legacy_lines_df), table)
        .filter(F.col("field_count") == len(layouts.LEGACY_SCHEMAS[table]))
        .withColumns({name: parse(F.col(name), layouts.DATE) for name in date_columns})
    )
    export_df = parse_export_records(data_lines(export_lines_df), table).filter(
        F.col("outcome") != MALFORMED
    )
    combined_df = union_with_label("source", {"legacy": legacy_df, "export": export_df})
    return combined_df.select(
        "source", "file_name", "line_no", *layouts.APPLICATIONS.names
    )
