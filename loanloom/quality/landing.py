"""Audit legacy landing files before ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.functions.dates import utc_minute_label
from loanloom.functions.parsing import split_plain


def _value_for_table(values_by_table: dict[str, object]) -> Column:
    table = F.col("table_name")
    return F.coalesce(
        *[F.when(table == name, value) for name, value in values_by_table.items()]
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Validate each file's header and count its empty, malformed and duplicate lines."""
    expected_header = _value_for_table(
        {
            name: ",".join(schema.names)
            for name, schema in layouts.LEGACY_SCHEMAS.items()
        }
    )
    expected_field_count = _value_for_table(
        {name: len(schema) for name, schema in layouts.LEGACY_SCHEMAS.items()}
    )
    line = F.col("line")
    is_after_header = F.col("line_no") > 1
    is_data = is_after_header & (line != "")
    has_wrong_field_count = ~F.size(split_plain(line)).eqNullSafe(expected_field_count)

    # Group by line content first to count duplicates and distribute large files across all tasks.
    line_stats_df = lines_df.groupBy("file_name", "line").agg(
        F.min("delivered_at").alias("delivered_at"),
        F.bool_or((F.col("line_no") == 1) & line.eqNullSafe(expected_header)).alias(
            "header_ok"
        ),
        F.count_if(is_after_header & (line == "")).alias("empty_lines"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & has_wrong_field_count).alias("wrong_field_count"),
    )
    return line_stats_df.groupBy("file_name").agg(
        utc_minute_label(F.min("delivered_at")).alias("delivery_label"),
        F.bool_or("header_ok").alias("header_ok"),
        *[
            F.sum(name).alias(name)
            for name in ("empty_lines", "data_lines", "wrong_field_count")
        ],
        (F.sum("data_lines") - F.count_if(F.col("data_lines") > 0)).alias(
            "repeated_lines"
        ),
    )
