"""Render the delinquency results as a text report with one section per product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.text import concat_for_display
from loanloom.operators.reshape import union_all
from loanloom.policy import CURRENT
from loanloom.reports.delinquency import TOP_RANKS, TOP_CUSTOMERS, rank_columns

TITLE = "Delinquency Rates by Product Type:"


def _format_customer_line(slot: int) -> Column:
    name, customer_id, days_past_due = map(F.col, rank_columns(slot).values())
    details = concat_for_display(
        " (Customer ID: ", customer_id, ", ", days_past_due, " days past due)"
    )
    return F.when(
        customer_id.isNotNull(), concat_for_display(f"    {slot}. ", name, details)
    )


def report_lines(results: DataFrame) -> DataFrame:
    """Format the wide delinquency results as `line` and `line_no` rows for each product section."""
    product = F.col("product_type")
    bucket = F.col("delinquency_bucket")
    product_window = Window.partitionBy(product)
    is_first_bucket = bucket == F.min(bucket).over(product_window)
    rate = F.regexp_replace(
        F.col("delinquency_rate").cast("decimal(5,2)").cast("string"), "0$", ""
    )
    lines = F.array(
        F.when(is_first_bucket, product),
        F.when(is_first_bucket, F.repeat(F.lit("-"), F.length(product))),
        concat_for_display(bucket, ": ", rate, "%"),
        F.when(bucket != CURRENT, f"  Top {TOP_CUSTOMERS} delinquent customers:"),
        *map(_format_customer_line, TOP_RANKS),
    )
    line_no = F.row_number().over(product_window.orderBy(bucket, "position"))
    return (
        results.select(product, bucket, lines.alias("lines"))
        .select(product, bucket, F.posexplode("lines").alias("position", "line"))
        .filter(F.col("line").isNotNull())
        .select(product, line_no.alias("line_no"), "line")
    )


def write_report_text(lines: DataFrame, folder: str) -> None:
    """Overwrite `folder` with the text report, whose part files must be read in filename order."""
    heading = F.posexplode(F.lit([TITLE, "=" * len(TITLE)])).alias("line_no", "line")
    title = lines.sparkSession.range(1, numPartitions=1).select(heading)
    blank_lines = lines.filter(F.col("line_no") == 1).withColumns(
        {"line_no": F.lit(0), "line": F.lit("")}
    )
    ordered = union_all([lines, blank_lines, title]).orderBy(
        F.asc_nulls_first("product_type"), "line_no"
    )
    ordered.select("line").write.mode("overwrite").text(folder)
