"""Governance scans and drift monitoring for a stored customer report. No source tables are read."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loanloom.functions.numbers import ratio
from loanloom.operators.ordering import with_running_totals
from loanloom.operators.profile import compute_column_metrics, columns_of_type
from loanloom.operators.reshape import union_with_label, union_all
from loanloom.reports.customers import filter_customer_segment
from loanloom.reports.governance import profile_report, scan_report
from loanloom.reports.insights import report_insights
from loanloom.session import run_concurrently
from loanloom.sources.catalog import Database

# Each scan takes the report DataFrame and its SQL table identifier.
SCANS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "profile": lambda report, _: profile_report(report),
    "quality": lambda report, _: scan_report(report),
    "insights": report_insights,
    "segment": lambda report, _: filter_customer_segment(report, "Good", "Retirement"),
}

_VERSION_LABELS = ("old", "new")
# Six decimal places remove floating-point noise from averages; no stored metric needs more.
_NUMERIC_COMPARISON_TYPE = "decimal(38,6)"


def run_and_save_scans(
    database: Database, report_table: str, scans: Iterable[str] = tuple(SCANS)
) -> dict[str, DataFrame]:
    """Run scans on a report table and save each result as the table `<report_table>_<scan>`."""

    def save_scan(scan: str) -> DataFrame:
        results = SCANS[scan](
            database.read(report_table), database.identifier(report_table)
        )
        return database.replace(f"{report_table}_{scan}", results)

    return run_concurrently(database.spark, scans, save_scan)


def _value_counts(df: DataFrame, columns: list[str], data_type: str) -> DataFrame:
    """Count each non-null `value` per `column_name` in the `old` and `new` versions."""
    typed_df = df.select("edition", *[F.col(name).cast(data_type) for name in columns])
    return (
        typed_df.unpivot("edition", columns, "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(
            *[
                F.count_if(F.col("edition") == name).alias(name)
                for name in _VERSION_LABELS
            ]
        )
    )


def _abs_proportion_diff(old_column: str, new_column: str) -> Column:
    return F.abs(
        ratio(F.col(old_column), F.col("old_values"))
        - ratio(F.col(new_column), F.col("new_values"))
    )


def column_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return per-column non-null counts, null counts and exact `drift` (0 to 1) for two versions.

    Drift is the Kolmogorov-Smirnov distance between the non-null values for numeric columns, and
    the total variation distance otherwise. It is null if either version has no non-null values.
    """
    versions = dict(zip(_VERSION_LABELS, (old_df, new_df)))
    metrics = {
        "values": F.col("row_count") - F.col("null_count"),
        "nulls": F.col("null_count"),
    }
    pivot_columns = [
        F.max(F.when(F.col("edition") == version, metric)).alias(f"{version}_{name}")
        for name, metric in metrics.items()
        for version in _VERSION_LABELS
    ]
    totals = union_with_label(
        "edition", {name: compute_column_metrics(df) for name, df in versions.items()}
    )
    totals = totals.groupBy("column_name").agg(*pivot_columns)
    broadcast_totals = F.broadcast(totals)

    combined_df = union_with_label("edition", versions)
    numeric_columns = columns_of_type(new_df, NumericType)
    drift_dfs = []
    if numeric_columns:
        counts = _value_counts(combined_df, numeric_columns, _NUMERIC_COMPARISON_TYPE)
        cumulative_columns = {
            f"{version}_reached": F.col(version) for version in _VERSION_LABELS
        }
        cumulative_counts = with_running_totals(
            counts, ["column_name"], ["value"], **cumulative_columns
        )
        cumulative_counts = cumulative_counts.join(broadcast_totals, "column_name")
        drift_dfs.append(
            cumulative_counts.groupBy("column_name").agg(
                F.max(_abs_proportion_diff(*cumulative_columns)).alias("drift")
            )
        )
    if non_numeric_columns := [
        name for name in new_df.columns if name not in numeric_columns
    ]:
        counts = _value_counts(combined_df, non_numeric_columns, "string").join(
            broadcast_totals, "column_name"
        )
        drift_dfs.append(
            counts.groupBy("column_name").agg(
                (F.sum(_abs_proportion_diff(*_VERSION_LABELS)) / 2).alias("drift")
            )
        )
    return totals.join(union_all(drift_dfs), "column_name", "left")


def monitor_report(database: Database, old_report: str, new_report: str) -> DataFrame:
    """Save all scans of the new report, and its drift from the old one as `<new_report>_drift`."""

    def save_drift() -> DataFrame:
        drift = column_drift(database.read(old_report), database.read(new_report))
        return database.replace(f"{new_report}_drift", drift)

    jobs = [save_drift, lambda: run_and_save_scans(database, new_report)]
    return run_concurrently(database.spark, jobs, lambda job: job())[save_drift]
