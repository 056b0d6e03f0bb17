"""Deduplicate repayments and split them into clean and quarantined records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.functions.lending import has_application_status
from loanloom.functions.numbers import null_cells
from loanloom.operators.loans import filter_not_null
from loanloom.operators.reshape import union_all
from loanloom.operators.skew import estimate_hot_keys, lookup_join
from loanloom.policy import APPROVED
from loanloom.session import run_concurrently
from loanloom.sources.catalog import Database
from loanloom.sources.scratch import materialize

CLEAN = "clean"
CLEAN_TABLE = "repayments_clean"
QUARANTINE_TABLE = "repayments_quarantine"


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(layouts.REPAYMENTS.names).agg(F.count("*").alias("copies"))


def _distinct_repayments(repayments: DataFrame) -> DataFrame:
    """Deduplicate rows, count their `copies`, and flag distinct rows sharing an id as `conflicting`."""
    with_id_df = _deduplicate_with_counts(filter_not_null(repayments, "repayment_id"))
    # Detecting conflicts through `copies` lets Spark reuse one shuffle for both sides of the join.
    conflicts_df = (
        with_id_df.groupBy("repayment_id")
        .agg((F.sum("copies") > F.max("copies")).alias("conflicting"))
        .filter("conflicting")
    )
    null_id_df = _deduplicate_with_counts(
        repayments.filter(F.col("repayment_id").isNull())
    )
    return union_all(
        [lookup_join(with_id_df, conflicts_df, "repayment_id", "left"), null_id_df]
    )


def classify_repayments(applications: DataFrame, repayments: DataFrame) -> DataFrame:
    """Return each distinct repayment with its `copies` count and the first matching `verdict`."""
    loans_df = (
        filter_not_null(applications, "application_id")
        .groupBy(F.col("application_id").alias("loan_id"))
        .agg((F.count_if(has_application_status(APPROVED)) > 0).alias("approved"))
    )
    verdict = (
        F.when(
            null_cells(layouts.REQUIRED_COLUMNS["loan_repayments"]) > 0, "incomplete"
        )
        .when(F.col("conflicting"), "conflict")
        .when(F.col("approved").isNull(), "orphan")
        .when(~F.col("approved"), "not_approved")
        .otherwise(CLEAN)
    )
    hot_keys = estimate_hot_keys(repayments, "loan_id")
    joined_df = lookup_join(
        _distinct_repayments(repayments), loans_df, "loan_id", "left", hot_keys
    )
    return joined_df.select(
        *layouts.REPAYMENTS.names, "copies", verdict.alias("verdict")
    )


def cleanse_repayments(
    applications: DataFrame, repayments: DataFrame, database: Database
) -> DataFrame:
    """Overwrite the clean and quarantine tables, and return all classified repayments."""
    classified_df = materialize(
        classify_repayments(applications, repayments), "verdicts"
    )
    is_clean = F.col("verdict") == CLEAN
    outputs = {
        CLEAN_TABLE: classified_df.filter(is_clean).select(layouts.REPAYMENTS.names),
        QUARANTINE_TABLE: classified_df.filter(~is_clean),
    }
    run_concurrently(
        database.spark, outputs, lambda table: database.replace(table, outputs[table])
    )
    return classified_df
