"""Query entry points for data quality checks on a data directory. All writes go to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom import layouts, policy
from loanloom.quality import (
    cleanse,
    constraints,
    landing,
    profiling,
    relationships,
    sampling,
)
from loanloom.quality.suggestions import RANGE_PERCENTILES, suggest_rules
from loanloom.sources.catalog import (
    create_database_from_folder,
    create_scratch_database,
)
from loanloom.sources.deliveries import read_deliveries
from loanloom.sources.tables import read_loans, read_table, read_tables

_VALIDATION_START_DATE = date(2025, 1, 1)
_DATE_COLUMN_BY_TABLE = {
    "customers": "registration_date",
    "loan_applications": "application_date",
    "loan_repayments": "repayment_date",
}


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column declared NOT NULL."""
    return constraints.check_not_null(
        read_tables(spark, data_dir, layouts.PORTFOLIO_SCHEMAS)
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, distinguishing exact duplicates from conflicting versions."""
    return constraints.check_primary_keys(
        read_tables(spark, data_dir, layouts.PORTFOLIO_SCHEMAS)
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan customer and loan ids, with the total amount for each."""
    return constraints.check_foreign_keys(
        read_tables(spark, data_dir, layouts.LOAN_BOOK_SCHEMAS)
    )


def business_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures for the lender's allowed-value, range and date rules."""
    return constraints.check_business_rules(*read_loans(spark, data_dir))


def quality_rule_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rules from rows dated before 2025 and count the remaining rows that fail each."""
    baseline_filters = {
        table: F.col(column) < _VALIDATION_START_DATE
        for table, column in _DATE_COLUMN_BY_TABLE.items()
    }
    results_df = suggest_rules(
        create_database_from_folder(spark, data_dir, baseline_filters), baseline_filters
    )
    return results_df.withColumns(
        {bound: F.col(bound).cast("decimal(12,2)") for bound in RANGE_PERCENTILES}
    )


def key_relationship_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find string columns that share values across tables and flag likely foreign keys."""
    return relationships.find_column_relationships(
        read_tables(spark, data_dir, layouts.PORTFOLIO_SCHEMAS)
    )


def portfolio_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the main tables in one scan each, with approximate distinct counts and medians."""
    return profiling.approximate_profile(
        read_tables(spark, data_dir, layouts.LOAN_BOOK_SCHEMAS)
    )


def text_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each string column in the main tables."""
    return profiling.top_text_values(
        read_tables(spark, data_dir, layouts.LOAN_BOOK_SCHEMAS)
    )


def heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed join keys: loan and customer ids in more than 1% of their table's rows."""
    applications, repayments = read_loans(spark, data_dir)
    hot_loan_ids_df = profiling.find_heavy_hitters(repayments, "loan_id")
    return hot_loan_ids_df.unionByName(
        profiling.find_heavy_hitters(applications, "customer_id")
    )


def status_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each spelling in the two status columns and which literal filters would miss it."""
    applications, repayments = read_loans(spark, data_dir)
    application_audit_df = profiling.audit_spellings(
        applications, "application_status", policy.APPLICATION_STATUSES
    )
    payment_audit_df = profiling.audit_spellings(
        repayments, "payment_status", policy.PAYMENT_STATUSES
    )
    return application_audit_df.unionByName(payment_audit_df)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each legacy landing file's header, line counts, and malformed and duplicate lines."""
    return landing.audit_files(read_deliveries(spark, data_dir, "legacy_csv_lines"))


def repayment_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct repayment, labelled as clean or with its quarantine reason."""
    database = create_scratch_database(spark, "cleansed")
    return cleanse.cleanse_repayments(*read_loans(spark, data_dir), database)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 2% sample of applications, stratified by product and channel."""
    return sampling.draw_audit_sample(read_table(spark, data_dir, "loan_applications"))
