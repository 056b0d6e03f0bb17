"""Checks for constraints and business rules that the source systems don't enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import layouts, policy
from loanloom.functions.lending import has_application_status, has_payment_status
from loanloom.operators.compare import row_hash
from loanloom.operators.loans import filter_not_null
from loanloom.operators.profile import compute_column_metrics, count_rule_results
from loanloom.operators.reshape import union_with_label


def check_not_null(
    tables: Mapping[str, DataFrame],
    required_columns: Mapping[str, Sequence[str]] = layouts.REQUIRED_COLUMNS,
) -> DataFrame:
    """Count the nulls in each required column; a column passes if it has none."""
    metrics = {
        name: compute_column_metrics(df.select(*required_columns[name]))
        for name, df in tables.items()
    }
    return union_with_label("table_name", metrics).withColumn(
        "passed", F.col("null_count") == 0
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate `key_value` with its row count and number of distinct `versions`.

    Versions are compared by two 64-bit row hashes, so only the hashes and the key are shuffled.
    """
    return (
        filter_not_null(df, key)
        .groupBy(F.col(key).alias("key_value"), row_hash(df), row_hash(df, F.lit(1)))
        .count()
        .groupBy("key_value")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("row_count") > 1)
    )


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate primary keys in each table."""
    violations = {
        name: find_duplicate_keys(df, layouts.PRIMARY_KEYS[name])
        for name, df in tables.items()
    }
    return union_with_label("table_name", violations)


def find_orphan_keys(
    tables: Mapping[str, DataFrame], constraint: layouts.ForeignKey
) -> DataFrame:
    """Return each child key missing from the parent table, with its row count and total amount."""
    amount = F.sum(layouts.AMOUNT_COLUMNS[constraint.child]).cast(layouts.MONEY_TOTAL)
    child_keys_df = (
        filter_not_null(tables[constraint.child], constraint.column)
        .groupBy(F.col(constraint.column).alias("missing_key"))
        .agg(F.count("*").alias("child_rows"), amount.alias("amount"))
    )
    parent_key = F.col(layouts.PRIMARY_KEYS[constraint.parent]).alias("missing_key")
    return child_keys_df.join(
        tables[constraint.parent].select(parent_key).distinct(), "missing_key", "anti"
    )


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the orphan keys for each foreign key constraint."""
    violations = {
        constraint.name: find_orphan_keys(tables, constraint)
        for constraint in layouts.FOREIGN_KEYS
    }
    return union_with_label("constraint_name", violations)


def application_rules() -> dict[str, Column]:
    """Return the application validation rules. A rule is null when it can't be evaluated."""

    def delay_days(column: str) -> Column:
        return F.datediff(column, "application_date")

    is_approved = has_application_status(policy.APPROVED)
    has_approval = F.col("approval_date").isNotNull()
    has_disbursement = F.col("disbursement_date").isNotNull()
    return {
        "application_status_known": has_application_status(
            *policy.APPLICATION_STATUSES
        ),
        "loan_amount_range": F.col("loan_amount").between(*policy.LOAN_AMOUNT_RANGE),
        "marketing_cost_range": F.col("marketing_cost").between(
            *policy.MARKETING_COST_RANGE
        ),
        "approval_delay": delay_days("approval_date").between(
            *policy.APPROVAL_DELAY_RANGE
        ),
        "disbursement_delay": delay_days("disbursement_date").between(
            *policy.DISBURSEMENT_DELAY_RANGE
        ),
        "dates_match_status": (has_approval == is_approved)
        & (has_disbursement == is_approved),
    }


def repayment_rules() -> dict[str, Column]:
    """Return the repayment validation rules. A rule is null when it can't be evaluated."""
    days_past_due = F.col("days_past_due")
    amount_due = F.col("amount_due")
    days_match_status = (
        (has_payment_status(policy.PAID) & (days_past_due == 0))
        | (
            has_payment_status(policy.LATE)
            & days_past_due.between(1, policy.DEFAULT_DAYS - 1)
        )
        | (
            has_payment_status(policy.DEFAULTED)
            & (days_past_due >= policy.DEFAULT_DAYS)
        )
    )
    has_status = F.col("payment_status").isNotNull()
    return {
        "payment_status_known": has_payment_status(*policy.PAYMENT_STATUSES),
        "paid_within_due": F.when(
            amount_due.isNotNull(), F.col("amount_paid").between(0, amount_due)
        ),
        "days_match_status": F.when(
            days_past_due.isNotNull() & has_status, days_match_status
        ),
    }


def check_business_rules(applications: DataFrame, repayments: DataFrame) -> DataFrame:
    """Count the rows that pass, fail or skip each business rule."""
    application_results_df = count_rule_results(applications, application_rules())
    return application_results_df.unionByName(
        count_rule_results(repayments, repayment_rules())
    )
