"""Approval and default risk scores based on features available at application time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.lending import has_application_status, has_payment_status
from loanloom.models.scorecard import fit_scorecard, category_log_odds
from loanloom.operators.loans import approved, filter_not_null
from loanloom.operators.skew import estimate_hot_keys, lookup_join
from loanloom.policy import APPROVED, DEFAULTED, LOAN_AMOUNT_RANGE, REJECTED
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import LoanTables

NEW_CUSTOMER_DAYS = 90

_TYPICAL_AGE = 42
_APPLICATION_COLUMNS = (
    "application_date",
    "customer_id",
    "product_type",
    "application_channel",
    "loan_amount",
)
_NUMERIC_FEATURES = ("relative_amount", "age", "is_new_customer")
_CATEGORICAL_FEATURES = ("product_type", "application_channel", "life_event")


def _with_customer(
    samples_df: DataFrame, customers_df: DataFrame, applications_df: DataFrame
) -> DataFrame:
    """Left join customer attributes to each sample, deduplicating customers by id first."""
    details = F.max(F.struct("date_of_birth", "registration_date", "life_event")).alias(
        "details"
    )
    unique_customers_df = (
        customers_df.groupBy("customer_id")
        .agg(details)
        .select("customer_id", "details.*")
    )
    return lookup_join(
        samples_df,
        unique_customers_df,
        "customer_id",
        "left",
        estimate_hot_keys(applications_df, "customer_id"),
    )


def _fit_and_score(
    samples_df: DataFrame, label_col: str, is_training: Column
) -> DataFrame:
    """Fit a scorecard on the rows where `is_training` is true and score those where it is false."""
    amount = F.col("loan_amount")
    age_years = F.datediff("application_date", "date_of_birth") / 365.25
    tenure_days = F.datediff("application_date", "registration_date")
    # Out-of-range ages and amounts are data entry errors, so treat them as missing.
    features_df = samples_df.select(
        "application_id",
        label_col,
        is_training.alias("trains"),
        *_CATEGORICAL_FEATURES,
        F.when(amount.between(*LOAN_AMOUNT_RANGE), F.rint(10 * F.log(amount))).alias(
            "magnitude"
        ),
        F.when(
            age_years.between(16, 100), F.rint((age_years - _TYPICAL_AGE) / 3) / 5
        ).alias("age"),
        (tenure_days < NEW_CUSTOMER_DAYS).alias("is_new_customer"),
    )
    features_df = materialize(features_df, "features")
    encodings_df = category_log_odds(
        features_df.filter("trains"),
        label_col,
        _CATEGORICAL_FEATURES,
        usual=F.rint(F.avg("magnitude")),
    )
    for name in _CATEGORICAL_FEATURES:
        lookup_df = encodings_df.filter(F.col("category") == name)
        lookup_df = lookup_df.select(
            F.struct("level").alias("level"), F.struct("odds", "usual").alias(name)
        )
        keyed_df = features_df.withColumn(
            "level", F.struct(F.col(name).alias("level"))
        ).drop(name)
        features_df = lookup_join(keyed_df, lookup_df, "level", "left")
    relative_amount = (F.col("magnitude") - F.col("product_type.usual")) / 10
    log_odds = {name: F.col(f"{name}.odds") for name in _CATEGORICAL_FEATURES}
    features_df = features_df.withColumns(
        {"relative_amount": relative_amount, **log_odds}
    )
    scorecard = fit_scorecard(
        features_df.filter("trains"),
        label_col,
        [*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES],
    )
    return features_df.filter("NOT trains").select(
        "application_id", label_col, scorecard.probability()
    )


def approval_scores(
    customers_df: DataFrame, applications_df: DataFrame, scoring_start: date
) -> DataFrame:
    """Predict approval probabilities from `scoring_start` onwards, training on earlier decisions."""
    application_fields = F.min(
        F.when(F.col("application_date").isNotNull(), F.struct(*_APPLICATION_COLUMNS))
    )
    is_approved = F.when(
        has_application_status(APPROVED, REJECTED), has_application_status(APPROVED)
    )
    is_training = F.col("application_date") < scoring_start
    samples_df = (
        filter_not_null(applications_df, "application_id")
        .groupBy("application_id")
        .agg(application_fields.alias("form"), F.max(is_approved).alias("approved"))
        .select("application_id", "approved", "form.*")
        .filter(~is_training | (is_training & F.col("approved").isNotNull()))
    )
    return _fit_and_score(
        _with_customer(samples_df, customers_df, applications_df),
        "approved",
        is_training,
    )


def default_scores(
    tables: LoanTables, scoring_start: date, scoring_end: date, horizon_days: int = 180
) -> DataFrame:
    """Predict early default probability for loans disbursed in a period, training on older loans."""
    first_defaults_df = (
        tables.repayments.filter(has_payment_status(DEFAULTED))
        .groupBy(F.col("loan_id").alias("application_id"))
        .agg(F.min("repayment_date").alias("defaulted_on"))
    )
    is_early_default = F.datediff("defaulted_on", "disbursement_date") <= horizon_days
    samples_df = (
        approved(tables.applications, "application_id", "disbursement_date")
        .groupBy("application_id")
        .agg(F.min(F.struct("disbursement_date", *_APPLICATION_COLUMNS)).alias("loan"))
        .select("application_id", "loan.*")
        .filter(F.col("disbursement_date") <= scoring_end)
        .join(first_defaults_df, "application_id", "left")
        .withColumn("defaulted", F.coalesce(is_early_default, F.lit(False)))
    )
    is_training = F.col("disbursement_date") < scoring_start
    return _fit_and_score(
        _with_customer(samples_df, tables.customers, tables.applications),
        "defaulted",
        is_training,
    )
