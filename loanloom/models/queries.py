"""Query entry points that run the models on a table folder.

Each model is trained on an earlier period and applied to a later one whose outcomes are already in
the extract, so the result serves as an out-of-time validation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.models import early_warning, forecast, origination, product_text, segments
from loanloom.sources.tables import read_book, read_loans, read_table


def approval_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the approval probability of each application made in 2025 or later."""
    customers_df = read_table(spark, folder, "customers")
    applications_df = read_table(spark, folder, "loan_applications")
    return origination.approval_scores(customers_df, applications_df, date(2025, 1, 1))


def default_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the 180-day default probability of loans disbursed in the second half of 2024."""
    tables = read_book(spark, folder)
    return origination.default_scores(tables, date(2024, 7, 1), date(2024, 12, 31))


def next_instalment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each instalment due from April 2025 onwards will be overdue."""
    repayments_df = read_table(spark, folder, "loan_repayments")
    return early_warning.score_next_instalments(repayments_df, date(2025, 4, 1))


def borrower_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group borrowers into five segments by loan count, amount borrowed and delinquency."""
    return segments.segment_borrowers(*read_loans(spark, folder))


def description_product_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the product from the description for recent or unlabelled applications."""
    applications_df = read_table(spark, folder, "loan_applications")
    return product_text.predict_products(applications_df, date(2025, 1, 1))


def collections_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast April to June 2025 collections per product as of 31 March, alongside the actuals."""
    return forecast.forecast_collections(
        *read_loans(spark, folder), cut_off=date(2025, 3, 31)
    )
