"""Evaluate the models on held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanloom.models import (
    early_warning,
    forecast,
    origination,
    product_text,
    queries,
    segments,
)
from loanloom.models.scorecard import fit_scorecard
from loanloom.sources.tables import LoanTables, read_book, read_loans
from loanloom.sql_checks import load_statement
from tests.support import assert_same_rows, make_dataframe, run_sql, to_sorted_tuples


def area_under_curve(scores, label: str) -> float:
    labelled = scores.dropna()
    is_positive = labelled[label].astype(bool)
    mean_rank = labelled.probability.rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


@pytest.mark.parametrize(
    "query, label, size, least_area, most_bias",
    [
        (queries.approval_model, "approved", "sf0.01", 0.58, 0.05),
        (queries.approval_model, "approved", "sf0.1", 0.65, 0.03),
        (queries.default_risk_model, "defaulted", "sf0.01", 0.57, 0.05),
        (queries.default_risk_model, "defaulted", "sf0.1", 0.72, 0.03),
        (queries.next_instalment_model, "overdue", "sf0.01", 0.66, 0.05),
    ],
)
def test_scores_meet_auc_and_calibration_thresholds(
    spark, data_dir, query, label, size, least_area, most_bias
):
    scores = query(spark, str(data_dir / size)).toPandas()
    labelled = scores.dropna()
    assert area_under_curve(scores, label) >= least_area
    assert (
        abs(labelled.probability.mean() - labelled[label].astype(float).mean())
        <= most_bias
    )


@pytest.mark.parametrize(
    "query, cases",
    [
        (queries.approval_model, "approval_cases"),
        (queries.default_risk_model, "default_cases"),
        (queries.next_instalment_model, "instalment_cases"),
        (queries.borrower_segments, "borrower_figures"),
        (queries.description_product_model, "unseen_descriptions"),
        (queries.collections_forecast, "actual_collections"),
    ],
)
def test_each_case_in_messy_data_is_scored_exactly_once(spark, messy, query, cases):
    result = query(spark, messy).toArrow()
    *case_cols, prediction_col = result.column_names
    assert_same_rows(result.select(case_cols), run_sql(messy, load_statement(cases)))
    assert len(result) > 0 and result[prediction_col].null_count == 0
    if prediction_col in ("probability", "forecast"):
        upper_bound = 1 if prediction_col == "probability" else 1e15
        assert all(
            0 <= value <= upper_bound for value in result[prediction_col].to_pylist()
        )


def update_where(df, condition, **updates):
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    ).repartition(3)


def test_approval_scores_have_no_label_leakage(spark, sample):
    book = read_book(spark, sample)
    cutoff = date(2025, 1, 1)
    masked_applications = update_where(
        book.applications,
        F.col("application_date") >= cutoff,
        application_status="Pending",
        approval_date=None,
        disbursement_date=None,
    )
    scores = [
        origination.approval_scores(book.customers, df, cutoff)
        for df in (book.applications, masked_applications)
    ]
    assert_same_rows(*(result.drop("approved") for result in scores))


def test_default_scores_ignore_repayments_of_scored_loans(spark, sample):
    book = read_book(spark, sample)
    period = (date(2024, 7, 1), date(2024, 12, 31))
    scores = origination.default_scores(book, *period)
    other_repayments = book.repayments.join(
        scores.selectExpr("application_id AS loan_id"), "loan_id", "anti"
    )
    masked_scores = origination.default_scores(
        LoanTables(book.customers, book.applications, other_repayments), *period
    )
    assert_same_rows(masked_scores.drop("defaulted"), scores.drop("defaulted"))


def test_instalment_scores_ignore_current_and_future_outcomes(spark, sample):
    repayments = read_loans(spark, sample)[1]
    due_date = F.col("repayment_date")
    perturbed = update_where(repayments, due_date >= "2025-05-15", days_past_due=99)
    cutoff = date(2025, 4, 1)
    scores = [
        early_warning.score_next_instalments(df, cutoff)
        for df in (repayments, perturbed)
    ]
    assert_same_rows(
        *(result.where(due_date <= "2025-05-15").drop("overdue") for result in scores)
    )


def test_scorecard_recovers_event_rates_of_large_groups_with_identical_features(spark):
    train_df = spark.range(1_000_000).selectExpr(
        "id % 10 = 0 AS risky", "id div 10 % 100 < if(id % 10 = 0, 60, 5) AS outcome"
    )
    scorecard = fit_scorecard(train_df, "outcome", ["risky"])
    scores = train_df.select("risky", F.round(scorecard.probability(), 3)).distinct()
    assert to_sorted_tuples(scores) == [(False, 0.05), (True, 0.6)]


def test_single_class_training_data_gives_constant_score(spark):
    train_df = spark.createDataFrame([(True, 1.0), (True, 2.0)], ["outcome", "size"])
    scorecard = fit_scorecard(train_df, "outcome", ["size"])
    assert to_sorted_tuples(train_df.select(scorecard.probability())) == [
        (0.75,),
        (0.75,),
    ]


def test_approval_scores_distinguish_high_cardinality_channels(spark):
    def make_applications(channel: int, day: str, total: int, approvals: int):
        common_fields = {
            "application_channel": f"channel {channel}",
            "application_date": day,
        }
        statuses = ["Approved"] * approvals + ["Rejected"] * (total - approvals)
        return [
            {
                "application_id": f"{channel}/{day}/{i}",
                "application_status": status,
                **common_fields,
            }
            for i, status in enumerate(statuses)
        ]

    rows = [
        row
        for channel in range(38)
        for row in make_applications(channel, "2024-01-01", 400, 200)
    ]
    for channel, approvals in ((38, 15), (39, 270)):
        rows += make_applications(
            channel, "2024-01-01", 300, approvals
        ) + make_applications(channel, "2025-02-01", 1, 0)
    tables = make_dataframe(spark, "customers", []), make_dataframe(
        spark, "loan_applications", rows
    )
    scores = to_sorted_tuples(origination.approval_scores(*tables, date(2025, 1, 1)))
    assert [score for *_, score in scores] == pytest.approx([0.05, 0.9], abs=0.04)


def test_segments_are_compact_and_independent_of_partitioning(spark, sample):
    result = queries.borrower_segments(spark, sample).toArrow()
    pdf = result.to_pandas()
    features = np.c_[
        np.log(pdf.loans), np.log(pdf.amount.astype(float)), pdf.late_share
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.4 * (features**2).sum()
    )
    repartitioned = [table.repartition(5) for table in read_loans(spark, sample)]
    assert_same_rows(segments.segment_borrowers(*repartitioned), result)


def test_identical_borrowers_share_one_segment(spark):
    loan = {"loan_amount": 7, "application_status": "Approved"}
    rows = [{"customer_id": key, **loan} for key in "abc"]
    tables = make_dataframe(spark, "loan_applications", rows), make_dataframe(
        spark, "loan_repayments", []
    )
    assert to_sorted_tuples(segments.segment_borrowers(*tables)) == [
        (key, 1, 7, 0.0, 0) for key in "abc"
    ]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_product_classifier_meets_accuracy_threshold(spark, data_dir, size):
    predictions = queries.description_product_model(
        spark, str(data_dir / size)
    ).toPandas()
    labelled = predictions.dropna(subset="product_type")
    assert (labelled.product_type == labelled.predicted_product).mean() >= 0.74


def test_product_classifier_ignores_case_and_does_not_truncate_descriptions(spark):
    rows = [
        {
            "application_date": "2024-01-01",
            "product_type": "Auto",
            "description": "a car",
        },
        {
            "application_date": "2024-01-01",
            "product_type": "Home",
            "description": "a house",
        },
        {"application_id": "a1", "description": "filler " * 5000 + "\n\tHOUSE"},
        {"application_id": "a2", "description": "Car!"},
    ]
    applications = make_dataframe(spark, "loan_applications", rows)
    predictions = product_text.predict_products(applications, date(2025, 1, 1))
    assert to_sorted_tuples(predictions) == [("a1", None, "Home"), ("a2", None, "Auto")]


def test_product_classifier_handles_many_classes_and_large_vocabulary(spark):
    def make_application(day: str, product: str, text: str) -> dict:
        return {"application_date": day, "product_type": product, "description": text}

    common_words = " ".join(f"common{i}" for i in range(40_000))
    rows = [make_application("2024-01-01", "Wordy", common_words)] * 2
    for day in ("2024-01-01", "2025-06-01"):
        rows += [
            make_application(day, f"Product {i}", f"for rare{i}") for i in range(150)
        ]
    rows.append(make_application("2025-06-01", "Wordy", "nothing known"))
    applications = make_dataframe(spark, "loan_applications", rows)
    predictions = to_sorted_tuples(
        product_text.predict_products(applications, date(2025, 1, 1))
    )
    assert len(predictions) == 151 and all(
        actual == predicted for _, actual, predicted in predictions
    )


@pytest.mark.parametrize("size, most_error", [("sf0.01", 0.2), ("sf0.1", 0.1)])
def test_forecast_error_is_within_tolerance(spark, data_dir, size, most_error):
    pdf = queries.collections_forecast(spark, str(data_dir / size)).toPandas()
    actual = pdf.actual.astype(float)
    assert (pdf.forecast - actual).abs().sum() <= most_error * actual.sum()


def test_forecast_ignores_data_after_cutoff(spark, sample):
    applications, repayments = read_loans(spark, sample)
    cutoff = date(2025, 3, 31)
    masked_tables = (
        update_where(
            applications, F.col("disbursement_date") > cutoff, loan_amount=None
        ),
        repayments.where(F.col("repayment_date") <= cutoff),
    )
    full_tables = applications, repayments
    results = [
        forecast.forecast_collections(*tables, cutoff)
        for tables in (full_tables, masked_tables)
    ]
    assert_same_rows(*(result.drop("actual") for result in results))
