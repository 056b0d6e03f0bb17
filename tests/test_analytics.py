from datetime import date

import pytest

from loanloom.analytics import arrears, borrowers, queries, transitions
from tests.support import (
    get_final_plan,
    make_dataframe,
    records,
    run_sql,
    to_sorted_tuples,
)


def repayments(spark, columns: str, *values):
    rows = [{"loan_id": "a1", **dict(zip(columns.split(), row))} for row in values]
    return make_dataframe(spark, "loan_repayments", rows)


def test_overpayment_clears_arrears_without_carrying_credit_forward(spark):
    amounts_paid = [40, 100, 500, 90, None, 210]
    rows = [
        (date(2025, 1, day), 100, amount)
        for day, amount in enumerate(amounts_paid, start=1)
    ]
    repayments_df = repayments(spark, "repayment_date amount_due amount_paid", *rows)
    result_df = arrears.compute_running_arrears(repayments_df)
    assert [
        (amount, since and since.day)
        for *_, amount, since in to_sorted_tuples(result_df)
    ] == [
        (60, 1),
        (60, 1),
        (0, None),
        (10, 4),
        (110, 4),
        (0, None),
    ]


def test_delinquency_spells_end_at_next_on_time_date(spark):
    past_due_by_day = [(1, 5), (2, 0), (2, 40), (3, None), (4, -1), (9, 7)]
    rows = [
        (date(2025, 1, day), days_past_due) for day, days_past_due in past_due_by_day
    ]
    repayments_df = repayments(spark, "repayment_date days_past_due", *rows)
    assert to_sorted_tuples(arrears.find_delinquency_spells(repayments_df)) == [
        ("a1", date(2025, 1, 1), date(2025, 1, 2), 2, 40, date(2025, 1, 3)),
        ("a1", date(2025, 1, 9), date(2025, 1, 9), 1, 7, None),
    ]


def test_bucket_without_outgoing_transitions_retains_its_loans(spark):
    repayments_df = repayments(
        spark,
        "loan_id repayment_date days_past_due",
        ("a1", "2025-05-01", 0),
        ("a1", "2025-06-01", 0),
        ("a2", "2025-05-01", 0),
        ("a2", "2025-06-01", 95),
        ("a2", "2025-07-01", 0),
    )
    projection_df = transitions.project_buckets(repayments_df, months=2).filter(
        "expected_loans > 0"
    )
    assert to_sorted_tuples(projection_df) == [
        (0, "90+ Days", 1.0),
        (0, "Current", 1.0),
        (1, "90+ Days", 1.5),
        (1, "Current", 0.5),
        (2, "90+ Days", 1.75),
        (2, "Current", 0.25),
    ]


def test_loan_stacking_lookback_is_one_to_thirty_days(spark):
    application_dates = {
        "a1": "2025-01-01",
        "a2": "2025-01-01",
        "a3": "2025-01-31",
        "a4": "2025-02-01",
    }
    rows = [
        {
            "application_id": key,
            "customer_id": "c1",
            "application_date": day,
            "loan_amount": 10,
        }
        for key, day in application_dates.items()
    ]
    stacking_df = borrowers.detect_loan_stacking(
        make_dataframe(spark, "loan_applications", rows + rows)
    )
    metrics_df = stacking_df.drop("customer_id", "application_date")
    assert to_sorted_tuples(metrics_df) == [("a3", 2, 20, 30), ("a4", 1, 10, 1)]


def test_credit_history_only_includes_repayments_before_application_date(spark):
    application = {
        "application_id": "a1",
        "customer_id": "c1",
        "application_date": "2025-02-01",
    }
    repayments_df = repayments(
        spark,
        "repayment_date payment_status amount_paid days_past_due",
        ("2025-01-31", "late", 5, 3),
        ("2025-02-01", "Defaulted", 7, 99),
        (None, "Defaulted", 7, 99),
    )
    result_df = borrowers.compute_credit_history(
        make_dataframe(spark, "loan_applications", [application] * 2), repayments_df
    )
    assert to_sorted_tuples(result_df) == [
        ("a1", "c1", date(2025, 2, 1), 1, 1, 0, 5, 3, date(2025, 1, 31))
    ]


def test_instalment_schedule_prunes_columns_and_avoids_shuffle(spark, sample):
    plan = get_final_plan(queries.instalment_schedule(spark, sample))
    assert "Exchange" not in plan
    assert "description" not in plan


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_active_borrower_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    active_borrowers = to_sorted_tuples(
        run_sql(
            data_dir,
            """
            SELECT DISTINCT
                product_type, year(repayment_date) * 12 + month(repayment_date), customer_id
            FROM loan_repayments JOIN loan_applications ON loan_id = application_id
            WHERE lower(application_status) = 'approved' AND product_type IS NOT NULL
                AND customer_id IS NOT NULL AND repayment_date IS NOT NULL
            """,
        )
    )
    estimates = records(queries.active_borrowers_approx(spark, data_dir))
    assert len(estimates) == len({row[:2] for row in active_borrowers})
    for row in estimates:
        month = row["month"].year * 12 + row["month"].month
        for column, window_months in (("borrowers", 1), ("borrowers_12m", 12)):
            expected_customers = {
                customer
                for product, repayment_month, customer in active_borrowers
                if product == row["product_type"]
                and 0 <= month - repayment_month < window_months
            }
            assert row[column] == pytest.approx(len(expected_customers), rel=0.03)
