"""Tests comparing query results on a small synthetic portfolio with hand-calculated values."""

from datetime import date

import pytest

from loanloom.registry import all_queries
from tests.support import table_rows, to_sorted_tuples, write_tables

JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)
APPLICATIONS = table_rows(
    "application_id customer_id product_type application_channel application_status loan_amount "
    "marketing_cost application_date approval_date disbursement_date",
    (
        "a1",
        "c1",
        "Auto",
        "Web",
        "Approved",
        1200,
        50,
        "2025-01-05",
        "2025-01-07",
        "2025-04-01",
    ),
    (
        "a2",
        "c2",
        "Auto",
        "Web",
        "APPROVED",
        600,
        30,
        "2025-01-20",
        "2025-01-27",
        "2025-04-21",
    ),
    ("a3", "c2", "Home", "Web", "Rejected", 900, 20, "2025-01-31"),
    ("a4", "c3", None, None, "Pending", None, None, "2025-03-01"),
)


def scan(file_stem: str, amount: str, product_type: str) -> dict:
    content = f"Requested Amount: {amount}\r\nProduct Type: {product_type}"
    return {
        "file_path": f"{file_stem}.txt",
        "updated_at": "2025-07-01",
        "content": content,
    }


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("worked"),
        customers=table_rows(
            "customer_id life_event", ("c1", "Marriage"), ("c2",), ("c3",)
        ),
        loan_applications=APPLICATIONS,
        loan_repayments=table_rows(
            "repayment_id loan_id repayment_date amount_due amount_paid payment_status "
            "days_past_due",
            ("r1", "a1", "2025-05-01", 100, 100, "Paid", 0),
            ("r2", "a1", "2025-05-31", 100, 20, "Defaulted", 45),
            ("r3", "a2", "2025-05-21", 55, 60, "Late", 3),
            ("r4", "a2", "2025-06-21", 50, 0, "Paid", 0),
        ),
        warehouse_applications=[
            {**APPLICATIONS[0], "loan_amount": "1200.004"},
            {**APPLICATIONS[1], "application_status": "Pending"},
            APPLICATIONS[2],
        ],
        application_files=[
            scan("loan_application_a1", "$1,200.00", "AUTO"),
            scan("again/loan_application_a1", "$1,2OO.00", "Auto"),
            scan("loan_application_a2", "$600.00", "Home"),
            scan("loan_application_a3", "$90.00", "Home"),
            scan("loan_application_a9", "$1.00", "Home"),
            scan("notes", "$1.00", "Home"),
        ],
    )
    return lambda query_name: to_sorted_tuples(all_queries()[query_name](spark, folder))


def test_delinquency_cube(result):
    cube = result("delinquency_cube")
    assert len(cube) == 12
    assert [row for row in cube if row[0] in (0, 7)] == [
        (0, "Auto", "Web", "Marriage", 2, 1, 1, 80, 50.0),
        (0, "Auto", "Web", None, 2, 1, 1, 50, 50.0),
        (7, None, None, None, 4, 2, 2, 130, 50.0),
    ]


def test_vintage_default_curves(result):
    expected = [(APRIL, 0, 2, 0, 0.0), (APRIL, 1, 2, 1, 0.5), (APRIL, 2, 2, 1, 0.5)]
    assert result("vintage_default_curves") == expected


def test_portfolio_ageing(result):
    assert result("portfolio_ageing") == [
        ("Auto", "30-59 Days", 1, 1080, pytest.approx(2 / 3)),
        ("Auto", "Current", 1, 540, pytest.approx(1 / 3)),
    ]


def test_application_funnel(result):
    assert result("application_funnel") == [
        (JANUARY, "Web", 3, 2, 1, 0, pytest.approx(2 / 3), 1800, 100, 50.0, 4.5),
        (MARCH, None, 1, 0, 0, 1, None, 0, 0, None, None),
    ]


def test_schedule_reconciliation(result):
    assert result("schedule_reconciliation") == [
        ("a1", date(2025, 6, 30), "missing", 100, 0, 0),
        ("a2", date(2025, 5, 21), "amount_differs", 50, 1, 55),
        ("a2", date(2025, 6, 20), "missing", 50, 0, 0),
        ("a2", date(2025, 6, 21), "unscheduled", None, 1, 50),
    ]


def test_report_migration_parity(result):
    assert result("report_migration_parity") == [
        ("c2", None, None, None, 2, 1, 1500, "Good", 2, 0, 1500, "Good"),
        ("c3", None, None, None, 1, 0, None, "Poor", None, None, None, None),
    ]


def test_form_field_check(result):
    assert [row[1:] for row in result("form_field_check")] == [
        ("a1", None, "Auto", "unreadable"),
        ("a1", 1200, "AUTO", "match"),
        ("a2", 600, "Home", "product_differs"),
        ("a3", 90, "Home", "amount_differs"),
        ("a9", 1, "Home", "unknown_application"),
    ]


def test_key_relationship_discovery(result):
    relationships = [
        (row[1], row[3], *row[4:]) for row in result("key_relationship_discovery")
    ]
    assert relationships == [
        ("customer_id", "customer_id", 3, 3, 3, 4, 1.0, 0.75, False),
        ("application_id", "loan_id", 4, 2, 2, 4, 0.5, 0.5, False),
        ("customer_id", "customer_id", 3, 3, 3, 4, 1.0, 1.0, True),
        ("loan_id", "application_id", 2, 4, 2, 4, 1.0, 1.0, True),
    ]
