import math
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from uuid import UUID

import pytest

from loanloom import layouts
from loanloom.sources.tables import read_table, read_tables
from loanloom.synthetic import entities, portfolio, queries
from tests.support import (
    assert_same_rows,
    make_dataframe,
    records,
    settings,
    to_sorted_tuples,
)


def assert_matches_distribution(values, probabilities: dict) -> None:
    """Assert that `values` follows the given categorical distribution.

    Exactly the expected values must occur, each within five standard errors of its expected count.
    """
    counts = Counter(values)
    total = counts.total()
    assert set(counts) == set(probabilities)
    for value, probability in probabilities.items():
        standard_error = math.sqrt(total * probability * (1 - probability))
        assert abs(counts[value] - total * probability) <= 5 * standard_error + 1


def assert_uniform(values, choices) -> None:
    assert_matches_distribution(values, dict.fromkeys(choices, 1 / len(choices)))


def assert_distinct_uuids(rows: list[dict], column: str) -> None:
    assert len({row[column] for row in rows}) == len(rows)
    assert all(str(UUID(row[column], version=4)) == row[column] for row in rows)


def cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture
def catalogues(spark, sample):
    return read_tables(spark, sample, ("marketing_costs", "sub_products")).values()


def test_customers_match_expected_distributions(spark):
    rows = records(entities.make_customers(spark, 40_000))
    assert [row["customer_no"] for row in rows] == list(range(1, 40_001))
    assert_distinct_uuids(rows, "customer_id")
    assert all(
        row["email"].endswith("@example.com") and row["phone_number"] for row in rows
    )
    assert_matches_distribution(
        (row["life_event"] for row in rows), entities.LIFE_EVENT_PROBABILITIES
    )
    creation_dates = [row["creation_date"] for row in rows]
    assert (min(creation_dates), max(creation_dates)) == (
        date(2020, 7, 1),
        date(2025, 6, 30),
    )
    ages = [
        2025 - row["date_of_birth"].year - (row["date_of_birth"].month > 6)
        for row in rows
    ]
    assert_uniform(ages, range(18, 91))
    date_parities = [
        (row["date_of_birth"].toordinal() % 2, row["creation_date"].toordinal() % 2)
        for row in rows
    ]
    assert_uniform(date_parities, [(0, 0), (0, 1), (1, 0), (1, 1)])


def test_different_seeds_generate_different_customers(spark):
    first_df, second_df = (entities.make_customers(spark, 50, seed) for seed in (1, 2))
    assert first_df.join(second_df, "customer_id").count() == 0
    assert first_df.join(second_df, ["first_name", "date_of_birth"]).count() == 0


def test_applications_match_expected_distributions(spark, catalogues):
    marketing_costs_df, sub_products_df = catalogues
    customers_df = entities.make_customers(spark, 400_001)
    rows = records(
        entities.make_applications(
            customers_df, 400_001, marketing_costs_df, sub_products_df
        )
    )
    assert sorted(row["application_no"] for row in rows) == list(range(1, 20_002))
    assert_distinct_uuids(rows, "application_id")
    status_probabilities = {"Approved": 0.7, "Rejected": 0.2, "Pending": 0.1}
    assert_matches_distribution(
        (row["application_status"] for row in rows), status_probabilities
    )
    channels = {row.channel for row in marketing_costs_df.collect()}
    assert_uniform((row["application_channel"] for row in rows), channels)
    sub_product_counts = Counter(
        product for product, _ in to_sorted_tuples(sub_products_df)
    )
    assert_matches_distribution(
        ((row["product_type"], row["sub_product"]) for row in rows),
        {
            pair: 1 / len(sub_product_counts) / sub_product_counts[pair[0]]
            for pair in to_sorted_tuples(sub_products_df)
        },
    )
    assert_uniform(
        ((row["application_date"] - date(2024, 7, 1)).days for row in rows), range(365)
    )
    assert_uniform(
        (int(row["loan_amount"] - 1_000) // 9_901 for row in rows), range(10)
    )
    assert all(50 <= row["marketing_cost"] <= 500 for row in rows)
    for column, delays in (
        ("approval_date", range(1, 30)),
        ("disbursement_date", range(31, 45)),
    ):
        non_null_rows = [row for row in rows if row[column] is not None]
        assert non_null_rows == [
            row for row in rows if row["application_status"] == "Approved"
        ]
        assert_uniform(
            ((row[column] - row["application_date"]).days for row in non_null_rows),
            delays,
        )


def test_applications_reference_existing_customers_regardless_of_partitioning(
    spark, sample
):
    applications = queries.synth_applications(spark, sample).toArrow()
    customer_ids = {
        row.customer_id for row in read_table(spark, sample, "customers").collect()
    } - {None}
    assert len(applications) == math.ceil(len(customer_ids) / 20)
    assert set(applications["customer_id"].to_pylist()) <= customer_ids
    partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 5,
    }
    with settings(spark, partition_conf):
        assert_same_rows(queries.synth_applications(spark, sample), applications)


def test_repayments_match_expected_distributions(spark):
    terms = [
        ("2025-01-02", 5),
        ("2025-01-01", 2000),
        ("2025-01-01", 1000.02),
        ("2024-01-01", None),
    ]
    loans = [
        {
            "application_id": f"a{n}",
            "application_status": "APPROVED",
            "disbursement_date": disbursement_date,
            "loan_amount": amount,
        }
        for n in range(2_000)
        for disbursement_date, amount in terms
    ]
    rows = records(
        entities.make_repayments(make_dataframe(spark, "loan_applications", loans))
    )
    assert Counter(row["instalment_no"] for row in rows) == dict.fromkeys(
        range(1, 13), 2_000
    )
    assert_distinct_uuids(rows, "repayment_id")
    amount_due = cents(Decimal("1000.02") / 12)
    for row in rows:
        assert row["repayment_date"] == date(2025, 1, 1) + timedelta(
            days=30 * row["instalment_no"]
        )
        assert row["amount_due"] == amount_due
    status_probabilities = {"Paid": 0.8, "Late": 0.15, "Defaulted": 0.05}
    assert_matches_distribution(
        (row["payment_status"] for row in rows), status_probabilities
    )
    expected_by_status = {
        "Paid": ([amount_due], [0]),
        "Late": ([amount_due, cents(amount_due / 2)], range(1, 30)),
        "Defaulted": ([0], range(30, 90)),
    }
    for status, (amounts, days) in expected_by_status.items():
        status_rows = [row for row in rows if row["payment_status"] == status]
        assert_uniform((row["amount_paid"] for row in status_rows), amounts)
        assert_uniform((row["days_past_due"] for row in status_rows), days)


def test_portfolio_passes_integrity_checks_and_is_reproducible(
    database, catalogues, tmp_path
):
    tables = portfolio.build_portfolio(
        database, str(tmp_path), *catalogues, size=1_001, seed=7
    )
    first_run = {name: df.toArrow() for name, df in tables.items()}
    approved_count = (
        first_run["loan_applications"]["application_status"]
        .to_pylist()
        .count("Approved")
    )
    assert to_sorted_tuples(portfolio.compute_integrity_metrics(tables)) == [
        ("customers", 1_001, 0, 0, 0),
        ("loan_applications", 51, 0, 0, 0),
        ("loan_repayments", 12 * approved_count, 0, 0, 0),
        ("marketing_costs", 40, 0, 0, 0),
    ]
    second_run = portfolio.build_portfolio(
        database, str(tmp_path), *catalogues, size=1_001, seed=7
    )
    for name, schema in layouts.EXPORT_SCHEMAS.items():
        assert second_run[name].schema == schema
        assert_same_rows(second_run[name], first_run[name])


def test_integrity_metrics_detect_each_violation_type(spark):
    rows_by_table = {
        "customers": [{"customer_id": "c1", "registration_date": "2025-01-01"}] * 2,
        "loan_applications": [{"application_id": "a1", "customer_id": "nobody"}],
        "loan_repayments": [],
        "marketing_costs": [],
    }
    tables = {
        name: make_dataframe(spark, name, rows_by_table[name]).withColumnsRenamed(
            layouts.EXPORT_COLUMN_MAPPING
        )
        for name in rows_by_table
    }
    assert to_sorted_tuples(portfolio.compute_integrity_metrics(tables))[:2] == [
        ("customers", 2, 1, 0, 0),
        ("loan_applications", 1, 0, 1, 6),
    ]
