import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.functions.draws import RowRandom
from loanloom.quality import cleanse, profiling, queries
from loanloom.quality.sampling import draw_audit_sample
from loanloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    records,
    run_sql,
    to_sorted_tuples,
)


def test_cleansing_routes_each_distinct_row_to_clean_or_quarantine_table(
    spark, database
):
    def make_repayment(repayment_id, loan_id="good", **overrides):
        defaults = dict(
            repayment_date="2025-01-01", amount_due=1, amount_paid=1, payment_status=""
        )
        return {
            "repayment_id": repayment_id,
            "loan_id": loan_id,
            **defaults,
            **overrides,
        }

    statuses = [("good", "Pending"), ("good", "APPROVED"), ("refused", None)]
    loans = [
        {"application_id": key, "application_status": status}
        for key, status in statuses
    ]
    repayments = [
        make_repayment("r1"),
        make_repayment("r1"),
        make_repayment("r2"),
        make_repayment("r2", amount_paid=None),
        make_repayment("r3", "unknown"),
        make_repayment("r4", "refused"),
        make_repayment(None),
    ]
    inputs = make_dataframe(spark, "loan_applications", loans), make_dataframe(
        spark, "loan_repayments", repayments
    )
    cleanse.cleanse_repayments(*inputs, database)
    assert to_sorted_tuples(
        database.read(cleanse.CLEAN_TABLE).select("repayment_id")
    ) == [("r1",)]
    assert to_sorted_tuples(
        database.read(cleanse.QUARANTINE_TABLE).select("repayment_id", "verdict")
    ) == [
        ("r2", "conflict"),
        ("r2", "incomplete"),
        ("r3", "orphan"),
        ("r4", "not_approved"),
        (None, "incomplete"),
    ]


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_approximate_profile_is_close_to_exact_statistics(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    data = {
        table: run_sql(input_dir, f"FROM {table}").to_pydict()
        for table in layouts.LOAN_BOOK_SCHEMAS
    }
    profile = records(queries.portfolio_profile_approx(spark, input_dir))
    assert len(profile) == 27
    for row in profile:
        raw_values = data[row["table_name"]][row["column_name"]]
        values = sorted(value for value in raw_values if value is not None)
        assert (row["row_count"], row["null_count"]) == (
            len(raw_values),
            len(raw_values) - len(values),
        )
        assert row["distinct_estimate"] == pytest.approx(len(set(values)), rel=0.03)
        data_type = layouts.LOAN_BOOK_SCHEMAS[row["table_name"]][
            row["column_name"]
        ].dataType
        if data_type in (layouts.TEXT, layouts.DATE):
            assert row["mean"] is row["median_estimate"] is row["min_value"] is None
            continue
        values = [float(value) for value in values]
        median_index = len(values) // 2
        tolerance = len(values) // 100 + 1
        assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
        assert row["mean"] == pytest.approx(sum(values) / len(values))
        assert (
            row["median_estimate"]
            in values[median_index - tolerance : median_index + tolerance]
        )


def test_finds_heavy_hitter_just_above_threshold_among_unique_keys(spark):
    row_id = F.col("id")
    key = F.when(row_id % 99 == 0, "over").when(row_id % 101 == 1, "under")
    key = key.when(row_id % 7 > 0, F.hex(row_id))
    df = spark.range(99_000, numPartitions=11).select(key.alias("loan_id"))
    assert to_sorted_tuples(profiling.find_heavy_hitters(df, "loan_id")) == [
        ("loan_id", "over", 1_000, 99_000)
    ]


def test_audit_sample_selects_lowest_hashes_per_stratum(spark, messy):
    applications = read_table(spark, messy, "loan_applications")
    columns = ("product_type", "application_channel", "application_id")
    hashed = applications.select(
        *columns, RowRandom(42, *columns).bits("audit").alias("ticket")
    )
    strata = defaultdict(set)
    for product, channel, key, row_hash in to_sorted_tuples(
        hashed.filter("application_id IS NOT NULL")
    ):
        strata[product, channel].add((row_hash, key))
    expected = [
        (*stratum, rank, len(members), key)
        for stratum, members in strata.items()
        for rank, (_, key) in enumerate(
            sorted(members)[: math.ceil(len(members) / 3)], start=1
        )
    ]
    sampled = to_sorted_tuples(draw_audit_sample(applications, one_in=3))
    assert sorted(sampled, key=str) == sorted(expected, key=str)


def test_audit_sample_of_large_stratum_is_exactly_sized_uniform_and_reproducible(spark):
    applications = spark.range(100_001).selectExpr(
        "string(id) AS application_id",
        "'Auto' AS product_type",
        "string(NULL) AS application_channel",
    )
    sampled = draw_audit_sample(applications).toArrow()
    assert sorted(sampled["draw_no"].to_pylist()) == list(range(1, 2_002))
    ids = set(sampled["application_id"].to_pylist())
    assert abs(sum(int(key) < 50_000 for key in ids) - 1_000) < 5 * math.sqrt(500)
    assert_same_rows(
        draw_audit_sample(applications.union(applications).repartition(5)), sampled
    )
    other_seed_ids = {
        row.application_id for row in draw_audit_sample(applications, seed=1).collect()
    }
    assert len(ids & other_seed_ids) < 40 + 5 * math.sqrt(40)
