"""Ingestion tests. All data is synthetic, and several lines are intentionally malformed."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.ingest.customers import extend_customer_history, upsert_customers
from loanloom.ingest.exports import QUARANTINE_TABLE, export_tables, load_exports
from loanloom.ingest.legacy import load_legacy_warehouse
from loanloom.ingest.repayments import merge_repayments
from loanloom.sources.tables import read_table, read_tables
from loanloom.sources.versions import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_delivery,
    make_dataframe,
    to_sorted_tuples,
)


def test_legacy_load_keeps_every_csv_record(spark, database, tmp_path):
    (tmp_path / "loan_repayments_july.csv").write_text(
        "repayment_id,loan_id\n"
        "r1,a1,13/45/2025,10.005,n/a,Paid ,7,extra\n"
        "\n"
        'r2,\\N,"x\n'
        "repayment_id,loan_id\n"
    )
    for _ in range(2):
        tables = load_legacy_warehouse(spark, str(tmp_path), database.name)
    assert to_sorted_tuples(tables["loan_repayments"]) == [
        ("r1", "a1", "13/45/2025", Decimal("10.01"), None, "Paid ", 7),
        ("r2", None, '"x', None, None, None, None),
        ("repayment_id", "loan_id", None, None, None, None, None),
    ]
    assert database.tables() == sorted(layouts.LEGACY_SCHEMAS)
    assert not [
        view for view in spark.catalog.listTables() if view.name.startswith("staging")
    ]


def test_empty_input_directory_raises_and_leaves_warehouse_unchanged(
    spark, database, tmp_path
):
    database.replace("customers", spark.range(3))
    with pytest.raises(FileNotFoundError):
        load_legacy_warehouse(spark, str(tmp_path), database.name)
    assert database.read("customers").count() == 3


def test_export_load_reports_first_rejection_reason_and_overwrites_tables(
    spark, database
):
    lines = make_delivery(
        "marketing_costs",
        'p1,"Mail, ""paper""",Auto,9.995',
        'p2,"Mail,Auto,1',
        "p3,Mail,Auto",
        ",Mail,Auto,$1",
        'p5,"",,1',
        "",
    )
    for _ in range(2):
        outcomes = load_exports(
            make_dataframe(spark, "export_csv_lines", lines), database
        )
    assert to_sorted_tuples(outcomes.drop("file_name", "table_name")) == [
        (2, "loaded", None, "p1", Decimal("10.00")),
        (3, "malformed", None, None, None),
        (4, "malformed", None, None, None),
        (5, "bad_value", "cost_per_lead", None, None),
        (6, "missing_value", "channel", None, None),
    ]
    assert to_sorted_tuples(database.read("marketing_costs")) == [
        ("p1", 'Mail, "paper"', "Auto", 10)
    ]
    quarantined = to_sorted_tuples(
        database.read(QUARANTINE_TABLE).select("line_no", "line")
    )
    assert quarantined == [(row["line_no"], row["line"]) for row in lines[2:6]]


def test_export_round_trip_only_converts_empty_strings_to_null(spark, messy, tmp_path):
    tables = read_tables(spark, messy, layouts.PORTFOLIO_SCHEMAS)
    for name, exported in export_tables(tables, str(tmp_path)).items():
        assert exported.columns == layouts.EXPORT_SCHEMAS[name].names
        assert_same_rows(exported, tables[name].replace("", None))


def test_upsert_keeps_latest_customer_record_and_quarantines_invalid_lines(
    spark, tmp_path
):
    existing_rows = [
        {"customer_id": key, "first_name": "Old"} for key in ("c1", "c1", "c2", None)
    ]
    lines = [
        *make_delivery(
            "customers", "c1,Later,,,,,2025-01-01,", "c2,Undated,,,,,,", day=2
        ),
        *make_delivery(
            "customers", "c1,Earlier,,,,,2025-01-01,", "c3,New,,,,,2025-01-01,"
        ),
    ]
    inputs = make_dataframe(spark, "customers", existing_rows), make_dataframe(
        spark, "export_csv_lines", lines
    )
    first_run = upsert_customers(*inputs, str(tmp_path))
    assert to_sorted_tuples(
        first_run.select("customer_id", "first_name", "action")
    ) == [
        ("c1", "Later", "replaced"),
        ("c2", "Old", "kept"),
        ("c3", "New", "inserted"),
        (None, "Old", "kept"),
    ]
    assert_same_rows(
        upsert_customers(*inputs, str(tmp_path)).drop("action"),
        first_run.drop("action"),
    )
    quarantine = VersionedTable(spark, f"{tmp_path}/quarantine").latest()
    reasons = quarantine.select("line", "bad_column")
    assert to_sorted_tuples(reasons) == [("c2,Undated,,,,,,", "creation_date")]


def test_late_arriving_record_splits_validity_period(spark, tmp_path):
    for day, name in [(1, "Ann"), (3, "Ann"), (2, "Anna"), (3, "Ann")]:
        lines = make_delivery("customers", f"c1,{name},,,,,2025-01-01,", day=day)
        history = extend_customer_history(
            make_dataframe(spark, "export_csv_lines", lines), str(tmp_path)
        )
    periods = history.select(
        "version_no", "first_name", F.day("valid_from"), F.day("valid_to")
    )
    assert to_sorted_tuples(periods) == [
        (1, "Ann", 1, 2),
        (2, "Anna", 2, 3),
        (3, "Ann", 3, None),
    ]
    assert history.first().registration_date == date(2025, 1, 1)


def test_change_log_merge_handles_out_of_order_and_replayed_batches(
    spark, messy, tmp_path
):
    repayments = read_table(spark, messy, "loan_repayments")
    change_log = read_table(spark, messy, "repayment_changes")
    is_recent = F.col("changed_at") > "2025-08-10"
    for batch_filter in (is_recent, ~is_recent, ~is_recent):
        merged = merge_repayments(
            repayments, change_log.filter(batch_filter), str(tmp_path)
        )
    assert_matches_sql(merged, "repayment_merge", messy)
