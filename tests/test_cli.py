import re
from itertools import groupby
from pathlib import Path

import pytest

from loanloom import layouts
from loanloom.cli import main
from loanloom.commands import COMMANDS
from loanloom.registry import all_queries
from loanloom.sources.scratch import unique_name
from tests.support import assert_matches_sql, run_sql, to_sorted_tuples, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def unregistered_database_options(location) -> list:
    """Return CLI options for a database not registered in the catalog, as in a new process."""
    return ["--database", unique_name("cli"), "--location", location]


def test_list_describes_every_query(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(all_queries())


def test_query_guide_is_up_to_date():
    guide = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    documented_queries = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", guide, re.MULTILINE)
    )
    assert documented_queries == {
        name: query.__doc__ for name, query in all_queries().items()
    }


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_query_output_is_readable_after_scratch_cleanup(spark, run, messy, tmp_path):
    run("query", "exposure_concentration", messy, "--output", tmp_path / "result")
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result_df, "exposure_concentration", messy)


def test_end_to_end_from_landing_files_to_reports(run, sample, tmp_path):
    landing_dir, legacy_dir, migrated_dir = (
        tmp_path / name for name in ("landing", "legacy", "migrated")
    )
    landing_dir.mkdir()
    rows = to_sorted_tuples(
        run_sql(sample, "SELECT file_name, line_no, line FROM legacy_csv_lines")
    )
    for name, file_rows in groupby(rows, lambda row: row[0]):
        (landing_dir / name).write_text(
            "\n".join(line for *_, line in file_rows), encoding="utf-8"
        )

    assert "days_past_due" in run(
        "load-legacy", landing_dir, *unregistered_database_options(legacy_dir)
    )
    assert "decimal(10,2)" in run(
        "describe", *unregistered_database_options(legacy_dir)
    )
    run(
        "delinquency-results",
        legacy_dir,
        tmp_path / "results",
        "--text-folder",
        tmp_path / "text",
    )
    assert any(
        "Auto Loan\n---------" in part.read_text()
        for part in tmp_path.glob("text/part-*")
    )

    source_args = [
        unique_name("cli"),
        tmp_path / "copies",
        "--source-location",
        legacy_dir,
    ]
    assert "differing_rows" in run(
        "migrate", *source_args, *unregistered_database_options(migrated_dir)
    )
    table_args = [
        "--tables",
        *(f"{table}_managed" for table in layouts.LOAN_BOOK_SCHEMAS),
    ]
    assert "90+ Days" in run(
        "delinquency-rates", *table_args, *unregistered_database_options(migrated_dir)
    )
    run(
        "customer-report",
        *table_args,
        "--into",
        "ratings",
        *unregistered_database_options(migrated_dir),
    )
    assert "Excellent" in run(
        "preview", "ratings", *unregistered_database_options(migrated_dir)
    )
    scan_args = ["scan-report", "quality", "--report", "ratings"]
    assert "name_present" in run(
        *scan_args, *unregistered_database_options(migrated_dir)
    )


def test_stored_rules_detect_violations_in_appended_rows(spark, run, tmp_path):
    for name, values in (
        ("db/colours", ["red", "blue"] * 5),
        ("new/1", ["green", None]),
    ):
        spark.createDataFrame(values, "string").write.parquet(str(tmp_path / name))
    run(
        "suggest-rules",
        "colours",
        "true",
        *unregistered_database_options(tmp_path / "db"),
    )
    run(
        "append",
        "colours",
        tmp_path / "new" / "*",
        *unregistered_database_options(tmp_path / "db"),
    )
    output = run(
        "apply-rules", *unregistered_database_options(tmp_path / "db")
    ).replace(" ", "")
    assert (
        "|not_null|NULL|NULL|12|1|" in output and "|value_set|NULL|NULL|11|1|" in output
    )


@pytest.mark.parametrize(
    "line, shown",
    [
        ("load-exports {tables} {database}", "missing_value"),
        ("upsert-customers {tables} {tables} {store}", "action"),
        ("extend-history {tables} {store}", "valid_from"),
        ("merge-repayments {tables} {store}", "last_change_id"),
        ("sync-applications {tables} {store}", "replace"),
        ("cleanse {tables} {database}", "not_approved"),
        ("refresh-delinquency {tables} {store}", "refresh_month"),
        ("build-facts {tables} {database}", "repayment_month"),
        (
            "synthesize {tables} {store} --size 40 --application-count 7 {database}",
            "orphan_rows",
        ),
        ("append-deliveries {tables} {tables} {store} {database}", "managed_ids"),
        ("cutover {tables} {store}", "store/0000000001"),
        ("follow decision_times {tables} {store}", "wait_seconds"),
    ],
)
def test_jobs_write_output_to_configured_location(run, messy, tmp_path, line, shown):
    database_options = f"--database {unique_name('cli')} --location {tmp_path}/database"
    args = line.format(
        tables=messy, store=tmp_path / "store", database=database_options
    ).split()
    assert shown in run(*args)
    assert list(tmp_path.rglob("part-*"))


def test_csv_round_trip_preserves_control_totals(run, messy, tmp_path):
    export_output = run("export-csv", messy, tmp_path / "csv")
    assert "phone_number" in export_output
    assert (
        run(
            "import-csv",
            tmp_path / "csv",
            *unregistered_database_options(tmp_path / "db"),
        )
        == export_output
    )


def test_new_session_can_rebuild_one_month_of_facts(spark, run, tmp_path):
    def write_loan_book(paid: int) -> str:
        loan = {
            "application_id": "a1",
            "customer_id": "c1",
            "application_status": "Approved",
        }
        repayments = [
            {"loan_id": "a1", "repayment_date": day, "amount_paid": paid}
            for day in ("2025-01-31", "2025-02-01")
        ]
        tables = {"loan_applications": [loan], "loan_repayments": repayments}
        return write_tables(tmp_path, customers=[{"customer_id": "c1"}], **tables)

    run(
        "build-facts",
        write_loan_book(paid=1),
        *unregistered_database_options(tmp_path / "db"),
    )
    run(
        "build-facts",
        write_loan_book(paid=2),
        "--month",
        "2025-02",
        *unregistered_database_options(tmp_path / "db"),
    )
    facts_df = spark.read.parquet(f"{tmp_path}/db/repayment_facts")
    payments_df = facts_df.select("repayment_month", "amount_paid")
    assert to_sorted_tuples(payments_df) == [("2025-01", 1), ("2025-02", 2)]


def test_forms_written_as_single_files_can_be_listed(run, messy, tmp_path):
    version_dir = run(
        "write-forms", messy, tmp_path / "forms", "--pdf", "--single-files"
    )
    assert (
        Path(version_dir.strip(), "loan_application_a0.pdf")
        .read_bytes()
        .startswith(b"%PDF")
    )
    assert ".pdf" in run(
        "list-documents",
        tmp_path / "forms",
        *unregistered_database_options(tmp_path / "db"),
    )
