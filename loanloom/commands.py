"""CLI commands for the batch jobs. Each opens its inputs and outputs and calls the library.

A command's signature defines its CLI: regular parameters are positional arguments and keyword-only
ones are options. `spark` is the session; `database` is opened from `--database` and `--location`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.documents import forms, scans
from loanloom.documents.pdf import find_fallback_fonts, render_pdf_forms
from loanloom.functions.draws import DEFAULT_SEED
from loanloom.ingest import customers, exports, legacy, repayments
from loanloom.migration import (
    applications,
    compaction,
    deliveries,
    inventory,
    warehouse,
)
from loanloom.migration.transfer import transfer_warehouse
from loanloom.plans.cutover import Feeds, run_cutover
from loanloom.plans.migration import run_migration
from loanloom.quality import suggestions
from loanloom.quality.cleanse import cleanse_repayments
from loanloom.registry import all_queries
from loanloom.reports import delinquency, facts, monitoring, printout
from loanloom.reports.customers import REPORT_TABLE, sort_report, store_customer_report
from loanloom.reports.refresh import DelinquencyRefresh
from loanloom.sources import objects
from loanloom.sources.catalog import Database
from loanloom.sources.deliveries import read_deliveries
from loanloom.sources.scratch import materialize_parquet
from loanloom.sources.systems import System
from loanloom.sources.tables import (
    read_book,
    read_loans,
    read_table,
    read_tables,
    table_path,
)
from loanloom.streaming.feeds import open_feed
from loanloom.synthetic import portfolio


def query(
    spark: SparkSession, name: str, table_folder: str, *, output: str = ""
) -> DataFrame:
    """Run a query shown by `list`; --output overwrites a Parquet folder with the result."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"there is no query called {name}; see `loanloom list`")
    result = queries[name](spark, table_folder)
    return materialize_parquet(result, output) if output else result


def load_legacy(database: Database, input_folder: str) -> DataFrame:
    """Rebuild the three legacy tables from a folder of delivered CSV files."""
    tables = legacy.load_legacy_warehouse(database.spark, input_folder, database.name)
    return legacy.profile_loaded_tables(tables)


def load_exports(database: Database, input_folder: str) -> DataFrame:
    """Replace the four typed tables from exported CSV files, quarantining invalid lines."""
    lines = read_deliveries(database.spark, input_folder, "export_csv_lines")
    return (
        exports.load_exports(lines, database).groupBy("table_name", "outcome").count()
    )


def export_csv(spark: SparkSession, table_folder: str, csv_folder: str) -> DataFrame:
    """Export the four portfolio tables as CSV and show control totals for the files."""
    tables = read_tables(spark, table_folder, layouts.PORTFOLIO_SCHEMAS)
    return exports.compute_export_control_totals(
        exports.export_tables(tables, csv_folder)
    )


def import_csv(database: Database, csv_folder: str) -> DataFrame:
    """Replace the four typed tables from the output of export-csv and show control totals."""
    return exports.compute_export_control_totals(
        exports.import_tables(database, csv_folder)
    )


def upsert_customers(
    spark: SparkSession, table_folder: str, input_folder: str, store: str
) -> DataFrame:
    """Upsert delivered customer records into a stored copy of the customers table."""
    lines = read_deliveries(spark, input_folder, "export_csv_lines")
    return customers.upsert_customers(
        read_table(spark, table_folder, "customers"), lines, store
    )


def extend_history(spark: SparkSession, input_folder: str, store: str) -> DataFrame:
    """Add delivered customer records to the stored customer history."""
    lines = read_deliveries(spark, input_folder, "export_csv_lines")
    return customers.extend_customer_history(lines, store)


def merge_repayments(spark: SparkSession, table_folder: str, store: str) -> DataFrame:
    """Apply the repayment change log to a stored copy of the repayments table."""
    tables = read_tables(spark, table_folder, ("loan_repayments", "repayment_changes"))
    return repayments.merge_repayments(*tables.values(), store)


def describe(database: Database) -> DataFrame:
    """List a database's tables with their columns, sizes and locations."""
    return inventory.build_inventory(database)


def preview(database: Database, table: str) -> DataFrame:
    """Show the first rows of a table."""
    return database.read(table)


def migrate(
    database: Database,
    source_database: str,
    copy_folder: str,
    *,
    source_location: str = "",
) -> DataFrame:
    """Migrate the three legacy tables into --database and reconcile every stage."""
    source = Database.open(database.spark, source_database, source_location or None)
    source.attach_folders()
    return warehouse.migrate_warehouse(source, database, copy_folder)


def migrate_all(
    spark: SparkSession, input_folder: str, work_folder: str, name: str
) -> DataFrame:
    """Run the load, migration, report and scan steps as one resumable pipeline."""
    return run_migration(spark, input_folder, work_folder, name)


def transfer(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy and verify the main tables between systems, e.g. 'orc path=/data/{table}'."""
    return transfer_warehouse(
        spark, System.parse(source), {"target": System.parse(target)}
    )


def transfer_rates(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    into: str = delinquency.RATES_TABLE,
) -> DataFrame:
    """Overwrite the target system's delinquency rates using the source system's main tables."""
    systems = System.parse(source), System.parse(target)
    return delinquency.transfer_delinquency_rates(spark, *systems, into).orderBy(
        *delinquency.GROUP_KEY
    )


def append(database: Database, table: str, files: str) -> DataFrame:
    """Append rows to a table from the Parquet files matching a path or glob pattern."""
    return database.append(table, database.spark.read.parquet(files))


def append_deliveries(
    database: Database, table_folder: str, input_folder: str, landing_folder: str
) -> DataFrame:
    """Append each new day of legacy files to managed tables that start as the folder's tables."""
    initial_tables = read_tables(
        database.spark, table_folder, layouts.LOAN_BOOK_SCHEMAS
    )
    lines = read_deliveries(database.spark, input_folder, "legacy_csv_lines")
    return deliveries.append_deliveries(database, initial_tables, lines, landing_folder)


def compact(
    database: Database, table: str, *, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact table partitions that contain many small files."""
    compaction.compact_table(database, table, target_bytes)
    return compaction.partition_file_stats(
        database.read(table), *database.partition_columns(table)
    )


def cutover(spark: SparkSession, table_folder: str, store: str) -> None:
    """Apply all three feeds, publish tables and reports together, and print the output folder."""
    print(
        run_cutover(
            read_book(spark, table_folder), Feeds.read(spark, table_folder), store
        )
    )


def sync_applications(spark: SparkSession, table_folder: str, store: str) -> DataFrame:
    """Sync a stored copy of the migrated applications with the source table."""
    tables = read_tables(
        spark, table_folder, ("loan_applications", "warehouse_applications")
    )
    return applications.sync_applications(*tables.values(), store)


def cleanse(database: Database, table_folder: str) -> DataFrame:
    """Split the repayments into a clean table and a quarantine table."""
    results = cleanse_repayments(*read_loans(database.spark, table_folder), database)
    return results.groupBy("verdict").count()


def suggest_rules(
    database: Database,
    table: str,
    baseline: str,
    *,
    into: str = suggestions.RULES_TABLE,
) -> DataFrame:
    """Store quality rules inferred from rows matching a SQL predicate and validate the rest."""
    return suggestions.suggest_rules(database, {table: F.expr(baseline)}, into)


def apply_rules(
    database: Database, *, rules: str = suggestions.RULES_TABLE
) -> DataFrame:
    """Check all rows of a database's tables against the rules that suggest-rules stored."""
    return suggestions.apply_rules(database, rules)


def customer_report(
    database: Database,
    *,
    tables: Sequence[str] = tuple(layouts.LOAN_BOOK_SCHEMAS),
    into: str = REPORT_TABLE,
) -> DataFrame:
    """Create or replace the customer report from a database's three main tables."""
    return sort_report(store_customer_report(database, tables, into))


def scan_report(
    database: Database, scan: str, *, report: str = REPORT_TABLE
) -> DataFrame:
    """Run and save the profile, quality, insights or segment scan of a stored customer report."""
    if scan not in monitoring.SCANS:
        raise SystemExit(
            f"there is no scan called {scan}; choose from {', '.join(monitoring.SCANS)}"
        )
    return monitoring.run_and_save_scans(database, report, [scan])[scan]


def monitor_report(database: Database, old_report: str, new_report: str) -> DataFrame:
    """Save all scans of a stored customer report and its drift from an earlier version."""
    return monitoring.monitor_report(database, old_report, new_report)


def delinquency_rates(
    database: Database,
    *,
    tables: Sequence[str] = tuple(layouts.LOAN_BOOK_SCHEMAS),
    into: str = delinquency.RATES_TABLE,
) -> DataFrame:
    """Overwrite the delinquency rates table from a database's three main tables."""
    return delinquency.store_delinquency_rates(database, tables, into).orderBy(
        *delinquency.GROUP_KEY
    )


def delinquency_results(
    spark: SparkSession,
    warehouse_folder: str,
    results_folder: str,
    *,
    text_folder: str = "",
) -> DataFrame:
    """Save delinquency rates with the worst payments as Parquet and optionally as a text report."""
    results = delinquency.store_delinquency_results(
        spark, warehouse_folder, results_folder
    )
    if text_folder:
        printout.write_report_text(printout.report_lines(results), text_folder)
    return results.orderBy(*delinquency.GROUP_KEY)


def refresh_delinquency(
    spark: SparkSession, table_folder: str, store: str
) -> DataFrame:
    """Apply newly received repayment changes to the stored monthly delinquency counts."""
    refresh = DelinquencyRefresh(read_book(spark, table_folder), store)
    return refresh.catch_up(table_path(spark, table_folder, "repayment_changes"))


def build_facts(database: Database, table_folder: str, *, month: str = "") -> DataFrame:
    """Create or replace the repayment fact table, or rebuild a single month with --month."""
    loan_book = read_book(database.spark, table_folder)
    if month:
        return facts.rebuild_month(database, loan_book, month)
    return facts.store_facts(database, loan_book)


def write_forms(
    spark: SparkSession,
    table_folder: str,
    documents_folder: str,
    *,
    pdf: bool = False,
    fonts: str = "",
    single_files: bool = False,
) -> None:
    """Store a text or --pdf form (in --fonts a.ttf,b.ttf) per application, or --single-files."""
    tables = read_tables(spark, table_folder, ("customers", "loan_applications"))
    entries = forms.build_form_entries(*tables.values())
    if pdf:
        font_paths = fonts.split(",") if fonts else ()
        documents = render_pdf_forms(
            entries, hands=font_paths, fallbacks=find_fallback_fonts()
        )
    else:
        documents = forms.render_text_forms(entries)
    if single_files:
        print(
            objects.publish_files(documents, "pdf" if pdf else "form", documents_folder)
        )
    else:
        forms.store_documents(documents, documents_folder)


def list_documents(database: Database, documents_folder: str) -> DataFrame:
    """Create or replace the table that lists the files under a folder."""
    files = objects.describe_files(database.spark, documents_folder)
    return database.replace(scans.LISTING_TABLE, scans.build_file_listing(files))


def synthesize(
    database: Database,
    table_folder: str,
    csv_folder: str,
    *,
    size: int = 10_000,
    application_count: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a synthetic portfolio of --size customers from marketing costs and sub-products."""
    reference_tables = read_tables(
        database.spark, table_folder, ("marketing_costs", "sub_products")
    )
    tables = portfolio.build_portfolio(
        database,
        csv_folder,
        *reference_tables.values(),
        size,
        seed,
        application_count or None,
    )
    return portfolio.compute_integrity_metrics(tables)


def follow(
    spark: SparkSession, feed: str, input_folder: str, store: str, *, every: str = ""
) -> DataFrame:
    """Stream available data into a live table, or keep running with e.g. --every '1 minute'."""
    table, stream = open_feed(spark, feed, input_folder, store)
    table.start(stream, every or None).awaitTermination()
    return table.read()


COMMANDS = (
    query,
    load_legacy,
    load_exports,
    export_csv,
    import_csv,
    upsert_customers,
    extend_history,
    merge_repayments,
    describe,
    preview,
    migrate,
    migrate_all,
    transfer,
    transfer_rates,
    append,
    append_deliveries,
    compact,
    cutover,
    sync_applications,
    cleanse,
    suggest_rules,
    apply_rules,
    customer_report,
    scan_report,
    monitor_report,
    delinquency_rates,
    delinquency_results,
    refresh_delinquency,
    build_facts,
    write_forms,
    list_documents,
    synthesize,
    follow,
)
