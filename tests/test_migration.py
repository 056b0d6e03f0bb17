import pytest
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.migration import applications, queries, warehouse
from loanloom.migration.inventory import build_inventory
from loanloom.operators.compare import ReconciliationError
from loanloom.sources.catalog import Database, create_database_from_folder
from loanloom.sources.scratch import unique_name
from loanloom.sources.tables import read_table
from loanloom.sources.versions import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    run_sql,
    spark_work,
    to_sorted_tuples,
)


def test_inventory_matches_catalog(spark, messy):
    expected = [
        (
            table,
            field.name,
            position,
            field.dataType.simpleString(),
            row_count,
            f"{table}.parquet",
        )
        for table, schema in layouts.PORTFOLIO_SCHEMAS.items()
        for (row_count,) in to_sorted_tuples(
            run_sql(messy, f"SELECT count(*) FROM {table}")
        )
        for position, field in enumerate(schema, start=1)
    ]
    inventory = queries.catalog_inventory(spark, messy)
    basename = F.substring_index("location", "/", -1)
    assert to_sorted_tuples(inventory.withColumn("location", basename)) == sorted(
        expected
    )


def test_empty_database_has_empty_inventory(database):
    assert build_inventory(database).count() == 0


def test_checksums_match_after_repartitioned_copy(spark, messy, tmp_path):
    for table in layouts.PORTFOLIO_SCHEMAS:
        read_table(spark, messy, table).repartition(3).write.parquet(
            str(tmp_path / table)
        )
    copy_checksums = queries.table_checksums(spark, str(tmp_path))
    assert_same_rows(copy_checksums, queries.table_checksums(spark, messy))


def test_migration_clears_stale_files_and_tables(spark, messy, database, tmp_path):
    read_table(spark, messy, "customers").write.parquet(str(tmp_path / "customers"))
    database.replace("customers_managed", spark.range(5))
    # Simulate an interrupted write that left orphan files not registered in the catalog.
    spark.range(5).write.parquet(f"{database.location}/loan_repayments_managed")
    source = create_database_from_folder(spark, messy, layouts.LOAN_BOOK_SCHEMAS)
    report = warehouse.migrate_warehouse(source, database, str(tmp_path))
    assert_matches_sql(report, "warehouse_migration", messy)
    table_types = {
        table.name: table.tableType for table in spark.catalog.listTables(database.name)
    }
    for table, schema in layouts.MANAGED.items():
        assert (table_types[table], table_types[f"{table}_managed"]) == (
            "EXTERNAL",
            "MANAGED",
        )
        assert database.read(f"{table}_managed").schema == schema


def test_migration_fails_when_duplicate_rows_are_dropped(
    spark, messy, database, tmp_path, monkeypatch
):
    original_replace = Database.replace
    monkeypatch.setattr(
        Database,
        "replace",
        lambda db, name, df: original_replace(db, name, df.distinct()),
    )
    source = create_database_from_folder(spark, messy, layouts.LOAN_BOOK_SCHEMAS)
    with pytest.raises(ReconciliationError, match="managed"):
        warehouse.migrate_warehouse(source, database, str(tmp_path))


def test_reconcile_runs_row_level_diff_only_on_mismatch(spark, sample):
    source = read_table(spark, sample, "loan_applications")
    with spark_work(spark) as baseline_metrics:
        source.select("application_id").distinct().count()
    with spark_work(spark) as reconcile_metrics:
        warehouse.reconcile(
            "loan_applications", {"source": source, "copy": source}
        ).collect()
    assert reconcile_metrics["bytes_shuffled"] < 3 * baseline_metrics["bytes_shuffled"]

    is_dropped = F.col("application_id").startswith("0")
    is_changed = F.col("application_id").startswith("1")
    corrupted = source.filter(~is_dropped.eqNullSafe(True)).withColumn(
        "product_type", F.when(is_changed, "Changed").otherwise(F.col("product_type"))
    )
    stages = {"source": source, "copy": corrupted, "empty": source.limit(0)}
    report = warehouse.reconcile("loan_applications", stages).select(
        "stage", "differing_rows"
    )
    expected = source.filter(is_dropped).count() + 2 * source.filter(is_changed).count()
    assert to_sorted_tuples(report) == [
        ("copy", expected),
        ("empty", source.count()),
        ("source", 0),
    ]


def test_migration_refuses_to_overwrite_source(spark, database, tmp_path):
    source = Database.open(spark, unique_name("source"), str(tmp_path))
    source.replace(
        "customers", make_dataframe(spark, "customers", [{"customer_id": "c1"}])
    )
    for target, output_dir in [(database, tmp_path), (source, tmp_path / "copies")]:
        with pytest.raises(ValueError, match="overwrite its source"):
            warehouse.migrate_table(source, target, str(output_dir), "customers")
    assert source.read("customers").count() == 1


def test_diff_rows_classifies_each_difference_type(spark):
    def make_rows(*values):
        return [
            dict(zip(("application_id", "product_type", "loan_amount"), row))
            for row in values
        ]

    source = make_rows(
        ("same", "A", 1),
        ("gone", "A", 1),
        ("twice", "A", 1),
        ("cents", None, 1),
        ("swapped", "A", 1),
        ("swapped", "B", 2),
    )
    target = make_rows(
        ("same", "A", 1),
        (None, "A", 1),
        ("twice", "A", 1),
        ("twice", "A", 1),
        ("cents", "", "1.001"),
        ("swapped", "A", 2),
        ("swapped", "B", 1),
    )
    actual = applications.diff_rows(
        make_dataframe(spark, "loan_applications", source),
        make_dataframe(spark, "warehouse_applications", target),
    )
    assert to_sorted_tuples(actual) == [
        ("cents", 1, 1, "changed", "product_type,loan_amount"),
        ("gone", 1, 0, "missing", None),
        ("swapped", 2, 2, "changed", ""),
        ("twice", 1, 2, "repeat_count", None),
        (None, 0, 1, "extra", None),
    ]


def test_sync_is_idempotent(spark, messy, tmp_path):
    source = read_table(spark, messy, "loan_applications")
    target = read_table(spark, messy, "warehouse_applications")
    applications.sync_applications(source, target, str(tmp_path))
    second_run = applications.sync_applications(source, target, str(tmp_path))
    assert [row.action for row in second_run.filter("ids > 0").collect()] == ["keep"]
    synced = VersionedTable(spark, str(tmp_path)).latest()
    assert_same_rows(synced, layouts.conform_to_schema(source, applications.LAYOUT))
