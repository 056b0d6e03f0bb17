from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.ingest.legacy import load_legacy_warehouse
from loanloom.session import run_concurrently
from loanloom.sources import folders, objects, scratch
from loanloom.sources.catalog import Database
from loanloom.sources.csv_tables import read_csv, write_csv
from loanloom.sources.deliveries import UnmatchedFilesError, read_csv_lines
from loanloom.sources.tables import stream_table
from loanloom.sources.versions import VersionedTable
from tests.support import (
    Interrupted,
    assert_same_rows,
    make_dataframe,
    interrupt,
    settings,
    to_sorted_tuples,
)


def stub_session_without_checkpoint_dir(master: str):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(stub_session_without_checkpoint_dir(master))


def test_local_session_reuses_default_checkpoint_dir():
    session = stub_session_without_checkpoint_dir("local[2]")
    assert scratch.get_checkpoint_dir(session) == scratch.get_checkpoint_dir(session)


def test_scratch_cleanup_removes_only_data_created_in_context(spark):
    existing_df = scratch.materialize(spark.range(3), "earlier")
    with scratch.tidy_scratch(spark):
        scoped_dir = scratch.scratch_folder(spark, "inside")
        scratch.materialize_parquet(spark.range(3), scoped_dir)
        (child_job_dir,) = run_concurrently(
            spark, ["job"], partial(scratch.scratch_folder, spark)
        ).values()
        with ThreadPoolExecutor() as unrelated_pool:
            unrelated_df = unrelated_pool.submit(
                scratch.materialize, spark.range(4), "meanwhile"
            ).result()
    assert Path(child_job_dir).parent == Path(scoped_dir).parent
    assert not Path(scoped_dir).parent.exists()
    assert (existing_df.count(), unrelated_df.count()) == (3, 4)


def test_preexisting_directory_is_not_removed(spark, tmp_path):
    managed_folders = folders.ManagedFolders(spark)
    managed_folders.remove(managed_folders.make(str(tmp_path)))
    assert tmp_path.exists()


def test_version_is_committed_only_after_write_and_validation(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.publish(spark.range(2))
    failing_df = spark.range(80).filter(F.assert_true(F.col("id") < 79).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.publish(failing_df)
    with pytest.raises(Interrupted):
        table.publish(spark.range(7), check=interrupt)
    assert table.latest().count() == 2
    assert table.publish(spark.range(5)).count() == 5
    assert table.write(2, spark.range(9)).count() == 5


def test_expire_retains_versions_from_previous_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).publish(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    table.publish(spark.range(2))
    table.publish(spark.range(3))
    table.expire(before=3)
    assert table.versions() == [1, 3]


def test_replace_overwrites_table_and_append_resolves_columns_by_name(spark, database):
    database.replace("pairs", spark.range(9))
    database.replace("pairs", spark.createDataFrame([("a", "b")], ["first", "second"]))
    database.append("pairs", spark.createDataFrame([("d", "c")], ["second", "first"]))
    assert to_sorted_tuples(database.read("pairs")) == [("a", "b"), ("c", "d")]
    assert database.tables() == ["pairs"]
    assert database.table_location("pairs") == f"{database.location}/pairs"


def test_database_uses_configured_table_format(spark, tmp_path):
    database = Database.open(
        spark, scratch.unique_name("orc"), str(tmp_path), table_format="orc"
    )
    stored_df = database.replace("numbers", spark.range(3))
    assert stored_df.count() == 3
    assert all(file.endswith(".orc") for file in stored_df.inputFiles())


def test_replace_supports_reading_from_target_table(spark, database):
    stored_df = database.replace("numbers", spark.range(9))
    assert to_sorted_tuples(
        database.replace("numbers", stored_df.filter("id > 6"))
    ) == [(7,), (8,)]


def test_failed_replace_preserves_original_table_and_cleans_up(spark, database):
    database.replace("numbers", spark.range(9))
    with pytest.raises(Exception, match="is not true"):
        database.replace(
            "numbers", spark.range(80).filter(F.assert_true(F.col("id") < 79).isNull())
        )
    assert database.read("numbers").count() == 9
    assert (
        database.tables()
        == folders.list_subfolders(spark, database.location)
        == ["numbers"]
    )


def test_external_table_reads_files_matching_glob(spark, database, tmp_path):
    for index, name in enumerate(["2025-01", "2025-02", "other"]):
        spark.range(index, index + 1).write.parquet(str(tmp_path / name))
    assert to_sorted_tuples(
        database.register("months", f"{tmp_path}/2025-*/*.parquet")
    ) == [(0,), (1,)]
    with pytest.raises(FileNotFoundError):
        database.register("months", f"{tmp_path}/2024-*")


def test_external_table_cannot_replace_managed_table(spark, database):
    database.replace("numbers", spark.range(9))
    with pytest.raises(ValueError, match="managed table"):
        database.register("numbers", database.table_location("numbers"))
    assert database.read("numbers").count() == 9


def test_missing_source_files_raise_file_not_found(spark, database, tmp_path):
    with pytest.raises(FileNotFoundError):
        database.register("customers", f"{tmp_path}/mistyped", layouts.CUSTOMERS)
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "repayment_changes", files_per_batch=1)


def test_new_database_attaches_and_replaces_existing_tables(spark, tmp_path):
    location = str(tmp_path / "it's a folder")
    df = spark.createDataFrame([(1, "2025-01"), (2, "unknown")], ["n", "month"])
    Database.open(spark, scratch.unique_name("old"), location).replace(
        "facts", df, ["month"]
    )
    reopened_db = Database.open(spark, scratch.unique_name("new"), location)
    reopened_db.attach_folders()
    assert_same_rows(reopened_db.read("facts"), df)
    assert reopened_db.replace("facts", spark.range(5)).count() == 5


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [" a ", "a,b", '"', 'a""b', "a\nb", "a\r\nb", "\r", "\n", "\t"]
    texts += ["\\", '\\"', "#", "é😀", "\\N", '"\0', "\0\n"]
    rows = [{"product_type": text, "sub_product": text} for text in [*texts, None]]
    source_df = make_dataframe(spark, "sub_products", rows)
    write_csv(source_df, str(tmp_path / "csv"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), source_df.schema), source_df
    )


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("sub_product,product_type\na,b\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), layouts.TABLE_SCHEMAS["sub_products"]).collect()


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 801)]
    (tmp_path / "customers_a b+c.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "loan_repayments.csv").write_bytes(b"head\r\nrow")
    (tmp_path / "_notes.txt").write_text("hidden")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        actual = to_sorted_tuples(
            read_csv_lines(spark, str(tmp_path)).drop("delivered_at")
        )
    assert actual == [
        *[
            ("customers_a b+c.csv", n, "customers", line)
            for n, line in enumerate(lines, start=1)
        ],
        ("loan_repayments.csv", 1, "loan_repayments", "head"),
        ("loan_repayments.csv", 2, "loan_repayments", "row"),
    ]


def test_write_files_prevents_path_traversal(spark, tmp_path):
    documents = [("a.txt", "é"), ("a.txt", "a"), ("../b.gz", "b")]
    output_dir = tmp_path / "some documents"
    df = spark.createDataFrame(documents, ["file_name", "form"])
    assert objects.write_files(df, "form", str(output_dir)) == 2
    file_contents = {
        file.name: file.read_bytes().decode() for file in output_dir.iterdir()
    }
    assert file_contents == {"a.txt": "é", "..%2Fb.gz": "b"}


def test_publish_files_excludes_stale_files_on_rerun(spark, tmp_path):
    for names in (["old.txt", "both.txt"], ["both.txt", "new.txt"]):
        df = spark.createDataFrame(
            [(name, "form") for name in names], ["file_name", "form"]
        )
        version_dir = objects.publish_files(df, "form", str(tmp_path))
    assert sorted(file.name for file in Path(version_dir).glob("*.txt")) == names


def test_flat_directory_listing_is_paginated(tmp_path, monkeypatch):
    monkeypatch.setattr(objects, "_ENTRIES_PER_PAGE", 10)
    for index in range(25):
        (tmp_path / str(index)).touch()
    pages = objects._list_entries(
        tmp_path.as_uri(), [pa.record_batch({"file_path": [""]})]
    )
    assert [len(page) for page in pages] == [10, 10, 5]


@pytest.mark.parametrize(
    "name", ["Customers_2.csv", "customers_2.txt", "late/marketing_costs.csv"]
)
def test_unmatched_file_fails_load_without_modifying_tables(
    spark, database, tmp_path, name
):
    database.replace("customers", spark.range(3))
    (tmp_path / "late").mkdir()
    for file in (name, "loan_repayments_1.csv"):
        (tmp_path / file).write_text("header\nc1\n")
    with pytest.raises(UnmatchedFilesError, match=name.rpartition("/")[2]):
        load_legacy_warehouse(spark, str(tmp_path), database.name)
    assert (
        database.tables() == ["customers"] and database.read("customers").count() == 3
    )
