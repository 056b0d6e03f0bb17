import zlib
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loanloom.llm import queries
from loanloom.llm.corpus import read_corpus
from loanloom.llm.sharding import assign_shards, record_bytes, write_shards
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, to_sorted_tuples


def shard_documents(docs, n_shards: int):
    keys = {"size": record_bytes(), "group": F.col("text"), "member": F.col("doc_id")}
    return assign_shards(docs.withColumn("size", record_bytes()), n_shards, **keys)


def assert_balanced_and_contiguous(rows: list[dict], n_shards: int) -> None:
    mean_size = sum(row["size"] for row in rows) / n_shards
    tolerance = max(0.01 * mean_size, *(row["size"] for row in rows))
    assert {row["shard"] for row in rows} <= set(range(n_shards))
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - mean_size) <= tolerance


def test_shard_assignments_query_balances_shards_and_colocates_small_groups(
    spark, sample
):
    texts = dict(to_sorted_tuples(read_corpus(spark, sample).select("doc_id", "text")))
    rows = records(queries.shard_assignments(spark, sample))
    groups = defaultdict(list)
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    assert_balanced_and_contiguous(rows, 40)
    for row in rows:
        text_bytes = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
        groups[text_bytes].append(row)
    max_row_size = max(row["size"] for row in rows)
    small_groups = [
        group
        for group in groups.values()
        if len(group) * group[0]["size"] <= max_row_size
    ]
    assert all(len({row["shard"] for row in group}) == 1 for group in small_groups)


def test_splits_large_duplicate_groups_across_shards_deterministically(spark):
    distinct_rows = [(n, make_text(n, n % 20)) for n in range(1000)]
    duplicates = [(n, make_text(0, 10)) for n in range(1000, 2000)]
    docs = documents(spark, [*distinct_rows, *duplicates, *[(None, None)] * 4000])
    first_run = shard_documents(docs, 9).toArrow()
    assert_balanced_and_contiguous(records(first_run), 9)
    assert_same_rows(shard_documents(docs.repartition(3), 9), first_run)


def test_handles_edge_case_texts_and_more_shards_than_rows(spark):
    docs = with_conflicting_columns(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    sharded_df = shard_documents(docs.withColumn("shard", F.lit("stale")), 40)
    assert_balanced_and_contiguous(records(sharded_df), 40)
    assert_same_rows(sharded_df.drop("shard", "slot", "size"), docs.drop("size"))


def test_writes_all_documents_in_slot_order(spark, tmp_path):
    docs = documents(spark, [(n, make_text(n, 12), "en", "web", n) for n in range(200)])
    write_shards(docs, str(tmp_path / "shards"), 3, rows_per_file=25)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(docs.columns), docs
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    for file in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_handles_empty_input(spark):
    assert to_sorted_tuples(shard_documents(documents(spark, []), 4)) == []
