import random

import pytest

from loanloom.llm import queries
from loanloom.llm.corpus import read_corpus
from loanloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.samples import (
    CLUSTER_LIKE_SETTINGS,
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings, to_sorted_tuples


def test_query_matches_reference_sql(spark, sample):
    expected = run_reference_sql("exact_duplicate_groups", read_corpus(spark, sample))
    result = queries.exact_duplicate_groups(spark, sample)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_handles_edge_case_texts_null_ids_and_duplicate_rows(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text + ".",
        "." + long_text,
        long_text.replace(" ", "\t "),
        "padded",
    ]
    rows = [
        *enumerate(texts),
        (4, "x"),
        (4, "other"),
        (None, "x"),
        (None, "new"),
        (None, "new"),
    ]
    docs = documents(spark, [*rows, (13, long_text), (None, long_text)])
    result = find_exact_duplicates(with_conflicting_columns(docs)).drop("row_key")
    assert_same_rows(result, run_reference_sql("exact_duplicate_groups", docs))


def test_texts_with_reordered_blocks_are_not_duplicates(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["ab", "ba", "é"], k=rng.randint(0, 7))) for _ in range(900)
    ]
    docs = documents(spark, enumerate([*texts, *["abababab"] * 450]))
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        result = find_exact_duplicates(docs, block_bytes=2).drop("row_key")
        assert_same_rows(result, run_reference_sql("exact_duplicate_groups", docs))


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (2, "a  b"),
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (None, "c"),
        (None, "d"),
        (5, None),
        (6, ""),
    ]
    deduplicated = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = with_conflicting_columns(
        documents(spark, [(1, "a b"), (1, "c"), (None, "d"), (5, None)])
    )
    assert deduplicated.columns == expected.columns
    assert_same_rows(deduplicated, expected)


def test_handles_empty_input_and_rejects_zero_block_size(spark):
    assert to_sorted_tuples(drop_exact_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError):
        find_exact_duplicates(documents(spark, []), block_bytes=0)
