from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from loanloom.llm.pieces import compile_model, decode_pieces
from loanloom.sources.scratch import materialize
from tests.llm.samples import (
    documents,
    make_text,
    make_documents_table,
    with_conflicting_columns,
)
from tests.support import records, to_sorted_tuples

FRENCH_SYLLABLES = "eau ou é è ment oi que le"
CLEAN_DOCS = [
    *((n, make_text(n, 60), "en", "web") for n in range(30)),
    *((n, make_text(n, 60, FRENCH_SYLLABLES), "fr", None) for n in range(30, 60)),
    (60, make_text(60, 20_000), None, "books"),
    (None, make_text(61, 60), "en", "web"),
]
NON_ALPHABETIC_DOCS = [
    (100, None, "en", "web"),
    (101, "", None, None),
    (102, "12 34 !!", "fr", "web"),
]
EXACT_DUPLICATES = [
    CLEAN_DOCS[1],
    (110, CLEAN_DOCS[2][1].replace(" ", "\t\n"), "en", "books"),
]
NEAR_DUPLICATES = [
    (120, CLEAN_DOCS[60][1] + " The end.", "en", "web"),
    (121, CLEAN_DOCS[3][1].upper(), "en", None),
]
ALL_DOCS = CLEAN_DOCS + NON_ALPHABETIC_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES


def test_each_stage_drops_expected_rows_and_passes_others_through_unchanged(spark):
    docs = with_conflicting_columns(documents(spark, ALL_DOCS))
    columns = docs.columns
    input_rows = records(docs)
    counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        rows = records(docs)
        assert docs.columns == columns and all(row in input_rows for row in rows)
        counts_by_stage.append(Counter(row["doc_id"] for row in rows))
    expected_by_stage = [
        CLEAN_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES,
        CLEAN_DOCS + NEAR_DUPLICATES,
        CLEAN_DOCS,
    ]
    assert counts_by_stage[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    # The two small sources are upsampled 2x; a second copy of the book would exceed the budget.
    assert counts_by_stage[3] == {
        row[0]: 1 if row[3] == "books" else 2 for row in CLEAN_DOCS
    }


def test_pipeline_output_decodes_to_clean_documents(spark, tmp_path):
    pq.write_table(make_documents_table(ALL_DOCS), tmp_path / "documents.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.filter("NOT round_trip").count() == 0
    assert set(to_sorted_tuples(decode_pieces(encoded_df, compile_model()))) == {
        row[:2] for row in CLEAN_DOCS
    }


def test_handles_empty_input(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    assert to_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
