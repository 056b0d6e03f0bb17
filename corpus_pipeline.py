"""Build a deduplicated, weighted and tokenised training mix from raw documents.

Each stage reads the full output of the previous stage, and its result is materialized before the
next one starts. All stages except the last preserve the input schema, including any extra columns.
Every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm.corpus import read_corpus
from loanloom.llm.exact_dedup import drop_exact_duplicates
from loanloom.llm.language import fit_language_model
from loanloom.llm.mixing import assign_round_robin_weights, mix_documents
from loanloom.llm.pieces import compile_model, encode_pieces
from loanloom.llm.queries import MIX_BUDGET, SOURCE_WEIGHTS
from loanloom.llm.simhash import drop_near_duplicates
from loanloom.session import build_session
from loanloom.sources.scratch import materialize, tidy_scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or are mostly in scripts unseen in training.

    Texts with an ambiguous prediction are also dropped. An unseen language in a known script is
    classified as the closest known one. Rows with a null `lang` are excluded from training but
    still classified.
    """
    return fit_language_model(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so that every source, including null, meets its target weight."""
    return mix_documents(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ids and verify the round trip."""
    return encode_pieces(docs, compile_model(), ["doc_id", "lang", "source"])


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline with the input and output paths from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("table_folder")
    parser.add_argument("output", help="a Parquet folder that doesn't exist yet")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with tidy_scratch(spark):
        run(spark, args.table_folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
