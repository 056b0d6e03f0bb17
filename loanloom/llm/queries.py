"""End-to-end queries over a directory containing the `documents`, `pages` and `labels` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm import sharding
from loanloom.llm.corpus import assign_fold, read_corpus
from loanloom.llm.exact_dedup import find_exact_duplicates
from loanloom.llm.extraction import extract_main_text
from loanloom.llm.language import fit_language_model
from loanloom.llm.mixing import Budget, assign_round_robin_weights, compute_mix_counts
from loanloom.llm.outliers import detect_outliers
from loanloom.llm.pieces import compile_model, encode_pieces
from loanloom.llm.rule_ensemble import classify_quality
from loanloom.llm.simhash import find_near_duplicates

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = Budget(ratio=1.5, epochs=2)
NUM_SHARDS = 40


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Return whether a document is in the holdout fold. Null ids are never held out."""
    return assign_fold(num_folds).eqNullSafe(holdout_fold)


def quality_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or outliers by language and source."""
    flagged_df = detect_outliers(read_corpus(spark, sf_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance", "scope"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words to take from each document to meet the target source weights."""
    docs = read_corpus(spark, sf_dir)
    mix_df = compute_mix_counts(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET
    )
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_corpus(spark, sf_dir, "pages"))


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to its text."""
    return encode_pieces(read_corpus(spark, sf_dir), compile_model())


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of `NUM_SHARDS` shards, balanced by byte size."""
    records_df = read_corpus(spark, sf_dir).select(
        "doc_id",
        sharding.record_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64("text").alias("text_hash"),
    )
    shard_cols = {
        "size": F.col("size"),
        "group": F.col("text_hash"),
        "member": F.col("doc_id"),
    }
    sharded_df = sharding.assign_shards(records_df, NUM_SHARDS, **shard_cols).drop(
        "text_hash"
    )
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read_corpus(spark, sf_dir)).drop("row_key")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    held_out = _is_held_out(3, 1)
    labels = read_corpus(spark, sf_dir, "labels").withColumnRenamed("quality", "label")
    scored_df = classify_quality(read_corpus(spark, sf_dir), labels.filter(~held_out))
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, sf_dir)).drop("row_key")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus(spark, sf_dir)
    held_out = _is_held_out(4, 2)
    predictions_df = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
