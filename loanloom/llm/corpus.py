"""Corpus table schemas and column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table]).parquet(
        table_path(spark, data_dir, table)
    )


def assign_fold(num_folds: int) -> Column:
    """Assign a fold in [0, `num_folds`) from the CRC-32 of `doc_id`, or null if the ID is null."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def row_key() -> Column:
    """Build a non-null key for joining results back to rows. A text hash disambiguates shared IDs."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
