"""Predict the product type from an application's description using naive Bayes.

The model is a table with one row per observed word and product pair. Descriptions are scored by
joining to it, so there is no limit on vocabulary size or the number of products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.text import is_blank
from loanloom.operators.loans import filter_not_null
from loanloom.operators.skew import lookup_join
from loanloom.sources.scratch import materialize

# Sentinel token appended to every description, so the word counts also yield document counts.
_ALL_DESCRIPTIONS_TOKEN = ""


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm as a fixed-point integer, so that sums are order-independent."""
    return F.round(F.log(value) * 1e6).cast("long")


def _distinct_words() -> Column:
    tokens = F.regexp_extract_all(F.lower("description"), F.lit(r"[\p{L}\p{N}]+|\S"), 0)
    return F.array_distinct(tokens)


def _word_counts(training_df: DataFrame) -> DataFrame:
    """Count descriptions per word and product, flagging each word's first row with `leads`."""
    word = F.explode(F.array_append(_distinct_words(), _ALL_DESCRIPTIONS_TOKEN)).alias(
        "word"
    )
    grouped = training_df.select(F.col("product_type").alias("product"), word).groupBy(
        "word", "product"
    )
    is_first_row = (
        F.row_number().over(Window.partitionBy("word").orderBy("product")) == 1
    )
    return materialize(grouped.count().withColumn("leads", is_first_row), "word_counts")


def _product_parameters(word_counts_df: DataFrame) -> DataFrame:
    """Compute each product's log `prior` and `cost`, its log normalizer per in-vocabulary word."""
    is_word = F.col("word") != _ALL_DESCRIPTIONS_TOKEN
    vocabulary_size = word_counts_df.agg(F.count_if(is_word & F.col("leads"))).scalar()
    totals_df = word_counts_df.groupBy("product").agg(
        F.sum(F.when(~is_word, F.col("count"))).alias("descriptions"),
        F.sum(F.when(is_word, F.col("count"))).alias("words"),
    )
    log_normalizer = _fixed_point_log(F.col("words") + vocabulary_size).alias("cost")
    return totals_df.select(
        "product",
        _fixed_point_log(F.col("descriptions")).alias("prior"),
        log_normalizer,
    )


def predict_products(applications_df: DataFrame, scoring_start: date) -> DataFrame:
    """Return a `predicted_product` for each non-training application that has a description.

    Each distinct word in the full description counts once. Only products that share a word with it
    are candidates; if there are none, the prediction falls back to the most common product.
    """
    described_df = applications_df.filter(~is_blank(F.col("description")))
    in_training_period = F.col("application_date") < scoring_start
    word_counts_df = _word_counts(
        filter_not_null(described_df.filter(in_training_period), "product_type")
    )
    product_params_df = materialize(_product_parameters(word_counts_df), "products")
    scoring_df = described_df.filter(
        ~in_training_period.eqNullSafe(True) | F.col("product_type").isNull()
    )
    scoring_df = scoring_df.withColumn("text", F.unhex(F.md5("description")))

    words_df = scoring_df.dropDuplicates(["text"]).select(
        "text", F.explode(_distinct_words()).alias("word")
    )
    known_word_count = F.sum("known").over(Window.partitionBy("text"))
    candidates_df = (
        lookup_join(words_df, word_counts_df, "word")
        .groupBy("text", "product")
        .agg(
            F.sum(_fixed_point_log(F.col("count") + 1)).alias("points"),
            F.count_if("leads").alias("known"),
        )
        .withColumn("known", known_word_count)
    )
    score = F.col("prior") + F.col("points") - F.col("known") * F.col("cost")
    best_product = F.max_by("product", F.struct(score, "product")).alias("best")
    predictions_df = (
        lookup_join(candidates_df, product_params_df, "product")
        .groupBy("text")
        .agg(best_product)
    )

    most_common_product = product_params_df.agg(
        F.max_by("product", F.struct("prior", "product"))
    ).scalar()
    predicted_product = F.coalesce("best", most_common_product).alias(
        "predicted_product"
    )
    scored_df = lookup_join(scoring_df, predictions_df, "text", "left")
    return scored_df.select("application_id", "product_type", predicted_product)
