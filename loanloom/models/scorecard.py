"""Logistic regression scorecards, fitted with Spark ML and applied as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import sum_columns
from loanloom.sources.scratch import materialize

# Pseudo-count added to each category level to smooth rare levels towards the base rate.
_PRIOR_CASES = 50

# L2 prior shrinking weights to 0. It is fixed, so it stabilizes small samples and fades in large ones.
_PRIOR_PRECISION = 5.0

# Round weights so that floating-point summation order across tasks can't affect the scores.
_WEIGHT_DIGITS = 5


def _feature_or_zero(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


@dataclass(frozen=True)
class Scorecard:
    """A linear log-odds model with an intercept and one weight per numeric feature."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the probability predicted from the feature columns; never null."""
        terms = [
            _feature_or_zero(name) * weight for name, weight in self.weights.items()
        ]
        return (1 / (1 + F.exp(-sum_columns([F.lit(self.intercept), *terms])))).alias(
            "probability"
        )


def category_log_odds(
    training_df: DataFrame,
    label_col: str,
    categorical_cols: Sequence[str],
    **extra_aggs: Column
) -> DataFrame:
    """Materialize a target encoding with one row per `level` of each string `category`.

    Null counts as a level, and cardinality is unlimited. `odds` is the smoothed log odds of the
    boolean label minus the overall log odds (weight of evidence). When joined to the samples,
    unseen levels get a null encoding, which is scored as the average.
    `extra_aggs` are additional aggregates to compute per level.
    """
    base_rate = training_df.agg(
        (F.count_if(label_col) + 1) / (F.count("*") + 2)
    ).scalar()
    level_structs = [
        F.struct(F.lit(name).alias("category"), F.col(name).alias("level"))
        for name in categorical_cols
    ]
    counts_df = (
        training_df.select("*", F.inline(F.array(*level_structs)))
        .groupBy("category", "level")
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
            *[expr.alias(name) for name, expr in extra_aggs.items()],
        )
    )
    smoothed_positives = F.col("positives") / base_rate + _PRIOR_CASES
    smoothed_negatives = F.col("negatives") / (1 - base_rate) + _PRIOR_CASES
    log_odds = F.round(F.log(smoothed_positives / smoothed_negatives), 2).alias("odds")
    return materialize(
        counts_df.select("category", "level", log_odds, *extra_aggs), "levels"
    )


def fit_scorecard(
    training_df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> Scorecard:
    """Fit a logistic regression of a boolean label on numeric features, treating null features as 0.

    The solver iterates over counts of identical rows, so with coarsely rounded features the table
    is scanned once. If either class is missing, an intercept-only scorecard is returned.
    """
    counts_df = materialize(
        training_df.groupBy(label_col, *feature_cols).count(), "training"
    )
    class_counts = dict(counts_df.groupBy(label_col).sum("count").collect())
    positives = class_counts.get(True, 0)
    negatives = class_counts.get(False, 0)
    if not positives or not negatives:
        return Scorecard(log((positives + 1) / (negatives + 1)), {})
    # Normalize the sample weights: large ones initialize the solver at extreme odds and it diverges.
    weighted_df = counts_df.select(
        F.col(label_col).cast("double").alias("label"),
        array_to_vector(F.array(*map(_feature_or_zero, feature_cols))).alias(
            "features"
        ),
        (F.col("count") / (positives + negatives)).alias("share"),
    )
    fisher_information = positives * negatives / (positives + negatives)
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="share",
        regParam=_PRIOR_PRECISION / fisher_information,
        tol=1e-3,
    ).fit(weighted_df)
    weights = [round(float(weight), _WEIGHT_DIGITS) for weight in model.coefficients]
    return Scorecard(
        round(model.intercept, _WEIGHT_DIGITS), dict(zip(feature_cols, weights))
    )
