"""Quality rules that flag documents whose statistics are outliers for their language and source.

Each group's baseline is a minimum covariance determinant (MCD) estimate, which is robust to
outliers as long as they make up less than a quarter of the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.corpus import uniform
from loanloom.llm.covariance import (
    ConcentrationConfig,
    chi_squared_quantile,
    fit_robust_covariance,
    squared_distance,
)
from loanloom.llm.selection import join_lookup_by_size
from loanloom.llm.text_statistics import COUNT_COLUMNS, text_counts, text_ratios
from loanloom.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The features, and the minimum standard deviation of each after its transformation.
# Most prose has no symbols, digits or repeats at all, so the floors set how much is tolerated.
# Among such prose, about 27% digits or 40% duplicate lines alone exceed the default threshold.
DEVIATION_FLOORS = {
    "n_words": 1.0,
    "word_length": 0.1,
    "variety": 0.025,
    "symbol_share": 0.04,
    "capital_share": 0.08,
    "digit_share": 0.08,
    "mark_share": 0.06,
    "dup_line_share": 0.1,
    "repeat_share": 0.25,
}


def _feature_vector() -> Column:
    """Build variance-stabilised features: arcsine square root for proportions, otherwise log1p."""
    # Unlike the type-token ratio, this ratio of logs barely decreases with document length.
    lexical_diversity = F.log1p("n_distinct_words") / F.log1p(
        F.greatest("n_words", F.lit(1))
    )
    features = {
        "n_words": F.col("n_words"),
        "variety": lexical_diversity,
        **text_ratios(),
    }
    return F.array(
        *[
            (
                F.asin(F.sqrt(features[name]))
                if name.endswith("_share")
                else F.log1p(features[name])
            )
            for name in DEVIATION_FLOORS
        ]
    )


def _scope_key(groups: Sequence[str]) -> Column:
    """Build a null-safe string key from a prefix of the grouping columns."""
    return F.to_json(F.array(*[F.col(name).cast("string") for name in groups]))


def detect_outliers(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    *,
    support: float = 0.75,
    false_alarm_rate: float = 1e-6,
    min_group_rows: int = 50,
) -> DataFrame:
    """Flag documents using base quality rules and their Mahalanobis distance from their group.

    Returns `doc_id`, the `groups`, the text counts, `base_failed` (too short or too repetitive),
    the `distance`, the `scope` it was measured in, and `kept`. Estimates are fitted on all
    documents that pass the base rules. The rejection threshold is the distance that normally
    distributed vectors would exceed with probability `false_alarm_rate`.

    A group with fewer than `min_group_rows` such documents falls back to a coarser scope by
    dropping the last grouping column, and so on up to the whole corpus. If even that is too small,
    the distance is null and only the base rules apply. Null is a valid group value. Null and empty
    texts fail the base rules. Duplicate rows all count, other columns are ignored, and empty input
    returns no rows.
    """
    counts = materialize(text_counts(docs, ["doc_id", *groups]), "counts")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    features = counts.withColumns(
        {"base_failed": base_failed, "vector": _feature_vector()}
    )

    scopes = F.array(*[_scope_key(groups[:depth]) for depth in range(len(groups) + 1)])
    vectors = features.filter(~base_failed).select(
        F.explode(scopes).alias("scope"),
        "vector",
        uniform("doc_id", *COUNT_COLUMNS).alias("lot"),
    )
    config = ConcentrationConfig(list(DEVIATION_FLOORS.values()), support)
    estimates = fit_robust_covariance(vectors, config, min_group_rows)

    group_key = _scope_key(groups).alias("group")
    candidates = features.select(group_key, scopes.alias("scopes")).distinct()
    candidates = candidates.select(
        "group", F.posexplode("scopes").alias("depth", "scope")
    )
    narrowest = F.max_by(F.struct("scope", "center", "whitening"), "depth").alias(
        "estimate"
    )
    baselines = (
        join_lookup_by_size(candidates, estimates, "scope")
        .groupBy("group")
        .agg(narrowest)
    )
    baselines = materialize(baselines.select("group", "estimate.*"), "chosen")

    n_features = len(DEVIATION_FLOORS)
    threshold = chi_squared_quantile(1 - false_alarm_rate, n_features) ** 0.5
    is_outlier = F.coalesce(F.col("distance") > threshold, F.lit(False))
    return (
        join_lookup_by_size(
            features.withColumn("group", group_key), baselines, "group", "left"
        )
        .withColumn("distance", F.sqrt(squared_distance(n_features)))
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
        .select(
            "doc_id",
            *groups,
            *COUNT_COLUMNS,
            "base_failed",
            "distance",
            "scope",
            "kept",
        )
    )
