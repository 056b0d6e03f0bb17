"""A quality classifier built from a small set of interpretable rules over text statistics.

The rules are compiled into one column expression, so scoring needs no model on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.corpus import uniform
from loanloom.llm.rule_learning import Condition, Rule, learn_rules
from loanloom.llm.text_statistics import COUNT_COLUMNS, text_counts, text_ratios
from loanloom.sources.scratch import materialize

MAX_TRAINING_ROWS = 50_000


def _feature_columns() -> dict[str, Column]:
    return {"n_words": F.col("n_words").cast("double"), **text_ratios()}


def _total(terms: list[Column]) -> Column:
    """Sum the terms as a balanced tree to keep the expression shallow."""
    mid = len(terms) // 2
    return _total(terms[:mid]) + _total(terms[mid:]) if mid else terms[0]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of high quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self) -> Column:
        """Return the probability of label 1 as an expression over the `text_counts` columns."""
        features = _feature_columns()

        def to_predicate(condition: Condition) -> Column:
            value = features[condition.statistic]
            return (
                value > condition.threshold
                if condition.above
                else value <= condition.threshold
            )

        terms = [
            F.when(reduce(and_, map(to_predicate, rule)), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_total([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    counts_df: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    trees: int = 60,
    depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble on `text_counts` output and `labels` (`doc_id` and a 0/1 `label`).

    At most `max_training_rows` labeled ids are sampled by hash. Null ids and labels are dropped.
    For duplicate ids, labels are averaged and the longest text is used. With no rows or only one
    class, the model has no rules and predicts the smoothed positive rate.
    """
    labels_df = labels.select("doc_id", "label").dropna()
    labels_df = materialize(
        labels_df.groupBy("doc_id").agg(F.avg("label").alias("label")), "labels"
    )
    sample_key = uniform("doc_id")
    candidates_df = labels_df.filter(
        sample_key * labels_df.count() < 1.25 * max_training_rows
    )
    sampled_df = F.broadcast(candidates_df.orderBy(sample_key).limit(max_training_rows))

    features = _feature_columns()
    examples = (
        counts_df.join(sampled_df, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(F.struct(*COUNT_COLUMNS)).alias("counts"))
        .select("doc_id", "label", "counts.*")
        .select("doc_id", F.array("label", *features.values()).alias("values"))
        .toArrow()
        .sort_by("doc_id")
    )
    train_data = np.array(examples["values"].to_pylist()).reshape(-1, len(features) + 1)
    params = learn_rules(
        list(features), train_data[:, 1:], train_data[:, 0], trees, depth, penalty
    )
    return RuleEnsemble(*params)


def classify_quality(docs: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Train on the labeled documents with `fit_rule_ensemble`, then score all documents.

    Returns `doc_id`, `score` and `predicted` (1 if `score` >= 0.5). Each score depends only on the
    full text, with null treated as empty. Duplicate rows are all scored, other columns are ignored,
    and empty input returns no rows.
    """
    counts_df = materialize(text_counts(docs), "counts")
    model = fit_rule_ensemble(counts_df, labels, **fit_kwargs)
    scored_df = counts_df.select("doc_id", model.score().alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
