from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from loanloom.llm import queries
from loanloom.llm.corpus import read_corpus
from loanloom.llm.covariance import (
    ConcentrationConfig,
    chi_squared_quantile,
    fit_robust_covariance,
)
from loanloom.llm.outliers import detect_outliers
from loanloom.llm.rule_ensemble import classify_quality, fit_rule_ensemble
from loanloom.llm.rule_learning import fit_lasso_logistic, learn_rules
from loanloom.llm.text_statistics import text_counts, text_ratios
from tests.llm.samples import (
    CLUSTER_LIKE_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, records, settings, to_sorted_tuples

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_quality_metrics(doc_id: int, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        doc_id,
        *counts,
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_quality_outliers_query_matches_reference_metrics_and_labels(spark, sample):
    result_df = queries.quality_outliers(spark, sample)
    texts = to_sorted_tuples(read_corpus(spark, sample).select("doc_id", "text"))
    assert to_sorted_tuples(result_df.select(*BASE_COLUMNS, "base_failed")) == [
        reference_quality_metrics(*row) for row in texts
    ]
    rows = result_df.join(read_corpus(spark, sample, "labels"), "doc_id").toPandas()
    assert not rows[rows.base_failed].kept.any()
    assert rows[rows.quality == 0].kept.mean() <= 0.03
    assert rows[(rows.quality == 1) & ~rows.base_failed].kept.mean() >= 0.99


def test_applies_only_base_rules_with_too_few_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "x"),
        (20, "a b c d e"),
        (21, "f g h a b c d e f g h"),
    ]
    result_df = detect_outliers(
        with_conflicting_columns(documents(spark, rows)).coalesce(1)
    )
    expected = sorted(reference_quality_metrics(*row) for row in rows)
    assert to_sorted_tuples(result_df.select(*BASE_COLUMNS, "base_failed")) == expected
    assert (
        to_sorted_tuples(result_df.where("kept = base_failed OR distance IS NOT NULL"))
        == []
    )


def test_detects_outliers_per_source(spark):
    def make_table_text(seed: int) -> str:
        return make_text(seed, 90).replace(" ", " | ")

    rows = [(n, make_text(n, 40 + n), "en", None) for n in range(300)]
    rows += [(n, make_table_text(n), "en", "tables") for n in range(300, 360)]
    rows += [
        (901, make_table_text(1), "en", None),
        (902, make_text(2, 90), "en", "tables"),
    ]
    rows += [
        (903, make_table_text(3), "en", "rare"),
        (904, make_table_text(4), None, "rare"),
        (None, make_text(5, 90)),
    ]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        rejected_df = detect_outliers(documents(spark, rows)).where("NOT kept")
        assert to_sorted_tuples(rejected_df.select("doc_id", "scope")) == [
            (901, '["en",null]'),
            (902, '["en","tables"]'),
            (903, '["en"]'),
            (904, "[]"),
        ]


def test_rejects_documents_with_excess_duplicate_lines_or_digits(spark):
    # Synthetic texts, each with one deliberate quality defect.
    def make_text_with_duplicate_lines(count: int) -> str:
        lines = [" ".join(words(make_text(seed, 27))) for seed in range(8)]
        suffixes = ["\nthere" * len(range(i, count, 8)) for i in range(8)]
        return "\n".join(line + suffix for line, suffix in zip(lines, suffixes))

    def make_text_with_digits(letters: str) -> str:
        return make_text(1, 200).translate(
            str.maketrans(letters, "123"[: len(letters)])
        )

    rows = [(n, make_text(n, 100 + n)) for n in range(200)]
    rows += [
        (901, make_text_with_duplicate_lines(14)),
        (902, make_text_with_digits("ent")),
    ]
    rows += [
        (903, make_text_with_duplicate_lines(3)),
        (904, make_text_with_digits("r")),
    ]
    rejected_df = detect_outliers(documents(spark, rows), groups=["lang"]).where(
        "NOT kept"
    )
    assert to_sorted_tuples(rejected_df.select("doc_id", "base_failed")) == [
        (901, False),
        (902, False),
    ]


def get_estimates_by_scope(
    spark, config: ConcentrationConfig, **scopes: np.ndarray
) -> dict:
    rows = [
        (scope, vector.tolist())
        for scope, vectors in scopes.items()
        for vector in vectors
    ]
    pdf = pd.DataFrame(rows, columns=["scope", "vector"])
    pdf["lot"] = np.random.default_rng(0).random(len(pdf))
    estimates = fit_robust_covariance(spark.createDataFrame(pdf), config, min_rows=5)
    return {row["scope"]: row for row in records(estimates)}


def test_robust_covariance_uses_minimum_determinant_subset_and_ignores_outliers(spark):
    rng = np.random.default_rng(1)
    config = ConcentrationConfig([1e-3, 1e-3], 0.75)
    small = np.vstack([rng.normal(size=(13, 2)), rng.normal(6, 1, (3, 2))])
    inliers = rng.multivariate_normal([1, 2], [[1, 0.9], [0.9, 1]], 8000)
    large = np.vstack([inliers, rng.normal([3, -1], 0.3, (1000, 2))])
    estimates = get_estimates_by_scope(
        spark, config, small=small, large=large, tiny=small[:4]
    )
    assert set(estimates) == {"small", "large"}

    subsets = [small[list(indices)] for indices in combinations(range(16), 12)]
    min_det_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    assert estimates["small"]["center"] == pytest.approx(min_det_subset.mean(axis=0))
    whitening = np.reshape(estimates["large"]["whitening"], (2, 2))
    assert estimates["large"]["center"] == pytest.approx([1, 2], abs=0.05)
    assert np.cov(whitening @ inliers.T) == pytest.approx(0.85 * np.eye(2), abs=0.1)


def test_chi_squared_quantiles_match_reference_values():
    assert chi_squared_quantile(0.975, 8) == pytest.approx(17.535, rel=0.01)
    assert chi_squared_quantile(0.75, 10) == pytest.approx(12.549, rel=0.01)


def test_classifier_is_accurate_on_held_out_documents(spark, sample):
    scored_df = queries.quality_scores(spark, sample)
    assert scored_df.count() == read_corpus(spark, sample).count()
    rows = (
        scored_df.where("held_out")
        .join(read_corpus(spark, sample, "labels"), "doc_id")
        .toPandas()
    )
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() >= 0.9


def test_held_out_labels_have_no_effect_on_scores(spark, sample, tmp_path):
    flip_label_expr = (
        "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels = read_corpus(spark, sample, "labels").selectExpr("doc_id", flip_label_expr)
    labels.write.parquet(str(tmp_path / "labels"))
    texts = read_corpus(spark, sample).select("doc_id", "text")
    texts.repartition(3).write.parquet(str(tmp_path / "documents"))
    assert_same_rows(
        *(queries.quality_scores(spark, path) for path in (str(tmp_path), sample))
    )


def test_learns_conjunction_with_few_rules():
    features = np.random.default_rng(2).random((3000, 4))
    labels = ((features[:, 0] > 0.6) & (features[:, 2] <= 0.3)).astype(float)
    _, rules = learn_rules("abcd", features, labels, trees=30, depth=3, penalty=2e-3)
    top_rule = max(rules, key=lambda rule: abs(rules[rule]))
    assert len(rules) <= 20
    assert {
        (name, above, round(threshold, 1)) for name, above, threshold in top_rule
    } == {
        ("a", True, 0.6),
        ("c", False, 0.3),
    }


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(3)
    features = rng.random((2000, 12)) < 0.4
    labels = (
        rng.random(2000) < 0.2 + 0.5 * features[:, 0] + 0.2 * features[:, 1]
    ).astype(float)
    intercept, weights = fit_lasso_logistic(features, labels, np.full(12, 0.015))
    gradient = (
        (labels - 1 / (1 + np.exp(-intercept - features @ weights))) @ features / 2000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([0.015, 0.015], abs=1e-4)
        and np.abs(gradient).max() < 0.0151
    )


def test_compiled_rules_match_python_evaluation(spark):
    texts = [
        make_text(n, 50).upper() if n % 4 == 0 else make_text(n, 50) for n in range(200)
    ]
    counts = text_counts(documents(spark, enumerate(texts)))
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id % 4 > 0) AS label")
    model = fit_rule_ensemble(counts, labels, max_training_rows=120)
    assert "capital_share" in str(model).splitlines()[1]
    for row in records(counts.withColumns({**text_ratios(), "score": model.score()})):
        matched_rules = [
            r
            for r in model.weights
            if all((row[name] > threshold) == above for name, above, threshold in r)
        ]
        odds = np.exp(
            model.intercept + sum(model.weights[rule] for rule in matched_rules)
        )
        assert row["score"] == pytest.approx(odds / (1 + odds))
        assert (row["score"] > 0.5) == (row["doc_id"] % 4 > 0)


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 0.5),
        ([(None, 0), (1, None), (4, 1), (4, 1), (99, 0)], 0.75),
        ([(0, 0), (1, 1)], 0.5),
    ],
)
def test_uninformative_labels_give_constant_score_on_edge_case_rows(
    spark, labels, score
):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "y")])
    )
    scored_rows = records(
        classify_quality(docs, spark.createDataFrame(labels, "doc_id long, label int"))
    )
    assert [row["score"] for row in scored_rows] == pytest.approx(
        [score] * (len(EDGE_CASE_TEXTS) + 2)
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    assert (
        to_sorted_tuples(detect_outliers(docs))
        == to_sorted_tuples(classify_quality(docs, labels))
        == []
    )
