"""Hierarchical language identification: predict the family, then the language within it.

Each stage uses one-vs-one voting among linear SVMs over hashed byte n-grams. A classifier for two
related languages is trained on only those two, so it learns the features that distinguish them
rather than those they share. Each classifier is trained in its own task.

Voting always yields a label, so a text is only classified if it is mostly in known scripts.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.batches import map_texts
from loanloom.llm.corpus import uniform
from loanloom.llm.ngram_svm import (
    DIMENSIONS,
    Features,
    extract_ngram_features,
    train_svm,
)
from loanloom.llm.scripts import script_proportions
from loanloom.llm.selection import join_lookup_by_size, sample_per_class
from loanloom.sources.scratch import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.3
# A text is undetermined unless this fraction of its letters is in scripts seen in training.
MIN_KNOWN_SCRIPT_SHARE = 0.5
EXAMPLES_PER_SIDE = 1000
# The model is shipped to every task, and each classifier adds 64 KB.
MAX_CLASSIFIERS = 2000

# ISO 639 codes of languages that are related or easily confused in writing, by family.
FAMILIES = {
    "Baltic": "lt lv".split(),
    "Bantu": "lg ln ny rn rw sn ss st sw tn ts xh zu".split(),
    "Celtic": "br cy ga gd gv kw".split(),
    "Cushitic": "aa om so".split(),
    "Dravidian": "kn ml ta te".split(),
    "Germanic": "af da de en fo fy is lb li nb nl nn no sv yi".split(),
    "Han-written": "ja wuu yue zh".split(),
    "Indo-Aryan": "as bn dv gu hi mr ne or pa sa sd si ur".split(),
    "Iranian": "ckb fa ku os ps tg".split(),
    "Malayo-Polynesian": "ceb fj id jv mg mi ms sm su tl to war".split(),
    "Romance": "an ca co es fr gl ht it la oc pt rm ro sc wa".split(),
    "Semitic": "am ar arz he mt ti".split(),
    "Slavic": "be bg bs cs hr mk pl ru sh sk sl sr uk".split(),
    "Tai": "lo th".split(),
    "Tibeto-Burman": "bo dz my".split(),
    "Turkic": "az ba cv kk ky tk tr tt ug uz".split(),
    "Uralic": "et fi hu kv se".split(),
    "West African": "ak bm ee ff ha ig wo yo".split(),
}

# Word counts of the excerpts that augment each example, to improve accuracy on short texts.
_EXCERPT_WORDS = (2, 4, 8, 24)
# Sigmoid slope for confidence: 0.5 at the decision boundary, 0.98 at the training margin of 1.
_CONFIDENCE_SLOPE = 4.0
# A script is known if it averages this fraction of a language's texts. Excludes occasional quotes.
_MIN_SCRIPT_SHARE = 0.02
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes. A positive margin is a vote for the first class."""

    pairs: np.ndarray
    weights: np.ndarray

    def winner(self, features: Features) -> tuple[int, float]:
        """Return the top-voted class and its lowest pairwise confidence, which breaks ties."""
        if not len(self.pairs):
            return 0, 1.0
        margins = features.values @ self.weights[features.slots]
        first, second = self.pairs.T
        margin_matrix = np.full((second[-1] + 1,) * 2, np.inf)
        margin_matrix[first, second], margin_matrix[second, first] = margins, -margins
        confidence = 0.5 + 0.5 * np.tanh(
            margin_matrix.min(axis=1) * _CONFIDENCE_SLOPE / 2
        )
        best_class = int(np.argmax((margin_matrix > 0).sum(axis=1) + confidence))
        return best_class, float(confidence[best_class])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: languages by family, family and language classifiers, and known scripts."""

    families: Sequence[Sequence[str]]
    among: OneVsOneClassifier
    within: Sequence[OneVsOneClassifier]
    scripts: frozenset[str]

    def _can_read(self, text: str) -> bool:
        shares = {"LATIN": 1.0} if text.isascii() else script_proportions(text)
        return (
            sum(shares[name] for name in shares if name in self.scripts)
            >= MIN_KNOWN_SCRIPT_SHARE
        )

    def _identify_chunk(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        languages = [UNDETERMINED] * len(texts)
        scores = [0.0] * len(texts)
        has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        for i in np.flatnonzero(has_letters) if self.families else ():
            if not self._can_read(text := texts[i].as_py()):
                continue
            features = extract_ngram_features(text)
            family_idx, family_score = self.among.winner(features)
            lang_idx, lang_score = self.within[family_idx].winner(features)
            languages[i], scores[i] = (
                self.families[family_idx][lang_idx],
                family_score * lang_score,
            )
        return languages, scores

    def identify(
        self, docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return `keep_cols`, the `lang_pred` of each full text and a confidence `score` in [0, 1].

        Texts that are null, have no letters or are mostly in unknown scripts get `und` and score 0,
        as do all texts if the model has no languages. Existing `lang_pred` and `score` columns are
        overwritten. Duplicate rows get identical results, and empty input returns no rows.
        """
        return map_texts(
            docs, self._identify_chunk, "lang_pred string, score double", keep_cols
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        wanted: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows identified with at least `min_score`, in a `wanted` language if given."""
        predictions = self.identify(
            docs.select("text", F.struct("*").alias("row")), ["row"]
        )
        is_accepted = (F.col("lang_pred") != UNDETERMINED) & (
            F.col("score") >= min_score
        )
        if wanted is not None:
            is_accepted &= F.col("lang_pred").isin(list(wanted))
        return predictions.where(is_accepted).select("row.*")


def _generate_examples(text: str) -> Iterator[Features]:
    yield extract_ngram_features(text)
    words = text.split()
    rng = np.random.default_rng(len(text))
    for length in _EXCERPT_WORDS:
        if length < len(words):
            start = rng.integers(len(words) - length + 1)
            yield extract_ngram_features(" ".join(words[start : start + length]))


def _generate_chunk_examples(texts: pa.Array) -> list[list]:
    return [
        [
            [example.pack() for example in _generate_examples(text)]
            for text in texts.to_pylist()
        ]
    ]


def _train_classifier(rows: pd.DataFrame) -> pd.DataFrame:
    examples = rows.sort_values(["lang", "place"]).explode("examples")
    features = [Features.unpack(packed) for packed in examples["examples"]]
    weights = train_svm(features, examples["side"].to_numpy())
    return pd.DataFrame(
        {"machine": rows["machine"].iloc[:1], "weights": [weights.tobytes()]}
    )


def _group_by_family(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    """Group languages by family. `pt-BR` falls back to `pt`; an unlisted code is its own family."""
    family_by_lang = {
        language: name for name, members in families.items() for language in members
    }
    grouped = defaultdict(list)
    for language in sorted(languages):
        code = re.split("[-_]", language.lower())[0]
        grouped[family_by_lang.get(language, family_by_lang.get(code, (code,)))].append(
            language
        )
    return list(grouped.values())


def _compute_chunk_script_shares(texts: pa.Array) -> list[list]:
    return [[list(script_proportions(text).items()) for text in texts.to_pylist()]]


def _collect_known_scripts(sample: DataFrame) -> frozenset[str]:
    shares = map_texts(
        sample, _compute_chunk_script_shares, "shares map<string, double>", ["lang"]
    )
    script_totals = (
        shares.select("lang", F.explode("shares").alias("script", "share"))
        .groupBy("lang", "script")
        .agg(F.sum("share").alias("share"))
        .withColumn("texts", F.sum("share").over(Window.partitionBy("lang")))
    )
    known_scripts = script_totals.where(
        F.col("share") >= _MIN_SCRIPT_SHARE * F.col("texts")
    )
    return frozenset(row.script for row in known_scripts.collect())


def _train_pairwise_classifiers(
    sample: DataFrame, class_pairs: list[tuple[list[str], list[str]]], size: int
) -> np.ndarray:
    """Train one SVM per pair of language sets and return their weights as matrix columns."""
    weights = np.zeros((DIMENSIONS, len(class_pairs)), np.float32)
    if not class_pairs:
        return weights
    assignments = [
        {
            "lang": language,
            "machine": pair_idx,
            "side": label,
            "quota": -(-size // len(languages)),
        }
        for pair_idx, pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), pair)
        for language in languages
    ]
    assignments = sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    repartitioned = sample.repartition("lang", "place")
    examples = map_texts(
        repartitioned,
        _generate_chunk_examples,
        "examples array<binary>",
        ["lang", "place"],
    )
    classifiers = (
        join_lookup_by_size(examples, assignments, "lang")
        .where(F.col("place") <= F.col("quota"))
        .groupBy("machine")
        .applyInPandas(_train_classifier, "machine long, weights binary")
    )
    for pair_idx, weight_bytes in classifiers.collect():
        weights[:, pair_idx] = np.frombuffer(weight_bytes, np.float32)
    return weights


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_side: int = EXAMPLES_PER_SIDE,
) -> LanguageModel:
    """Fit a model on `lang` labels, skipping null and `und` labels and texts without letters.

    Each binary classifier uses up to about `examples_per_side` full documents per class, sampled by
    hash. Raises `ValueError` rather than dropping a language to stay within `MAX_CLASSIFIERS`.
    """
    is_usable = (F.col("lang") != UNDETERMINED) & F.col("text").rlike(_LETTER_PATTERN)
    labelled = docs.select("doc_id", "text", "lang").where(is_usable)
    counts = materialize(labelled.groupBy("lang").count(), "languages")
    lang_groups = _group_by_family(
        [row.lang for row in counts.take(MAX_CLASSIFIERS + 2)], families
    )

    class_sets = [
        lang_groups,
        *([[language] for language in family] for family in lang_groups),
    ]
    if sum(comb(len(classes), 2) for classes in class_sets) > MAX_CLASSIFIERS:
        raise ValueError(
            f"over {MAX_CLASSIFIERS} machines are needed; group languages in families"
        )
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    sample_key = uniform("doc_id", "text")
    sample = sample_per_class(labelled, counts, "lang", sample_key, examples_per_side)
    sample = materialize(sample, "examples")
    weights = _train_pairwise_classifiers(sample, class_pairs, examples_per_side)
    classifiers = []
    for classes in class_sets:
        pairs = np.array(list(combinations(range(len(classes)), 2)))
        pair_weights, weights = np.hsplit(weights, [len(pairs)])
        classifiers.append(
            OneVsOneClassifier(pairs, np.ascontiguousarray(pair_weights))
        )
    return LanguageModel(
        lang_groups, classifiers[0], classifiers[1:], _collect_known_scripts(sample)
    )
