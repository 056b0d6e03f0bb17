import numpy as np
import pytest
from pyspark.sql import functions as F

from loanloom.llm import queries
from loanloom.llm.corpus import assign_fold, read_corpus
from loanloom.llm.language import FAMILIES, fit_language_model
from loanloom.llm.ngram_svm import Features, train_svm
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_tuples

# Synthetic languages. Closely related ones share all but two of their syllables.
SYLLABLES = {
    "da": "sk er en et og af hv ør æg",
    "sv": "sk er en et och av hv ör æg",
    "es": "os as de la que ción ñe ue",
    "pt": "os as de la que ção nhe ue",
    "it": "zi one gli che tt ll o a",
    "zz": "ки но ра ст ов ли",
}


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = dict.fromkeys(SYLLABLES, 30) | {"es": 400}
    rows = [
        (doc_id, make_text(doc_id, 60, SYLLABLES[lang]), lang)
        for lang, count in doc_counts.items()
        for doc_id in range(count)
    ]
    invalid_rows = [
        (1, "no label", None),
        (2, "123", "xx"),
        (3, None, "yy"),
        (4, "unknown", "und"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, *invalid_rows, rows[0]]))
    return fit_language_model(docs, examples_per_side=100)


def test_language_predictions_are_accurate_on_held_out_documents_without_label_leakage(
    spark, sample, tmp_path
):
    docs = read_corpus(spark, sample)
    predictions = queries.language_predictions(spark, sample)
    rows = predictions.join(docs, "doc_id").toPandas()
    assert len(rows) == docs.count() and rows.score.between(0, 1).all()
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.98

    masked_df = docs.withColumn(
        "lang", F.when(assign_fold(4) == 2, "xx").otherwise(F.col("lang"))
    )
    masked_df.drop("source").repartition(3).write.parquet(str(tmp_path / "documents"))
    assert_same_rows(queries.language_predictions(spark, str(tmp_path)), predictions)


def test_distinguishes_similar_languages_within_family(spark, model):
    assert model.families == [["da", "sv"], ["es", "it", "pt"], ["zz"]]
    rows = [
        (n, make_text(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(900, 920)
    ]
    uppercase_rows = [
        (n, text.upper().replace(" ", "!! "), lang) for n, text, lang in rows
    ]
    predictions = model.identify(documents(spark, rows + uppercase_rows), ["lang"])
    assert to_sorted_tuples(predictions.where("lang != lang_pred OR score < 0.5")) == []


def test_regional_tags_map_to_base_language_family(spark):
    tags = ["ES", "pt-BR", "pt_PT", "zz", "zz-Cyrl"]
    docs = documents(spark, [(n, make_text(n, 30), tag) for n, tag in enumerate(tags)])
    assert fit_language_model(docs).families == [tags[:3], tags[3:]]


def test_fits_all_listed_languages_and_raises_on_too_many_families(spark):
    codes = [code for members in FAMILIES.values() for code in members]
    # Synthetic texts: each language has one word, made of two letters unique to that language.
    words = [chr(0x4E00 + 67 * n) + chr(0xAC00 + 71 * n) for n in range(len(codes))]
    docs = documents(
        spark, [(n, f"{words[n]} " * 2, code) for n, code in enumerate(codes)]
    )
    predictions = fit_language_model(docs).identify(docs, ["lang"])
    assert len(set(codes)) == len(codes) == 140
    assert predictions.where("lang = lang_pred").count() >= 0.98 * len(codes)
    with pytest.raises(ValueError, match="group languages in families"):
        fit_language_model(docs, families={})


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = (
        make_text(1, 20_000, SYLLABLES["it"])
        + " "
        + make_text(2, 200_000, SYLLABLES["zz"])
    )
    assert model.identify(documents(spark, [(1, text)])).first().lang_pred == "zz"


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, None)])
    )
    predictions = model.identify(docs, docs.columns)
    assert sorted(predictions.columns) == sorted(docs.columns)
    undetermined_df = predictions.where("lang_pred = 'und'").select("doc_id", "score")
    assert to_sorted_tuples(undetermined_df) == [
        (doc_id, 0.0) for doc_id in (0, 1, 2, 3, 9, None)
    ]


def test_filter_keeps_known_language_rows_unchanged(spark, model):
    danish, italian = (make_text(7, 30, SYLLABLES[lang]) for lang in ("da", "it"))
    known_rows = [(1, danish), (1, danish), (None, italian, "wrong")]
    unknown_rows = [(3, None), (4, "1 2 3"), (5, "日本語のテキストです")]
    docs = with_conflicting_columns(documents(spark, known_rows + unknown_rows))
    assert_same_rows(
        model.keep_identified(docs),
        with_conflicting_columns(documents(spark, known_rows)),
    )
    assert model.keep_identified(docs, wanted=["it"]).count() == 1


@pytest.mark.parametrize("taught", [["da", "es"], ["da", "sv", "es", "pt"]])
def test_rejects_unknown_scripts_with_few_training_languages(spark, taught):
    # Synthetic texts. A foreign quotation in a training document must not mark its script as known.
    rows = [
        (n, make_text(n, 60, SYLLABLES[lang]), lang)
        for lang in taught
        for n in range(20)
    ]
    rows += [(20, make_text(20, 60, SYLLABLES["da"]) + " " + SYLLABLES["zz"], "da")]
    rows += [(21, make_text(21, 60, SYLLABLES["es"]) + " Łódź 東京", None)]
    scripts = [
        SYLLABLES["zz"],
        "日本 語 の テキ スト",
        "κα λη με ρα",
        "مر حب ال عا",
        "한 국 어 말",
    ]
    foreign_rows = [
        (100 + n, make_text(n, 60, syllables) + " que", None)
        for n, syllables in enumerate(scripts)
    ]
    docs = documents(spark, rows + foreign_rows)
    assert_same_rows(
        fit_language_model(docs).keep_identified(docs), documents(spark, rows)
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([(1, "abc", "en")], ("en", 1.0))]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    fitted_model = fit_language_model(documents(spark, rows))
    assert to_sorted_tuples(
        fitted_model.identify(documents(spark, [(1, "text")]), [])
    ) == [expected]
    assert to_sorted_tuples(fitted_model.identify(documents(spark, []))) == []


def test_svm_maximizes_margin():
    points = np.array([[0.6, 0.8], [-0.6, 0.8], [1, 0], [-1, 0]], np.float32)
    examples = [Features(np.arange(2), point) for point in points]
    weights = train_svm(examples, np.array([1, -1, 1, -1]), cost=100)
    assert weights[:2] == pytest.approx([1 / 0.6, 0], abs=0.02)
