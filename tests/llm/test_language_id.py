"""Tests for language identification, using synthetic languages generated from syllables."""

import pytest

from reelyard.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.helpers import collect_rows, table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, generate_text

LANGUAGES = {
    "north": "ba ke li mo nu ra sko dor fim".split(),
    "south": "ba ke la mi no ru ção ñe qui".split(),
    "east": "да же ли мо ну ра ско".split(),
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (generate_text(n, 50, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(40)
    ]
    return fit_language_model(
        table(
            spark,
            LABELLED_SCHEMA,
            [*labelled, (None, "mute"), ("1 2", "mute"), ("text", None)],
        )
    )


def identify_texts(spark, model, texts, **kwargs):
    return sorted(
        identify_languages(
            make_corpus_df(spark, enumerate(texts)), model, **kwargs
        ).collect()
    )


def test_identifies_language_of_held_out_texts(spark, model):
    cases = [
        (generate_text(n, 8, syllables).upper(), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(100, 150)
    ]
    predictions = identify_texts(spark, model, [text for text, _ in cases])
    assert model.languages == ("east", "north", "south")
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_segments_mixed_language_text_into_spans(spark, model):
    north = "skodor fimsko " * 20
    south = "çãoñe quição " * 8
    east = "скода"
    (row,) = identify_texts(spark, model, [north + south + east])
    south_start = len(north)
    east_start = len(north + south)
    assert list(map(tuple, row.lang_spans)) == [
        (0, south_start - 1, "north"),
        (south_start, east_start - 1, "south"),
        (east_start, east_start + 5, "east"),
    ]
    assert (row.lang_pred, row.score) == ("north", pytest.approx(240 / (240 + 88 + 5)))


def test_switch_penalty_controls_whether_single_foreign_word_forms_a_span(spark, model):
    text = "skodor fimsko dorfim çãoñe skodor fimsko dorfim"
    assert [
        len(identify_texts(spark, model, [text], switch_penalty=p)[0].lang_spans)
        for p in (1.0, 16.0)
    ] == [3, 1]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [text for _, text in EDGE_CASE_ROWS] + ["12 !?", "́", "日本語"]
    predictions = identify_texts(spark, model, texts)
    assert [row.lang_pred == "und" for row in predictions] == [
        not any(map(str.isalpha, t or "")) for t in texts
    ]
    assert all(0 <= row.score <= 1 for row in predictions) and [
        row.score for row in predictions[-3:]
    ] == [0, 0, 0]
    assert identify_texts(spark, model, [None])[0][2:] == ("und", 0.0, [])


def test_filter_drops_documents_without_a_known_language(spark, model):
    docs = make_corpus_df(
        spark, [(1, "skodor fim"), (2, None), (3, "404"), (4, "Ελληνικά μόνο")]
    )
    assert collect_rows(filter_by_language_score(docs, model)) == [(1, "skodor fim")]


def test_model_fitted_without_labels_predicts_undetermined(spark):
    model = fit_language_model(table(spark, LABELLED_SCHEMA, [("text", None)]))
    assert identify_texts(spark, model, ["text"])[0][2:] == ("und", 0.0, [])
