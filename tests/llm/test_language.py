"""Tests for language identification, using five synthetic languages of a few syllables each."""

from random import Random

import pytest

from firmtree.errors import InputError
from firmtree.llm.language import (
    MAX_LANGUAGES,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import documents, edge_case_rows

SYLLABLES = {
    "aa": "ka ti mo ru sha ne lo".split(),
    "bb": "sch ein ung ber lich ne lo".split(),
    "cc": "ко ра ти мы ще".split(),
    "dd": "嵐 嶼 霧 汀 螢 洲".split(),
    "ee": "कि ता रु मे".split(),
}


def generate_language_text(lang: str, seed: int, n_words: int) -> str:
    rng = Random(seed)
    words = ("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))
    return ("" if lang == "dd" else " ").join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, generate_language_text(lang, seed, 60), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [(1, generate_language_text("aa", 0, 900), "aa"), (2, None, "aa")]
    rows += [(3, "unlabelled", None), (4, "1", "x")]
    return train_language_model(documents(spark, rows))


def predict_languages(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    return identify_languages(docs, model).orderBy("doc_id").collect()


def test_classifies_unseen_texts_case_insensitively(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(20)]
    texts = [
        generate_language_text(lang, seed, 4).upper()
        for seed, lang in enumerate(expected, 100)
    ]
    rows = predict_languages(spark, model, texts)
    assert [row.lang_pred for row in rows] == expected
    assert all(0.7 < row.score <= 1 for row in rows)


def test_segments_foreign_passages_but_not_isolated_same_script_words(spark, model):
    segments = [
        generate_language_text("aa", 1, 30)
        + " berlich "
        + generate_language_text("aa", 2, 30),
        generate_language_text("bb", 3, 20),
    ]
    segments += [
        generate_language_text("cc", 4, 1),
        generate_language_text("dd", 5, 20),
        generate_language_text("ee", 6, 5),
    ]
    text = "𝟙 " + ", ".join(segments) + "."
    (row,) = predict_languages(spark, model, [text])
    labelled_segments = [(span.lang, text[span.start : span.end]) for span in row.spans]
    assert labelled_segments == list(zip(SYLLABLES, segments))
    assert row.lang_pred == "aa" and 0.4 < row.score < 0.7


def test_texts_without_letters_or_known_scripts_score_zero(spark, model):
    rows = predict_languages(spark, model, [None, "", "12 + 3", "ि", "ΟΔΟΣ"])
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0)] * 4 + [
        ("aa", 0)
    ]


def test_handles_edge_cases_untrained_model_and_empty_input(spark, model):
    docs = documents(spark, edge_case_rows())
    rows = identify_languages(docs, model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in edge_case_rows()]
    assert all(0 <= row.score <= 1 for row in rows)
    assert max(span.end for row in rows for span in row.spans) == 179_999
    untrained_model = train_language_model(documents(spark, []))
    assert {
        row.lang_pred for row in identify_languages(docs, untrained_model).collect()
    } == {"und"}
    assert identify_languages(documents(spark, []), model).collect() == []


def test_training_rejects_too_many_language_labels(spark):
    rows = [(n, "text", f"label {n}") for n in range(MAX_LANGUAGES + 1)]
    with pytest.raises(InputError, match="at most"):
        train_language_model(documents(spark, rows))
