"""Tests for language identification, evaluated on held-out texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    COMMON_WORDS,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_input_table, index_by_key
from tickloom.llm import queries
from tickloom.llm.language import identify_languages, train_language_model

LANGS = ["en"] * 300 + [*COMMON_WORDS] * 40
UNSEEN_LANGUAGE_TEXTS = [
    "今天天气很好，我们一起去公园散步，然后在湖边吃午饭。",
    "Σήμερα ο καιρός είναι πολύ καλός και θα πάμε βόλτα στη θάλασσα.",
    "오늘은 날씨가 좋아서 친구와 함께 공원에 갔습니다.",
    "xqzj kqwv zzxq vbnm qwrt jjkx wwqz",
]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        generate_text(lang, 10 + seed % 60, seed) for seed, lang in enumerate(LANGS)
    ]
    return documents(
        spark, [*texts, None, "123", "no label"], [*LANGS, "xx", "yy", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_per_side=60)


def test_groups_languages_into_families_with_pairwise_classifiers(model):
    assert model.languages == [["de", "en", "nl"], ["es", "pt"], ["ru"]]
    assert [len(classifiers) for classifiers in (model.between, *model.within)] == [
        3,
        3,
        1,
        0,
    ]


def test_distinguishes_similar_languages_in_short_unseen_texts(model):
    langs = [*COMMON_WORDS] * 50
    predictions = model.predict(
        pa.array(
            [generate_text(lang, 12, -seed - 1) for seed, lang in enumerate(langs)]
        )
    )
    assert np.mean(np.array(predictions.field("lang_pred")) == langs) >= 0.99
    assert all(0 <= score <= 1 for score in predictions.field("score").to_pylist())


def test_unseen_scripts_and_gibberish_score_low(model):
    assert (
        max(model.predict(pa.array(UNSEEN_LANGUAGE_TEXTS)).field("score").to_pylist())
        < 0.2
    )


def test_single_language_model_scores_only_its_language_high(labelled):
    english_model = train_language_model(labelled.where("lang = 'en'"))
    english_score, *other_scores = (
        english_model.predict(
            pa.array([generate_text("en", 12, -1), *UNSEEN_LANGUAGE_TEXTS])
        )
        .field("score")
        .to_pylist()
    )
    assert english_score == 1 and max(other_scores) < 0.05


def test_prediction_is_independent_of_other_rows_in_batch(model):
    texts = ["a", generate_text("pt", 30, 0), "ß", generate_text("nl", 5, 1).upper()]
    assert model.predict(pa.array(texts)).to_pylist() == [
        model.predict(pa.array([text]))[0].as_py() for text in texts
    ]


def test_training_ignores_row_order_and_duplicates(labelled, model):
    retrained = train_language_model(
        labelled.union(labelled.where("doc_id % 3 = 0")).repartition(5),
        sample_per_side=60,
    )
    np.testing.assert_array_equal(
        np.vstack([retrained.between, *retrained.within]),
        np.vstack([model.between, *model.within]),
    )
    np.testing.assert_array_equal(
        np.vstack(retrained.profiles), np.vstack(model.profiles)
    )


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        " 12 ?! 😀",
        generate_text("de", 200_000, 1),
        *[generate_text("es", 20, -1)] * 2,
    ]
    rows = collect_sorted(
        identify_languages(
            with_conflicting_columns(documents(spark, texts), "score", "label"), model
        )
    )
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "de", "es", "es"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[4].score == rows[
        5
    ].score > 0.5
    assert {row.label for row in rows} == {"decoy"}


@pytest.mark.parametrize(
    "texts, expected", [([], ("und", 0.0)), (["only one"], ("en", 1.0))]
)
def test_model_trained_on_zero_or_one_language(spark, texts, expected):
    model = train_language_model(documents(spark, texts))
    assert (
        identify_languages(documents(spark, ["words"]), model).first()[-2:] == expected
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_split(spark, small_dir):
    docs = index_by_key(read_input_table(small_dir, "documents"), "doc_id")
    rows = queries.language_id(spark, small_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs
    }
    assert (
        np.mean(
            [row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out]
        )
        >= 0.98
    )
