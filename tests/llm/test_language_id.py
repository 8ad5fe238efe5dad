"""Tests for language identification, including accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from pentaframe.llm import language_id
from pentaframe.llm.language_id import LanguageModel, compute_profiles
from pentaframe.llm.reports import document_languages
from tests.llm.corpora import documents, generate_text, read_column
from tests.support import create_dataframe, collect_sorted_rows

SYLLABLES_BY_LANGUAGE = {
    "el": ("κα", "λο", "μη", "τρε"),
    "ja": ("か", "日本", "の", "語"),
    "xx": ("ka", "lo", "mi", "ren"),
}


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (generate_text(40, seed, syllables), language)
        for language, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(3)
    ]
    return create_dataframe(
        spark, "text string, lang string", [*rows, (None, "el"), ("ka ka", None)]
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    languages = read_column(sample_dir, column="lang")
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_recognizes_any_script_and_marks_texts_without_letters_undetermined(
    spark, lessons
):
    texts = {1: "ΚΑΛΟ ΜΗ", 2: "日本語の", 3: "kalo mi", 4: None, 5: "", 6: "12 ?! 😀"}
    predictions = collect_sorted_rows(
        LanguageModel.fit(lessons).predict(documents(spark, texts))
    )
    assert [language for _, language, _ in predictions] == [
        "el",
        "ja",
        "xx",
        "und",
        "und",
        "und",
    ]
    assert [score > 0 for *_, score in predictions] == [True] * 3 + [False] * 3


def test_long_text_is_not_truncated(spark, lessons):
    text = "ka " * 600_000 + generate_text(2000, 9, SYLLABLES_BY_LANGUAGE["el"])
    assert (
        LanguageModel.fit(lessons)
        .predict(documents(spark, {1: text}))
        .first()
        .lang_pred
        == "el"
    )


def test_prototypes_equal_sum_of_profiles_regardless_of_partitioning(lessons):
    japanese_texts = [
        row.text.encode() for row in lessons.filter("lang = 'ja'").collect()
    ]
    for num_partitions in (1, 5):
        model = LanguageModel.fit(lessons.repartition(num_partitions))
        assert model.languages == ("el", "ja", "xx")
        assert (
            model.prototypes[1]
            == compute_profiles(pa.array(japanese_texts)).sum(axis=0)
        ).all()


def test_binding_is_bipolar_and_sensitive_to_letter_order():
    single_letter, forward, backward = compute_profiles(
        pa.array([b"a", b"abcdefgh", b"hgfedcba"])
    )
    assert set(single_letter) == {-1, 1}
    assert abs(forward @ backward) < 0.1 * (forward @ forward)


def test_breaks_ties_alphabetically_by_language(spark):
    training_docs = create_dataframe(
        spark, "text string, lang string", [("kalo", "zz"), ("kalo", "aa")]
    )
    assert collect_sorted_rows(
        LanguageModel.fit(training_docs).predict(documents(spark, {1: "Kalo!"}))
    ) == [(1, "aa", pytest.approx(1))]


def test_predicts_undetermined_without_training_data(spark, lessons):
    assert collect_sorted_rows(
        LanguageModel.fit(lessons.limit(0)).predict(documents(spark, {1: "ka"}))
    ) == [(1, "und", 0)]


def test_fit_rejects_too_many_languages(lessons, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(lessons)
