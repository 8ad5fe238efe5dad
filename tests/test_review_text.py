"""Tests for review tokenization, document vectors, splits and vocabulary size estimates."""

import re
from collections import defaultdict

import pytest
from pyspark.ml.feature import StopWordsRemover

from pentaframe.plans import review_text, review_text_sql, word_vectors
from pentaframe.workspace import BROADCAST_SETTING, settings
from tests.support import (
    assert_matches_sql,
    read_rows,
    collect_sorted_rows,
    write_tables,
)


def test_sql_stop_words_match_mllib_defaults(spark):
    assert review_text_sql.STOP_WORDS == StopWordsRemover.loadDefaultStopWords(
        "english"
    )


def test_tokenizer_keeps_inner_empty_tokens_and_drops_trailing_ones(spark, tmp_path):
    texts = ["The  Food, was GOOD. ", "", None, " \t", "ΟΔΟΣ"]
    input_dir = write_tables(
        tmp_path,
        reviews=[{"review_id": n, "text": text} for n, text in enumerate(texts)],
    )
    assert collect_sorted_rows(review_text.review_tokens(spark, input_dir)) == [
        (0, 5, 3, " food, good."),
        *((review_id, 0, 0, "") for review_id in (1, 2, 3)),
        (4, 1, 1, "οδος"),
    ]


@pytest.mark.parametrize(
    ("tables", "limit"),
    [("odd_dir", "3000"), ("odd_dir", "9999999"), ("sample_dir", "50000")],
)
def test_document_vectors_match_sql_at_any_broadcast_threshold(
    spark, request, tables, limit
):
    input_dir = request.getfixturevalue(tables)
    with settings(spark, {BROADCAST_SETTING: limit}):
        vectors = review_text.review_document_vectors(spark, input_dir)
    assert_matches_sql(vectors, review_text_sql.REVIEW_DOCUMENT_VECTORS, input_dir)


def test_loads_word_vectors_from_text_and_writes_averaged_document_vectors(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, reviews=[{"review_id": 1, "text": 'The good " unknown good'}]
    )
    (tmp_path / "word_vector_lines.txt").write_text(
        'good 9 9\n" 4 0\ngood 2 -6\ngood 1\n'
    )
    word_vectors.word_vectors_load(spark, data_dir, data_dir, dims=2)
    assert collect_sorted_rows(spark.read.parquet(f"{data_dir}/word_vectors")) == [
        ('"', 1, [4, 0]),
        ("good", 2, [2, -6]),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{data_dir}/invalid_lines")) == [
        (3, "good 1")
    ]
    review_text.review_document_vectors(spark, data_dir, data_dir, dims=2)
    assert collect_sorted_rows(spark.read.parquet(f"{data_dir}/review_vectors")) == [
        (1, 4, 3, [2, -3])
    ]


def test_random_split_holds_out_about_20_percent_per_rating(spark, sample_dir):
    rows = review_text.review_random_split(spark, sample_dir).collect()
    assert sorted(row.review_id for row in rows) == sorted(
        {r["review_id"] for r in read_rows(sample_dir, "reviews")}
    )
    for stars in range(1, 6):
        splits = [row.split for row in rows if row.stars == stars]
        assert abs(splits.count("test") - len(splits) / 5) <= 2 * len(splits) ** 0.5


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_vocabulary_size_is_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    tokens_by_rating = defaultdict(list, {None: []})
    for review in read_rows(input_dir, "reviews"):
        if review["stars"] in (1, 2, 3, 4, 5):
            for group in (None, review["stars"]):
                tokens_by_rating[group] += re.findall(
                    r"\S+", (review["text"] or "").lower(), re.ASCII
                )
    estimates = review_text.review_vocabulary_size_approx(spark, input_dir).collect()
    assert len(estimates) == len(tokens_by_rating)
    for stars, token_count, estimate in estimates:
        assert token_count == len(tokens_by_rating[stars])
        assert estimate == pytest.approx(len(set(tokens_by_rating[stars])), rel=0.02)
