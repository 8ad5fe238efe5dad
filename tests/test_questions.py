"""Tests for question training data against pure-Python reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from pentaframe.operators.sketches import estimate_frequent_words
from pentaframe.plans import questions, word_vectors
from tests import brute_force
from tests.support import read_rows, collect_sorted_rows, write_tables


def read_labelled_ids(input_dir: str) -> list[int]:
    return sorted(
        row["qid"]
        for row in read_rows(input_dir, "questions")
        if row["target"] in (0, 1)
    )


def test_vocabulary_breaks_ties_by_first_occurrence_and_encoding_skips_unknown_words(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path, questions=[(2, "c a", 0), (1, "b a b", 1), (0, "c a b z", None)]
    )
    assert collect_sorted_rows(
        questions.question_vocabulary(spark, input_dir, size=3)
    ) == [("a", 2, 2), ("b", 1, 2)]
    assert collect_sorted_rows(
        questions.question_padded_sequences(spark, input_dir, size=3, length=3)
    )[0] == (0, 4, 2, "0 2 1")


@pytest.mark.parametrize(
    ("tables", "size"),
    [("sample_dir", 3000), ("odd_dir", 50_000), ("empty_dir", 50_000)],
)
def test_training_tables_use_train_split_vocabulary(
    spark, request, tmp_path, tables, size
):
    input_dir = request.getfixturevalue(tables)
    encoded_df = questions.question_training_tables(
        spark, input_dir, str(tmp_path), size=size
    )
    rows_by_qid = {row.qid: row for row in encoded_df.collect()}
    assert sorted(rows_by_qid) == read_labelled_ids(input_dir)
    assert collect_sorted_rows(questions.question_exact_split(spark, input_dir)) == [
        rows_by_qid[qid][:3] for qid in sorted(rows_by_qid)
    ]
    split_sizes = Counter(row.split for row in rows_by_qid.values())
    assert split_sizes["test"] == math.ceil(len(rows_by_qid) / 5)
    assert split_sizes["validation"] == math.ceil(
        34 * (len(rows_by_qid) - split_sizes["test"]) / 100
    )

    labelled_rows = [
        row for row in read_rows(input_dir, "questions") if row["qid"] in rows_by_qid
    ]
    word_to_id = brute_force.word_ids(
        [row for row in labelled_rows if rows_by_qid[row["qid"]].split == "train"], size
    )
    assert (
        dict(
            collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/vocabulary"), "word", "word_id"
            )
        )
        == word_to_id
    )
    for row in labelled_rows:
        expected_ids = [
            word_to_id[word]
            for word in brute_force.question_words(row["question_text"])
            if word in word_to_id
        ]
        assert rows_by_qid[row["qid"]].word_ids == " ".join(
            map(str, ([0] * 100 + expected_ids)[-100:])
        )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_each_epoch_shuffles_all_labelled_questions_independently(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    qids = read_labelled_ids(input_dir)
    rows = collect_sorted_rows(questions.question_shuffled_batches(spark, input_dir))
    assert [row[:2] for row in rows] == [
        (epoch, qid) for epoch in (1, 2, 3) for qid in qids
    ]
    positions = np.reshape(
        [512 * batch_no + offset for *_, batch_no, offset in rows], (3, -1)
    )
    assert (np.sort(positions) == np.arange(len(qids))).all()
    correlations = np.corrcoef([*positions, np.arange(len(qids))]) - np.eye(4)
    assert np.abs(correlations).max() < 4 / len(qids) ** 0.5


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_embedding_matrix_copies_pretrained_vectors_and_randomly_initializes_missing_ones(
    spark, request, tmp_path, tables
):
    input_dir = request.getfixturevalue(tables)
    vector_stats = collect_sorted_rows(
        questions.question_embedding_matrix(spark, input_dir, str(tmp_path), size=2000)
    )
    matrix = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/embedding_matrix"), "word_id", "word", "vector"
    )
    vocabulary = collect_sorted_rows(
        questions.question_vocabulary(spark, input_dir, size=2000), "word_id", "word"
    )
    assert [row[:2] for row in matrix] == [(0, None), *vocabulary]

    pretrained = dict(
        collect_sorted_rows(
            word_vectors.read_pretrained_vectors(spark, input_dir), "word", "vector"
        )
    )
    for (_, word, vector), (*_, is_pretrained, norm, mean, stddev) in zip(
        matrix, vector_stats
    ):
        assert is_pretrained == (word in pretrained) and vector == pretrained.get(
            word, vector
        )
        assert norm == (
            pytest.approx(np.linalg.norm(vector)) if is_pretrained else None
        )
        assert (mean, stddev) == pytest.approx((np.mean(vector), np.std(vector)))

    pretrained_vectors = np.array(list(pretrained.values()))
    random_vectors = np.array([v for _, w, v in matrix if w not in pretrained])
    assert (random_vectors.mean(), random_vectors.std()) == pytest.approx(
        (pretrained_vectors.mean(), pretrained_vectors.std()),
        abs=0.02 * pretrained_vectors.std(),
    )
    assert len(np.unique(random_vectors, axis=0)) == len(random_vectors)
    assert (
        collect_sorted_rows(
            questions.question_embedding_matrix(spark, input_dir, size=2000)
        )
        == vector_stats
    )


def test_embeddings_default_to_zero_mean_and_unit_variance_without_pretrained_vectors(
    spark, empty_dir
):
    (padding_row,) = questions.question_embedding_matrix(spark, empty_dir).collect()
    assert (
        padding_row.word_id,
        padding_row.row_mean,
        padding_row.row_sd,
    ) == pytest.approx((0, 0, 1), abs=0.2)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_frequent_words_are_exact_when_vocabulary_fits_in_sketch(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    texts = [row["question_text"] for row in read_rows(input_dir, "questions")]
    counts = Counter(
        word for text in texts for word in brute_force.question_words(text)
    )
    top_words = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:100]
    expected = [(rank, *item) for rank, item in enumerate(top_words, 1)]
    assert (
        collect_sorted_rows(questions.question_frequent_words_approx(spark, input_dir))
        == expected
    )


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    words_df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, concat('common', id % 30), string(id)) AS word"
    )
    estimates = collect_sorted_rows(
        estimate_frequent_words(words_df, 10), "word", "count_estimate"
    )
    assert estimates == sorted(
        (f"common{remainder}", pytest.approx(20_000, abs=60))
        for remainder in range(0, 30, 3)
    )
    assert [
        count
        for _, _, count in collect_sorted_rows(estimate_frequent_words(words_df, 12))
    ][10:] == [1, 1]


def test_stored_vocabulary_encodes_new_questions(spark, tmp_path):
    train_dir = write_tables(
        tmp_path / "old", questions=[(qid, "b a b", 0) for qid in range(9)]
    )
    questions.question_training_tables(spark, train_dir, train_dir)
    new_data_dir = write_tables(tmp_path / "new", questions=[(1, "a a c b", 1)])
    encoded_df = questions.question_padded_sequences(
        spark, new_data_dir, vocabulary=f"{train_dir}/vocabulary", length=4
    )
    assert collect_sorted_rows(encoded_df) == [(1, 4, 3, "0 2 2 1")]
