"""Tests for the pairwise quality ranking model, evaluated on held-out labels."""

import numpy as np
import pytest

from pentaframe.llm.quality_features import FEATURE_NAMES
from pentaframe.llm.quality_ranking import (
    QualityModel,
    fit_ranking_weights,
    preference_pairs,
)
from pentaframe.llm.reports import quality_scores
from pentaframe.llm.tables import read_documents, read_training_labels
from tests.llm.corpora import documents, generate_text, read_column, write_corpus
from tests.support import create_dataframe, collect_sorted_rows


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return collect_sorted_rows(quality_scores(spark, sample_dir))


def test_predicts_held_out_labels(scores, sample_dir):
    labels = read_column(sample_dir, "labels", "quality")
    assert [row[0] for row in scores] == sorted(read_column(sample_dir))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scores
    )
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, is_held_out, _, predicted in scores
            if is_held_out and labels.get(doc_id) == label
        ]
        assert np.mean(np.equal(predictions, label)) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, scores, sample_dir, tmp_path):
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in scores if is_held_out}
    labels = read_column(sample_dir, "labels", "quality")
    flipped_labels = {
        doc_id: 1 - label if doc_id in held_out_ids else label
        for doc_id, label in labels.items()
    }
    refit_scores = collect_sorted_rows(
        quality_scores(
            spark, write_corpus(tmp_path, read_column(sample_dir), {}, flipped_labels)
        )
    )
    assert refit_scores == [pytest.approx(row, abs=1e-4) for row in scores]


def test_threshold_is_quantile_of_full_corpus(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    model = QualityModel.fit(
        docs, read_training_labels(spark, sample_dir), reject_share=0.4
    )
    assert model.filter(docs).count() / docs.count() == pytest.approx(0.6, abs=0.02)


def test_long_text_is_not_truncated_and_identical_texts_score_equally(
    spark, sample_dir
):
    model = QualityModel.fit(
        read_documents(spark, sample_dir), read_training_labels(spark, sample_dir)
    )
    prefix = generate_text(2000, 1)
    rows = collect_sorted_rows(
        model.score(
            documents(
                spark, {1: prefix, 2: prefix, 3: prefix + " BUY$$$ NOW!!" * 200_000}
            )
        )
    )
    assert rows[0][1:] == rows[1][1:] and [is_kept for *_, is_kept in rows] == [
        True,
        True,
        False,
    ]


def test_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    true_weights = np.zeros(len(FEATURE_NAMES))
    true_weights[:2] = 2, -1
    first, second = rng.normal(size=(2, 6000, len(true_weights)))
    first_wins = (rng.logistic(size=6000) < (first - second) @ true_weights)[:, None]
    pairs = zip(
        np.where(first_wins, first, second).tolist(),
        np.where(first_wins, second, first).tolist(),
    )
    weights = fit_ranking_weights(
        create_dataframe(spark, "winner array<float>, loser array<float>", list(pairs))
    )
    assert weights == pytest.approx(true_weights, abs=0.15)


def test_preference_pairs_scale_linearly_and_prefer_positive_examples(spark):
    examples_df = spark.range(3000).selectExpr(
        "id AS doc_id", "id % 3 > 0 AS is_good", "array(float(id % 3)) AS features"
    )
    pairs_df = preference_pairs(examples_df, matches=2)
    assert (
        pairs_df.count() == 4000
        and pairs_df.filter("winner[0] = 0 OR loser[0] > 0").isEmpty()
    )


def test_keeps_all_non_blank_documents_when_a_label_class_is_missing(spark):
    docs = documents(spark, {1: "fine", 2: "$$$ !!!", 3: " ", 4: None})
    labels_df = create_dataframe(
        spark,
        "doc_id bigint, quality int",
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 0), (4, 7)],
    )
    expected = [
        (1, pytest.approx(0.5), True),
        (2, pytest.approx(0.5), True),
        (3, 0, False),
        (4, 0, False),
    ]
    assert (
        collect_sorted_rows(QualityModel.fit(docs, labels_df).score(docs)) == expected
    )
