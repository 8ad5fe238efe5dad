"""Tests for word vector training and the star-rating model, evaluated on held-out reviews."""

from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from pentaframe.models.star_rating import StarRatingModel
from pentaframe.models.word_vectors import learn_word_vectors
from pentaframe.plans import review_models
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import BROADCAST_SETTING, settings
from tests.support import (
    another_cluster,
    create_dataframe,
    read_rows,
    collect_sorted_rows,
    write_tables,
)


def compute_accuracy_over_baseline(pairs: list[tuple]) -> float:
    """Return the accuracy of (label, prediction) pairs minus the majority-class baseline."""
    majority_count = max(Counter(label for label, _ in pairs).values())
    return (
        sum(label == predicted for label, predicted in pairs) - majority_count
    ) / len(pairs)


def test_related_words_have_higher_cosine_similarity(spark, sample_dir):
    vectors = defaultdict(list)
    for word, _, weight in collect_sorted_rows(
        review_models.review_word_vectors(spark, sample_dir)
    ):
        vectors[word].append(weight)
    assert all(
        len(vector) == 20 and np.isfinite(vector).all() and any(vector)
        for vector in vectors.values()
    )
    assert "" in vectors and "the" not in vectors

    unit_vectors = {
        word: vector / np.linalg.norm(vector) for word, vector in vectors.items()
    }
    positive_words = ("amazing", "best", "perfect")
    negative_words = ("awful", "horrible", "worst")
    synonym_similarities = [
        unit_vectors[a] @ unit_vectors[b] for a, b in combinations(positive_words, 2)
    ]
    antonym_similarities = [
        unit_vectors[a] @ unit_vectors[b]
        for a, b in product(positive_words, negative_words)
    ]
    assert np.mean(synonym_similarities) > np.mean(antonym_similarities) + 0.2


@pytest.mark.parametrize("words", [[], ["lonely"], ["lonely", "single"]])
def test_only_frequent_words_get_vectors_even_without_context(spark, words):
    documents = create_dataframe(
        spark,
        "words array<string>",
        [([word],) for word in words] * 10 + [(["rare"] * 9,), ([],)],
    )
    vectors = collect_sorted_rows(learn_word_vectors(documents, seed=1))
    assert [word for word, vector in vectors if any(vector)] == words


def test_star_model_beats_baseline_and_is_deterministic_across_clusters(
    spark, sample_dir
):
    rows = review_models.review_star_model(spark, sample_dir).collect()
    test_pairs = [(row.label, row.predicted) for row in rows if row.split == "test"]
    assert compute_accuracy_over_baseline(test_pairs) > 0.1
    assert rows[0].test_accuracy == pytest.approx(
        np.mean([label == predicted for label, predicted in test_pairs])
    )
    assert len({row.review_id for row in rows}) == len(rows)
    with another_cluster(spark), settings(spark, {BROADCAST_SETTING: "0"}):
        assert sorted(
            review_models.review_star_model(spark, sample_dir).collect()
        ) == sorted(rows)


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    before_df = review_models.review_star_model(spark, odd_dir)
    test_ids = {row.review_id for row in before_df.collect() if row.split == "test"}
    reviews = [
        {**r, "stars": 3.0} if r["review_id"] in test_ids else r
        for r in read_rows(odd_dir, "reviews")
    ]
    after_df = review_models.review_star_model(
        spark, f"{write_tables(tmp_path, reviews=reviews)},{odd_dir}"
    )
    assert test_ids and collect_sorted_rows(
        after_df, "review_id", "predicted"
    ) == collect_sorted_rows(before_df, "review_id", "predicted")


def test_saved_model_scores_unseen_reviews_and_can_be_reused(
    spark, sample_dir, tmp_path
):
    scored = collect_sorted_rows(
        review_models.review_star_batch_scoring(spark, sample_dir, str(tmp_path))
    )
    stars = {
        review["review_id"]: review["stars"]
        for review in read_rows(sample_dir, "reviews")
    }
    unseen_pairs = [
        (stars[key], predicted)
        for key, in_training, predicted, _ in scored
        if not in_training and stars[key] in range(1, 6)
    ]
    assert (
        len(scored) == len(stars) and compute_accuracy_over_baseline(unseen_pairs) > 0.1
    )
    assert all(0.2 <= probability <= 1 for *_, probability in scored)
    assert (
        collect_sorted_rows(
            review_models.review_star_batch_scoring(
                spark, sample_dir, model_dir=f"{tmp_path}/model"
            )
        )
        == scored
    )


def test_reloaded_model_matches_original_and_is_case_insensitive(spark, tmp_path):
    labeled_texts = [
        ("great tasty", 4),
        ("awful cold", 0),
        ("GREAT Tasty", 4),
        (None, 2),
        ("", 3),
    ] * 12
    reviews = create_dataframe(
        spark,
        "review_id bigint, text string, label int",
        [(n, *row) for n, row in enumerate(labeled_texts)],
    )
    model = StarRatingModel.fit(reviews, seed=1)
    model.save(OutputFolder(spark, str(tmp_path)))
    predictions = collect_sorted_rows(
        model.predict(reviews), "review_id", "predicted", "probability"
    )
    reloaded_df = StarRatingModel.load(spark, str(tmp_path)).predict(reviews)
    assert (
        collect_sorted_rows(reloaded_df, "review_id", "predicted", "probability")
        == predictions
    )
    assert (
        predictions[0][1:] == predictions[2][1:]
        and predictions[3][1:] == predictions[4][1:]
    )
    assert (predictions[0][1], predictions[1][1]) == (4, 0)


@pytest.mark.parametrize(("rows", "expected"), [(0, (0, 0.2)), (2, (3, 1.0))])
def test_empty_or_single_class_training_set_gives_constant_predictions(
    spark, rows, expected
):
    reviews = create_dataframe(
        spark,
        "review_id bigint, text string, label int",
        [(1, "fine", 3), (2, "good", 3)],
    )
    predictions_df = StarRatingModel.fit(reviews.limit(rows), seed=1).predict(reviews)
    assert (
        collect_sorted_rows(predictions_df, "predicted", "probability")
        == [expected] * 2
    )
