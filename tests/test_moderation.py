"""Tests for the toxicity model, evaluated on held-out questions, and the moderation queue."""

import numpy as np
import pytest

from pentaframe.models.examples import IterationLimitWarning
from pentaframe.models.toxicity import ToxicityModel
from pentaframe.plans import moderation, questions
from pentaframe.sources.output import OutputFolder
from tests import brute_force
from tests.support import (
    another_cluster,
    assert_same_rows,
    create_dataframe,
    read_rows,
    collect_sorted_rows,
    write_tables,
)


def test_model_classifies_held_out_questions_and_writes_reports(
    spark, sample_dir, tmp_path
):
    rows = moderation.toxic_question_model(spark, sample_dir, str(tmp_path)).collect()
    splits = ("test", "train", "validation")
    predictions_by_split = {
        name: [(row.target, row.score) for row in rows if row.split == name]
        for name in splits
    }
    test_predictions = predictions_by_split["test"]
    assert (
        rows[0].test_auc == pytest.approx(brute_force.auc(test_predictions))
        and rows[0].test_auc > 0.8
    )
    true_positives = sum(label and score > 0.5 for label, score in test_predictions)
    assert rows[0].test_f1 == pytest.approx(
        2
        * true_positives
        / sum(label + (score > 0.5) for label, score in test_predictions)
    )

    losses = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/split_report"), "split", "log_loss"
    )
    assert losses == [
        (name, pytest.approx(brute_force.cross_entropy(pairs)))
        for name, pairs in predictions_by_split.items()
    ]
    classes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/class_report"), "cutoff", "class_name"
    )
    assert classes == [
        (cutoff, name)
        for cutoff in (0.3, 0.5)
        for name in ("0", "1", "macro", "weighted")
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/roc_curve").count()
        == len({score for _, score in test_predictions}) + 1
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_every_labelled_question_gets_a_probability(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    scores = collect_sorted_rows(
        moderation.toxic_question_model(spark, input_dir), "qid", "score"
    )
    labelled_ids = sorted(
        row["qid"]
        for row in read_rows(input_dir, "questions")
        if row["target"] in (0, 1)
    )
    assert [qid for qid, score in scores if 0 <= score <= 1] == labelled_ids


@pytest.mark.parametrize(("tables", "cutoff"), [("sample_dir", 0.3), ("odd_dir", 0.1)])
def test_queue_ranks_flagged_unlabelled_questions_by_descending_score(
    spark, request, tmp_path, tables, cutoff
):
    input_dir = request.getfixturevalue(tables)
    rows = collect_sorted_rows(
        moderation.question_moderation_queue(
            spark, input_dir, str(tmp_path), cutoff=cutoff
        )
    )
    text_by_qid = {
        row["qid"]: row["question_text"] for row in read_rows(input_dir, "questions")
    }
    flagged = sorted(
        (-score, qid)
        for qid, target, score, _ in rows
        if target is None and score > cutoff
    )
    rank_by_qid = {qid: rank for rank, (_, qid) in enumerate(flagged, 1)}
    assert rank_by_qid and [(qid, rank) for qid, *_, rank in rows] == [
        (qid, rank_by_qid.get(qid)) for qid in sorted(text_by_qid)
    ]
    queue = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/queue"), "queue_place", "question_text"
    )
    assert queue == [(rank, text_by_qid[qid]) for qid, rank in rank_by_qid.items()]
    rescored_df = moderation.question_moderation_queue(
        spark, input_dir, model_dir=f"{tmp_path}/model", cutoff=cutoff
    )
    assert collect_sorted_rows(rescored_df) == rows
    if tables == "sample_dir":
        queued_fraction = np.mean(
            [rank is not None for _, target, _, rank in rows if target is None]
        )
        assert (
            1 / 4
            < queued_fraction
            / np.mean([target for _, target, *_ in rows if target is not None])
            < 3
        )


def test_model_round_trips_ignores_case_and_does_not_truncate_text(spark, tmp_path):
    # The questions are synthetic, and "mudwit" is an invented insult.
    schema = "question_text string, target int"
    long_text = "why " * 3000
    model = ToxicityModel.fit(
        create_dataframe(spark, schema, [("why mudwit", 1), ("why rain", 0)] * 20)
    )
    model.save(OutputFolder(spark, str(tmp_path)))
    questions_df = create_dataframe(
        spark,
        schema,
        [
            (text, None)
            for text in ("MudWit", "mudwit", long_text, long_text + "mudwit")
        ],
    )
    scores = [row.score for row in model.score(questions_df).collect()]
    assert [
        row.score
        for row in ToxicityModel.load(str(tmp_path)).score(questions_df).collect()
    ] == scores
    assert scores[0] == scores[1] > 0.5 and scores[3] > scores[2]


def test_fit_warns_at_iteration_limit_and_preserves_feature_count(spark):
    train_df = create_dataframe(
        spark,
        "question_text string, target int",
        [("why hail", 1), ("why rain", 0)] * 20,
    )
    with pytest.warns(IterationLimitWarning, match="limit of 2 iterations"):
        assert (
            ToxicityModel.fit(train_df, hash_bits=8, iterations=2)
            .regression.stages[-1]
            .numFeatures
            == 256
        )


@pytest.fixture(scope="module")
def network(spark, sample_dir, tmp_path_factory) -> tuple[str, list]:
    """Train a network with the job's defaults and return its model directory and training history."""
    model_dir = str(tmp_path_factory.mktemp("network"))
    return model_dir, collect_sorted_rows(
        moderation.question_network_history(spark, sample_dir, model_dir)
    )


def test_embedding_network_beats_baseline_and_is_reproducible_across_clusters(
    spark, sample_dir, network
):
    split_rows = questions.question_exact_split(spark, sample_dir).collect()
    targets, (_, history) = [
        row.target for row in split_rows if row.split == "validation"
    ], network
    baseline_loss = brute_force.cross_entropy(
        [(target, np.mean(targets)) for target in targets]
    )
    ((best_loss, best_accuracy),) = (
        (val_loss, accuracy) for *_, val_loss, accuracy, is_best in history if is_best
    )
    assert best_loss < 0.9 * baseline_loss and best_accuracy > 1 - np.mean(targets)
    with another_cluster(spark):
        assert_same_rows(
            moderation.question_network_history(spark, sample_dir).collect(), history
        )


def test_rejected_run_preserves_stored_embedding_matrix(spark, odd_dir, network):
    model_dir, _ = network
    original_files = spark.read.parquet(f"{model_dir}/embedding_matrix").inputFiles()
    with pytest.raises(ValueError, match="had other input"):
        moderation.question_network_history(spark, odd_dir, model_dir)
    assert sorted(
        spark.read.parquet(f"{model_dir}/embedding_matrix").inputFiles()
    ) == sorted(original_files)


def test_stored_vocabulary_and_network_score_existing_and_new_questions(
    spark, sample_dir, tmp_path, network
):
    encoded_rows = collect_sorted_rows(
        questions.question_training_tables(spark, sample_dir, str(tmp_path))
    )
    existing_question = read_rows(sample_dir, "questions")[0]
    write_tables(
        tmp_path,
        questions=[
            (-1, f"{existing_question['question_text']} unheardof", None),
            (-2, "unheardof", None),
        ],
    )
    input_paths = {
        "vocabulary": f"{tmp_path}/vocabulary",
        "more_questions": f"{tmp_path}/questions.parquet",
    }
    scored_rows = moderation.question_network_scoring(
        spark, sample_dir, model_dir=network[0], **input_paths
    ).collect()
    rows_by_qid = {row.qid: row for row in scored_rows}
    assert len(rows_by_qid) == len(read_rows(sample_dir, "questions")) + 2
    assert sorted(row[:4] for row in scored_rows if row.split != "new") == encoded_rows
    assert (
        brute_force.auc(
            [(row.target, row.score) for row in scored_rows if row.split == "test"]
        )
        > 0.8
    )
    original = rows_by_qid[existing_question["qid"]]
    assert rows_by_qid[-1][3:] == (
        original.word_ids,
        original.unknown_count + 1,
        pytest.approx(original.score),
    )
    assert (
        rows_by_qid[-2].word_ids == " ".join("0" * 100)
        and 0 < rows_by_qid[-2].score < 1
    )


def test_scoring_rejects_mismatched_vocabulary(spark, odd_dir, tmp_path, network):
    questions.question_training_tables(spark, odd_dir, str(tmp_path))
    with pytest.raises(ValueError, match="another vocabulary"):
        moderation.question_network_scoring(
            spark, odd_dir, model_dir=network[0], vocabulary=f"{tmp_path}/vocabulary"
        )
