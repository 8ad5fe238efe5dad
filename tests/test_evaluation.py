"""Tests for model metrics against worked examples, MLlib evaluators and pure-Python references."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from pentaframe.operators import metrics, roc
from pentaframe.plans import episodes, evaluation
from tests import brute_force
from tests.support import create_dataframe, collect_sorted_rows, write_tables

SCORED_SCHEMA = "run int, label int, score double"


def test_roc_and_threshold_metrics_match_worked_example(spark):
    scored_df = create_dataframe(
        spark, SCORED_SCHEMA, [(1, 0, 0.1), (1, 0, 0.4), (1, 1, 0.35), (1, 1, 0.8)]
    )
    assert collect_sorted_rows(roc.roc_auc(scored_df, ["run"])) == [(1, 2, 2, 0.75)]
    assert collect_sorted_rows(roc.threshold_for_recall(scored_df, ["run"], 0.9)) == [
        (1, 0.35, 3, 2 / 3, 1)
    ]
    assert collect_sorted_rows(
        metrics.compare_cutoffs(scored_df, ["run"], [0.5, 0.3]), "cutoff", "f1"
    ) == [(0.3, 0.8), (0.5, 2 / 3)]
    curve = collect_sorted_rows(
        roc.roc_curve(scored_df, ["run"]), "fpr", "tpr", "threshold"
    )
    assert curve == [
        (0, 0, None),
        (0, 0.5, 0.8),
        (0.5, 0.5, 0.4),
        (0.5, 1, 0.35),
        (1, 1, 0.1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_metrics_match_mllib(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 3000)
    scored_df = create_dataframe(
        spark,
        SCORED_SCHEMA,
        list(zip([1] * 3000, labels, (0.2 * labels + 0.8 * rng.random(3000)).round(3))),
    )
    expected_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored_df)
    assert roc.roc_auc(scored_df, ["run"]).first().auc == pytest.approx(expected_auc)

    predictions_df = scored_df.selectExpr(
        "run", "label * 2 AS label", "int(score * 4) AS predicted"
    )
    weighted_row = (
        metrics.build_classification_report(predictions_df, ["run"])
        .filter("class_name = 'weighted'")
        .first()
    )
    for metric_name, value in {
        "weightedPrecision": weighted_row.precision_score,
        "f1": weighted_row.f1,
    }.items():
        evaluator = MulticlassClassificationEvaluator(metricName=metric_name)
        assert value == pytest.approx(
            evaluator.evaluate(
                predictions_df.selectExpr("label", "double(predicted) AS prediction")
            )
        )


@pytest.mark.usefixtures("as_if_large")
def test_approx_auc_is_accurate_across_score_distributions(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 6000)
    base_scores = 0.3 * labels + 0.7 * rng.random(6000)
    scores_by_run = [
        base_scores,
        0.5 + base_scores * 1e-9,
        base_scores.round(1),
        np.full(6000, 0.4),
        1.0 - labels,
    ]
    rows = [
        (run, *pair)
        for run, scores in enumerate(scores_by_run)
        for pair in zip(labels, scores)
    ]
    estimates = collect_sorted_rows(
        roc.estimate_roc_auc(create_dataframe(spark, SCORED_SCHEMA, rows), ["run"]),
        "run",
        "auc_estimate",
    )
    exact_aucs = [
        brute_force.auc(list(zip(labels, scores))) for scores in scores_by_run
    ]
    assert estimates == [
        (run, pytest.approx(auc, abs=0.004)) for run, auc in enumerate(exact_aucs)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_auc_is_close_to_exact_for_stored_runs(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact_rows = collect_sorted_rows(
        evaluation.roc_auc_by_run(spark, input_dir).dropna()
    )
    estimates = collect_sorted_rows(evaluation.roc_auc_approx(spark, input_dir))
    assert estimates == [
        (*counts, pytest.approx(auc, abs=0.004)) for *counts, auc in exact_rows
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_score_quantiles_are_exact_for_small_inputs(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    scores = [
        row.score
        for row in episodes.episode_scores(spark, input_dir)
        .filter("finished")
        .collect()
    ]
    assert collect_sorted_rows(
        episodes.episode_score_quantiles_approx(spark, input_dir)
    ) == [
        (
            percentile,
            len(scores),
            (
                np.percentile(scores, percentile, method="inverted_cdf")
                if scores
                else None
            ),
        )
        for percentile in (10, 25, 50, 75, 90, 99)
    ]


def test_early_stopping_requires_strict_improvement_and_ignores_later_epochs(
    spark, tmp_path
):
    lines = [
        "epoch;acc;loss;val_acc;val_loss",
        *(f"{epoch};;;;{loss}" for epoch, loss in enumerate([5, 4, 4, 6, 1], 1)),
    ]
    data_dir = write_tables(
        tmp_path, landed_files=[(1, "history", "run.csv", "\n".join([*lines, "6;cut"]))]
    )
    assert collect_sorted_rows(
        evaluation.early_stopping_epochs(spark, data_dir, patience=2)
    ) == [(1, True, 4, 2, 4)]
    assert evaluation.training_history_load(spark, data_dir, data_dir).count() == 5
    assert collect_sorted_rows(spark.read.parquet(f"{data_dir}/invalid_lines")) == [
        (1, 6, "6;cut")
    ]
