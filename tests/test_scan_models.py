"""Tests for tumor classifier evaluation on held-out scans and model persistence."""

import math
import re
from unittest.mock import patch

import numpy as np
import pytest

from pentaframe.models import early_stopping
from pentaframe.models.scan_features import stain_features
from pentaframe.models.tumor import TumorModel
from pentaframe.plans import scan_models
from pentaframe.plans.scans import SCAN_SEED, read_valid_images
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import NETWORK_SETTING, settings
from tests import brute_force
from tests.onnx_files import build_channel_means_model
from tests.support import (
    another_cluster,
    assert_same_rows,
    create_dataframe,
    read_rows,
    collect_sorted_rows,
)


def test_model_classifies_held_out_scans_and_scores_match_after_reload(
    spark, sample_dir, tmp_path
):
    rows = scan_models.scan_tumor_model(spark, sample_dir, str(tmp_path)).collect()
    test_pairs = [(row.class_index, row.score) for row in rows if row.split == "test"]
    assert len(test_pairs) == math.ceil(len(rows) / 5)
    assert (
        rows[0].test_auc == pytest.approx(brute_force.auc(test_pairs))
        and rows[0].test_auc > 0.8
    )
    assert rows[0].test_accuracy == pytest.approx(
        np.mean([label == (score > 0.5) for label, score in test_pairs])
    )
    report = (
        spark.read.parquet(f"{tmp_path}/split_report").filter("split = 'test'").first()
    )
    assert report.log_loss == pytest.approx(brute_force.cross_entropy(test_pairs))

    reloaded_df = scan_models.scan_batch_scoring(
        spark, sample_dir, model_dir=f"{tmp_path}/model"
    )
    scores = dict(collect_sorted_rows(reloaded_df, "file_name", "score"))
    assert all(scores.pop(f"{row.scan_id}.tif") == row.score for row in rows)
    assert np.mean(list(scores.values())) == pytest.approx(
        np.mean([row.score for row in rows]), abs=0.2
    )


def test_all_valid_scans_are_scored_and_identical_images_get_same_score(spark, odd_dir):
    rows = {
        row.file_name: row
        for row in scan_models.scan_batch_scoring(spark, odd_dir).collect()
    }
    assert (
        rows.keys()
        == brute_force.resize_images(read_rows(odd_dir, "scan_files")).keys()
    )
    assert (rows["000.tif"].class_index, rows["014.TIF"].class_index) == (1, None)
    assert rows["000.tif"].score == rows["014.TIF"].score
    assert all(
        row.predicted == (row.score > 0.5) and 0 <= row.score <= 1
        for row in rows.values()
    )


@pytest.mark.parametrize(
    ("shape", "axes"), [((b"n", 3, 96, 96), (2, 3)), ((1, 96, 96, 3), (1, 2))]
)
def test_pretrained_features_support_nchw_and_nhwc_layouts(
    spark, odd_dir, tmp_path, shape, axes
):
    (tmp_path / "net.onnx").write_bytes(build_channel_means_model(shape, axes))
    summary_df = scan_models.scan_pretrained_features(
        spark, odd_dir, str(tmp_path), backbone=f"{tmp_path}/net.onnx"
    )
    images = sorted(brute_force.resize_images(read_rows(odd_dir, "scan_files")).items())
    expected = [
        (name, pytest.approx(image.mean(axis=(0, 1)) / 255, abs=1e-3))
        for name, image in images
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/scan_features")) == expected
    )
    assert {row.feature_count for row in summary_df.collect()} == {3}


def test_classifier_with_pretrained_backbone(spark, sample_dir, tmp_path):
    (tmp_path / "net.onnx").write_bytes(
        build_channel_means_model((b"n", 3, 96, 96), (2, 3))
    )
    assert (
        scan_models.scan_tumor_model(spark, sample_dir, backbone=f"{tmp_path}/net.onnx")
        .first()
        .test_auc
        > 0.7
    )


def test_early_stopping_respects_patience_and_does_not_resume_on_rerun(
    spark, odd_dir, tmp_path
):
    mock_metrics = [
        dict.fromkeys(early_stopping.EPOCH_MEASURES, loss) for loss in (5, 4, 4, 6)
    ]
    with patch.object(early_stopping, "measure", side_effect=mock_metrics):
        for _ in range(2):
            history_df = scan_models.scan_early_stopped_fit(
                spark, odd_dir, str(tmp_path), epochs=5, patience=2
            )
    expected = [
        (1, 5, False),
        (2, 4, True),
        (3, 4, False),
        (4, 6, False),
        (5, None, False),
    ]
    assert collect_sorted_rows(history_df, "epoch", "val_loss", "is_best") == expected


def test_resumed_fit_matches_uninterrupted_fit_on_another_cluster(
    spark, odd_dir, tmp_path
):
    scan_models.scan_early_stopped_fit(spark, odd_dir, str(tmp_path), epochs=2)
    crash_before_logging = patch(
        "pentaframe.sources.folders.publish_bytes", side_effect=InterruptedError
    )
    with crash_before_logging, pytest.raises(InterruptedError):
        scan_models.scan_early_stopped_fit(spark, odd_dir, str(tmp_path), epochs=4)
    resumed_df = scan_models.scan_early_stopped_fit(
        spark, odd_dir, str(tmp_path), epochs=4
    )
    with another_cluster(spark):
        assert_same_rows(
            resumed_df.collect(),
            scan_models.scan_early_stopped_fit(spark, odd_dir, epochs=4).collect(),
        )


def test_classifier_trains_on_stored_features_without_images(
    spark, sample_dir, tmp_path
):
    (tmp_path / "net.onnx").write_bytes(
        build_channel_means_model((b"n", 3, 96, 96), (2, 3))
    )
    scan_models.scan_pretrained_features(
        spark, sample_dir, str(tmp_path), backbone=f"{tmp_path}/net.onnx"
    )
    (tmp_path / "scan_labels.parquet").symlink_to(f"{sample_dir}/scan_labels.parquet")
    assert scan_models.scan_transfer_model(spark, str(tmp_path)).first().test_auc > 0.7


def test_rejects_backbone_over_size_limit(spark, odd_dir, tmp_path):
    (tmp_path / "net.onnx").write_bytes(
        build_channel_means_model((b"n", 3, 96, 96), (2, 3))
    )
    with settings(spark, {NETWORK_SETTING: "10"}), pytest.raises(
        ValueError, match=NETWORK_SETTING
    ):
        scan_models.scan_pretrained_features(
            spark, odd_dir, backbone=f"{tmp_path}/net.onnx"
        )


def test_scaler_statistics_match_training_features(spark):
    features = np.random.default_rng(0).normal(50, 1, (12, 3))
    rows = [(vector, i % 2) for i, vector in enumerate(features.tolist())]
    scaler, _ = TumorModel.fit(
        create_dataframe(spark, "features array<double>, class_index int", rows), seed=1
    ).classifier.stages
    assert [*scaler.mean, *scaler.std] == pytest.approx(
        [*features.mean(axis=0), *features.std(axis=0, ddof=1)]
    )


@pytest.mark.parametrize(("rows", "score"), [(0, 0.5), (2, 1.0)])
def test_empty_or_single_class_training_set_gives_constant_score_after_reload(
    spark, tmp_path, rows, score
):
    scans = create_dataframe(
        spark, "features array<float>, class_index int", [([1.0], 1), ([2.0], 1)]
    )
    TumorModel.fit(scans.limit(rows), seed=1).save(OutputFolder(spark, str(tmp_path)))
    assert (
        collect_sorted_rows(TumorModel.load(str(tmp_path)).score(scans))
        == [(1, score)] * 2
    )


def test_best_model_scores_every_scan_and_batch_scoring_can_load_it(
    spark, sample_dir, tmp_path
):
    scored_df = scan_models.scan_best_model_scoring(spark, sample_dir, str(tmp_path))
    rows = scored_df.collect()
    losses = [float(loss) for loss in rows[0].val_losses.split(" ")]
    val_pairs = [
        (row.class_index, row.score) for row in rows if row.split == "validation"
    ]
    assert all((row.split == "unlabelled") == (row.class_index is None) for row in rows)
    assert len(val_pairs) == math.ceil(
        sum(row.class_index is not None for row in rows) / 5
    )
    assert rows[0].best_epoch == np.argmin(losses) + 1 and len(losses) == min(
        20, rows[0].best_epoch + 10
    )
    assert (
        brute_force.cross_entropy(val_pairs) == pytest.approx(min(losses))
        and brute_force.auc(val_pairs) > 0.8
    )
    reloaded_df = scan_models.scan_batch_scoring(
        spark, sample_dir, model_dir=str(tmp_path)
    )
    assert_same_rows(
        collect_sorted_rows(reloaded_df, "file_name", "score"),
        collect_sorted_rows(scored_df, "file_name", "score"),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "options"),
    [
        (scan_models.scan_tumor_model, {"iterations": 1}),
        (scan_models.scan_batch_scoring, {"iterations": 1}),
        (scan_models.scan_early_stopped_fit, {"epochs": 1}),
        (scan_models.scan_best_model_scoring, {"epochs": 1}),
    ],
)
def test_pixels_are_read_once_and_never_shuffled_by_key(
    spark, odd_dir, capsys, job, options
):
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    with (
        patch.object(
            df_class, "checkpoint", lambda df: df.explain("formatted") or checkpoint(df)
        ),
        patch.object(
            df_class, "write", property(lambda df: df.explain("formatted") or write(df))
        ),
    ):
        job(spark, odd_dir, **options)
    plans = capsys.readouterr().out
    assert len(re.findall("ReadSchema: .*pixels", plans)) == 1
    assert not re.search(
        r"\) Exchange\nInput.*pixels.*\nArguments: (hash|range)", plans
    )


def test_each_image_is_serialized_to_python_once_for_all_augmentations(spark, odd_dir):
    images_df = read_valid_images(spark, odd_dir)
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as map_in_arrow_spy:
        features_df = stain_features().table(images_df, 40, SCAN_SEED)
    names = collect_sorted_rows(images_df, "file_name")
    assert [call.args[0].count() for call in map_in_arrow_spy.call_args_list] == [
        len(names)
    ]
    assert_same_rows(
        collect_sorted_rows(features_df, "file_name", "copy_no"),
        [(*name, copy_no) for name in names for copy_no in range(41)],
    )
    unaugmented_df = stain_features().apply(images_df)
    assert collect_sorted_rows(
        features_df.filter("copy_no = 0"), "file_name", "features"
    ) == collect_sorted_rows(unaugmented_df, "file_name", "features")


def test_stain_features_contain_normalized_color_histograms():
    images = np.random.default_rng(0).integers(0, 256, (3, 96, 96, 3), np.uint8)
    images[0], images[1] = 0, 255
    (features,) = stain_features().compute(images)
    for image, vector in zip(images, features.to_pylist()):
        planes = [
            region[..., channel]
            for region in (image, image[32:64, 32:64])
            for channel in range(3)
        ]
        histograms = np.concatenate(
            [np.histogram(plane, 8, (0, 256))[0] / plane.size for plane in planes]
        )
        assert vector[:48] == np.sqrt(histograms).astype(np.float32).tolist()


def test_each_epoch_reads_only_its_own_augmented_copies(spark, odd_dir):
    with patch.object(
        early_stopping, "training_waves", wraps=early_stopping.training_waves
    ) as training_waves_spy:
        train_count = (
            scan_models.scan_best_model_scoring(spark, odd_dir, epochs=2)
            .filter("split = 'train'")
            .count()
        )
    counts_per_epoch = [
        collect_sorted_rows(call.args[0].groupBy("copy_no").count())
        for call in training_waves_spy.call_args_list
    ]
    assert counts_per_epoch == [[(1, train_count)], [(2, train_count)]]
