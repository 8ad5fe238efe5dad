"""Train tumor classifiers and score scans with them.

Classifiers use stain features by default. If ``backbone`` is set to the path of a pretrained ONNX
convolutional network, they use that network's outputs instead. Every job makes a single pass over the
pixels and joins the labels after feature extraction, so image data is never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.functions.arrays import vector_mean, vector_norm
from pentaframe.functions.scores import apply_threshold
from pentaframe.models.early_stopping import (
    TrainingSchedule,
    fit_with_early_stopping,
    score_examples,
)
from pentaframe.models.examples import MAX_ITERATIONS
from pentaframe.models.network import DenseNetwork
from pentaframe.models.scan_features import (
    FeatureExtractor,
    pretrained_features,
    stain_features,
)
from pentaframe.models.shards import SHARD_ROWS
from pentaframe.models.training_run import kept_network_path
from pentaframe.models.tumor import HIDDEN_UNITS, TumorModel
from pentaframe.operators.history import PATIENCE
from pentaframe.operators.holdout import build_binary_split_report, with_test_metrics
from pentaframe.operators.joins import broadcast_if_small
from pentaframe.operators.roc import roc_auc
from pentaframe.operators.sampling import TEST, TRAIN, exact_split, in_split
from pentaframe.plans.scans import SCAN_SEED, read_valid_images, read_labelled_scans
from pentaframe.sources import folders
from pentaframe.sources.catalog import find_input
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import checkpoint

UNLABELLED = "unlabelled"

# Number of augmented copies per training scan for models trained with a single fit call.
TRAINING_COPIES = 2


def _build_feature_extractor(
    spark: SparkSession, backbone: str | None
) -> FeatureExtractor:
    return pretrained_features(spark, backbone) if backbone else stain_features()


def _is_original() -> Column:
    return F.col("copy_no") == 0


def with_split_labels(
    features: DataFrame, input_dir: str, seed: int, **fractions: float
) -> DataFrame:
    """Add ``scan_id``, ``class_index`` and an exact-size ``split`` (or "unlabelled") to materialized features."""
    labels = read_labelled_scans(features.sparkSession, input_dir)
    matched_labels = checkpoint(labels.join(features, "file_name", "left_semi"))
    splits = broadcast_if_small(
        exact_split(matched_labels, "scan_id", seed, **fractions)
    )
    return features.join(splits, "file_name", "left").fillna(UNLABELLED, "split")


def scan_pretrained_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, backbone: str
) -> DataFrame:
    """Extract and summarize pretrained network features for every valid scan. Writes ``scan_features``."""
    features = pretrained_features(spark, backbone).apply(
        read_valid_images(spark, input_dir)
    )
    return (
        OutputFolder(spark, output_dir)
        .write_table(features, "scan_features")
        .select(
            "file_name",
            F.array_size("features").alias("feature_count"),
            vector_mean(F.col("features")).alias("feature_mean"),
            vector_norm(F.col("features")).alias("feature_norm"),
        )
    )


def _save_and_evaluate(
    model: TumorModel, scans: DataFrame, output: OutputFolder
) -> DataFrame:
    model.save(output.subfolder("model"))
    labelled = scans.filter(~in_split(UNLABELLED)).select(
        "scan_id", "class_index", "split", "features"
    )
    scores = output.write_table(model.score(labelled), "scores")
    predictions = scores.withColumnRenamed("class_index", "label")
    report = build_binary_split_report(
        predictions, roc_auc(predictions.filter(in_split(TEST)), ["split"])
    )
    return with_test_metrics(
        scores, output.write_table(report, "split_report"), "accuracy", "auc"
    )


def scan_tumor_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    backbone: str | None = None,
    iterations: int = MAX_ITERATIONS,
    seed: int = SCAN_SEED,
) -> DataFrame:
    """Train a tumor classifier on augmented copies of 80% of the scans and evaluate it on the rest.

    Writes ``model``, ``scores``, and ``split_report`` with cross-entropy, accuracy and the test ROC AUC.
    """
    features = _build_feature_extractor(spark, backbone).table(
        read_valid_images(spark, input_dir), TRAINING_COPIES, seed
    )
    scans = with_split_labels(features, input_dir, seed, test=0.2)
    model = TumorModel.fit(
        scans.filter(in_split(TRAIN) & ~_is_original()), seed, iterations
    )
    return _save_and_evaluate(
        model, scans.filter(_is_original()), OutputFolder(spark, output_dir)
    )


def scan_transfer_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = MAX_ITERATIONS,
    seed: int = SCAN_SEED,
) -> DataFrame:
    """Train and evaluate a tumor classifier on precomputed ``scan_features``, without rereading the images.

    The input folders must contain the manifest and the table written by
    :func:`scan_pretrained_features`. Writes ``model``, ``scores`` and ``split_report``.
    """
    features = spark.read.parquet(find_input(spark, input_dir, ["scan_features"])[1])
    scans = with_split_labels(features, input_dir, seed, test=0.2)
    model = TumorModel.fit(scans.filter(in_split(TRAIN)), seed, iterations)
    return _save_and_evaluate(model, scans, OutputFolder(spark, output_dir))


def _score_with_saved_model(scans: DataFrame, model_dir: str) -> DataFrame:
    """Score scans with a saved :class:`TumorModel`, or with the best network in a training run's folder."""
    spark = scans.sparkSession
    best_path = kept_network_path(model_dir, "best")
    if folders.exists(spark, best_path):
        return score_examples(scans, DenseNetwork.load(spark, best_path))
    return TumorModel.load(model_dir).score(scans)


def scan_batch_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    backbone: str | None = None,
    iterations: int = MAX_ITERATIONS,
    seed: int = SCAN_SEED,
) -> DataFrame:
    """Score every valid scan, including unlabelled ones, with a saved classifier. Writes ``scored_scans``.

    ``model_dir`` is a saved ``model`` or the output folder of an early-stopping run. If it is omitted, a
    ``model`` is first trained on all labelled scans and saved.
    """
    output = OutputFolder(spark, output_dir)
    copies = 0 if model_dir else TRAINING_COPIES
    features = _build_feature_extractor(spark, backbone).table(
        read_valid_images(spark, input_dir), copies, seed
    )
    scans = features.join(
        broadcast_if_small(read_labelled_scans(spark, input_dir)), "file_name", "left"
    )
    if model_dir is None:
        model_dir = output.path("model")
        train_df = scans.filter(~_is_original()).dropna(subset="class_index")
        TumorModel.fit(train_df, seed, iterations).save(output.subfolder("model"))
    scores = _score_with_saved_model(
        scans.filter(_is_original()).select("file_name", "class_index", "features"),
        model_dir,
    )
    return output.write_table(
        scores.withColumn("predicted", apply_threshold(F.col("score"))), "scored_scans"
    )


def _fit_network(
    scans: DataFrame, input_dim: int, output: OutputFolder, schedule: TrainingSchedule
) -> DataFrame:
    examples = checkpoint(
        scans.filter(~in_split(UNLABELLED)).withColumnRenamed("class_index", "label")
    )
    initial_network = DenseNetwork.initial([input_dim, *HIDDEN_UNITS, 1], schedule.seed)
    return fit_with_early_stopping(
        examples, "scan_id", initial_network, output, schedule
    )


def scan_early_stopped_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    epochs: int = 20,
    patience: int = PATIENCE,
    backbone: str | None = None,
    shard_rows: int = SHARD_ROWS,
    seed: int = SCAN_SEED,
) -> DataFrame:
    """Train a scan classifier with early stopping on a 20% validation split and return its learning curve.

    Writes ``log.csv`` and ``weights``, including ``best.npz``. A rerun with the same input and output
    folder resumes after the last completed epoch. Epochs that were never reached have null metrics.
    """
    extractor = _build_feature_extractor(spark, backbone)
    schedule = TrainingSchedule(epochs, patience, seed, shard_rows)
    features = checkpoint(extractor.apply(read_valid_images(spark, input_dir)))
    scans = with_split_labels(features, input_dir, seed, test=0.0, validation=0.2)
    return _fit_network(
        scans, extractor.width, OutputFolder(spark, output_dir), schedule
    )


def scan_best_model_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    epochs: int = 20,
    patience: int = PATIENCE,
    backbone: str | None = None,
    shard_rows: int = SHARD_ROWS,
    seed: int = SCAN_SEED,
) -> DataFrame:
    """Train with early stopping and per-epoch augmentation, then score every scan with the best model.

    Writes ``log.csv``, ``weights`` and ``scored_scans``. Every row includes the ``best_epoch`` and all
    ``val_losses``; these columns and the scores are null if there are no training scans.
    """
    output = OutputFolder(spark, output_dir)
    extractor = _build_feature_extractor(spark, backbone)
    features = extractor.table(read_valid_images(spark, input_dir), epochs, seed)
    scans = with_split_labels(features, input_dir, seed, test=0.0, validation=0.2)
    learning_curve = _fit_network(
        scans,
        extractor.width,
        output,
        TrainingSchedule(epochs, patience, seed, shard_rows),
    )
    completed_epochs = sorted(learning_curve.dropna(subset="loss").collect())
    originals = scans.filter(_is_original()).select(
        "file_name", "class_index", "split", "features"
    )
    scores = _score_with_saved_model(originals, output.root).withColumns(
        {
            "score": F.when(F.lit(bool(completed_epochs)), F.col("score")),
            "best_epoch": F.lit(
                next((row.epoch for row in completed_epochs if row.is_best), None)
            ).cast("int"),
            "val_losses": F.lit(
                " ".join(repr(row.val_loss) for row in completed_epochs) or None
            ).cast("string"),
        }
    )
    return output.write_table(scores, "scored_scans")


JOBS = (
    scan_pretrained_features,
    scan_tumor_model,
    scan_transfer_model,
    scan_batch_scoring,
    scan_early_stopped_fit,
    scan_best_model_scoring,
)
