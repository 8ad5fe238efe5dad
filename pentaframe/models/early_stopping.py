"""Binary classifier training with early stopping on validation loss."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.models.network import DenseNetwork, apply_network, train_one_pass
from pentaframe.models.shards import SHARD_ROWS, training_waves
from pentaframe.models.training_run import TrainingRun, fingerprint
from pentaframe.operators.metrics import binary_accuracy, log_loss
from pentaframe.operators.sampling import TRAIN, VALIDATION, in_split
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import checkpoint, materialize_by_column

EPOCH_MEASURES = ("loss", "accuracy", "val_loss", "val_accuracy")

_BATCH_SIZE = 32
_LEARNING_RATE = 0.002


@dataclass(frozen=True)
class TrainingSchedule:
    """Training settings: run at most ``epochs`` epochs, stopping after ``patience`` epochs without improvement."""

    epochs: int
    patience: int
    seed: int
    shard_rows: int = SHARD_ROWS


def _cross_entropy_gradients(
    _: DenseNetwork, logits: np.ndarray, minibatch: pa.RecordBatch
) -> np.ndarray:
    scores = (1 + np.tanh(logits / 2)) / 2
    return scores - minibatch["label"].to_numpy()[:, None]


def score_examples(examples: DataFrame, network: DenseNetwork) -> DataFrame:
    """Replace ``features`` with ``score``, the predicted probability of label 1."""
    score = 1 / (1 + F.exp(-F.col("outputs")[0]))
    return apply_network(examples, network).withColumn("score", score).drop("outputs")


def measure(examples: DataFrame, network: DenseNetwork) -> dict[str, float | None]:
    """Compute the :data:`EPOCH_MEASURES` metrics in one pass over the training and validation splits."""
    rows = (
        score_examples(examples, network)
        .groupBy("split")
        .agg(log_loss(), binary_accuracy())
        .collect()
    )
    metrics_by_split = {split: values for split, *values in rows}
    null_metrics = [None, None]
    return dict(
        zip(
            EPOCH_MEASURES,
            metrics_by_split.get(TRAIN, null_metrics)
            + metrics_by_split.get(VALIDATION, null_metrics),
        )
    )


def _best_loss_and_epoch(run: TrainingRun) -> tuple[float, int]:
    """Return the lowest logged validation loss and the first epoch that reached it."""
    history = (
        run.log().select("val_loss", "epoch").dropna().collect()
        if run.finished_epochs()
        else []
    )
    return min(map(tuple, history), default=(math.inf, 0))


def _copy(examples: DataFrame, copy_no: int) -> DataFrame:
    return (
        examples.filter(F.col("copy_no") == copy_no)
        if "copy_no" in examples.columns
        else examples
    )


def _build_epoch_loader(
    examples: DataFrame, key: str, schedule: TrainingSchedule
) -> Callable[[int], list[DataFrame]]:
    """Build a loader for each epoch's training waves. Augmented copies are stored separately so an epoch scans only its own."""

    def build_waves(df: DataFrame) -> list[DataFrame]:
        waves = training_waves(df, [key], schedule.seed, schedule.shard_rows)
        return [wave.select("features", "label") for wave in waves]

    train_df = examples.filter(in_split(TRAIN))
    if "copy_no" not in examples.columns:
        shared_waves = build_waves(train_df)
        return lambda _: shared_waves
    augmented_df = materialize_by_column(
        train_df.filter(F.col("copy_no") > 0).select(
            key, "features", "label", "copy_no"
        ),
        "copy_no",
    )
    return lambda epoch: build_waves(_copy(augmented_df, epoch))


def _train(
    examples: DataFrame, key: str, run: TrainingRun, schedule: TrainingSchedule
) -> int:
    """Resume training after the last completed epoch and return the best epoch."""
    epoch, seed = run.finished_epochs(), schedule.seed
    network, (best_loss, best_epoch) = run.network_after(epoch), _best_loss_and_epoch(
        run
    )
    # Reset the best checkpoint: an interrupted run may have saved it for an epoch that was never logged.
    run.keep(run.network_after(best_epoch), "best")
    load_epoch = _build_epoch_loader(examples, key, schedule)
    eval_df = (
        checkpoint(_copy(examples, 0)) if "copy_no" in examples.columns else examples
    )
    while epoch < schedule.epochs and epoch - best_epoch < schedule.patience:
        epoch += 1
        waves = load_epoch(epoch)
        network = train_one_pass(
            waves,
            network,
            _cross_entropy_gradients,
            _BATCH_SIZE,
            _LEARNING_RATE,
            seed + epoch,
        )
        metrics = measure(eval_df, network)
        if metrics["val_loss"] is not None and metrics["val_loss"] < best_loss:
            best_loss, best_epoch = metrics["val_loss"], epoch
            run.keep(network, "best")
        run.finish_epoch(epoch, network, metrics)
    return best_epoch


def fit_with_early_stopping(
    examples: DataFrame,
    key: str,
    start: DenseNetwork,
    output: OutputFolder,
    schedule: TrainingSchedule,
    inputs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Train on materialized examples with ``features``, a binary ``label`` and a ``split``; return the learning curve.

    If there is a ``copy_no`` column, epoch N trains on augmented copy N and is evaluated on copy 0.
    The curve has one row per scheduled epoch, with null metrics for epochs that did not run. The network
    from the ``is_best`` epoch is saved as ``best``. An existing run in the output folder is resumed if
    its ``inputs`` (the examples by default) match, and rejected otherwise.
    """
    spark = examples.sparkSession
    run_config = {
        "input": [fingerprint(df) for df in inputs or [_copy(examples, 0)]],
        "seed": schedule.seed,
        "shard_rows": schedule.shard_rows,
    }
    run = TrainingRun(spark, output, EPOCH_MEASURES, start, run_config)
    best_epoch = _train(examples, key, run, schedule)
    epochs_df = spark.range(1, schedule.epochs + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("epoch")
    )
    return epochs_df.join(run.log(), "epoch", "left").withColumn(
        "is_best", F.col("epoch") == best_epoch
    )
