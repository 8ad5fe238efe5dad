"""Jobs that evaluate model runs from their stored outputs and training logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.functions.scores import (
    DEFAULT_CUTOFF,
    MODERATION_CUTOFF,
    apply_threshold,
    is_probability,
)
from pentaframe.operators import history, metrics, roc
from pentaframe.sources.catalog import read_landed, read_table
from pentaframe.sources.output import OutputFolder

_RUN_KEY = ["run_id"]


def _read_scored(spark: SparkSession, input_dir: str) -> DataFrame:
    return metrics.filter_scored_outputs(read_table(spark, input_dir, "model_outputs"))


def _filter_labelled_predictions(outputs: DataFrame) -> DataFrame:
    return metrics.deduplicate_outputs(
        outputs.filter((F.col("label") >= 0) & F.col("predicted").isNotNull())
    )


def binary_run_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute accuracy, cross-entropy and F1 for each binary classification run."""
    return metrics.build_binary_report(_read_scored(spark, input_dir), _RUN_KEY)


def cutoff_comparison(
    spark: SparkSession,
    input_dir: str,
    *,
    cutoffs: Sequence[float] = (DEFAULT_CUTOFF, MODERATION_CUTOFF)
) -> DataFrame:
    """Compare precision and recall across decision thresholds for each binary run."""
    return metrics.compare_cutoffs(_read_scored(spark, input_dir), _RUN_KEY, cutoffs)


def cutoff_for_recall(
    spark: SparkSession, input_dir: str, *, recall: float = 0.9
) -> DataFrame:
    """Find each binary run's highest threshold that meets the target recall, and count the rows it flags."""
    return roc.threshold_for_recall(_read_scored(spark, input_dir), _RUN_KEY, recall)


def roc_curve_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the full ROC curve for each binary run."""
    return roc.roc_curve(_read_scored(spark, input_dir), _RUN_KEY)


def roc_auc_by_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each binary run."""
    return roc.roc_auc(_read_scored(spark, input_dir), _RUN_KEY)


def roc_auc_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the ROC AUC for each binary run to within 0.004, without ranking rows."""
    return roc.estimate_roc_auc(_read_scored(spark, input_dir), _RUN_KEY)


def multiclass_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute accuracy and the majority-class baseline for each multiclass rating run."""
    outputs = read_table(spark, input_dir, "model_outputs")
    return metrics.build_accuracy_report(
        _filter_labelled_predictions(outputs), _RUN_KEY
    )


def class_report_by_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus averages, for each binary or multiclass run."""
    score = F.col("score")
    predicted = F.coalesce(
        "predicted", F.when(is_probability(score), apply_threshold(score))
    )
    outputs = read_table(spark, input_dir, "model_outputs").withColumn(
        "predicted", predicted
    )
    return metrics.build_classification_report(
        _filter_labelled_predictions(outputs), _RUN_KEY
    )


def _read_log_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return history.parse_log_lines(read_landed(spark, input_dir, "history"))


def training_history_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load training logs into one row per run and epoch. Writes ``history`` and ``invalid_lines``."""
    output = OutputFolder(spark, output_dir)
    lines = _read_log_lines(spark, input_dir)
    invalid_lines = lines.filter(F.col("epoch").isNull()).select(
        "file_id", "line_no", "line"
    )
    output.write_table(invalid_lines, "invalid_lines")
    return output.write_table(history.learning_curves(lines), "history")


def early_stopping_epochs(
    spark: SparkSession, input_dir: str, *, patience: int = history.PATIENCE
) -> DataFrame:
    """Simulate early stopping on each logged run and return its stop epoch and best epoch."""
    return history.best_epochs(
        history.learning_curves(_read_log_lines(spark, input_dir)), patience
    )


JOBS = (
    binary_run_report,
    cutoff_comparison,
    cutoff_for_recall,
    roc_curve_points,
    roc_auc_by_run,
    roc_auc_approx,
    multiclass_accuracy,
    class_report_by_run,
    training_history_load,
    early_stopping_epochs,
)
