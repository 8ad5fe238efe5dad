"""Compute classification metrics for many model runs at once.

``group_cols`` lists the columns that identify a run. All metrics are built from sums that Spark
partially aggregates before the shuffle, so large runs do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaframe.functions.numbers import ratio_or_zero
from pentaframe.functions.scores import apply_threshold, cross_entropy, is_scored

OUTPUT_KEY = ("run_id", "example_id")


def deduplicate_outputs(outputs: DataFrame) -> DataFrame:
    """Deduplicate model outputs by run and example."""
    return outputs.dropDuplicates(list(OUTPUT_KEY))


def filter_scored_outputs(outputs: DataFrame) -> DataFrame:
    """Return deduplicated outputs that have a binary ``label`` and a valid probability ``score``."""
    return deduplicate_outputs(
        outputs.filter(is_scored(F.col("label"), F.col("score")))
    )


def binary_accuracy() -> Column:
    """Return an aggregate expression for the fraction of rows whose thresholded score matches the label."""
    return F.avg((apply_threshold(F.col("score")) == F.col("label")).cast("double"))


def log_loss() -> Column:
    """Return an aggregate expression for the mean cross-entropy."""
    return F.avg(cross_entropy(F.col("label"), F.col("score")))


def _precision_recall_f1(
    true_positives: Column, predicted_positives: Column, support: Column
) -> dict[str, Column]:
    return {
        "precision_score": ratio_or_zero(true_positives, predicted_positives),
        "recall_score": ratio_or_zero(true_positives, support),
        "f1": ratio_or_zero(2 * true_positives, predicted_positives + support),
    }


def build_binary_report(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Report example and positive counts, accuracy, log loss and positive-class F1 per group."""
    actual_pos = F.col("label") == 1
    pred_pos = apply_threshold(F.col("score")) == 1
    metrics = _precision_recall_f1(
        F.count_if(actual_pos & pred_pos), F.count_if(pred_pos), F.count_if(actual_pos)
    )
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("examples"),
        F.count_if(actual_pos).alias("positives"),
        binary_accuracy().alias("accuracy"),
        log_loss().alias("log_loss"),
        metrics["f1"].alias("f1"),
    )


def with_cutoff_predictions(scored: DataFrame, cutoffs: Sequence[float]) -> DataFrame:
    """Explode each row by ``cutoff`` and add the class ``predicted`` at that threshold."""
    exploded = scored.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
    return exploded.withColumn(
        "predicted", apply_threshold(F.col("score"), F.col("cutoff"))
    )


def compare_cutoffs(
    scored: DataFrame, group_cols: Sequence[str], cutoffs: Sequence[float]
) -> DataFrame:
    """Compute the confusion matrix and positive-class precision, recall and F1 per group and cutoff."""
    actual_pos = F.col("label") == 1
    pred_pos = F.col("predicted") == 1
    counts = (
        with_cutoff_predictions(scored, cutoffs)
        .groupBy(*group_cols, "cutoff")
        .agg(
            F.count_if(pred_pos & actual_pos).alias("tp"),
            F.count_if(pred_pos & ~actual_pos).alias("fp"),
            F.count_if(~pred_pos & actual_pos).alias("fn"),
            F.count_if(~pred_pos & ~actual_pos).alias("tn"),
        )
    )
    tp = F.col("tp")
    return counts.withColumns(
        _precision_recall_f1(tp, tp + F.col("fp"), tp + F.col("fn"))
    )


def build_accuracy_report(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Report the accuracy of ``predicted`` against ``label`` and the majority-class baseline per group."""
    per_label = predictions.groupBy(*group_cols, "label").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("predicted") == F.col("label")).alias("hits"),
    )
    return per_label.groupBy(*group_cols).agg(
        F.sum("rows").alias("examples"),
        F.sum("hits").alias("correct"),
        (F.sum("hits") / F.sum("rows")).alias("accuracy"),
        (F.max("rows") / F.sum("rows")).alias("majority_share"),
    )


def build_classification_report(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Report precision, recall, F1 and support per group and class, plus ``macro`` and ``weighted`` averages."""
    label = F.col("label")
    predicted = F.col("predicted")
    class_label = F.col("class")
    class_counts = (
        predictions.withColumn(
            "class", F.explode(F.array_distinct(F.array(label, predicted)))
        )
        .groupBy(*group_cols, class_label)
        .agg(
            F.count_if(label == predicted).alias("hits"),
            F.count_if(class_label == predicted).alias("predictions"),
            F.count_if(class_label == label).alias("support"),
        )
    )
    metrics = _precision_recall_f1(
        F.col("hits"), F.col("predictions"), F.col("support")
    )

    # Every report row is a weighted mean over classes. Each class contributes to its own row and both averages.
    weights = F.create_map(
        class_label.cast("string"),
        F.lit(1),
        F.lit("macro"),
        F.lit(1),
        F.lit("weighted"),
        "support",
    )
    weight = F.col("weight")
    return (
        class_counts.select("*", F.explode(weights).alias("class_name", "weight"))
        .groupBy(*group_cols, "class_name")
        .agg(
            *(
                (F.sum(weight * metric) / F.sum(weight)).alias(name)
                for name, metric in metrics.items()
            ),
            F.sum("support").alias("support"),
        )
    )
