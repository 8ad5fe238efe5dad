"""ROC curves and derived metrics for rows with a binary ``label`` and a ``score``.

Tied scores are aggregated first, and the resulting thresholds are ranked in parallel ranges, so even
a group containing most of the table is never sorted by a single task.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaframe.operators.ordering import with_running_totals


def rank_thresholds(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, with cumulative ``tp`` and ``fp`` at or above it."""
    class_counts = predictions.groupBy(
        *group_cols, F.col("score").alias("threshold")
    ).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    sum_cols = {"tp": F.col("positives"), "fp": F.col("negatives")}
    return with_running_totals(
        class_counts, group_cols, [F.desc("threshold")], sum_cols
    )


def roc_curve(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct score (inclusive threshold), plus the origin with a null threshold."""
    return roc_curve_from_thresholds(
        rank_thresholds(predictions, group_cols), group_cols
    )


def roc_curve_from_thresholds(
    thresholds: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute :func:`roc_curve` from the output of :func:`rank_thresholds`."""
    is_max_threshold = F.col("tp") + F.col("fp") == F.col("positives") + F.col(
        "negatives"
    )
    # Each group's highest threshold emits two points: the origin and its own point.
    points = thresholds.withColumn(
        "reached",
        F.explode(F.when(is_max_threshold, F.lit([0, 1])).otherwise(F.lit([1]))),
    )
    true_positives = F.col("reached") * F.col("tp")
    false_positives = F.col("reached") * F.col("fp")
    return points.select(
        *group_cols,
        F.when(F.col("reached") == 1, F.col("threshold")).alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, "tp_total").alias("tpr"),
        F.try_divide(false_positives, "fp_total").alias("fpr"),
    )


def roc_auc(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group, counting tied pairs as 0.5; null if either class is missing."""
    return roc_auc_from_thresholds(rank_thresholds(predictions, group_cols), group_cols)


def roc_auc_from_thresholds(
    thresholds: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute :func:`roc_auc` from the output of :func:`rank_thresholds`."""
    u_statistic = F.sum(F.col("negatives") * (F.col("tp") - F.col("positives") / 2))
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return thresholds.groupBy(*group_cols).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )


def threshold_for_recall(
    predictions: DataFrame, group_cols: Sequence[str], recall: float
) -> DataFrame:
    """Find the highest threshold that meets the target ``recall``, with its flagged count, precision and recall."""
    target = Fraction(str(recall))
    true_positives = F.col("tp")
    positives = F.col("tp_total")
    meets_target = (positives > 0) & (
        true_positives * target.denominator >= positives * target.numerator
    )
    # Both counts are non-decreasing as the threshold falls, so their minima occur at the highest threshold.
    predicted_positives = F.min(true_positives + F.col("fp"))
    return (
        rank_thresholds(predictions, group_cols)
        .filter(meets_target)
        .groupBy(*group_cols)
        .agg(
            F.max("threshold").alias("threshold"),
            predicted_positives.alias("flagged"),
            (F.min(true_positives) / predicted_positives).alias("precision_score"),
            (F.min(true_positives) / F.max(positives)).alias("recall_score"),
        )
    )


def _count_greater_equal_pairs(left: Column, right: Column, size: int) -> Column:
    """Count the pairs with ``left[i] >= right[j]``, given two score arrays of length ``size``.

    Uses the rank sum of ``left`` in the combined array to avoid materializing the pairs.
    """

    def tag_scores(scores: Column, side: int) -> Column:
        return F.arrays_zip(
            scores.alias("score"), F.array_repeat(F.lit(side), size).alias("side")
        )

    sides = F.sort_array(F.concat(tag_scores(left, 1), tag_scores(right, 0)))["side"]
    ranks = F.transform(sides, lambda side, rank: side * rank)
    return (
        F.aggregate(ranks, F.lit(0), lambda total, rank: total + rank)
        - size * (size - 1) // 2
    )


def estimate_roc_auc(
    predictions: DataFrame,
    group_cols: Sequence[str],
    quantiles: int = 300,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate ROC AUC from per-class quantile sketches, for groups that contain both classes.

    No rows are ranked. Unlike with fixed-width bins, the error is at most
    ``1 / quantiles + 2 / accuracy`` regardless of the score distribution.
    """
    midpoints = F.expr(
        f"array({', '.join(f'{(index + 0.5) / quantiles}D' for index in range(quantiles))})"
    )
    agg_exprs = []
    for name, label in (("positives", 1), ("negatives", 0)):
        score = F.when(F.col("label") == label, F.col("score"))
        agg_exprs += [
            F.count(score).alias(name),
            F.percentile_approx(score, midpoints, accuracy).alias(f"_{name}"),
        ]
    pos = F.col("_positives")
    neg = F.col("_negatives")
    pair_diff = _count_greater_equal_pairs(
        pos, neg, quantiles
    ) - _count_greater_equal_pairs(neg, pos, quantiles)
    return (
        predictions.groupBy(*group_cols)
        .agg(*agg_exprs)
        .filter((F.col("positives") > 0) & (F.col("negatives") > 0))
        .select(
            *group_cols,
            "positives",
            "negatives",
            (0.5 + pair_diff / (2 * quantiles**2)).alias("auc_estimate"),
        )
    )
