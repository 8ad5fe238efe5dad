"""Expressions over binary classification labels and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decision thresholds. The lower one flags more rows for moderation to reduce false negatives.
DEFAULT_CUTOFF = 0.5
MODERATION_CUTOFF = 0.3

# Epsilon for clipping scores away from 0 and 1, so that a confident misclassification has a finite loss.
SCORE_MARGIN = 1e-7


def is_probability(score: Column) -> Column:
    """Check whether the score is in [0, 1]; false for NaN."""
    return score.between(0.0, 1.0)


def is_scored(label: Column, score: Column) -> Column:
    """Check whether the label and score are valid inputs to a binary classification metric."""
    return label.isin(0, 1) & is_probability(score)


def apply_threshold(
    score: Column, threshold: Column | float = DEFAULT_CUTOFF
) -> Column:
    """Return class 1 if the score is strictly above the threshold, otherwise class 0."""
    return (score > threshold).cast("int")


def cross_entropy(label: Column, score: Column) -> Column:
    """Compute the per-row binary cross-entropy (log loss)."""
    clipped = F.least(F.greatest(score, F.lit(SCORE_MARGIN)), F.lit(1 - SCORE_MARGIN))
    return -F.log(F.when(label == 1, clipped).otherwise(1 - clipped))
