"""Helpers for fitting MLlib estimators, including on empty or single-class training data."""

import warnings
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.workspace import checkpoint

# Matches the MLlib default.
MAX_ITERATIONS = 100

# Iterative solvers launch new tasks on every step, so each task needs enough rows to justify the overhead.
_MIN_ROWS_PER_TASK = 10_000


class IterationLimitWarning(UserWarning):
    """Training reached its iteration limit and may not have converged."""


def materialize_for_fit(
    examples: DataFrame, rows_per_task: int = _MIN_ROWS_PER_TASK
) -> DataFrame:
    """Checkpoint the examples and coalesce small partitions to reduce task overhead."""
    checkpointed_df = checkpoint(examples)
    return checkpointed_df.coalesce(checkpointed_df.count() // rows_per_task + 2)


def label_range(examples: DataFrame) -> tuple:
    """Return the min and max ``label``, both None for empty input. If they are equal, there is nothing to fit."""
    return tuple(examples.agg(F.min("label"), F.max("label")).first())


def constant_model(column: str, value: str) -> PipelineModel:
    """Build a model that predicts a constant SQL value and can be saved and loaded like a fitted model."""
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {value} AS {column} FROM __THIS__")]
    )


def fit_classifier(
    stages: Sequence[Estimator], examples: DataFrame, classes: int
) -> PipelineModel:
    """Fit a pipeline whose last stage is an iterative classifier on materialized examples.

    Single-class input yields probability 1 for that class; empty input yields a uniform distribution.
    """
    min_label, max_label = label_range(examples)
    if min_label == max_label:
        probs = [
            1 / classes if min_label is None else float(label == min_label)
            for label in range(classes)
        ]
        return constant_model(
            "probability", f"array({', '.join(f'{prob}D' for prob in probs)})"
        )
    model = Pipeline(stages=list(stages)).fit(examples)
    # `summary` is a property on some MLlib models and a method on others.
    summary = model.stages[-1].summary
    max_iter = stages[-1].getMaxIter()
    if (summary() if callable(summary) else summary).totalIterations >= max_iter:
        message = (
            f"{type(stages[-1]).__name__} ended on its limit of {max_iter} iterations"
        )
        warnings.warn(message, IterationLimitWarning, stacklevel=2)
    return model


def with_probabilities(df: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Add ``probabilities``, an array of class probabilities predicted by a :func:`fit_classifier` model."""
    scored_df = classifier.transform(df)
    probability_col = F.col("probability")
    is_vector = isinstance(scored_df.schema["probability"].dataType, VectorUDT)
    return scored_df.select(
        *df.columns,
        (vector_to_array(probability_col) if is_vector else probability_col).alias(
            "probabilities"
        ),
    )
