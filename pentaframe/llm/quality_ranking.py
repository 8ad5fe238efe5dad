"""A quality classifier trained on pairwise preferences between documents (Bradley and Terry 1952).

A document's *linear score* is a weighted sum of its features, and the probability that it is preferred
to another is the logistic function of their score difference. Preferences only determine relative
scores, so the rejection threshold is a quantile of the linear scores of the whole corpus.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaframe.functions.matrices import from_matrix, to_matrix
from pentaframe.functions.randomness import keyed_hash
from pentaframe.llm.quality_features import FEATURE_NAMES, text_features
from pentaframe.llm.steps import materialize, pack_row
from pentaframe.llm.texts import map_texts
from pentaframe.models.examples import (
    MAX_ITERATIONS,
    IterationLimitWarning,
    materialize_for_fit,
)
from pentaframe.operators.arrow_batches import sum_over_partitions
from pentaframe.operators.ordering import with_row_index

# The quality score of a document exactly at the threshold.
MIN_QUALITY_SCORE = 0.3

PAIRS_PER_DOCUMENT = 2
REG_PARAM = 1e-6
_TOLERANCE = 1e-4

# Linear scores are binned on a fixed grid to bound the histogram size. Quantiles are exact on that grid.
_GRID_STEP = 1 / 32
_GRID_LIMIT = 4096


def with_features(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``features``."""
    return map_texts(
        df,
        lambda batch: [from_matrix(text_features(batch["text"]).astype(np.float32))],
        "features array<float>",
    )


def preference_pairs(
    examples: DataFrame, matches: int = PAIRS_PER_DOCUMENT, seed: int = 0
) -> DataFrame:
    """Build ``winner`` and ``loser`` feature pairs from materialized examples labelled by ``is_good``.

    There is one bucket per document in the minority class. Both classes are assigned to buckets
    round-robin in random order, and the positives shift by one bucket in each of the ``matches`` rounds.
    Every labelled document is therefore paired, and the pair count grows linearly, not quadratically.
    """
    labelled = examples.dropna(subset="is_good")
    indexed = with_row_index(
        labelled, ["is_good", keyed_hash(seed, "doc_id", "features")], "place"
    )
    n_buckets = max(
        min(indexed.agg(F.count_if("is_good"), F.count_if(~F.col("is_good"))).first()),
        1,
    )
    exploded = indexed.withColumn(
        "match", F.explode(F.sequence(F.lit(1), F.lit(matches)))
    )
    bucketed = exploded.withColumn(
        "seat",
        (F.col("place") + F.col("match") * F.col("is_good").cast("int")) % n_buckets,
    )
    winners = bucketed.filter("is_good").select(
        "match", "seat", F.col("features").alias("winner")
    )
    losers = bucketed.filter("not is_good").select(
        "match", "seat", F.col("features").alias("loser")
    )
    return winners.join(losers.hint("merge"), ["match", "seat"]).select(
        "winner", "loser"
    )


def _gradient_and_hessian(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return the gradient (first row) and Hessian (remaining rows) of the summed logistic loss."""
    totals = np.zeros((len(weights) + 1, len(weights)))
    for batch in batches:
        feature_diffs = np.subtract(
            *(to_matrix(batch[column], len(weights)) for column in ("winner", "loser")),
            dtype=np.float64,
        )
        error_probs = (1 - np.tanh(feature_diffs @ weights / 2)) / 2
        totals += np.vstack(
            [
                -error_probs @ feature_diffs,
                (feature_diffs.T * error_probs * (1 - error_probs)) @ feature_diffs,
            ]
        )
    return totals


def fit_ranking_weights(
    pairs: DataFrame, reg_param: float = REG_PARAM, max_iterations: int = MAX_ITERATIONS
) -> tuple[float, ...]:
    """Fit weights that minimize the logistic loss on ``winner`` minus ``loser``; all are 0 if there are no pairs.

    Newton's method converges in about a dozen passes. The features are not standardized, so L2
    regularization stops a feature with little variance in the labelled data from getting a weight large
    enough to reject unusual documents.
    """
    pairs = materialize_for_fit(pairs)
    weights = np.zeros(len(FEATURE_NAMES))
    ridge = reg_param * max(pairs.count(), 1) * np.eye(len(weights))
    for _ in range(max_iterations):
        totals = sum_over_partitions(
            pairs, partial(_gradient_and_hessian, weights), ridge.size + len(weights)
        )
        gradient, hessian = np.split(totals, [len(weights)])
        step = np.linalg.solve(
            hessian.reshape(ridge.shape) + ridge, gradient + ridge @ weights
        )
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    else:
        warnings.warn(
            f"The ranking ended on its limit of {max_iterations} iterations",
            IterationLimitWarning,
            stacklevel=2,
        )
    return tuple(weights.tolist())


def _linear_score(weights: tuple[float, ...]) -> Column:
    return sum(
        F.col("features")[index] * weight for index, weight in enumerate(weights)
    )


def _best_reject_fraction(
    doc_counts: np.ndarray, positive_counts: np.ndarray, negative_counts: np.ndarray
) -> float:
    """Return the fraction of the corpus to reject that minimizes label errors, taking the middle one on ties."""
    errors = np.append(0, np.cumsum(positive_counts - negative_counts))
    best_cutoffs = np.flatnonzero(errors == errors.min())
    return doc_counts[: best_cutoffs[len(best_cutoffs) // 2]].sum() / doc_counts.sum()


def _histogram_quantile(doc_counts: np.ndarray, fraction: float) -> float:
    """Return the bin edge closest to the ``fraction`` quantile, taking the middle of any run of empty bins there."""
    distances = np.abs(
        np.append(0, np.cumsum(doc_counts)) - fraction * doc_counts.sum()
    )
    return (
        float(np.median(np.flatnonzero(distances == distances.min())) - _GRID_LIMIT)
        * _GRID_STEP
    )


def _compute_threshold(
    examples: DataFrame, weights: tuple[float, ...], reject_share: float | None
) -> float:
    score_bin = F.least(
        F.greatest(F.floor(_linear_score(weights) / _GRID_STEP), F.lit(-_GRID_LIMIT)),
        F.lit(_GRID_LIMIT),
    )
    counts = examples.groupBy(score_bin).agg(
        F.count("*"), F.count_if("is_good"), F.count_if(~F.col("is_good"))
    )
    histogram = np.zeros((3, 2 * _GRID_LIMIT + 1), np.int64)
    for bin_index, *bin_counts in counts.collect():
        histogram[:, bin_index + _GRID_LIMIT] = bin_counts
    return _histogram_quantile(
        histogram[0],
        _best_reject_fraction(*histogram) if reject_share is None else reject_share,
    )


def _build_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``features`` and ``is_good`` label (null if unknown)."""
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("mean"))
    )
    doc_labels = doc_labels.filter(F.col("mean").isin(0, 1)).select(
        "doc_id", (F.col("mean") == 1).alias("is_good")
    )
    return materialize(
        with_features(docs.select("doc_id", "text")).join(
            doc_labels.hint("merge"), "doc_id", "left"
        )
    )


@dataclass(frozen=True)
class QualityModel:
    """Feature ``weights`` and the linear score ``threshold`` at or above which a document is kept."""

    weights: tuple[float, ...]
    threshold: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, reject_share: float | None = None
    ) -> "QualityModel":
        """Fit a model that ranks documents with ``quality`` 1 in ``labels`` above those with 0.

        The threshold is the ``reject_share`` quantile of all documents, labelled or not, and defaults to
        the quantile that best agrees with the labels. Null, invalid and conflicting labels are ignored.
        Unless both classes are present, nothing is learned: every text with words scores 0.5 and is kept.
        """
        return cls._fit_examples(_build_examples(docs, labels), reject_share)

    @classmethod
    def fit_and_score(
        cls, docs: DataFrame, labels: DataFrame, reject_share: float | None = None
    ) -> DataFrame:
        """Run :meth:`fit` and :meth:`score` on the same documents, reading them only once."""
        examples = _build_examples(docs, labels)
        return cls._fit_examples(examples, reject_share)._scored(
            examples.drop("is_good")
        )

    @classmethod
    def _fit_examples(
        cls, examples: DataFrame, reject_share: float | None
    ) -> "QualityModel":
        weights = fit_ranking_weights(preference_pairs(examples))
        if not any(weights):
            return cls(weights, math.log(MIN_QUALITY_SCORE / (1 - MIN_QUALITY_SCORE)))
        return cls(weights, _compute_threshold(examples, weights, reject_share))

    def _scored(self, df: DataFrame) -> DataFrame:
        odds_against = F.exp(self.threshold - _linear_score(self.weights)) * (
            (1 - MIN_QUALITY_SCORE) / MIN_QUALITY_SCORE
        )
        has_words = F.col("features")[FEATURE_NAMES.index("log_words")] > 0
        scored = df.withColumn(
            "score", F.when(has_words, 1 / (1 + odds_against)).otherwise(0.0)
        )
        return scored.drop("features").withColumn(
            "kept", F.col("score") >= MIN_QUALITY_SCORE
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, a ``score`` from 0 to 1 that increases with its linear score, and ``kept``.

        The score depends only on the full, untruncated text, so identical texts get the same result.
        Duplicate rows and null ids are preserved. A text that is null or has no words always scores 0.
        """
        return self._scored(with_features(docs.select("doc_id", "text")))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`score` marks as ``kept``, with all their original columns."""
        return (
            self._scored(with_features(docs.select(pack_row(), "text")))
            .filter("kept")
            .select("row.*")
        )
