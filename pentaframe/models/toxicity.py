"""Toxicity classification for questions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pentaframe.functions.matrices import indicator_vectors, parent_row_indices
from pentaframe.functions.text import tokenize_words
from pentaframe.models.examples import (
    MAX_ITERATIONS,
    fit_classifier,
    materialize_for_fit,
    with_probabilities,
)
from pentaframe.operators.arrow_batches import replace_columns
from pentaframe.sources import folders
from pentaframe.sources.output import OutputFolder

# Word n-gram lengths used as features.
NGRAM_SIZES = (1, 2, 3, 5)

# N-grams are hashed into 2**HASH_BITS features, so the model size is independent of the vocabulary.
HASH_BITS = 16
_HASH_MULTIPLIER = 1_000_003

# Regularization strength for the summed loss; MLlib expects it per example. The L1 term prunes the
# many n-grams that occur only once.
_REG_STRENGTH = 1.0
_L1_RATIO = 0.5


def _ngram_buckets(
    word_hashes: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, n-gram bucket) pairs as two arrays."""
    flat_hashes = word_hashes.flatten().to_numpy()
    row_indices = parent_row_indices(word_hashes)
    pairs = []
    for length in NGRAM_SIZES:
        starts = np.arange(len(flat_hashes) - length + 1)
        starts = starts[row_indices[starts] == row_indices[starts + length - 1]]
        ngram_hashes = flat_hashes[starts]
        for offset in range(1, length):
            ngram_hashes = (
                ngram_hashes * _HASH_MULTIPLIER + flat_hashes[starts + offset]
            )
        pairs.append(row_indices[starts] * num_buckets + ngram_hashes % num_buckets)
    pairs = np.sort(np.concatenate(pairs))
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], num_buckets)


def _with_features(questions: DataFrame, num_buckets: int) -> DataFrame:
    """Add ``features``, a binary vector of the hashed n-grams in ``question_text``.

    N-gram hashes are computed from word hashes. This is several times faster than ``NGram`` and
    ``HashingTF``, which build every n-gram as a string first.
    """

    def encode_ngrams(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            indicator_vectors(
                *_ngram_buckets(batch["_words"], num_buckets),
                shape=(batch.num_rows, num_buckets),
            )
        ]

    word_hashes = F.transform(
        tokenize_words(F.col("question_text")), lambda word: F.xxhash64(word)
    )
    features_schema = StructType().add("features", VectorUDT())
    return replace_columns(
        questions.withColumn("_words", word_hashes),
        ["_words"],
        features_schema,
        encode_ngrams,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on hashed n-grams."""

    regression: PipelineModel

    @classmethod
    def fit(
        cls,
        questions: DataFrame,
        hash_bits: int = HASH_BITS,
        iterations: int = MAX_ITERATIONS,
    ) -> "ToxicityModel":
        """Fit on questions with ``question_text`` and a ``target`` of 0 or 1."""
        label = F.col("target").alias("label")
        examples = materialize_for_fit(
            _with_features(questions, 2**hash_bits).select("features", label)
        )
        regression = LogisticRegression(
            regParam=_REG_STRENGTH / max(examples.count(), 1),
            elasticNetParam=_L1_RATIO,
            standardization=False,
            maxIter=iterations,
        )
        return cls(fit_classifier([regression], examples, classes=2))

    def score(self, questions: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the question is toxic."""
        # The constant fallback model ignores features and has no numFeatures.
        num_buckets = getattr(self.regression.stages[-1], "numFeatures", 1)
        scored_df = with_probabilities(
            _with_features(questions, num_buckets), self.regression
        )
        return scored_df.select(
            *questions.columns, F.col("probabilities")[1].alias("score")
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the model to a folder."""
        folder.write_model(self.regression, "regression")

    @classmethod
    def load(cls, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(folders.join(path, "regression")))
