"""Word vectors learned from co-occurrence counts.

A word's vector is a projection of its pointwise mutual information with its contexts, which is what
skip-gram training approximates (Levy and Goldberg 2014). MLlib's Word2Vec broadcasts the whole model
to every executor and its result depends on partitioning. Here the model stays in a DataFrame
throughout and is reproducible across clusters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.functions.matrices import from_matrix, parent_row_indices
from pentaframe.functions.randomness import keyed_normal_vector
from pentaframe.operators.arrow_batches import replace_columns, sum_over_partitions
from pentaframe.operators.review_text import MIN_WORD_COUNT
from pentaframe.workspace import checkpoint

LEARNED_DIMS = 20

# Context window size, in words on each side.
_WINDOW = 5

# Context words are hashed into this many buckets to bound the width of the co-occurrence matrix.
_CONTEXT_BUCKETS = 512

# PPMI values are quantized to multiples of this, so their products sum exactly in any order.
_RESOLUTION = 2.0**-12

# Noise that keeps a word with no co-occurrences from getting the zero vector, which represents unknown words.
_JITTER = 1e-4


def learn_word_vectors(
    documents: DataFrame,
    seed: int,
    dims: int = LEARNED_DIMS,
    min_count: int = MIN_WORD_COUNT,
) -> DataFrame:
    """Learn and checkpoint a ``vector`` for each ``word`` that occurs at least ``min_count`` times in ``words``.

    ``documents`` is scanned several times, so pass a materialized DataFrame.
    """
    word_counts = (
        documents.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    vectors = _context_vectors(
        documents, word_counts.filter(F.col("count") >= min_count), dims, seed
    )
    return checkpoint(vectors.select("word", F.col("vector").cast("array<float>")))


def _context_counts(documents: DataFrame) -> DataFrame:
    """Count co-occurrences of each ``word`` with each ``context`` bucket."""
    offsets = [offset for offset in range(-_WINDOW, _WINDOW + 1) if offset]
    context_word = F.get("words", F.col("position") + F.col("offset"))
    return (
        documents.select("words", F.posexplode("words").alias("position", "word"))
        .withColumn("offset", F.explode(F.lit(offsets)))
        .filter(context_word.isNotNull())
        .groupBy(
            "word",
            F.pmod(F.hash(context_word), F.lit(_CONTEXT_BUCKETS)).alias("context"),
        )
        .count()
    )


def _ppmi_rows(batch: pa.RecordBatch, context_probs: np.ndarray) -> np.ndarray:
    """Compute each word's L2-normalized positive pointwise mutual information (PPMI) with every context."""
    counts = np.zeros((batch.num_rows, _CONTEXT_BUCKETS))
    contexts, pair_counts = (
        field.to_numpy() for field in batch["contexts"].flatten().flatten()
    )
    counts[parent_row_indices(batch["contexts"]), contexts] = pair_counts
    expected = counts.sum(axis=1, keepdims=True) * context_probs
    # Add-one smoothing keeps a single chance co-occurrence from looking like a strong association.
    ppmi = np.log((counts + 1) / (expected + 1)).clip(min=0)
    ppmi /= np.linalg.norm(ppmi, axis=1, keepdims=True).clip(min=1e-12)
    return np.rint(ppmi / _RESOLUTION) * _RESOLUTION


def _context_vectors(
    documents: DataFrame, vocabulary: DataFrame, dims: int, seed: int
) -> DataFrame:
    contexts = F.collect_list(F.struct("context", "count")).alias("contexts")
    contexts_by_word = _context_counts(documents).groupBy("word").agg(contexts)
    vocab_contexts = checkpoint(
        vocabulary.select("word").join(contexts_by_word, "word", "left")
    )
    context_probs = np.zeros(_CONTEXT_BUCKETS)
    for context, total in (
        vocab_contexts.select(F.inline("contexts"))
        .groupBy("context")
        .sum("count")
        .collect()
    ):
        context_probs[context] = total
    context_probs /= max(context_probs.sum(), 1)

    def compute_gram_matrix(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        blocks = (_ppmi_rows(batch, context_probs) for batch in batches)
        return sum(
            (block.T @ block for block in blocks),
            np.zeros((_CONTEXT_BUCKETS, _CONTEXT_BUCKETS)),
        )

    gram = sum_over_partitions(
        vocab_contexts, compute_gram_matrix, _CONTEXT_BUCKETS**2
    ).reshape(_CONTEXT_BUCKETS, -1)
    top_eigenvectors = np.linalg.eigh(gram).eigenvectors[:, -dims:]

    def project(batch: pa.RecordBatch) -> list[pa.Array]:
        return [from_matrix(_ppmi_rows(batch, context_probs) @ top_eigenvectors)]

    jitter = keyed_normal_vector(seed, F.col("word"), dims, 0.0, _JITTER)
    projected_df = replace_columns(
        vocab_contexts, ["contexts"], "vector array<double>", project
    )
    return projected_df.withColumn(
        "vector", F.zip_with("vector", jitter, lambda value, noise: value + noise)
    )
