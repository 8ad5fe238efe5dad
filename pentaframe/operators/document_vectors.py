"""Document vectors computed by averaging word vectors.

Joining every token to its vector would make the data hundreds of times larger, so the vectors are
broadcast instead. If they exceed the broadcast threshold, only those of the most frequent words are
broadcast, which covers most tokens. Only the remaining rare words go through a shuffle join.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.functions.matrices import (
    from_matrix,
    list_lengths,
    parent_row_indices,
    to_matrix,
)
from pentaframe.operators.arrow_batches import replace_columns
from pentaframe.operators.joins import fits_broadcast, estimate_row_bytes, salted_join
from pentaframe.operators.ordering import with_running_totals
from pentaframe.workspace import get_broadcast_threshold, checkpoint


def document_vectors(
    documents: DataFrame, key: str, vectors: DataFrame, dims: int
) -> DataFrame:
    """Replace ``words`` with ``known_count`` and the mean ``vector``, treating out-of-vocabulary words as zero vectors.

    ``key`` must uniquely identify a document, and ``vectors`` must be materialized with one row per ``word``.
    """
    vectors = vectors.select("word", "vector")
    if fits_broadcast(vectors):
        return _average_with_broadcast(documents, vectors, dims)

    documents = checkpoint(documents)
    common_vectors, rare_vectors = _split_by_frequency(documents, vectors)
    if rare_vectors.isEmpty():
        return _average_with_broadcast(documents, common_vectors, dims)
    joined_df = documents.join(
        _rare_word_contributions(documents, key, common_vectors, rare_vectors),
        key,
        "left",
    )
    combined_vector = F.zip_with(
        "vector", "_rare_share", lambda left, right: left + right
    )
    return _average_with_broadcast(joined_df, common_vectors, dims).select(
        *documents.drop("words").columns,
        (F.col("known_count") + F.coalesce("_rare_count", F.lit(0))).alias(
            "known_count"
        ),
        F.coalesce(combined_vector, "vector").alias("vector"),
    )


def _split_by_frequency(
    documents: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the vectors of words in ``documents`` into the most frequent, up to the broadcast threshold, and the rest."""
    word_counts = (
        documents.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    order_by = [F.desc("count"), "word"]
    row_size = {"bytes": estimate_row_bytes(vectors)}
    ranked_df = checkpoint(
        with_running_totals(vectors.join(word_counts, "word"), [], order_by, row_size)
    )
    within_threshold = F.col("bytes") <= get_broadcast_threshold(vectors.sparkSession)
    return ranked_df.filter(within_threshold).select(
        *vectors.columns
    ), ranked_df.filter(~within_threshold).select(*vectors.columns)


def _rare_word_contributions(
    documents: DataFrame, key: str, common_vectors: DataFrame, rare_vectors: DataFrame
) -> DataFrame:
    """For each document with rare words, compute their count and their contribution to the mean vector."""
    tokens = documents.select(
        key, F.array_size("words").alias("_length"), F.explode("words").alias("word")
    )
    unmatched_tokens = tokens.join(
        F.broadcast(common_vectors.select("word")), "word", "left_anti"
    )
    contribution = Summarizer.sum(
        array_to_vector(F.col("vector")), 1 / F.col("_length")
    )
    return (
        salted_join(unmatched_tokens, rare_vectors, "word")
        .groupBy(key)
        .agg(
            F.count("*").cast("int").alias("_rare_count"),
            vector_to_array(contribution).alias("_rare_share"),
        )
    )


def _average_with_broadcast(
    documents: DataFrame, vectors: DataFrame, dims: int
) -> DataFrame:
    """Average each document's word vectors with a map-side lookup. ``vectors`` must be small enough to broadcast."""
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(
        vectors.toArrow().combine_chunks()
    )

    def average_vectors(batch: pa.RecordBatch) -> list[pa.Array]:
        words = batch["words"]
        lookup_table = broadcast_vectors.value
        vocab_indices = (
            pc.index_in(words.flatten(), lookup_table["word"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        row_indices = parent_row_indices(words)[vocab_indices >= 0]
        unique_indices, inverse_indices = np.unique(
            vocab_indices[vocab_indices >= 0], return_inverse=True
        )
        values_by_dim = np.ascontiguousarray(
            to_matrix(lookup_table["vector"], dims)[unique_indices].T, np.float64
        )
        sums = np.array(
            [
                np.bincount(row_indices, values[inverse_indices], len(words))
                for values in values_by_dim
            ]
        )
        counts = pa.array(np.bincount(row_indices, minlength=len(words)), pa.int32())
        return [counts, from_matrix((sums / np.maximum(list_lengths(words), 1)).T)]

    return replace_columns(
        documents, ["words"], "known_count int, vector array<double>", average_vectors
    )
