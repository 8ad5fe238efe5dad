"""Review text preprocessing jobs: tokenization, word counts, document vectors and train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.functions.arrays import vector_norm
from pentaframe.functions.text import tokenize_whitespace
from pentaframe.operators.document_vectors import document_vectors
from pentaframe.operators.embeddings import PRETRAINED_DIMS
from pentaframe.operators.restaurants import (
    deduplicate_reviews,
    is_rated,
    filter_restaurant_reviews,
)
from pentaframe.operators.review_text import (
    MIN_WORD_COUNT,
    count_frequent_words,
    build_text_pipeline,
)
from pentaframe.operators.sampling import random_split
from pentaframe.operators.sketches import estimate_distinct_words
from pentaframe.plans.word_vectors import read_pretrained_vectors
from pentaframe.sources.catalog import read_table
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import checkpoint, ensure_min_partitions

REVIEW_SEED = 2019


def read_tokenized_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read, deduplicate and tokenize reviews, returning ``review_id``, ``text``, ``tokens`` and ``words``."""
    reviews = read_table(spark, input_dir, "reviews").select("review_id", "text")
    return build_text_pipeline().transform(deduplicate_reviews(reviews))


def review_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenize each review, remove stop words and return the token counts and remaining tokens."""
    return read_tokenized_reviews(spark, input_dir).select(
        "review_id",
        F.array_size("tokens").alias("token_count"),
        F.array_size("words").alias("kept_count"),
        F.array_join("words", " ").alias("kept_tokens"),
    )


def review_word_counts(
    spark: SparkSession, input_dir: str, *, min_count: int = MIN_WORD_COUNT
) -> DataFrame:
    """Return counts for restaurant review words that meet ``min_count``, the threshold for training a word vector."""
    reviews = read_table(spark, input_dir, "reviews").select(
        "review_id", "business_id", "text"
    )
    reviews = filter_restaurant_reviews(
        reviews, read_table(spark, input_dir, "businesses")
    )
    return count_frequent_words(build_text_pipeline().transform(reviews), min_count)


def review_vocabulary_size_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct word count per star rating and overall, to size a model before training it."""
    reviews = ensure_min_partitions(
        read_table(spark, input_dir, "reviews").filter(is_rated())
    )
    words = reviews.select(
        F.col("stars").cast("int"),
        F.explode_outer(tokenize_whitespace(F.col("text"))).alias("word"),
    )
    return estimate_distinct_words(words, "stars")


def review_document_vectors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    dims: int = PRETRAINED_DIMS
) -> DataFrame:
    """Average pretrained word vectors per review and return per-vector statistics. Writes ``review_vectors``."""
    reviews = read_tokenized_reviews(spark, input_dir).select(
        "review_id", F.array_size("words").alias("kept_count"), "words"
    )
    vectors = checkpoint(read_pretrained_vectors(spark, input_dir, dims))
    review_vectors = document_vectors(reviews, "review_id", vectors, dims)
    return (
        OutputFolder(spark, output_dir)
        .write_table(review_vectors, "review_vectors")
        .select(
            "review_id",
            "kept_count",
            "known_count",
            vector_norm(F.col("vector")).alias("vector_norm"),
            F.array_max("vector").alias("largest_value"),
        )
    )


def review_random_split(
    spark: SparkSession, input_dir: str, *, test: float = 0.2, seed: int = REVIEW_SEED
) -> DataFrame:
    """Randomly split reviews into train and test sets. The split is deterministic for a given ``seed``."""
    reviews = deduplicate_reviews(
        read_table(spark, input_dir, "reviews").select("review_id", "stars")
    )
    return random_split(reviews, "review_id", seed, test)


JOBS = (
    review_tokens,
    review_word_counts,
    review_vocabulary_size_approx,
    review_document_vectors,
    review_random_split,
)
