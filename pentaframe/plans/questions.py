"""Jobs that preprocess forum questions into training data for a sequence model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.functions.arrays import (
    join_as_string,
    vector_stddev,
    vector_mean,
    vector_norm,
)
from pentaframe.operators.embeddings import PRETRAINED_DIMS, embedding_matrix
from pentaframe.operators.sampling import TRAIN, exact_split, in_split, shuffled_batches
from pentaframe.operators.sketches import estimate_frequent_words
from pentaframe.operators.vocabulary import (
    SEQUENCE_LENGTH,
    VOCABULARY_SIZE,
    build_vocabulary,
    compute_coverage_by_target,
    encode_sequences,
    filter_labelled_questions,
    question_words,
)
from pentaframe.plans.word_vectors import read_pretrained_vectors
from pentaframe.sources.catalog import read_table
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import checkpoint, ensure_min_partitions

# Split settings. The test fraction applies to all labelled questions, the validation fraction to the remainder.
QUESTION_SEED = 2018
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.34


def read_questions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all questions with enough partitions for parallel text processing."""
    return ensure_min_partitions(read_table(spark, input_dir, "questions"))


def read_split_questions(spark: SparkSession, input_dir: str, seed: int) -> DataFrame:
    """Read the labelled questions and add a ``split`` column, checkpointing the input to avoid reparsing it."""
    questions = checkpoint(filter_labelled_questions(read_questions(spark, input_dir)))
    return exact_split(questions, "qid", seed, TEST_FRACTION, VALIDATION_FRACTION)


def question_exact_split(
    spark: SparkSession, input_dir: str, *, seed: int = QUESTION_SEED
) -> DataFrame:
    """Randomly split the labelled questions into train, validation and test sets of exact sizes."""
    questions = filter_labelled_questions(
        read_table(spark, input_dir, "questions")
    ).select("qid", "target")
    return exact_split(questions, "qid", seed, TEST_FRACTION, VALIDATION_FRACTION)


def question_shuffled_batches(
    spark: SparkSession,
    input_dir: str,
    *,
    epochs: int = 3,
    batch_size: int = 512,
    seed: int = QUESTION_SEED,
) -> DataFrame:
    """Assign the labelled questions to training batches, reshuffling for each epoch."""
    questions = filter_labelled_questions(read_table(spark, input_dir, "questions"))
    epoch_questions = questions.select(
        F.explode(F.lit(list(range(1, epochs + 1)))).alias("epoch"), "qid"
    )
    return shuffled_batches(epoch_questions, "qid", ["epoch"], batch_size, seed)


def question_vocabulary(
    spark: SparkSession, input_dir: str, *, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Build a vocabulary of the most frequent words in the labelled questions, assigning IDs by frequency rank."""
    return build_vocabulary(
        filter_labelled_questions(read_questions(spark, input_dir)), size
    )


def question_frequent_words_approx(
    spark: SparkSession, input_dir: str, *, words: int = 100
) -> DataFrame:
    """Estimate the most frequent words across all questions without shuffling the full vocabulary."""
    return estimate_frequent_words(
        question_words(read_questions(spark, input_dir)).select("word"), words
    )


def question_padded_sequences(
    spark: SparkSession,
    input_dir: str,
    *,
    vocabulary: str | None = None,
    size: int = VOCABULARY_SIZE,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode every question, labelled or not, as a fixed-length sequence of word IDs.

    ``vocabulary`` is the path to the table written by :func:`question_training_tables`. If omitted, a
    vocabulary limited by ``size`` is built from the labelled questions.
    """
    vocabulary_df = (
        spark.read.parquet(vocabulary)
        if vocabulary
        else question_vocabulary(spark, input_dir, size=size)
    )
    encoded = encode_sequences(
        read_questions(spark, input_dir).drop("target"), vocabulary_df, length
    )
    return encoded.withColumn("word_ids", join_as_string(F.col("word_ids"), " "))


def question_training_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    size: int = VOCABULARY_SIZE,
    length: int = SEQUENCE_LENGTH,
    seed: int = QUESTION_SEED,
) -> DataFrame:
    """Split the labelled questions and encode them with a vocabulary built from the train split only.

    Writes ``vocabulary`` and ``sequences``, the latter partitioned by ``split``.
    """
    output = OutputFolder(spark, output_dir)
    questions = read_split_questions(spark, input_dir, seed)
    vocabulary = output.write_table(
        build_vocabulary(questions.filter(in_split(TRAIN)), size), "vocabulary"
    )
    encoded = encode_sequences(questions, vocabulary, length).select(
        "qid", "target", "split", "word_ids"
    )
    sequences = output.write_table(encoded, "sequences", partition_by=["split"])
    return sequences.withColumn("word_ids", join_as_string(F.col("word_ids"), " "))


def question_embedding_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    size: int = VOCABULARY_SIZE,
    dims: int = PRETRAINED_DIMS,
    seed: int = QUESTION_SEED,
) -> DataFrame:
    """Build an embedding layer's initial weights and return per-row statistics. Writes ``embedding_matrix``."""
    vectors = checkpoint(read_pretrained_vectors(spark, input_dir, dims))
    matrix = embedding_matrix(
        question_vocabulary(spark, input_dir, size=size), vectors, seed, dims
    )
    vector = F.col("vector")
    return (
        OutputFolder(spark, output_dir)
        .write_table(matrix, "embedding_matrix")
        .select(
            "word_id",
            "word",
            "pretrained",
            F.when(F.col("pretrained"), vector_norm(vector)).alias("pretrained_norm"),
            vector_mean(vector).alias("row_mean"),
            vector_stddev(vector).alias("row_sd"),
        )
    )


def question_vector_coverage(
    spark: SparkSession,
    input_dir: str,
    *,
    size: int = VOCABULARY_SIZE,
    length: int = SEQUENCE_LENGTH,
    dims: int = PRETRAINED_DIMS,
) -> DataFrame:
    """Report vocabulary coverage, pretrained vector coverage and sequence truncation by target."""
    vocabulary = question_vocabulary(spark, input_dir, size=size)
    vectors = read_pretrained_vectors(spark, input_dir, dims)
    return compute_coverage_by_target(
        read_questions(spark, input_dir), vocabulary, vectors, length
    )


JOBS = (
    question_exact_split,
    question_shuffled_batches,
    question_vocabulary,
    question_frequent_words_approx,
    question_padded_sequences,
    question_training_tables,
    question_embedding_matrix,
    question_vector_coverage,
)
