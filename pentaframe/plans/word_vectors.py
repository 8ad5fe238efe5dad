"""Load and summarize pretrained word vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.functions.arrays import vector_norm
from pentaframe.operators.embeddings import (
    PRETRAINED_DIMS,
    embedding_stats,
    get_latest_vectors,
    parse_vector_lines,
)
from pentaframe.sources.catalog import read_table
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import cached, ensure_min_partitions


def _read_vector_lines(spark: SparkSession, input_dir: str, dims: int) -> DataFrame:
    return parse_vector_lines(
        ensure_min_partitions(read_table(spark, input_dir, "word_vector_lines")), dims
    )


def read_pretrained_vectors(
    spark: SparkSession, input_dir: str, dims: int = PRETRAINED_DIMS
) -> DataFrame:
    """Read ``word``, ``line_no`` and ``vector`` from the last valid line for each word."""
    return get_latest_vectors(_read_vector_lines(spark, input_dir, dims))


def word_vectors_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    dims: int = PRETRAINED_DIMS
) -> DataFrame:
    """Load word vectors from a text file and return each one's line number, first and last values, and norm.

    Writes ``word_vectors``, and ``invalid_lines`` for lines without a valid vector.
    """
    output = OutputFolder(spark, output_dir)
    with cached(_read_vector_lines(spark, input_dir, dims)) as parsed:
        vectors = output.write_table(get_latest_vectors(parsed), "word_vectors")
        output.write_table(
            parsed.filter(F.col("vector").isNull()).select("line_no", "line"),
            "invalid_lines",
        )
    return vectors.select(
        "word",
        "line_no",
        F.element_at("vector", 1).alias("first_value"),
        F.element_at("vector", -1).alias("last_value"),
        vector_norm(F.col("vector")).alias("vector_norm"),
    )


def word_vector_stats(
    spark: SparkSession, input_dir: str, *, dims: int = PRETRAINED_DIMS
) -> DataFrame:
    """Return the mean and standard deviation of all vector elements, used to initialize out-of-vocabulary words."""
    return embedding_stats(read_pretrained_vectors(spark, input_dir, dims))


JOBS = (word_vectors_load, word_vector_stats)
