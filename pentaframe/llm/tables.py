"""Readers for the corpus tables, stored as Parquet in the input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.sources.catalog import find_input

_FOLDS = 5


def _read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(find_input(spark, input_dir, [f"{name}.parquet"])[1])


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_table(spark, input_dir, "documents")


def read_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data: ``item_id`` and ``text``."""
    return _read_table(spark, input_dir, "benchmark")


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 20% holdout set, which no model is trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``quality`` for the labelled documents, excluding the holdout set."""
    return (
        _read_table(spark, input_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", "quality")
    )
