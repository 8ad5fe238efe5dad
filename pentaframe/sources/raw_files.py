"""Read raw files as DataFrames: text lines, whole small files and images."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.functions.pixels import IMAGE_SHAPE
from pentaframe.functions.tiff import decode_tiff, is_tiff
from pentaframe.operators.arrow_batches import replace_columns
from pentaframe.operators.ordering import with_row_index


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read LF-delimited text into a ``line`` column. Large files are read in parallel."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a zero-based ``line_no`` that runs across all files in path order."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    return with_row_index(lines, ["file", "block", "place"], "line_no").select(
        "line_no", "line"
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    path_parts = F.split("path", "/")
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True).select(
        F.element_at(path_parts, -2).alias("folder"),
        F.element_at(path_parts, -1).alias("file_name"),
        "content",
    )


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the small text files in the subfolders of ``path``, one row per file.

    ``file_id`` is the numeric suffix of the file name, as in ``history_17.csv``, and must be unique within
    a subfolder. If there is no numeric suffix, a hash of the name is used instead.
    """
    numeric_suffix = F.regexp_extract("file_name", r"([0-9]+)(?:\.\w+)?\z", 1).try_cast(
        "bigint"
    )
    return _read_whole_files(spark, path).select(
        F.coalesce(numeric_suffix, F.xxhash64("file_name")).alias("file_id"),
        "folder",
        "file_name",
        F.col("content").cast("string").alias("body"),
    )


def read_scan_files(
    spark: SparkSession, path: str, shape: tuple[int, int, int] = IMAGE_SHAPE
) -> DataFrame:
    """Read one row per image, decoding uncompressed TIFFs and treating non-TIFF files as raw pixels of ``shape``.

    A TIFF that cannot be decoded keeps its raw bytes and gets null dimensions, so an audit flags it as damaged.
    """

    def decode_image(content: bytes) -> tuple:
        if not is_tiff(content):
            return *shape, content
        return decode_tiff(content) or (None, None, None, content)

    def decode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        *dimensions, pixels = zip(*map(decode_image, batch["content"].to_pylist()))
        return [
            *(pa.array(dimension, pa.int32()) for dimension in dimensions),
            pa.array(pixels, pa.binary()),
        ]

    added_schema = "height int, width int, channels int, pixels binary"
    return replace_columns(
        _read_whole_files(spark, path),
        ["folder", "content"],
        added_schema,
        decode_batch,
    )
