"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.workspace import checkpoint, new_scratch_path, settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files.

    Peak disk usage then depends on the job's largest step rather than the sum of all steps.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint(df.select("*"))


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which stores arrays of small numbers in a third of the space.

    Spark's ContextCleaner does not track these files, so they remain in the shared directory.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.select("*").write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from Spark's 64 MiB default, unless the session already sets it.

    Each batch has several off-heap copies. The setting is not restored because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a per-key aggregate whose size grows with the input.

    Adaptive query execution only splits skewed partitions when both sides of the join read directly from
    a shuffle, so the aggregate is materialized first.
    """
    return df.join(materialize(agg_df).hint("merge"), on, how)


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate ``doc_id`` values. Rows sharing it are duplicates."""
    return F.struct(
        "doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    ).alias("row_key")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so they cannot collide with an operator's intermediate columns."""
    return F.struct("*").alias("row")


def unpack_rows(df: DataFrame, text: Column) -> DataFrame:
    """Unpack the :func:`pack_row` struct with new text. Update ``n_chars``, if present, where the text changed."""
    row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in df.schema["row"].dataType.names:
        n_chars = F.when(
            F.col("new_text") != F.col("row.text"), F.length("new_text")
        ).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return (
        df.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
