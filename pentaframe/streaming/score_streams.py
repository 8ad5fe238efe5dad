"""Streaming evaluation metrics for deployed binary classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.functions.scores import MODERATION_CUTOFF, apply_threshold
from pentaframe.operators.metrics import (
    binary_accuracy,
    log_loss,
    filter_scored_outputs,
)
from pentaframe.sources.keyed_table import KeyedTable
from pentaframe.sources.output import OutputFolder
from pentaframe.streaming.runner import FILES_PER_BATCH, read_stream, run_stream

_DAILY_SCHEMA = "run_id bigint, scored_day date, examples bigint, accuracy double, log_loss double, flagged bigint"


def score_stream_daily_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Keep ``daily_metrics`` per run current as ``model_outputs.parquet`` grows; late rows amend their day."""
    output = OutputFolder(spark, output_dir)
    key_columns = ["run_id", "scored_day"]
    metrics_table = KeyedTable(
        spark, output.claim("daily_metrics"), _DAILY_SCHEMA, key_columns
    )
    model_outputs = read_stream(
        spark, input_dir, "model_outputs", "parquet", files_per_batch
    )
    daily_metrics = (
        filter_scored_outputs(model_outputs)
        .withColumn("scored_day", F.to_date("scored_at"))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("examples"),
            binary_accuracy().alias("accuracy"),
            log_loss().alias("log_loss"),
            F.sum(apply_threshold(F.col("score"), MODERATION_CUTOFF)).alias("flagged"),
        )
    )
    writer = daily_metrics.writeStream.outputMode("update").foreachBatch(
        metrics_table.upsert
    )
    run_stream(spark, writer, output, "daily_metrics", interval)
    return metrics_table.read()


JOBS = (score_stream_daily_metrics,)
