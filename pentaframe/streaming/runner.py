"""Helpers for reading tables as file streams and running checkpointed streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pentaframe.sources.catalog import SCHEMAS, find_input, require_non_null_keys
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import settings

# Maximum files per micro-batch when processing a backlog. This bounds the input to a single task, even
# if every row is a duplicate of the same record.
FILES_PER_BATCH = 1000

# State grows with the number of keys seen, so store it on disk in RocksDB and upload only the changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    file_format: str,
    files_per_batch: int,
) -> DataFrame:
    """Read the directory ``<table_name>.<file_format>`` as a file stream using the table's schema.

    A malformed line or a null key fails the query before the micro-batch is committed.
    """
    _, path = find_input(spark, input_dir, [f"{table_name}.{file_format}"])
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, mode="FAILFAST"
    )
    return require_non_null_keys(
        reader.load(path, file_format, SCHEMAS[table_name]), table_name
    )


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: OutputFolder,
    table_name: str,
    interval: str | None,
) -> None:
    """Run the streaming query that writes ``table_name``, checkpointing its progress and state next to the table."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with settings(spark, _STATE_STORE_SETTINGS):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", output.path(f"{table_name}_state"))
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    df: DataFrame, output: OutputFolder, table_name: str, interval: str | None
) -> DataFrame:
    """Append a stream to the Parquet table ``table_name`` with exactly-once semantics and return the table."""
    spark = df.sparkSession
    path = output.path(table_name)
    run_stream(
        spark,
        df.writeStream.format("parquet").option("path", path),
        output,
        table_name,
        interval,
    )
    return spark.read.schema(df.schema).parquet(path)
