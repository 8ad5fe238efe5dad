"""Helpers for checkpointing and caching, and session settings for size limits and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.pentaframe.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
NETWORK_SETTING = "spark.pentaframe.networkBytes"
DEFAULT_NETWORK_BYTES = 256 * 2**20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pentaframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/pentaframe-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_by_column(df: DataFrame, partition_column: str) -> DataFrame:
    """Materialize ``df`` to shared storage as Parquet, partitioned by ``partition_column`` for partition pruning."""
    path = new_scratch_path(df.sparkSession)
    df.write.partitionBy(partition_column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of the block, then restore the previous values."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def check_network_size(spark: SparkSession, size: int) -> None:
    """Raise ``ValueError`` if a network is too large for each task to hold a copy."""
    max_bytes = int(spark.conf.get(NETWORK_SETTING, str(DEFAULT_NETWORK_BYTES)))
    if size > max_bytes:
        raise ValueError(
            f"The network has {size} bytes, and {NETWORK_SETTING} allows each task {max_bytes}"
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores before expensive per-row processing.

    A table that already has enough input partitions, as any large one does, is not shuffled.
    """
    target_partitions = get_parallelism(df.sparkSession)
    return (
        df.repartition(target_partitions)
        if 2 * df.rdd.getNumPartitions() <= target_partitions
        else df
    )


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Run ``func`` on a few items, one thread each, so that small independent Spark jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
