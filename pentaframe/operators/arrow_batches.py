"""Running NumPy over a table's Arrow batches, for the dense arithmetic that SQL expressions do slowly."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pentaframe.workspace import get_parallelism

# Arrays of more bytes than this in all are added up by layers of tasks, so many to a task, before they are collected.
_COLLECTED_BYTES = 2**16
_FAN_IN = 32

BatchFunction = Callable[[pa.RecordBatch], Sequence]
PartitionFunction = Callable[[Iterator[pa.RecordBatch]], np.ndarray]


def replace_columns(
    df: DataFrame,
    removed: Sequence[str],
    added: str | StructType,
    compute: BatchFunction,
    rows_at_once: int = 10_000,
) -> DataFrame:
    """Swap some columns for new ones. ``compute`` gives a batch's values for each column of ``added``."""
    kept = df.drop(*removed).schema
    schema = StructType(
        [*kept, *(StructType.fromDDL(added) if isinstance(added, str) else added)]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                rows = batch.slice(start, rows_at_once)
                yield pa.record_batch(
                    [*rows.select(kept.names).columns, *compute(rows)],
                    names=schema.names,
                )

    return df.mapInArrow(run, schema)


def _one_array_per_partition(df: DataFrame, compute: PartitionFunction) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"part": [compute(batches).astype(np.float64).tobytes()]})

    return df.mapInArrow(run, "part binary")


def sum_over_partitions(
    df: DataFrame, compute: PartitionFunction, size: int
) -> np.ndarray:
    """The sum of the ``size`` numbers that ``compute`` makes from each partition of a stored table.

    A task adds up the arrays of all its partitions, so no more than one per core travels, however long the table.
    Of large arrays only the finished sum is collected.
    """

    def add(parts: Iterator[bytes]) -> np.ndarray:
        return sum(map(np.frombuffer, parts), np.zeros(size))

    def add_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return add(part for batch in batches for part in batch["part"].to_pylist())

    parts, count = _one_array_per_partition(df, compute), df.rdd.getNumPartitions()
    if count > (tasks := get_parallelism(df.sparkSession)):
        parts, count = (
            _one_array_per_partition(parts.coalesce(tasks), add_batches),
            tasks,
        )
    while count > 1 and count * size * 8 > _COLLECTED_BYTES:
        count = math.ceil(count / _FAN_IN)
        parts = _one_array_per_partition(parts.repartition(count), add_batches)
    return add(row.part for row in parts.collect())
