"""Deterministic splitting, sampling and batching.

All randomness is derived from a seed and the row key, so results are independent of row order,
partitioning and task retries.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pentaframe.functions.numbers import floor_div
from pentaframe.functions.randomness import keyed_hash, keyed_uniform
from pentaframe.operators.ordering import with_running_totals, top_k, with_row_index
from pentaframe.workspace import get_shuffle_partitions

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def in_split(name: str) -> Column:
    """Return whether the row belongs to the named split."""
    return F.col("split") == name


def random_split(df: DataFrame, key: str, seed: int, test: float = 0.2) -> DataFrame:
    """Assign ``split`` independently per key, without a shuffle. Rows with the same key get the same split."""
    return df.withColumn(
        "split", F.when(keyed_uniform(seed, key) < test, TEST).otherwise(TRAIN)
    )


def _hash_bucket(df: DataFrame, key_hash: Column) -> Column:
    """Map a hash to an equal-width range bucket, using several buckets per shuffle partition."""
    return F.shiftright(
        key_hash, 64 - (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    )


def _fraction_to_row_count(total_rows: int, fraction: float) -> int:
    return math.ceil(Fraction(str(fraction)) * total_rows)


def _find_draws_at_ranks(
    hashes: DataFrame, bucket_sizes: Sequence[Row], ranks: Sequence[int]
) -> list[Row]:
    """Return the rows at the given 1-based ranks in hash order, sorting only the buckets that contain them."""
    offsets = [0, *accumulate(count for _, count in bucket_sizes)]
    indices = [bisect_left(offsets, rank) - 1 for rank in ranks]
    target_positions = [
        (bucket_sizes[index].block, rank - offsets[index])
        for index, rank in zip(indices, ranks)
    ]
    candidates = (
        hashes.filter(F.col("block").isin([bucket for bucket, _ in target_positions]))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("block").orderBy("draw", "key")),
        )
        .filter(F.col("place").isin([local_rank for _, local_rank in target_positions]))
    )
    rows_by_position = {(row.block, row.place): row for row in candidates.collect()}
    return [rows_by_position[position] for position in target_positions]


def exact_split(
    df: DataFrame, key: str, seed: int, test: float = 0.2, validation: float = 0.0
) -> DataFrame:
    """Add ``split`` with exact sizes: the ``test`` fraction of all rows, then ``validation`` of the remainder.

    Both row counts are rounded up. Keys must be unique. Two passes over the keys find the split
    boundaries in hash order; the full rows are never shuffled.
    """
    key_hash = keyed_hash(seed, key)
    hashes = df.select(
        _hash_bucket(df, key_hash).alias("block"),
        key_hash.alias("draw"),
        F.col(key).alias("key"),
    )
    bucket_sizes = sorted(hashes.groupBy("block").count().collect())
    total_rows = sum(count for _, count in bucket_sizes)
    test_rows = _fraction_to_row_count(total_rows, test)
    end_ranks = {
        TEST: test_rows,
        VALIDATION: test_rows
        + _fraction_to_row_count(total_rows - test_rows, validation),
    }
    end_ranks = {name: rank for name, rank in end_ranks.items() if rank > 0}

    split_exprs = [
        F.when(
            (key_hash < boundary.draw)
            | ((key_hash == boundary.draw) & (F.col(key) <= boundary.key)),
            name,
        )
        for name, boundary in zip(
            end_ranks,
            _find_draws_at_ranks(hashes, bucket_sizes, list(end_ranks.values())),
        )
    ]
    return df.withColumn("split", F.coalesce(*split_exprs, F.lit(TRAIN)))


def sample_n(df: DataFrame, keys: Sequence[str], n: int, seed: int) -> DataFrame:
    """Uniformly sample exactly ``n`` rows, or all rows if there are fewer, numbered by ``draw_no``."""
    return top_k(df, [keyed_hash(seed, *keys), *keys], n, "draw_no")


def shuffled_batches(
    df: DataFrame, key: str, group_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Batch each group's rows in an independent random order, adding ``batch_no`` and ``slot``."""
    key_hash = keyed_hash(f"{seed}:batches", *group_cols, key)
    bucketed = df.withColumn("_block", _hash_bucket(df, key_hash))
    ranked = with_running_totals(
        bucketed, group_cols, [key_hash, key], {"_dealt": F.lit(1)}, "_block"
    )
    row_index = F.col("_dealt") - 1
    return ranked.select(
        *df.columns,
        floor_div(row_index, size).alias("batch_no"),
        (row_index % size).cast("int").alias("slot"),
    )


def assign_ordered_batches(df: DataFrame, key: str, size: int) -> DataFrame:
    """Batch the rows in key order, adding ``row_index``, ``batch_no`` and ``batch_size``."""
    indexed = with_row_index(df, [key])
    batch_no = floor_div(F.col("row_index"), size)
    remaining_rows = indexed.count() - batch_no * size
    return indexed.withColumns(
        {
            "batch_no": batch_no,
            "batch_size": F.least(remaining_rows, F.lit(size)).cast("int"),
        }
    )
