"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FloatType,
    IntegerType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from pentaframe.workspace import (
    get_broadcast_threshold,
    cached,
    checkpoint,
    get_shuffle_partitions,
)

_SLOT_BYTES = 8

# Salts can hash to the same partition. Many small buckets balance better than a few large ones.
_SALTS_PER_PARTITION = 32

# Rows are replicated in chunks so that a large count never creates an oversized array.
_MAX_COPIES_PER_EXPLODE = 65_536


def _variable_length_bytes(field: StructField) -> Column:
    """Estimate the bytes a value uses beyond its fixed-width slot in the row."""
    value, dtype = F.col(field.name), field.dataType
    if isinstance(dtype, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        element_bytes = (
            _SLOT_BYTES // 2
            if dtype.elementType in (FloatType(), IntegerType())
            else _SLOT_BYTES
        )
        size = F.array_size(value).cast("bigint") * element_bytes
    elif isinstance(dtype, (ArrayType, MapType, StructType)):
        size = F.octet_length(F.to_json(value))
    else:
        return F.lit(0)
    return F.coalesce(size.cast("bigint"), F.lit(0))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``df`` in bytes."""
    return sum(
        map(_variable_length_bytes, df.schema),
        F.lit(_SLOT_BYTES * (len(df.columns) + 1)),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's estimated size is within the broadcast threshold."""
    return (
        df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    ) <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join without hot keys, and add a broadcast hint if it is small enough."""
    checkpointed = checkpoint(df)
    return F.broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table with few rows per key.

    The lookup is checkpointed and its size estimated. A small lookup is broadcast to avoid shuffling
    the facts; a large one uses :func:`salted_join`. ``how`` is inner, left, left_semi or left_anti.
    """
    lookup = checkpoint(lookup.filter(F.col(key).isNotNull()))
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, how)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Reverse deduplication by repeating each row ``count_col`` times. Counts must be positive."""
    total = F.col(count_col)
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), total, F.lit(_MAX_COPIES_PER_EXPLODE)))
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + (_MAX_COPIES_PER_EXPLODE - 1), total)
    )
    return chunks.withColumn("_copy", F.explode(copy_indices)).drop(
        count_col, "_first", "_copy"
    )


def find_hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return the keys with more rows than an average shuffle partition, and the number of ``salts`` for each.

    There are fewer such keys than shuffle partitions, so the result can always be broadcast.
    """
    key_counts = checkpoint(facts.groupBy(F.col(key).alias("hot_key")).count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 1
    skew_factor = F.col("count") * (
        get_shuffle_partitions(facts.sparkSession) / total_rows
    )
    num_salts = F.ceil(_SALTS_PER_PARTITION * skew_factor)
    return key_counts.filter(skew_factor > 1).select(
        "hot_key", num_salts.alias("salts")
    )


def _with_salt(
    df: DataFrame, key: str, hot_keys: DataFrame, salt_fn: Callable[[Column], Column]
) -> DataFrame:
    hot_keys = F.broadcast(hot_keys.toDF("_hot_key", "_salts"))
    joined = df.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
    return joined.select(
        *df.columns, salt_fn(F.coalesce("_salts", F.lit(1))).alias("_salt")
    )


def _salt_facts(facts: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Assign each row a salt by hashing its partition id and integer columns, such as ids.

    Salts are deterministic across task retries, and even exact duplicates can get different salts
    if they are in different partitions.
    """
    integer_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, IntegralType)
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *integer_cols)
    return _with_salt(
        facts, key, hot_keys, lambda num_salts: F.pmod(row_hash, num_salts)
    )


def _replicate_lookup(lookup: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Replicate each lookup row once per salt of its key."""
    return _with_salt(
        lookup,
        key,
        hot_keys,
        lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1)),
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``facts`` and replicates the matching lookup rows."""
    hot_keys = find_hot_keys(facts, key)
    return (
        _salt_facts(facts, key, hot_keys)
        .join(_replicate_lookup(lookup, key, hot_keys), [key, "_salt"], how)
        .drop("_salt")
    )


@contextmanager
def repeated_left_joins(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that left joins materialized ``facts`` to a lookup, for use in iterative algorithms.

    The facts are salted if they have hot keys, then partitioned, sorted and cached only once.
    """
    hot_keys = find_hot_keys(facts, key)
    is_skewed = not hot_keys.isEmpty()
    join_keys = [key, "_salt"] if is_skewed else [key]
    prepared = _salt_facts(facts, key, hot_keys) if is_skewed else facts
    with cached(
        prepared.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as partitioned_facts:

        def join_lookup(lookup: DataFrame) -> DataFrame:
            prepared_lookup = (
                _replicate_lookup(lookup, key, hot_keys) if is_skewed else lookup
            )
            return partitioned_facts.join(
                prepared_lookup.hint("merge"), join_keys, "left"
            ).drop("_salt")

        yield join_lookup
