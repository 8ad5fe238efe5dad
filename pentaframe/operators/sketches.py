"""Approximate word statistics from fixed-size sketches, for vocabularies too large to shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaframe.operators.ordering import top_k
from pentaframe.workspace import checkpoint

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15

# Number and capacity of the frequent-items sketches that words are hash-partitioned into. The combined error is
# about 1/35,000 of all occurrences. With more than 127 groups, Spark would fall back to sort-based aggregation.
_NUM_SKETCHES = 120
_MAX_TRACKED_WORDS = 768

# Per-partition sketches are first merged by up to this many tasks, so no single task receives them all.
_MERGE_TASKS = 1024


def _merge_task_id() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_TASKS))


def estimate_distinct_words(words: DataFrame, group_col: str) -> DataFrame:
    """Return the exact token count and approximate distinct word count per group, plus a total with a null key."""
    merge_exprs = [
        F.sum("token_count").alias("token_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]
    per_group = checkpoint(
        words.withColumn("_task", _merge_task_id())
        .groupBy(group_col, "_task")
        .agg(
            F.count("word").alias("token_count"),
            F.hll_sketch_agg("word", _REGISTER_BITS).alias("sketch"),
        )
        .groupBy(group_col)
        .agg(*merge_exprs)
    )
    return per_group.unionByName(
        per_group.agg(*merge_exprs), allowMissingColumns=True
    ).select(
        group_col,
        F.coalesce("token_count", F.lit(0)).alias("token_count"),
        F.hll_sketch_estimate("sketch").alias("distinct_estimate"),
    )


def estimate_frequent_words(words: DataFrame, k: int) -> DataFrame:
    """Estimate the ``k`` most frequent ``word`` values, with their rank (``place``) and ``count_estimate``.

    A sketch only reports words whose frequency exceeds its error bound, so each also emits its minimum
    word with a count of 1. These fallbacks fill the top ``k`` even when there are no heavy hitters.
    """
    top_words = F.call_function(
        "approx_top_k", "word", *[F.lit(_MAX_TRACKED_WORDS)] * 2
    )
    fallback = F.array(
        F.struct(F.min("word").alias("item"), F.lit(1).cast("bigint").alias("count"))
    )
    buckets = words.dropna(subset="word").groupBy(
        F.pmod(F.xxhash64("word"), F.lit(max(k, _NUM_SKETCHES)))
    )
    candidates = buckets.agg(F.concat(top_words, fallback).alias("named")).select(
        F.inline("named").alias("word", "count")
    )
    estimates = candidates.groupBy("word").agg(F.max("count").alias("count_estimate"))
    return top_k(estimates, [F.desc("count_estimate"), "word"], k).select(
        "place", "word", "count_estimate"
    )
