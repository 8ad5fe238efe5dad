"""Tests that join operators match a standard join and keep partitions balanced under key skew."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from pentaframe.operators import joins
from pentaframe.operators.arrow_batches import sum_over_partitions
from pentaframe.workspace import BROADCAST_SETTING, settings
from tests.support import create_dataframe, collect_sorted_rows


@pytest.fixture
def facts(spark):
    skewed_key = F.when(F.col("id") % 10 < 6, 0).when(
        F.col("id") % 10 < 8, F.col("id") % 500
    )
    return spark.range(10_000).withColumn("key", skewed_key)


@pytest.fixture
def lookup(spark):
    return create_dataframe(
        spark,
        "key bigint, name string",
        [(key, f"n{key}") for key in (0, None, *range(0, 500, 2))],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_lookup_join_matches_standard_join(spark, facts, lookup, how, limit):
    with settings(spark, {BROADCAST_SETTING: limit}):
        assert collect_sorted_rows(
            joins.lookup_join(facts, lookup, "key", how)
        ) == collect_sorted_rows(facts.join(lookup, "key", how))


def test_repeat_rows_produces_exact_counts(spark):
    counts = [("few", 1), ("many", 65_536), ("more", 200_001)]
    repeated_df = joins.repeat_rows(
        create_dataframe(spark, "name string, copies bigint", counts), "copies"
    )
    assert collect_sorted_rows(repeated_df.groupBy("name").count()) == counts


def test_only_keys_above_skew_threshold_are_hot(facts):
    assert collect_sorted_rows(joins.find_hot_keys(facts, "key"), "hot_key") == [
        (None,),
        (0,),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_distributed_across_partitions(facts, lookup):
    def get_max_partition_rows(joined_df):
        return max(
            row_count
            for _, row_count in joined_df.withColumn("t", F.spark_partition_id())
            .groupBy("t")
            .count()
            .collect()
        )

    assert (
        get_max_partition_rows(joins.lookup_join(facts, lookup, "key"))
        < get_max_partition_rows(facts.join(lookup, "key")) / 3
    )


@pytest.mark.parametrize("key", ["key", "id"])
def test_repeated_joins_with_and_without_hot_keys(facts, lookup, key):
    with joins.repeated_left_joins(facts, key) as join:
        for right_df in (
            lookup.toDF(key, "name"),
            lookup.filter("key > 9").toDF(key, "name"),
        ):
            assert collect_sorted_rows(join(right_df)) == collect_sorted_rows(
                facts.join(right_df, key, "left")
            )


@pytest.mark.parametrize(
    "value",
    ["repeat('x', 5000)", "array_repeat(1.0D, 700)", "array(repeat('x', 5000))"],
)
def test_wide_rows_exceed_broadcast_threshold(spark, value):
    with settings(spark, {BROADCAST_SETTING: "10000"}):
        assert joins.fits_broadcast(spark.range(1).withColumn("value", F.expr(value)))
        assert not joins.fits_broadcast(
            spark.range(2).withColumn("value", F.expr(value))
        )


def test_sum_over_partitions_with_multi_stage_merge(spark):
    def count_and_sum(batches):
        return sum(
            (
                np.array([batch.num_rows, sum(batch["id"].to_pylist())])
                for batch in batches
            ),
            np.zeros(2),
        )

    assert list(
        sum_over_partitions(spark.range(30, numPartitions=40), count_and_sum, 2)
    ) == [30, 435]


def _run_array_sum_with_metrics(spark, num_partitions, size):
    """Sum one array of ones per partition at parallelism 4; return the sum and the shuffled and collected array counts."""
    df_class = type(spark.range(0))
    with (
        patch.object(SparkContext, "defaultParallelism", 4),
        patch.object(
            df_class, "repartition", autospec=True, side_effect=df_class.repartition
        ) as repartition_spy,
        patch.object(
            df_class, "collect", autospec=True, side_effect=df_class.collect
        ) as collect_spy,
    ):
        total = sum_over_partitions(
            spark.range(num_partitions, numPartitions=num_partitions),
            lambda _: np.ones(size),
            size,
        )
    return total, *(
        sum(call.args[0].count() for call in spy.call_args_list)
        for spy in (repartition_spy, collect_spy)
    )


def test_shuffles_at_most_one_array_per_core(spark):
    total, shuffled_count, _ = _run_array_sum_with_metrics(spark, 40, 50_000)
    assert (total == 40).all() and shuffled_count <= 4


@pytest.mark.parametrize("partitions", [3, 12])
def test_collects_only_final_sum_of_large_arrays(spark, partitions):
    total, _, collected_count = _run_array_sum_with_metrics(spark, partitions, 50_000)
    assert (total == partitions).all() and collected_count == 1
