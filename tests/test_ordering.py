"""Tests for row numbering and running totals across multiple blocks."""

import random
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import functions as F

from pentaframe.operators.ordering import (
    first_rows,
    compute_exact_medians,
    with_running_totals,
    top_k,
    with_row_index,
)
from tests.support import create_dataframe, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_row_index_has_no_gaps(spark):
    values = random.Random(0).sample(range(100_000), 3000)
    indexed_df = with_row_index(
        create_dataframe(spark, "x int", [(x,) for x in values]).repartition(5),
        [F.desc("x")],
        start=7,
    )
    assert collect_sorted_rows(indexed_df, "row_index", "x") == list(
        enumerate(sorted(values, reverse=True), 7)
    )
    assert indexed_df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("take", [top_k, first_rows])
@pytest.mark.parametrize("count", [1, 700, 5000])
def test_top_rows_with_skewed_leading_sort_key(spark, take, count):
    rows = [(None if x % 50 == 0 else min(x % 30, 12), x) for x in range(3000)]
    expected = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))[
        :count
    ]
    top_df = take(
        create_dataframe(spark, "score int, x int", rows).repartition(5),
        [F.desc("score"), "x"],
        count,
    )
    assert [
        row[1:] for row in collect_sorted_rows(top_df, "place", "score", "x")
    ] == expected
    assert collect_sorted_rows(top_df, "place") == [
        (index + 1,) for index in range(len(expected))
    ]


@pytest.mark.parametrize("block", [None, "stretch"])
def test_running_totals_with_skewed_and_null_group_keys(spark, block):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"g{x % 40}"]), x, rng.randrange(-5, 9))
        for x in range(2000)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        sort_keys, amounts = zip(*(row[1:] for row in rows if row[0] == group))
        expected += [
            (x, running_total, sum(amounts))
            for x, running_total in zip(sort_keys, accumulate(amounts))
        ]
    df = (
        create_dataframe(spark, "g string, x int, amount int", rows)
        .repartition(3)
        .withColumn("stretch", F.expr("x div 64"))
    )
    totals_df = with_running_totals(df, ["g"], ["x"], {"sum": F.col("amount")}, block)
    assert collect_sorted_rows(totals_df, "x", "sum", "sum_total") == sorted(expected)


def test_single_group_is_distributed_across_partitions(spark):
    totals_df = with_running_totals(
        spark.range(8000).withColumn("g", F.lit(1)), ["g"], ["id"], {"n": F.lit(1)}
    )
    partition_counts_df = (
        totals_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("n"))
    )
    assert max(row_count for _, row_count in partition_counts_df.collect()) < 4000


def test_exact_medians_with_skewed_group_and_all_null_values(spark):
    rng = random.Random(2)
    rows = [
        ("hot", rng.randrange(900), rng.choice([None, 1, 4])) for _ in range(2000)
    ] + [(None, 7, None)]
    medians_df = compute_exact_medians(
        create_dataframe(spark, "g string, a int, b int", rows),
        ["g"],
        {"a": F.col("a"), "b": F.col("b")},
    )
    a_values = [row[1] for row in rows[:-1]]
    b_values = [row[2] for row in rows if row[2]]
    assert collect_sorted_rows(medians_df) == [
        (None, 7, 1, None, 0),
        ("hot", median(a_values), 2000, median(b_values), len(b_values)),
    ]
