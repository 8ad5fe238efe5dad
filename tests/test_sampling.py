"""Tests that splits, samples and batches have exact sizes, are random and do not depend on partitioning."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pentaframe.operators import sampling
from pentaframe.workspace import settings
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (1, 0, 0)),
        (2, (1, 1, 0)),
        (100, (20, 28, 52)),
        (188, (38, 51, 99)),
    ],
)
def test_exact_split_sizes(spark, rows, sizes):
    counts = Counter(
        row.split
        for row in sampling.exact_split(spark.range(rows), "id", 1, 0.2, 0.34).collect()
    )
    assert (counts["test"], counts["validation"], counts["train"]) == sizes


@pytest.mark.parametrize(
    "choose",
    [
        lambda df, seed: sampling.exact_split(df, "id", seed),
        lambda df, seed: sampling.random_split(df, "id", seed),
        lambda df, seed: sampling.sample_n(df, ["id"], 32, seed),
        lambda df, seed: sampling.shuffled_batches(df, "id", [], 64, seed),
    ],
    ids=["exact_split", "random_split", "sample_n", "shuffled_batches"],
)
def test_result_depends_on_seed_but_not_partitioning(spark, choose):
    ids = spark.range(500).select(F.col("id").cast("string"))
    baseline_rows = collect_sorted_rows(choose(ids, 1))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(choose(ids.repartition(7), 1)) == baseline_rows
    assert collect_sorted_rows(choose(ids, 2)) != baseline_rows


@pytest.mark.parametrize("split", [sampling.exact_split, sampling.random_split])
def test_splits_are_uncorrelated_with_keys(spark, split):
    is_test = np.array(
        [
            name == "test"
            for _, name in collect_sorted_rows(split(spark.range(20_000), "id", 1))
        ]
    )
    for subset in (is_test[:10_000], is_test[10_000:], is_test[::2], is_test[::5]):
        assert abs(subset.sum() - len(subset) / 5) < 2 * len(subset) ** 0.5


def test_sample_n_samples_uniformly_without_replacement(spark):
    sampled_rows = collect_sorted_rows(
        sampling.sample_n(spark.range(10_000), ["id"], 2000, 1), "draw_no", "id"
    )
    assert [draw_no for draw_no, _ in sampled_rows] == list(range(1, 2001))
    decile_counts = Counter(
        value // 1000 for value in {value for _, value in sampled_rows}
    )
    assert sum(decile_counts.values()) == 2000 and all(
        150 < count < 250 for count in decile_counts.values()
    )


def test_only_last_ordered_batch_is_partial(spark):
    batches = sampling.assign_ordered_batches(
        spark.range(10, 15).repartition(3), "id", 2
    )
    assert collect_sorted_rows(batches) == [
        (10, 0, 0, 2),
        (11, 1, 0, 2),
        (12, 2, 1, 2),
        (13, 3, 1, 2),
        (14, 4, 2, 1),
    ]
