"""Compute row indexes, top-k rows and running totals without sorting a whole table or group in one task.

A plain window sends each group to a single task. These operators split the sort order into blocks,
process the blocks in parallel, and propagate only the block totals as offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pentaframe.functions.numbers import floor_div
from pentaframe.operators.joins import broadcast_if_small
from pentaframe.workspace import checkpoint, get_shuffle_partitions

SortOrder = Sequence[Column | str]


def with_row_index(
    df: DataFrame, order: SortOrder, name: str = "row_index", start: int = 0
) -> DataFrame:
    """Add a consecutive row index sorted by ``order``, which should have no ties."""
    blocks = checkpoint(
        df.orderBy(*order).withColumns(
            {
                "_block": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per partition, regardless of table size.
    block_stats = sorted(
        blocks.groupBy("_block").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (block_stats[-1][0] + 1 if block_stats else 1)
    for block, first_id, row_count in block_stats:
        offsets[block] = start - first_id
        start += row_count
    # Ids are consecutive within a block, so one offset per block converts them to global row indexes.
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_block")
    ]
    return blocks.select(*df.columns, (F.col("_place") + offset).alias(name))


def top_k(
    df: DataFrame, order: SortOrder, k: int, name: str = "place", start: int = 1
) -> DataFrame:
    """Return the top ``k`` rows, numbered. One task merges every partition's top ``k``, so keep ``k`` moderate."""
    rank = F.row_number().over(Window.orderBy(*order)) + (start - 1)
    return df.orderBy(*order).limit(k).withColumn(name, rank)


def first_rows(
    df: DataFrame, order: SortOrder, count: int, name: str = "place", start: int = 1
) -> DataFrame:
    """Return the first ``count`` rows like :func:`top_k`, for counts too large to merge in a single task."""
    return with_row_index(df, order, name, start).filter(F.col(name) < start + count)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, Column],
    block_col: str | None = None,
) -> DataFrame:
    """Add each measure's inclusive running total per group as ``<name>`` and its group total as ``<name>_total``.

    ``block_col`` optionally names a column that indexes bounded-size blocks in sort order. Without
    it the rows are range-partitioned, which splits a large group evenly regardless of its values.
    """
    block_key = [*group_cols, block_col or "_block"]
    if block_col is None:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        partitioned = df.repartitionByRange(num_partitions, *group_cols, *order)
        partitioned = checkpoint(
            partitioned.withColumn("_block", F.spark_partition_id())
        )
        blocks = partitioned.repartitionById(num_partitions, "_block")
        # Only groups that span a partition boundary need offsets, so at most two rows per partition are broadcast.
        offsets = F.broadcast(_compute_block_offsets(partitioned, block_key, measures))
    else:
        blocks = df
        offsets = broadcast_if_small(_compute_block_offsets(df, block_key, measures))

    block_window = Window.partitionBy(*block_key).orderBy(*order)
    block_sums, group_sums = {}, {}
    for name, measure in measures.items():
        for column, frame_end in (
            (name, Window.currentRow),
            (f"{name}_total", Window.unboundedFollowing),
        ):
            block_sums[column] = F.sum(measure).over(
                block_window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            group_sums[column] = F.col(column) + F.coalesce(
                f"_carried_{column}", F.lit(0)
            )
    return (
        blocks.withColumns(block_sums)
        # A struct join key makes the join null-safe.
        .join(offsets, F.struct(*block_key) == F.col("_cell"), "left").select(
            *df.columns, *(total.alias(name) for name, total in group_sums.items())
        )
    )


def ranked_median(value: Column, rank_col: str) -> Column:
    """Return an aggregate expression for the exact median.

    ``rank_col`` holds the cumulative value counts from :func:`with_running_totals`.
    """
    middle_ranks = (
        floor_div(F.col(f"{rank_col}_total") + offset, 2) for offset in (1, 2)
    )
    lower, upper = (
        F.min(F.when(F.col(rank_col) >= middle_rank, value))
        for middle_rank in middle_ranks
    )
    return (lower + upper) / 2


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute each measure's exact median as ``<name>`` and non-null count as ``<name>_count`` per group."""
    unpivoted = F.posexplode(
        F.array(*(value.cast("double") for value in measures.values()))
    ).alias("_measure", "_value")
    counts = (
        df.select(*group_cols, unpivoted)
        .groupBy(*group_cols, "_measure", "_value")
        .agg(F.count("_value").alias("_rows"))
    )
    ranked = with_running_totals(
        counts, [*group_cols, "_measure"], ["_value"], {"_rank": F.col("_rows")}
    )
    agg_exprs = []
    for index, name in enumerate(measures):
        is_current_measure = F.col("_measure") == index
        agg_exprs.append(
            ranked_median(F.when(is_current_measure, F.col("_value")), "_rank").alias(
                name
            )
        )
        agg_exprs.append(
            F.sum(F.when(is_current_measure, F.col("_rows"))).alias(f"{name}_count")
        )
    return ranked.groupBy(*group_cols).agg(*agg_exprs)


def _compute_block_offsets(
    blocks: DataFrame, block_key: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """For each block in a multi-block group, sum the measures over preceding blocks and over all other blocks."""
    *group_cols, block_col = block_key
    block_sums = blocks.groupBy(*block_key).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    group_window = Window.partitionBy(*group_cols).orderBy(block_col)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = block_sums.select(
        F.struct(*block_key).alias("_cell"),
        F.count("*").over(full_window).alias("_blocks"),
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in measures
        ),
        *(
            (F.sum(name).over(full_window) - F.col(name)).alias(
                f"_carried_{name}_total"
            )
            for name in measures
        ),
    )
    return offsets.filter(F.col("_blocks") > 1)
