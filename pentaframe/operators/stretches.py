"""Aggregation of partially ingested episodes into segments of consecutive steps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pentaframe.operators.episodes import step_block

BLOCK_KEY = ("episode_id", "block")
OPEN_BLOCK_SCHEMA = """
    episode_id bigint, block bigint,
    stretches array<struct<last_step int, steps bigint, score bigint, end_game boolean>>
"""


def merge_steps_into_segments(steps: DataFrame) -> DataFrame:
    """Merge deduplicated steps into per-block segments with ``last_step``, ``steps``, ``score`` and ``end_game``.

    Each terminal step forms its own segment, so no segment spans the end of an episode, even if the
    terminal step arrives out of order.
    """
    block_window = Window.partitionBy("episode_id", "block").orderBy("end_game", "step")
    # Gaps and islands: step minus row number is constant across consecutive steps.
    segment_id = F.col("step") - F.row_number().over(block_window)
    return (
        steps.withColumn("block", step_block())
        .withColumn(
            "stretch", F.when(F.col("end_game"), F.col("step")).otherwise(segment_id)
        )
        .groupBy("episode_id", "block", "end_game", "stretch")
        .agg(
            F.max("step").alias("last_step"),
            F.count("*").alias("steps"),
            F.sum("reward").alias("score"),
        )
        .drop("stretch")
    )


def _merge_up_to_first_end(segments: DataFrame, *keys: str) -> DataFrame:
    first_terminal_step = F.min(F.when(F.col("end_game"), F.col("last_step"))).over(
        Window.partitionBy(*keys)
    )
    return (
        segments.withColumn(
            "counts", F.coalesce(F.col("last_step") <= first_terminal_step, F.lit(True))
        )
        .filter("counts")
        .groupBy(*keys)
        .agg(
            F.max("last_step").alias("last_step"),
            F.sum("steps").alias("steps"),
            F.sum("score").alias("score"),
            F.bool_or("end_game").alias("end_game"),
        )
    )


def find_complete_episodes(segments: DataFrame) -> DataFrame:
    """Return ``moves`` and ``score`` for episodes that have every step from 0 to their first terminal step."""
    episodes = _merge_up_to_first_end(
        _merge_up_to_first_end(segments, "episode_id", "block"), "episode_id"
    )
    complete_episodes = episodes.filter(
        F.col("end_game") & (F.col("steps") > F.col("last_step"))
    )
    return complete_episodes.select(
        "episode_id", F.col("last_step").alias("moves"), "score"
    )


def build_open_block_updates(
    segments: DataFrame, complete_episodes: DataFrame
) -> DataFrame:
    """Build :data:`OPEN_BLOCK_SCHEMA` rows for changed blocks, using each segment's ``is_new`` flag.

    A block consumed by a complete episode gets a tombstone (null ``stretches``), or no row if the block is new.
    """
    segment_list = F.collect_list(
        F.struct("last_step", "steps", "score", "end_game")
    ).alias("stretches")
    blocks = segments.groupBy(*BLOCK_KEY).agg(
        segment_list,
        F.bool_or("is_new").alias("has_grown"),
        F.bool_or(~F.col("is_new")).alias("was_open"),
    )
    closed_block = F.explode(F.sequence(F.lit(0), step_block("moves"))).alias("block")
    joined = blocks.join(
        complete_episodes.select("episode_id", closed_block, "moves"),
        list(BLOCK_KEY),
        "left",
    )
    is_open = F.col("moves").isNull()
    changed = joined.filter(
        F.when(is_open, F.col("has_grown")).otherwise(F.col("was_open"))
    )
    return changed.select(
        *BLOCK_KEY, F.when(is_open, F.col("stretches")).alias("stretches")
    )
