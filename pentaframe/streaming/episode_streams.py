"""Streaming episode scores and transitions from observations that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.operators.episodes import STEP_KEY, deduplicate_steps
from pentaframe.operators.replay import MOVE_COLUMNS, observation
from pentaframe.operators.stretches import (
    BLOCK_KEY,
    OPEN_BLOCK_SCHEMA,
    build_open_block_updates,
    merge_steps_into_segments,
    find_complete_episodes,
)
from pentaframe.sources.keyed_table import KeyedTable, VersionedTable
from pentaframe.sources.output import OutputFolder
from pentaframe.streaming.runner import (
    FILES_PER_BATCH,
    append_stream,
    read_stream,
    run_stream,
)
from pentaframe.workspace import checkpoint


def episode_stream_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append each game's score to ``episode_scores`` once ``game_steps.parquet`` holds all its steps.

    Games that still lack steps wait in ``open_episodes``, summed up as unbroken stretches of steps. A
    batch writes only the blocks of steps that it changes.
    """
    output = OutputFolder(spark, output_dir)
    scores_table = VersionedTable(
        spark,
        output.claim("episode_scores"),
        "episode_id bigint, moves int, score bigint",
    )
    is_tombstone = F.col("stretches").isNull()
    open_episodes_table = KeyedTable(
        spark,
        output.claim("open_episodes"),
        OPEN_BLOCK_SCHEMA,
        BLOCK_KEY,
        is_deleted=is_tombstone,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_segments = checkpoint(
            merge_steps_into_segments(batch_df).withColumn("is_new", F.lit(True))
        )
        affected_blocks = open_episodes_table.read(
            before=batch_id, matching=new_segments.select("episode_id").distinct()
        )
        existing_segments = affected_blocks.select(
            *BLOCK_KEY, F.inline("stretches"), F.lit(False).alias("is_new")
        )
        segments = checkpoint(new_segments.unionByName(existing_segments))
        scores_table.write(find_complete_episodes(segments), batch_id)
        open_episodes_table.upsert(
            build_open_block_updates(segments, scores_table.read([batch_id])), batch_id
        )

    raw_steps = read_stream(spark, input_dir, "game_steps", "parquet", files_per_batch)
    steps = deduplicate_steps(
        raw_steps.filter(F.col("step") >= 0).select(*STEP_KEY, "reward", "end_game")
    )
    run_stream(
        spark,
        steps.writeStream.foreachBatch(process_batch),
        output,
        "episode_scores",
        interval,
    )
    return scores_table.read().drop("version")


def join_consecutive_steps(steps: DataFrame) -> DataFrame:
    """Self-join a stream of observations on consecutive steps. The join key includes the step to avoid episode skew."""
    observations = steps.select(
        *STEP_KEY,
        "action_taken",
        "reward",
        "end_game",
        observation().alias("observation"),
    )
    unique_steps = deduplicate_steps(observations)
    current_steps = unique_steps.filter(~F.col("end_game")).select(
        *STEP_KEY, "action_taken", "observation"
    )
    next_steps = unique_steps.select(
        "episode_id",
        F.try_subtract("step", F.lit(1)).alias("step"),
        "reward",
        F.col("end_game").alias("done"),
        F.col("observation").alias("next_observation"),
    )
    return current_steps.join(next_steps, list(STEP_KEY)).select(
        *MOVE_COLUMNS, "observation", "next_observation"
    )


def transition_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append each transition to ``replay_store`` once ``game_steps.parquet`` holds both its observations."""
    transitions = join_consecutive_steps(
        read_stream(spark, input_dir, "game_steps", "parquet", files_per_batch)
    )
    return append_stream(
        transitions, OutputFolder(spark, output_dir), "replay_store", interval
    ).select(
        *MOVE_COLUMNS,
        F.get("observation.player", 0).alias("player_x"),
        F.get("observation.player", 1).alias("player_y"),
        F.get("next_observation.player", 0).alias("next_x"),
        F.get("next_observation.player", 1).alias("next_y"),
    )


JOBS = (episode_stream_scores, transition_stream)
