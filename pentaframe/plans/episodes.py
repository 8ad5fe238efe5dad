"""Jobs that load game setups and audit, score and export logged episodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.operators import episodes
from pentaframe.operators.joins import lookup_join
from pentaframe.sources.catalog import read_landed, read_table
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import cached, checkpoint


def _read_setups(spark: SparkSession, input_dir: str) -> DataFrame:
    return episodes.parse_setups(read_landed(spark, input_dir, "game_setup"))


def game_start_states_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse setup documents into start states and validate each state's array sizes against its settings.

    Writes ``start_states``, including all coordinates, and ``unreadable_setups``.
    """
    output = OutputFolder(spark, output_dir)
    with cached(_read_setups(spark, input_dir)) as setups:
        states = output.write_table(episodes.start_states(setups), "start_states")
        output.write_table(
            setups.filter(F.col("setup").isNull()).drop("setup"), "unreadable_setups"
        )
    return states.select(
        "setup_id",
        "state_no",
        F.get("player", 0).alias("player_x"),
        F.get("player", 1).alias("player_y"),
        F.array_size("monsters").alias("monster_count"),
        F.array_size("diamonds").alias("diamond_count"),
        F.array_size("walls").alias("wall_count"),
        *episodes.DEFAULT_SETTINGS,
        "sizes_ok",
    )


def episode_log_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each episode for duplicate steps, missing steps and arrays inconsistent with its setup."""
    return episodes.audit_episodes(
        read_table(spark, input_dir, "game_steps"), _read_setups(spark, input_dir)
    )


def episode_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the total score and length of each episode."""
    return episodes.aggregate_episode_scores(read_table(spark, input_dir, "game_steps"))


def episode_running_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the cumulative score at each step."""
    steps = read_table(spark, input_dir, "game_steps")
    return episodes.with_running_score(steps.select(*episodes.STEP_KEY, "reward"))


def episode_score_quantiles_approx(
    spark: SparkSession,
    input_dir: str,
    *,
    percent_points: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate score percentiles across all finished episodes."""
    return episodes.estimate_score_quantiles(
        episode_scores(spark, input_dir), percent_points
    )


def episode_score_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the mean and median score of finished episodes per setup.

    Writes ``score_report`` and exports those episodes' observations to ``episode_log.json``, where very
    long episodes are split across multiple lines, numbered by ``part``.
    """
    output = OutputFolder(spark, output_dir)
    steps = read_table(spark, input_dir, "game_steps")
    scores = checkpoint(
        episodes.aggregate_episode_scores(steps, ["setup_id", "episode_id"])
    )
    finished_ids = scores.filter("finished").select("episode_id").distinct()
    finished_steps = lookup_join(steps, finished_ids, "episode_id", "left_semi")
    output.write_json(
        episodes.build_episode_log_parts(finished_steps), "episode_log.json"
    )
    return output.write_table(
        episodes.summarize_scores(scores, "setup_id"), "score_report"
    )


def episode_json_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render every episode's observations as one JSON array. Writes ``episodes.json``, a line for each."""
    logs = checkpoint(
        episodes.build_episode_logs(read_table(spark, input_dir, "game_steps"))
    )
    lines = logs.select(
        F.format_string('{"episode_id":%d,"observations":%s}', "episode_id", "log_json")
    )
    OutputFolder(spark, output_dir).write_lines(lines, "episodes.json")
    return logs


JOBS = (
    game_start_states_load,
    episode_log_audit,
    episode_scores,
    episode_running_score,
    episode_score_quantiles_approx,
    episode_score_report,
    episode_json_export,
)
