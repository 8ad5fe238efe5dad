"""Parse game setups, aggregate episode scores and export episode logs.

The log has duplicate, missing and late-arriving rows, and a single episode can be very long.
These operators therefore key on episode and step, and process each episode in blocks of steps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaframe.functions.conditions import all_of
from pentaframe.functions.game import BOARD_COLUMNS, BOARD_SIZES, has_sizes
from pentaframe.functions.json_text import parse_object
from pentaframe.functions.numbers import floor_div
from pentaframe.operators.joins import lookup_join
from pentaframe.operators.ordering import ranked_median, with_running_totals

STEP_KEY = ("episode_id", "step")
STEPS_PER_BLOCK = 4096

# Defaults for optional setup settings.
DEFAULT_SETTINGS = {
    "monster_vision_range": 1,
    "max_moves": 100,
    "diamond_reward": 10,
    "survival_reward": 1,
}

# States are parsed individually so that one malformed state does not invalidate the rest.
SETUP_SCHEMA = """
    params struct<
        field_shape array<int>, nmonsters int, ndiamonds int, nwalls int,
        monster_vision_range int, max_moves int, diamond_reward int, survival_reward int>,
    states array<string>
"""
STATE_SCHEMA = "player array<int>, monsters array<array<int>>, diamonds array<array<int>>, walls array<array<int>>"

# Observation fields in an exported log, in output order.
LOGGED_FIELDS = (
    "step",
    "reward",
    "total_score",
    "end_game",
    *BOARD_COLUMNS,
    "possible_actions",
)


def parse_setups(files: DataFrame) -> DataFrame:
    """Return each file's ``setup_id``, ``body`` and parsed ``setup`` (null if the body is not a JSON object)."""
    setup = parse_object(F.col("body"), SETUP_SCHEMA)
    return files.select(
        F.col("file_id").alias("setup_id"), "body", setup.alias("setup")
    )


def _declared_board_sizes() -> dict[str, Column]:
    return {name: F.col(f"params.n{name}") for name in BOARD_SIZES}


def start_states(setups: DataFrame) -> DataFrame:
    """Return one row per start state with its positions, settings and whether its array sizes match the setup."""
    states = setups.select(
        "setup_id",
        "setup.params",
        F.posexplode("setup.states").alias("state_no", "state"),
    )
    states = states.withColumn("state", F.from_json("state", STATE_SCHEMA))
    return states.select("*", "state.*").select(
        "setup_id",
        "state_no",
        "params.field_shape",
        *BOARD_COLUMNS,
        *(
            F.coalesce(f"params.{name}", F.lit(value)).alias(name)
            for name, value in DEFAULT_SETTINGS.items()
        ),
        has_sizes(_declared_board_sizes()).alias("sizes_ok"),
    )


def deduplicate_steps(steps: DataFrame) -> DataFrame:
    """Deduplicate observations by episode and step."""
    return steps.dropDuplicates(list(STEP_KEY))


def audit_episodes(steps: DataFrame, setups: DataFrame) -> DataFrame:
    """Count observations, duplicates, missing steps and array size mismatches per setup and episode."""
    sizes = [F.array_size(name).alias(name) for name in BOARD_SIZES]
    observations = steps.groupBy("setup_id", *STEP_KEY, *sizes).count()
    counts_by_size = observations.groupBy("setup_id", "episode_id", *BOARD_SIZES).agg(
        F.count("*").alias("observations"),
        F.sum("count").alias("rows"),
        F.count_if(F.col("step") >= 0).alias("numbered"),
        F.max("step").cast("bigint").alias("last_step"),
    )
    setup_params = setups.select("setup_id", "setup.params")
    expected_sizes = _declared_board_sizes()
    sizes_declared = all_of(size.isNotNull() for size in expected_sizes.values())
    sizes_match = all_of(
        F.col(name).eqNullSafe(size) for name, size in expected_sizes.items()
    )
    mismatch_count = F.when(
        sizes_declared, F.when(sizes_match, 0).otherwise(F.col("observations"))
    )
    return (
        lookup_join(counts_by_size, setup_params, "setup_id", "left")
        .groupBy("setup_id", "episode_id")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum(F.col("rows") - F.col("observations")).alias("repeats"),
            (F.greatest(F.max("last_step") + 1, F.lit(0)) - F.sum("numbered")).alias(
                "missing_steps"
            ),
            F.sum(mismatch_count).alias("wrong_sizes"),
        )
    )


def aggregate_episode_scores(
    steps: DataFrame, keys: Sequence[str] = ("episode_id",)
) -> DataFrame:
    """Aggregate deduplicated steps into each episode's total ``score``, ``moves`` and ``finished`` flag."""
    return (
        deduplicate_steps(steps)
        .groupBy(*keys)
        .agg(
            F.sum("reward").alias("score"),
            F.max("step").alias("moves"),
            F.bool_or("end_game").alias("finished"),
        )
    )


def summarize_scores(episodes: DataFrame, group_col: str) -> DataFrame:
    """Count finished and unfinished episodes per group, with the mean and exact median score of finished ones."""
    finished = F.col("finished")
    score = F.col("score")
    score_counts = episodes.groupBy(group_col, "score").agg(
        F.count_if(finished).alias("finished"),
        F.count_if(~finished).alias("unfinished"),
    )
    ranked = with_running_totals(
        score_counts, [group_col], ["score"], {"rank": finished}
    )
    return ranked.groupBy(group_col).agg(
        F.sum(finished).alias("finished"),
        F.sum("unfinished").alias("unfinished"),
        F.try_divide(F.sum(score * finished), F.sum(finished)).alias("mean_score"),
        ranked_median(score, "rank").alias("median_score"),
    )


def estimate_score_quantiles(
    episodes: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate score percentiles of finished episodes, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = episodes.filter("finished").agg(
        F.count("*").alias("episodes"),
        F.percentile_approx("score", probabilities, accuracy).alias("scores"),
    )
    exploded = summary.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percent_point")
    )
    return exploded.select(
        "percent_point", "episodes", F.get("scores", "place").alias("score_estimate")
    )


def step_block(step_col: str = "step") -> Column:
    """Return the index of the block that contains the step."""
    return floor_div(F.col(step_col).cast("bigint"), STEPS_PER_BLOCK)


def _running_score_by_part(steps: DataFrame) -> DataFrame:
    """Deduplicate steps and add ``part`` (the block index) and ``total_score``, partitioned by episode and part."""
    parts = deduplicate_steps(steps).withColumn("part", step_block())
    return with_running_totals(
        parts, ["episode_id"], ["step"], {"total_score": F.col("reward")}, "part"
    )


def with_running_score(steps: DataFrame) -> DataFrame:
    """Deduplicate steps and add ``total_score``, the episode's cumulative reward including the current step."""
    return _running_score_by_part(steps).select(*steps.columns, "total_score")


def build_episode_log_parts(steps: DataFrame) -> DataFrame:
    """Collect each episode's ``observations`` in step order, split into numbered parts of bounded size."""
    observations = F.sort_array(F.collect_list(F.struct(*LOGGED_FIELDS))).alias(
        "observations"
    )
    return _running_score_by_part(steps).groupBy("episode_id", "part").agg(observations)


def build_episode_logs(steps: DataFrame) -> DataFrame:
    """Return each episode's ``observations`` count and ``log_json``, a JSON array of its observations.

    Parts are sorted and serialized in parallel and only the resulting strings are concatenated, but an
    episode's JSON must still fit in a single value. :func:`build_episode_log_parts` has no such limit.
    """
    part_json = F.to_json("observations", {"ignoreNullFields": "false"})
    parts = build_episode_log_parts(steps).select(
        "episode_id",
        F.array_size("observations").alias("length"),
        F.struct("part", F.btrim(part_json, F.lit("[]")).alias("text")).alias("part"),
    )
    concatenated = F.array_join(F.sort_array(F.collect_list("part"))["text"], ",")
    return parts.groupBy("episode_id").agg(
        F.sum("length").alias("observations"),
        F.concat(F.lit("["), concatenated, F.lit("]")).alias("log_json"),
    )
