"""Compare the agent's logged actions with those a policy would have selected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaframe.functions import game
from pentaframe.functions.action_values import allowed_actions, greedy_action, is_full
from pentaframe.operators.episodes import STEP_KEY, deduplicate_steps


def _allowed_actions_column() -> Column:
    return allowed_actions(F.col("possible_actions"))


def select_greedy_actions(steps: DataFrame) -> DataFrame:
    """Return deduplicated steps that have Q-values, adding ``greedy_action``, its value and a ``followed`` flag."""
    q_values = F.col("q_online")
    selected_action = F.col("greedy_action")
    return deduplicate_steps(
        steps.withColumn("options", F.array_size(_allowed_actions_column()))
        .filter(is_full(q_values) & (F.col("options") > 0))
        .withColumn("greedy_action", greedy_action(q_values, F.col("possible_actions")))
        .withColumn(
            "greedy_value", F.element_at(q_values, selected_action).cast("double")
        )
        .withColumn("followed", F.col("action_taken") == selected_action)
    )


def estimate_daily_exploration(steps: DataFrame) -> DataFrame:
    """Count total and non-greedy moves per day and estimate the exploration rate ``epsilon``.

    A random move among k allowed actions is greedy with probability 1/k, so epsilon is the observed
    non-greedy count divided by the count expected under a uniform random policy, capped at 1 to allow
    for sampling noise. Only allowed actions are counted, since the agent cannot sample any others.
    """
    observed = F.count_if(~F.col("followed"))
    expected = F.sum(1 - 1 / F.col("options"))
    return (
        select_greedy_actions(
            steps.filter(
                F.array_contains(_allowed_actions_column(), F.col("action_taken"))
            )
        )
        .groupBy(F.to_date("logged_at").alias("logged_day"))
        .agg(
            F.count("*").alias("moves"),
            observed.alias("explored"),
            F.try_divide(observed, F.greatest(expected, observed)).alias("epsilon"),
        )
    )


def select_keep_away_actions(steps: DataFrame) -> DataFrame:
    """Select the allowed action that maximizes the distance to the nearest monster at each step.

    Ties go to the lowest action number.
    """
    player = F.col("player")
    monsters = F.col("monsters")

    def build_sort_key(action: Column) -> Column:
        min_distance = F.array_min(
            game.point_distances(game.moved(player, action), monsters)
        )
        return F.struct(min_distance.alias("clearance"), (-action).alias("priority"))

    has_valid_positions = (
        game.is_point(player) & game.all_points(monsters) & (F.array_size(monsters) > 0)
    )
    best = steps.filter(
        has_valid_positions & (F.array_size(_allowed_actions_column()) > 0)
    ).withColumn(
        "best", F.array_max(F.transform(_allowed_actions_column(), build_sort_key))
    )
    selected_action = -F.col("best.priority")
    followed = (F.col("action_taken") == selected_action).alias("followed")
    return deduplicate_steps(
        best.select(
            *STEP_KEY,
            selected_action.alias("keep_away_action"),
            "best.clearance",
            followed
        )
    )
