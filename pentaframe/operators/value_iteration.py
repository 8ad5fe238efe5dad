"""Tabular Q-value iteration over logged transitions, using discounted Bellman backups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaframe.functions import game
from pentaframe.functions.action_values import ACTION_COUNT, DISCOUNT, is_action
from pentaframe.functions.arrays import join_as_string, has_size
from pentaframe.operators.joins import repeated_left_joins
from pentaframe.operators.replay import build_transitions
from pentaframe.workspace import checkpoint

_SWEEPS_PER_CHECKPOINT = 5


def build_chase_transitions(steps: DataFrame) -> DataFrame:
    """Build transitions for valid actions, using only the player and monster positions as the state."""
    monsters = F.col("monsters")
    has_valid_monsters = has_size(
        monsters, game.BOARD_SIZES["monsters"]
    ) & game.all_points(monsters)
    state = join_as_string(game.sorted_coordinates("monsters"), ",")
    transitions = build_transitions(
        steps.filter(game.is_point(F.col("player")) & has_valid_monsters),
        {"state": state},
        {"next_state": state},
    )
    return transitions.filter(is_action(F.col("action_taken")))


def iterate_action_values(
    transitions: DataFrame, num_sweeps: int, discount: float = DISCOUNT
) -> DataFrame:
    """Compute the ``transitions`` count and the ``q_value`` after ``num_sweeps`` backups, per state and action.

    Values start at 0. Each Bellman backup sets them to the mean of the reward plus the discounted maximum
    value of the next state. Identical transitions are pre-aggregated, and only one value per state is
    passed between sweeps.
    """
    if num_sweeps < 1:
        raise ValueError("At least one sweep is needed")
    edges = checkpoint(
        transitions.groupBy("state", "action_taken", "next_state").agg(
            F.count("*").alias("taken"),
            F.count_if(~F.col("done")).alias("continued"),
            F.sum("reward").alias("rewards"),
        )
    )
    returns = F.col("rewards") + discount * F.col("continued") * F.coalesce(
        "value", F.lit(0.0)
    )

    def compute_q_value(action: int) -> Column:
        matches_action = F.col("action_taken") == action
        return F.sum(F.when(matches_action, F.col("returns"))) / F.sum(
            F.when(matches_action, F.col("taken"))
        )

    # Use one aggregate per action to find each state's maximum Q-value in a single shuffle.
    max_q_value = F.greatest(*map(compute_q_value, range(1, ACTION_COUNT + 1)))

    with repeated_left_joins(edges, "next_state") as join_edges:
        edges_with_values = edges.withColumn("value", F.lit(0.0))
        for sweep in range(1, num_sweeps):
            state_values = (
                edges_with_values.withColumn("returns", returns)
                .groupBy("state")
                .agg(max_q_value)
            )
            state_values = state_values.toDF("next_state", "value")
            edges_with_values = join_edges(
                state_values
                if sweep % _SWEEPS_PER_CHECKPOINT
                else checkpoint(state_values)
            )
        return checkpoint(
            edges_with_values.groupBy("state", "action_taken").agg(
                F.sum("taken").alias("transitions"),
                (F.sum(returns) / F.sum("taken")).alias("q_value"),
            )
        )
