"""Tests for episode scores and transitions, and the logs and tables written by the episode jobs."""

import json
from collections import defaultdict
from pathlib import Path

import pytest

from pentaframe.operators.episodes import LOGGED_FIELDS
from pentaframe.plans import episodes, episodes_sql
from pentaframe.sources.episode_logs import read_episode_logs
from tests.odd_tables import game_steps, step
from tests.support import assert_matches_sql, collect_sorted_rows, write_tables

OBSERVATIONS_BY_STEP = {(row["episode_id"], row["step"]): row for row in game_steps()}


def read_json_lines(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in directory.glob("part-*")
        for line in path.read_text().splitlines()
    ]


def build_expected_logs() -> dict[int, list[dict]]:
    logs = defaultdict(list)
    for (episode_id, _), row in sorted(OBSERVATIONS_BY_STEP.items()):
        cumulative_reward = row["reward"] + sum(
            previous["reward"] for previous in logs[episode_id]
        )
        logs[episode_id].append(
            {name: row.get(name, cumulative_reward) for name in LOGGED_FIELDS}
        )
    return logs


def test_median_interpolates_between_middle_scores(spark, tmp_path):
    steps = [step(score, 0, score, end_game=score != 3) for score in (1, 2, 3, 4, 9)]
    assert collect_sorted_rows(
        episodes.episode_score_report(spark, write_tables(tmp_path, game_steps=steps))
    ) == [(1, 4, 1, 4, 3)]


@pytest.mark.usefixtures("as_if_large")
def test_episode_spanning_multiple_blocks_is_fully_exported(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        game_steps=[step(1, step_no, step_no % 7) for step_no in range(9000, -1, -1)],
    )
    assert_matches_sql(
        episodes.episode_json_export(spark, input_dir),
        episodes_sql.EPISODE_JSON_EXPORT,
        input_dir,
    )


def test_json_export_round_trips_observations(spark, odd_dir, tmp_path):
    episodes.episode_json_export(spark, odd_dir, str(tmp_path))
    records = read_json_lines(tmp_path / "episodes.json")
    assert sorted(
        (record["episode_id"], record["observations"]) for record in records
    ) == list(build_expected_logs().items())
    reloaded_df = read_episode_logs(spark, f"{tmp_path}/episodes.json")
    assert collect_sorted_rows(reloaded_df) == [
        (key, *row.values())
        for key, log in build_expected_logs().items()
        for row in log
    ]


def test_rerun_overwrites_finished_episode_log(spark, odd_dir, tmp_path):
    for _ in range(2):
        episodes.episode_score_report(spark, odd_dir, str(tmp_path))
    actual_logs = defaultdict(list)
    for record in sorted(
        read_json_lines(tmp_path / "episode_log.json"),
        key=lambda record: record["part"],
    ):
        actual_logs[record["episode_id"]] += record["observations"]
    assert actual_logs == {
        key: log
        for key, log in build_expected_logs().items()
        if any(row["end_game"] for row in log)
    }


def test_start_states_load_preserves_fields_and_quarantines_unparseable_setups(
    spark, odd_dir, tmp_path
):
    episodes.game_start_states_load(spark, odd_dir, str(tmp_path))
    first_state = (
        spark.read.parquet(f"{tmp_path}/start_states")
        .filter("setup_id = 1 AND state_no = 0")
        .first()
    )
    assert (first_state.walls, first_state.max_moves, first_state.diamond_reward) == (
        step(0, 0)["walls"],
        7,
        10,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/unreadable_setups"), "setup_id"
    ) == [(5,), (6,), (7,)]


def test_malformed_state_does_not_drop_other_states(spark, tmp_path):
    body = json.dumps(
        {"states": [{"player": [1, 2]}, 7, {"player": [3, 4], "walls": "none"}]}
    )
    states_df = episodes.game_start_states_load(
        spark, write_tables(tmp_path, landed_files=[(1, "game_setup", "a", body)])
    )
    assert collect_sorted_rows(states_df, "state_no", "player_x", "wall_count") == [
        (0, 1, None),
        (1, None, None),
        (2, 3, None),
    ]
