"""Tests that streams produce the same final table regardless of arrival order, batching, restarts and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pentaframe.streaming import (
    episode_streams,
    final_tables_sql,
    listing_streams,
    review_streams,
    score_streams,
)
from tests.odd_tables import step
from tests.support import (
    assert_matches_sql,
    write_batch_file,
    read_rows,
    collect_sorted_rows,
    split_rows_randomly,
)

STREAM_SOURCES = {
    review_streams.review_stream_city_stars: "reviews.json",
    listing_streams.listing_stream_table: "listing_pages.parquet",
    episode_streams.episode_stream_scores: "game_steps.parquet",
    episode_streams.transition_stream: "game_steps.parquet",
    score_streams.score_stream_daily_metrics: "model_outputs.parquet",
}
parametrize_streams = pytest.mark.parametrize(
    ("job", "file_name"), STREAM_SOURCES.items()
)


def assert_final_table(result_df, job, input_dir: str) -> None:
    assert_matches_sql(
        result_df, getattr(final_tables_sql, job.__name__.upper()), input_dir
    )


def delete_batch_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between the write and the commit."""
    (commits_dir,) = output_dir.glob("*_state/commits")
    for name in (str(batch_id), f".{batch_id}.crc"):
        (commits_dir / name).unlink()


@parametrize_streams
def test_matches_sql_on_sample_data_across_micro_batches(
    spark, sample_dir, tmp_path, job, file_name
):
    for batch_rows in split_rows_randomly(
        read_rows(sample_dir, file_name.split(".")[0]), 3
    ):
        write_batch_file(tmp_path, file_name, batch_rows)
    assert_final_table(
        job(spark, f"{tmp_path},{sample_dir}", files_per_batch=1), job, sample_dir
    )


@parametrize_streams
def test_matches_sql_on_edge_cases_with_redelivery_restarts_and_crash(
    spark, odd_dir, tmp_path, job, file_name
):
    first, second, third = split_rows_randomly(
        read_rows(odd_dir, file_name.split(".")[0]), 3
    )
    for batch_id, rows in enumerate([first, second, third + first]):
        write_batch_file(tmp_path / "in", file_name, rows)
        result_df = job(spark, f"{tmp_path / 'in'},{odd_dir}", str(tmp_path / "out"))
        if batch_id == 1:
            delete_batch_commit(tmp_path / "out", batch_id)
    assert_final_table(result_df, job, odd_dir)


def test_long_episode_is_scored_exactly_once_when_last_missing_step_arrives(
    spark, tmp_path
):
    steps = [step(1, step_no, end_game=step_no == 8500) for step_no in range(9000)]
    final_scores = [(1, 8500, 8501)]
    for rows, expected in [
        (steps[:4096] + steps[4097:], []),
        (steps[4096:4097], final_scores),
        (steps, final_scores),
    ]:
        write_batch_file(tmp_path, "game_steps.parquet", rows)
        assert (
            collect_sorted_rows(
                episode_streams.episode_stream_scores(
                    spark, str(tmp_path), str(tmp_path)
                )
            )
            == expected
        )


def test_micro_batch_writes_state_only_for_updated_episodes(spark, tmp_path):
    for rows in [step(episode_id, 0) for episode_id in range(50)], [
        step(7, 1),
        step(8, 1, end_game=True),
    ] * 500:
        write_batch_file(tmp_path, "game_steps.parquet", rows)
        scores_df = episode_streams.episode_stream_scores(
            spark, str(tmp_path), str(tmp_path)
        )
    state_df = spark.read.parquet(f"{tmp_path}/open_episodes/version=1")
    assert collect_sorted_rows(
        state_df.selectExpr("episode_id", "array_size(stretches) AS size")
    ) == [(7, 2), (8, None)]
    assert collect_sorted_rows(scores_df) == [(8, 1, 2)]


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    write_batch_file(tmp_path, "game_steps.parquet", [step(1, 0)])
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            episode_streams.transition_stream, spark, str(tmp_path), interval="1 second"
        )
        while not (spark.streams.active or job_future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_batch_file(tmp_path, "game_steps.parquet", [step(1, 1, reward=7)])
                query.processAllAvailable()
            finally:
                query.stop()
    assert collect_sorted_rows(job_future.result(), "step", "reward") == [(0, 7)]
