"""Tests that the jobs' physical plans scale to large tables."""

import re

import pytest

from pentaframe.operators.episodes import build_episode_log_parts
from pentaframe.plans import (
    episodes,
    evaluation,
    income,
    listings,
    questions,
    restaurants,
    review_text,
    scans,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: (?:hash|range)partitioning\((.*)", plan)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [
        income.same_name_city_pairs,
        restaurants.city_ratings_vs_income,
        review_text.review_word_counts,
        questions.question_padded_sequences,
        questions.question_shuffled_batches,
        listings.search_url_grid,
        listings.listing_lookup_backlog,
        episodes.episode_running_score,
        evaluation.roc_curve_points,
        evaluation.class_report_by_run,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_row_wise_python_udf(
    spark, odd_dir, plan_of, job
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython",
        plan_of(job(spark, odd_dir)),
    )


def test_card_extraction_pushes_down_filter_and_prunes_columns_without_keyed_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(listings.listing_card_offers(spark, odd_dir))
    assert (
        "EqualTo(kind,search)" in plan
        and "struct<page_id:bigint,kind:string,html:string>" in plan
    )
    assert extract_shuffle_keys(plan) == []


def test_exact_split_has_no_shuffle(spark, odd_dir, plan_of):
    assert "Exchange" not in plan_of(questions.question_exact_split(spark, odd_dir))


def test_question_encoding_has_no_keyed_shuffle(spark, odd_dir, plan_of):
    assert (
        extract_shuffle_keys(
            plan_of(questions.question_padded_sequences(spark, odd_dir))
        )
        == []
    )


def test_episode_scores_prunes_board_columns(spark, odd_dir, plan_of):
    assert "monsters" not in plan_of(episodes.episode_scores(spark, odd_dir))


@pytest.mark.usefixtures("as_if_large")
def test_manifest_audit_does_not_shuffle_pixel_data(spark, odd_dir, plan_of):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput.*", plan_of(scans.scan_manifest_audit(spark, odd_dir))
    )
    assert exchange_inputs and not any(
        "pixels" in columns for columns in exchange_inputs
    )
