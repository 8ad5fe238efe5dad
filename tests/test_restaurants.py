"""Tests for income and restaurant reports on worked examples, and for feed ingestion."""

import pytest

from pentaframe.operators.feeds import FEEDS
from pentaframe.plans import income, restaurants, restaurants_sql
from pentaframe.sources.catalog import SCHEMAS
from tests.support import (
    assert_matches_sql,
    write_batch_file,
    read_rows,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def springfields(spark, tmp_path) -> str:
    areas = [
        (1, "IL", "Springfield", 1, 10),
        (2, "IL", "Springfield", 1, 20),
        (3, "MO", "Springfield", 2, 40),
    ]
    restaurant_rows = [
        {"city": "Springfield", "categories": "Fast Food", "address": address}
        for address in ("1 Elm St", "", None)
    ]
    market_row = {
        "city": "Springfield",
        "categories": "Seafood Markets",
        "address": "2 Elm St",
    }
    return write_tables(
        tmp_path,
        income_areas=[*areas, (4, "MO", None, 3, None)],
        businesses=[*restaurant_rows, market_row],
    )


def test_null_income_ranks_lowest(spark, springfields):
    assert collect_sorted_rows(
        income.income_city_report(spark, springfields, extremes=1)
    ) == [
        ("IL", "Springfield", 2, 15.0, None, None),
        ("MO", None, 1, None, None, 1),
        ("MO", "Springfield", 1, 40.0, 1, None),
    ]


def test_same_name_cities_share_mean_income(spark, springfields):
    regrouped_df = income.city_income_regrouped(spark, springfields)
    assert collect_sorted_rows(regrouped_df, "namesakes", "namesake_income") == [
        (0, None),
        (2, 27.5),
        (2, 27.5),
    ]


def test_same_name_cities_share_restaurant_count(spark, springfields):
    report_df = restaurants.restaurants_vs_income(spark, springfields)
    assert collect_sorted_rows(report_df) == [
        ("IL", "Springfield", 15.0, 2, 0),
        ("MO", "Springfield", 40.0, 2, 1),
    ]


def write_feed_files(tables_dir: str, feeds_dir) -> str:
    """Write the tables as input files for the five feeds and return the feed directory."""
    for feed in FEEDS:
        if feed.table in SCHEMAS:
            write_batch_file(
                feeds_dir, f"{feed.table}.json", read_rows(tables_dir, feed.table)
            )
            continue
        (feeds_dir / f"{feed.table}.json").mkdir()
        for file_row in read_rows(tables_dir, "landed_files"):
            if file_row["folder"] == feed.name and file_row["body"] is not None:
                (feeds_dir / f"{feed.table}.json" / file_row["file_name"]).write_bytes(
                    file_row["body"].encode()
                )
    return str(feeds_dir)


def test_sample_feed_line_counts_match_reference_sql(spark, sample_dir, tmp_path):
    counts_df = restaurants.review_feeds_load(
        spark, write_feed_files(sample_dir, tmp_path)
    )
    assert_matches_sql(counts_df, restaurants_sql.REVIEW_FEEDS_LOAD, sample_dir)


def test_edge_case_feed_load_is_idempotent_and_tables_are_readable_downstream(
    spark, odd_dir, tmp_path
):
    feeds_dir = write_feed_files(odd_dir, tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        counts_df = restaurants.review_feeds_load(spark, feeds_dir, output_dir)
        assert_matches_sql(counts_df, restaurants_sql.REVIEW_FEEDS_LOAD, odd_dir)
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/set_aside"), "feed", "outcome", "line"
    )
    assert quarantined_rows.count(("tip", "malformed", '{"business_id": "cut')) == 1
    assert_matches_sql(
        restaurants.busiest_states(spark, output_dir),
        restaurants_sql.BUSIEST_STATES,
        odd_dir,
    )
