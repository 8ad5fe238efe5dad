"""Tests for jobs on small synthetic inputs, using hand-computed results instead of a reference implementation."""

from datetime import timedelta
from math import log, nan

import pytest

from pentaframe.plans import listings, questions
from pentaframe.plans.word_vectors import word_vector_stats
from pentaframe.streaming.listing_streams import listing_stream_table
from pentaframe.streaming.review_streams import review_stream_city_stars
from pentaframe.streaming.score_streams import score_stream_daily_metrics
from tests.odd_tables import (
    START_TIME,
    card,
    make_detail_page_row,
    make_search_page_row,
    step,
)
from tests.support import assert_same_rows, write_batch_file, write_tables

ELM = "1 Elm St, Chicago, IL"
OAK = "2 Oak St APT 5"
WALLS = ",".join(f"7,{i}" for i in range(10))


def build_listing_url(home_id: int) -> str:
    return f"www.homes.example/homedetails/{home_id}/"


TABLES = {
    "income_areas": [
        (1, "Ohio", "Elm", 10, 10),
        (1, "Ohio", "Elm", 10, 10),
        (2, "Ohio", "Elm", 20, 0),
        (3, "Iowa", "Elm", 10, 40),
        (4, "Iowa", None, None, None),
    ],
    "businesses": [
        ("a", "Diner", "1 Main", "Elm", "OH", 36.0, -115.0, 4.0, "Bars, Restaurants"),
        ("a", "Diner", "1 Main", "Elm", "OH", 36.0, -115.0, 4.0, "Bars, Restaurants"),
        ("b", "Stand", None, "Elm", "IA", 36.01, -114.99, 2.5, "Fast Food"),
        ("c", "Kiosk", None, None, None, 35.80743, -115.001, 1.0, "Food"),
        ("d", "Shop", None, "Elm", "IA", 36.0, -115.0, 5.0, "Seafood"),
        (None, "Ghost", None, None, None, nan, None, 3.0, "Food"),
    ],
    "reviews": [
        (1, "a", "2024-01-01", 5.0, "Good " * 6),
        (1, "a", "2024-01-01", 5.0, "Good " * 6),
        (2, "b", None, 2.0, "good the " * 4 + "good."),
        (3, "b", None, 3.5, None),
        (4, "d", None, 1.0, "good"),
    ],
    "questions": [
        (1, "Why, why not?", 0),
        (2, "so " * 101, 1),
        (3, "why else", None),
        (4, "else", None),
    ],
    "word_vector_lines": [
        (1, "why" + " 9" * 300),
        (2, "why" + " 1" * 300),
        (3, "So" + " 3" * 300),
        (4, "not 1"),
    ],
    "listing_pages": [
        make_search_page_row(
            2,
            card()
            + card(status="Auction")
            + card(price=None)
            + card(status="Foreclosed")
            + card(),
        ),
        make_search_page_row(
            3,
            card(address=OAK, home=2)
            + card(info=None, home=3)
            + card(price="$240,000"),
            hour=1,
        ),
        make_search_page_row(4, None, area=None),
        make_detail_page_row(10, 1, "$120/month"),
        make_detail_page_row(11, 2, "$50/month", status=404),
    ],
    "geocodes": [(1, "2 Oak St Chicago IL", 41.0, -87.0), (2, ELM, None, -87.0)],
    "scan_labels": [
        (f"s{i}", label) for i, label in enumerate(["1"] * 4 + ["0"] * 3 + [None])
    ],
    "game_steps": [
        step(1, 0, 0, action_taken=2, q_online=[1.0, 2.0] + [0.0] * 7),
        step(1, 0, 0, action_taken=2, q_online=[1.0, 2.0] + [0.0] * 7),
        step(
            1,
            1,
            1,
            action_taken=9,
            q_online=[0.0, 0.0, 4.0, 4.0] + [0.0] * 5,
            q_target=[99.0, 0, 20.0] + [7.0] * 6,
        ),
        step(1, 2, -3, True, q_online=None, walls=None),
        step(2, 3, 5, True, player=[0, 0], monsters=[[3, 0], [10, 4]], setup_id=9),
    ],
    "model_outputs": [
        (1, 1, 2, None, 2, START_TIME),
        (1, 1, 2, None, 2, START_TIME),
        (1, 2, 2, None, 8, START_TIME),
        (1, 3, 0, None, 1, START_TIME),
        (1, 4, -1, None, -1, START_TIME),
        (2, 1, 1, 0.5, None, START_TIME),
        (2, 2, 0, 0.3, None, START_TIME),
        (2, 3, 1, 0.0, None, START_TIME + timedelta(days=1)),
        (2, 4, 1, nan, None, START_TIME),
    ],
    "landed_files": [
        (
            1,
            "game_setup",
            "setup_1.json",
            '{"params": {"nmonsters": 2, "ndiamonds": 3, "nwalls": 10}}',
        ),
        (
            2,
            "listings",
            "old_2.csv",
            'Address,Price\n"9 Ash St, IL",n/a\n7 Fir St,5\ntoo,long,record\n',
        ),
        (3, "listings", "old_3.csv", "Price,Address,Extra\r\n5,7 Fir St,x\r\n"),
        (
            4,
            "checkin",
            "c_4.json",
            '{"business_id": "a", "date": "mon, tue,"}\n{"business_id": "a", "date": "tue"}',
        ),
        (
            5,
            "tip",
            "t_5.json",
            '{"business_id": "a", "user_id": "u"}\n' * 2
            + '{"business_id": "a"}\n{"business_id',
        ),
        (
            6,
            "tip",
            "t_6.json",
            "\n".join(
                f'{{"business_id": "a", "user_id": "{u}", "text": "hi"}}' for u in "uvw"
            ),
        ),
        (
            7,
            "user",
            "u_7.json",
            "\n".join(
                f'{{"user_id": "{u}", "review_count": {n}}}'
                for u, n in ("u1", "u8", "v3")
            ),
        ),
    ],
}

EXPECTED_HOUSES = [
    (ELM, "House", 250_000, "3", 2.5, 1200, build_listing_url(1)),
    (OAK, "House", 250_000, "3", 2.5, 1200, build_listing_url(2)),
    (ELM, "House", 240_000, "3", 2.5, 1200, build_listing_url(1)),
]
SEARCH_URL = "https://www.homes.example/homes/for_sale/Elm-Park-Chicago-IL/{}_p/"

STREAMING_CASES = {
    review_stream_city_stars: ("reviews.json", [("Elm", 5, 1), ("Elm", 2, 1)]),
    listing_stream_table: ("listing_pages.parquet", EXPECTED_HOUSES),
    score_stream_daily_metrics: (
        "model_outputs.parquet",
        [
            (2, START_TIME.date(), 2, 0.5, -(log(0.5) + log(0.7)) / 2, 1),
            (2, START_TIME.date() + timedelta(days=1), 1, 0.0, -log(1e-7), 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("job", STREAMING_CASES)
def test_stream_deduplicates_redelivered_rows(spark, folder, tmp_path, job):
    file_name, expected = STREAMING_CASES[job]
    for _ in range(2):
        write_batch_file(tmp_path, file_name, TABLES[file_name.split(".")[0]])
    assert_same_rows(
        job(spark, f"{tmp_path},{folder}", files_per_batch=1).collect(), expected
    )
