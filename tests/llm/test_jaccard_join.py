"""Tests for T-occurrence search, connected components and the similarity join against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pentaframe.llm.components import connected_components
from pentaframe.llm.divide_skip import InvertedIndex
from pentaframe.llm.jaccard_join import drop_near_duplicates, jaccard_components
from pentaframe.llm.reports import near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import documents, numbered, make_overlapping_corpus, read_column
from tests.support import create_dataframe, collect_sorted_rows

token_sets = st.sets(st.integers(0, 60), min_size=1, max_size=50)


@settings(deadline=None)
@given(
    st.lists(token_sets, min_size=1, max_size=40),
    token_sets,
    st.integers(1, 30),
    st.integers(0, 5),
)
def test_search_returns_exactly_the_records_meeting_min_overlap(
    records, query, min_overlap, start_id
):
    tokens, record_ids = np.array(
        [
            (token, record_id)
            for record_id, record in enumerate(records)
            for token in record
        ]
    ).T
    actual = InvertedIndex(tokens, record_ids, len(records)).search(
        np.array(list(query)), min_overlap, start_id, 30
    )
    overlaps = {
        record_id: len(record & query)
        for record_id, record in enumerate(records)
        if start_id <= record_id < 30
    }
    assert dict(zip(*actual)) == {
        record_id: overlap
        for record_id, overlap in overlaps.items()
        if overlap >= min_overlap
    }


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 220)),
        (7, 7),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in (*range(201, 220), 999)
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_dataframe(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def test_report_matches_brute_force(spark, corpus_dir):
    expected = brute_force.group_near_duplicates(read_column(corpus_dir))
    assert collect_sorted_rows(near_duplicate_groups(spark, corpus_dir)) == expected


@pytest.mark.parametrize(("size", "percent", "tile"), [(5, 75, 400), (2, 40, 300)])
def test_large_group_preserves_all_edges_across_tiles(spark, size, percent, tile):
    rng = random.Random(percent)
    corpus = make_overlapping_corpus(30, seed=size)
    for doc_id in range(100, 190):
        words = numbered(0, 60).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(0, 60, 4)] = rng.choice(["shared", f"own{doc_id}"])
        corpus[doc_id] = " ".join(words)
    actual = jaccard_components(documents(spark, corpus), size, percent, tile)
    assert collect_sorted_rows(actual) == brute_force.group_near_duplicates(
        corpus, size, percent
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    corpus = {
        1: numbered(0, 16),
        2: numbered(0, 20),
        3: numbered(0, 25),
        4: numbered(0, 12),
        5: "A b",
        6: "a\nB",
    }
    docs = documents(spark, corpus | {7: "a b c", 8: "", 9: ""})
    expected = [
        (12, 1, 1),
        (16, 1, 2),
        (21, 1, 1),
        (8, 4, 0),
        (1, 5, 1),
        (1, 5, 1),
        (1, 7, 0),
        (0, 8, 0),
        (0, 9, 0),
    ]
    assert [
        row[1:] for row in collect_sorted_rows(jaccard_components(docs))
    ] == expected
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter("doc_id IN (1, 4, 5, 7, 8, 9)")
    )


def test_compares_long_texts_in_separate_tiles_without_truncation(spark):
    corpus = {
        1: numbered(0, 200_004),
        2: numbered(0, 150_004),
        3: f"{numbered(0, 120_000)} {numbered(-60_004, 0)}",
    }
    expected = [(1, 200_000, 1, 1), (2, 150_000, 1, 1), (3, 180_000, 3, 0)]
    assert collect_sorted_rows(jaccard_components(documents(spark, corpus))) == expected
