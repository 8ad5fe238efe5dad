"""Tests for the suffix automaton and benchmark decontamination against brute-force references."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pentaframe.llm.decontamination import decontaminate, find_contamination
from pentaframe.llm.reports import benchmark_overlap
from pentaframe.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.corpora import (
    BENCHMARK_ITEMS,
    make_edge_case_corpus,
    documents,
    numbered,
    read_column,
)
from tests.support import create_dataframe, collect_sorted_rows

tokens = st.lists(st.integers(0, 2), max_size=14)


def benchmark(spark, items):
    return create_dataframe(spark, "item_id bigint, text string", list(items))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(tokens, max_size=5),
    st.lists(st.integers(0, 3), max_size=30),
    st.integers(1, 5),
)
def test_automaton_reports_every_window_with_its_longest_match(
    items, doc_tokens, window
):
    def span_occurs_in(start, stop, item):
        return tuple(doc_tokens[start:stop]) in brute_force.make_ngrams(
            item, stop - start
        )

    expected = []
    for stop in range(1, len(doc_tokens) + 1):
        for item_index, item in enumerate(items):
            if 0 <= (start := stop - min(window, len(item))) < stop and span_occurs_in(
                start, stop, item
            ):
                longest_match = max(
                    stop - match_start
                    for match_start in range(stop)
                    for candidate in items
                    if span_occurs_in(match_start, stop, candidate)
                )
                expected.append((start, stop, longest_match, item_index))
    assert sorted(SuffixAutomaton(items, window).windows_in(doc_tokens)) == sorted(
        expected
    )


def test_report_matches_brute_force(spark, corpus_dir):
    expected = brute_force.find_benchmark_overlap(
        read_column(corpus_dir), read_column(corpus_dir, "benchmark")
    )
    assert [
        row[:-1] for row in collect_sorted_rows(benchmark_overlap(spark, corpus_dir))
    ] == expected
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("operator", [find_contamination, decontaminate])
def test_benchmark_sharding_does_not_change_results(spark, operator):
    docs = documents(spark, make_edge_case_corpus())
    items = benchmark(spark, BENCHMARK_ITEMS.items())
    assert collect_sorted_rows(
        operator(docs, items, shard_bytes=100)
    ) == collect_sorted_rows(operator(docs, items))


def test_drops_document_at_five_percent_overlap_and_removes_spans_below_threshold(
    spark,
):
    item = numbered(0, 13)
    corpus = {
        1: f"{item} {numbered(100, 347)}",
        2: f"So: {item.upper()}! {numbered(100, 347)}",
        3: numbered(0, 12),
    }
    cleaned_text = f"So: ! {numbered(100, 347)}"
    actual = collect_sorted_rows(
        decontaminate(documents(spark, corpus), benchmark(spark, [(1, item)])),
        "doc_id",
        "text",
        "n_chars",
    )
    assert actual == [
        (2, cleaned_text, len(cleaned_text)),
        (3, corpus[3], len(corpus[3])),
    ]


def test_matches_edge_case_items_at_end_of_long_text(spark):
    docs = documents(spark, {1: numbered(0, 300_000)})
    items = benchmark(
        spark,
        [
            (None, "w299999"),
            (7, numbered(299_970, 299_990)),
            (7, "w5"),
            (7, "w5"),
            (8, None),
        ],
    )
    assert collect_sorted_rows(
        find_contamination(docs, items), "n_hit", "item_ids", "longest_match"
    ) == [(22, ["7"], 20)]
    assert collect_sorted_rows(
        find_contamination(docs, items.limit(0)), "n_hit", "contaminated"
    ) == [(0, False)]
