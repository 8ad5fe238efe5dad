"""Tests for de Bruijn graph compaction and passage deduplication against a brute-force reference."""

import pytest

from pentaframe.llm.reports import repeated_words
from pentaframe.llm.substring_dedup import (
    remove_repeated_passages,
    repeated_passages,
    split_into_unitigs,
)
from tests.llm import brute_force
from tests.llm.corpora import documents, numbered, make_overlapping_corpus, read_column
from tests.support import create_dataframe, collect_sorted_rows


def test_report_matches_brute_force(spark, corpus_dir):
    assert collect_sorted_rows(
        repeated_words(spark, corpus_dir)
    ) == brute_force.find_repeated_words(read_column(corpus_dir))


@pytest.mark.parametrize("window", [2, 5])
def test_matches_brute_force_on_graphs_with_many_branches_and_cycles(spark, window):
    corpus = make_overlapping_corpus(60, seed=window)
    deduped_df = remove_repeated_passages(documents(spark, corpus), window)
    summary_df = deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) digest"
    )
    assert collect_sorted_rows(summary_df) == brute_force.find_repeated_words(
        corpus, window
    )


def test_splits_paths_into_unitigs_at_branch_nodes(spark):
    rows = [(1, 0, 6, b"a b c d e f"), (2, 10, 6, b"a b c d x y")]
    unitigs = collect_sorted_rows(
        split_into_unitigs(
            create_dataframe(
                spark, "doc_id bigint, start int, length int, path binary", rows
            ),
            k=3,
        )
    )
    assert unitigs == [
        (1, 0, 4, "a b c d"),
        (1, 2, 4, "c d e f"),
        (2, 10, 4, "a b c d"),
        (2, 12, 4, "c d x y"),
    ]


def test_repeated_passages_match_their_source_spans(spark):
    corpus = make_overlapping_corpus(30, seed=1)
    passages = repeated_passages(documents(spark, corpus)).collect()
    assert passages
    for doc_id, start, stop, source_id, source_start in passages:
        assert source_id < doc_id
        assert (
            corpus[doc_id].split()[start:stop]
            == corpus[source_id].split()[source_start:][: stop - start]
        )


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    corpus = {
        1: f"{numbered(0, 20)} {numbered(0, 20)}",
        2: numbered(0, 12),
        3: f"x\t{numbered(3, 16)}\n\ny",
    }
    rows = collect_sorted_rows(
        remove_repeated_passages(documents(spark, corpus)), "doc_id", "spans", "kept"
    )
    assert rows == [(1, [], corpus[1]), (2, [], corpus[2]), (3, [(1, 14)], "x y")]


def test_deduplicates_long_documents_without_truncation(spark):
    corpus = {
        1: numbered(0, 150_000),
        2: f"{numbered(0, 70_000)} odd {numbered(70_000, 150_001)}",
    }
    rows = collect_sorted_rows(
        remove_repeated_passages(documents(spark, corpus)), "doc_id", "kept"
    )
    assert rows == [(1, corpus[1]), (2, "odd w150000")]
