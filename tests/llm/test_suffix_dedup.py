"""Tests for suffix sorting and byte-level deduplication against a brute-force reference."""

from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pentaframe.llm import suffix_dedup
from pentaframe.llm.difference_cover import COVER, PERIOD, CoverSample
from pentaframe.llm.reports import repeated_bytes
from pentaframe.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_overlapping_corpus,
    generate_text,
    read_column,
)
from tests.support import collect_sorted_rows


def test_difference_cover_generates_all_residues():
    assert {(left - right) % PERIOD for left in COVER for right in COVER} == set(
        range(PERIOD)
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.text("abé", min_size=1, max_size=4), st.integers(1, 60)),
        min_size=1,
        max_size=5,
    )
)
def test_sorted_buckets_form_suffix_array_with_long_common_prefixes(repeats):
    data = "".join(pattern * count for pattern, count in repeats * 2).encode()
    buckets = CoverSample(np.frombuffer(data, np.uint8)).sorted_buckets(
        np.arange(len(data)), bucket_size=16
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_report_matches_brute_force(spark, corpus_dir):
    assert collect_sorted_rows(
        repeated_bytes(spark, corpus_dir)
    ) == brute_force.find_repeated_bytes(read_column(corpus_dir))


@pytest.mark.parametrize(("window", "crowd"), [(100, 0), (100, 6), (8, 40), (31, 2048)])
def test_matches_brute_force_across_window_sizes_and_skew_thresholds(
    spark, window, crowd
):
    corpus = make_overlapping_corpus(60, seed=window + crowd)
    deduped_df = remove_repeated_bytes(documents(spark, corpus), window, crowd)
    summary_df = deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) a",
        "size(spans) b",
        "sha2(kept, 256) c",
    )
    assert collect_sorted_rows(summary_df) == brute_force.find_repeated_bytes(
        corpus, window
    )


@pytest.mark.parametrize("line_bytes", [60, 130])
def test_shared_line_does_not_cause_row_explosion_or_bucket_skew(
    spark, capsys, line_bytes
):
    shared_line = generate_text(60, 0)[:line_bytes]
    corpus = {
        doc_id: f"{generate_text(30, doc_id)}{shared_line}{generate_text(30, 1000 + doc_id)}"
        for doc_id in range(1, 201)
    }
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    with (
        patch.object(
            dataframe_cls,
            "checkpoint",
            lambda df: df.explain() or original_checkpoint(df),
        ),
        patch.object(
            suffix_dedup, "_sorted_repeats", wraps=suffix_dedup._sorted_repeats
        ) as sort_spy,
    ):
        deduped_df = remove_repeated_bytes(documents(spark, corpus), crowd=20)
    assert "explode(sequence" not in capsys.readouterr().out
    bucket_sizes = [
        size
        for _, size in sort_spy.call_args.args[0].groupBy("anchor").count().collect()
    ]
    assert max(bucket_sizes, default=0) <= 20 and sum(bucket_sizes) < 10 * len(corpus)
    summary_df = deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) a",
        "size(spans) b",
        "sha2(kept, 256) c",
    )
    assert collect_sorted_rows(summary_df) == brute_force.find_repeated_bytes(corpus)


def test_match_requires_full_window_within_one_document(spark):
    text = generate_text(80, 1, ("ka", "lo", "mi", "ren"))[:200]
    corpus = {
        1: text[:150],
        2: text[150:],
        3: f"<{text[:99]}>",
        4: f"[{text[10:110]}]",
        5: text[100:],
    }
    rows = collect_sorted_rows(
        remove_repeated_bytes(documents(spark, corpus)), "doc_id", "spans", "kept"
    )
    assert [row for row in rows if row[1]] == [(4, [(1, 101)], b"[]")]


def test_removes_overlapping_and_distant_repeats_from_long_documents(spark):
    random_text = generate_text(40_000, 2)
    corpus = {1: "ab" * 1_000_000, 2: f"{random_text}|{random_text}"}
    rows = collect_sorted_rows(
        remove_repeated_bytes(documents(spark, corpus)), "doc_id", "kept"
    )
    assert rows == [(1, b"ab"), (2, f"{random_text}|".encode())]
