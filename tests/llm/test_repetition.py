"""Tests for within-document repetition metrics against a brute-force reference, and for the filtering rules."""

from os.path import commonprefix

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pentaframe.llm.repetition import (
    RepetitionLimits,
    apply_repetition_rules,
    longest_repeat_lengths,
)
from pentaframe.llm.reports import repetition_verdicts
from pentaframe.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.corpora import documents, numbered, read_column
from tests.support import collect_sorted_rows


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("ab", max_size=25), min_size=1, max_size=4))
def test_longest_repeat_lengths_match_brute_force(texts):
    def get_longest_repeat_length(text: str, start: int) -> int:
        return max(
            len(commonprefix([text[start:], text[other:]]))
            for other in range(len(text) + 1)
            if other != start
        )

    expected = [
        get_longest_repeat_length(text, start)
        for text in texts
        for start in range(len(text))
    ]
    assert (
        longest_repeat_lengths(
            Texts.of(pa.array(map(" ".join, texts))).words()
        ).tolist()
        == expected
    )


def test_counts_match_brute_force_and_failing_documents_are_rejected(spark, corpus_dir):
    rows = collect_sorted_rows(repetition_verdicts(spark, corpus_dir))
    assert [row[:7] for row in rows] == brute_force.count_repetitions(
        read_column(corpus_dir)
    )
    assert not any(row[6] and row[7] for row in rows)


def test_keeps_high_quality_documents_meeting_min_word_count(spark, sample_dir):
    labels = read_column(sample_dir, "labels", "quality")
    rows = repetition_verdicts(spark, sample_dir).collect()
    assert all(
        row.kept for row in rows if labels.get(row.doc_id) == 1 and row.n_words >= 50
    )


def test_repeat_fraction_and_length_limits_at_boundaries(spark):
    def make_text_with_repeat(repeat_length: int, n_words: int) -> str:
        return f"{numbered(0, n_words - repeat_length)} {numbered(0, repeat_length)}"

    corpus = {
        1: make_text_with_repeat(20, 100),
        2: make_text_with_repeat(20, 99),
        3: make_text_with_repeat(30, 500),
        4: make_text_with_repeat(31, 500),
    }
    result_df = apply_repetition_rules(
        documents(spark, corpus), RepetitionLimits(max_repeat_words=30)
    )
    expected = [
        (1, 40, 20, True),
        (2, 40, 20, False),
        (3, 60, 30, True),
        (4, 62, 31, False),
    ]
    assert (
        collect_sorted_rows(
            result_df.filter("NOT base_failed"),
            "doc_id",
            "n_covered",
            "longest_repeat",
            "kept",
        )
        == expected
    )
    assert result_df.filter("doc_id = 1").first().spans == [(0, 20), (80, 100)]


def test_detects_overlapping_repeats_in_long_run_of_one_word(spark):
    result_df = apply_repetition_rules(documents(spark, {1: "ha " * 500_000}))
    assert collect_sorted_rows(
        result_df, "n_repeat_words", "longest_repeat", "kept"
    ) == [(500_000, 499_999, False)]
