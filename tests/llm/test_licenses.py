"""Tests for license name detection against a brute-force reference, and for fuzzy notice matching."""

import re

from pentaframe.llm.license_templates import LICENSE_NOTICES
from pentaframe.llm.licenses import license_spans, scan_licenses
from pentaframe.llm.reports import document_licenses
from tests.llm import brute_force
from tests.llm.corpora import documents, numbered, generate_text, read_column
from tests.support import collect_sorted_rows


def test_base_labels_match_brute_force_and_are_subset_of_labels(spark, corpus_dir):
    rows = collect_sorted_rows(document_licenses(spark, corpus_dir))
    assert [row[:6] for row in rows] == brute_force.detect_licenses(
        read_column(corpus_dir)
    )
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and (
            score > 0
        ) == bool(labels)


def test_detects_every_notice_at_correct_offset(spark):
    corpus = {
        doc_id: f"{generate_text(9, 1)}\n# {notice.upper()}"
        for doc_id, (_, notice) in enumerate(LICENSE_NOTICES)
    }
    matches = collect_sorted_rows(
        license_spans(documents(spark, corpus)),
        "doc_id",
        "label",
        "start",
        "similarity",
    )
    assert {
        (doc_id, label, 9, 1.0) for doc_id, (label, _) in enumerate(LICENSE_NOTICES)
    } <= set(matches)


def test_merges_nearby_diagonals_and_ignores_partial_or_reordered_notices(spark):
    first_half = numbered(0, 10)
    second_half = numbered(10, 20)
    corpus = {
        1: f"{first_half} five added words stand here {second_half}",
        2: f"x {numbered(0, 9)} {numbered(11, 20)}",
        3: f"{first_half} {second_half} {first_half} {second_half}",
        4: first_half,
        5: f"{second_half} {first_half}",
        6: f"{first_half} {generate_text(30, 1)} {second_half}",
    }
    spans_df = license_spans(
        documents(spark, corpus), notices=[("made-up", numbered(0, 20))]
    )
    expected = [(1, 0, 25, 0.8), (2, 1, 19, 0.9), (3, 0, 20, 1.0), (3, 20, 40, 1.0)]
    assert (
        collect_sorted_rows(spans_df, "doc_id", "start", "stop", "similarity")
        == expected
    )


def test_finds_all_matches_in_long_document(spark):
    (row,) = scan_licenses(
        documents(spark, {1: "word " * 300_000 + "MIT license " * 20_000})
    ).collect()
    assert row.n_words == 340_000 and [span.start for span in row.spans] == list(
        range(300_000, 340_000, 2)
    )


def test_plan_has_no_python_udfs_and_does_not_shuffle_text(spark, awkward_dir, capsys):
    document_licenses(spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|NestedLoop", plan)
    assert not re.search(r"\) Exchange\nInput.*\b(text|words)#", plan)
