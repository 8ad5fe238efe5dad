"""Tests that every operator handles nulls, duplicates, conflicting column names and empty input as documented."""

import pytest
from pyspark.sql import functions as F

from pentaframe.llm.decontamination import find_contamination
from pentaframe.llm.jaccard_join import jaccard_components
from pentaframe.llm.language_id import LanguageModel
from pentaframe.llm.licenses import scan_licenses
from pentaframe.llm.piece_coding import encode_pieces
from pentaframe.llm.piece_model import load_piece_model
from pentaframe.llm.quality_ranking import QualityModel
from pentaframe.llm.repetition import apply_repetition_rules
from pentaframe.llm.secret_scan import scan_secrets
from pentaframe.llm.substring_dedup import remove_repeated_passages
from pentaframe.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import create_dataframe


def _run_contamination_check(docs):
    return find_contamination(
        docs,
        create_dataframe(
            docs.sparkSession, "item_id bigint, text string", [(1, "MIT license")]
        ),
    )


def _score_quality(docs):
    labels_df = create_dataframe(
        docs.sparkSession,
        "doc_id bigint, quality int",
        [(1, 1), (2, 1), (5, 0), (7, 0)],
    )
    return QualityModel.fit(docs, labels_df).score(docs)


# Each case is (operator, SQL expression over its output, expected values for doc_id null, 1 and 2).
CASES = {
    "languages": (
        lambda docs: LanguageModel.fit(docs).predict(docs),
        "lang_pred",
        [["xx"] * 2, ["xx"] * 2, ["xx"]],
    ),
    "bytes": (remove_repeated_bytes, "size(spans)", [[0, 0], [0, 0], [1]]),
    "benchmark": (_run_contamination_check, "n_hit", [[2, 2], [2, 2], [2]]),
    "licenses": (scan_licenses, "size(spans)", [[1, 1], [1, 1], [1]]),
    "repetition": (
        apply_repetition_rules,
        "kept",
        [[True, True], [True, True], [True]],
    ),
    "secrets": (scan_secrets, "get(spans, 0).start", [[18, 18], [18, 18], [18]]),
    "passages": (remove_repeated_passages, "size(spans)", [[0, 0], [0, 0], [1]]),
    "quality": (_score_quality, "kept", [[True, True], [True, True], [True]]),
    "similarity": (jaccard_components, "component_id", [[None, None], [1], [1]]),
    "tokens": (
        lambda docs: encode_pieces(docs, load_piece_model(), 0),
        "round_trip",
        [[True] * 2, [True] * 2, [True]],
    ),
}


@pytest.mark.parametrize(("operator", "measure", "expected"), CASES.values(), ids=CASES)
def test_handles_nulls_duplicates_invalid_utf8_and_conflicting_columns(
    spark, operator, measure, expected
):
    # Simulate corruption by replacing the last row's text with invalid UTF-8.
    corrupted_text = F.when(
        F.col("doc_id") == 7, F.unhex(F.lit("FFC32080")).cast("string")
    ).otherwise(F.col("text"))
    docs = with_conflicting_columns(
        create_dataframe(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS).withColumn(
            "text", corrupted_text
        )
    )
    rows = operator(docs).selectExpr("doc_id", measure).collect()
    assert [
        [value for doc_id, value in rows if doc_id == target_id]
        for target_id in (None, 1, 2)
    ] == expected
    assert sorted(doc_id for doc_id, _ in rows if doc_id not in (None, 1, 2)) == [
        3,
        4,
        5,
        7,
    ]


@pytest.mark.parametrize("operator", [case[0] for case in CASES.values()], ids=CASES)
def test_handles_empty_input_and_null_columns(spark, operator):
    assert operator(create_dataframe(spark, DOCUMENT_SCHEMA, [])).collect() == []
    assert [
        row.doc_id
        for row in operator(
            create_dataframe(spark, DOCUMENT_SCHEMA, [{"doc_id": 1}])
        ).collect()
    ] == [1]
