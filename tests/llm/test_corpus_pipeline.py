"""Tests for the output of each corpus pipeline stage. The credential used here is fake."""

import pytest

import corpus_pipeline
from pentaframe.llm.piece_coding import decode_pieces
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    BENCHMARK_ITEMS,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_dataframe, collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_removes_injected_defects_and_preserves_clean_documents(
    spark, tmp_path, piece_model
):
    clean = {doc_id: generate_text(60 + 25 * doc_id, doc_id) for doc_id in range(40)}
    low_quality = {
        doc_id: generate_text(60 + 25 * (doc_id % 40), doc_id).replace(" ", "$$$ ")
        for doc_id in range(40, 80)
    }
    duplicates = {80: clean[3], 81: f"{clean[9]} and more"}
    contaminated = {
        82: f"{generate_text(90, 82)} {BENCHMARK_ITEMS[2]}",
        83: f"{generate_text(900, 83)} token=made-up-4711-zq {BENCHMARK_ITEMS[2]}",
    }
    labels = dict.fromkeys(clean, 1) | dict.fromkeys(low_quality, 0)
    input_dir = write_corpus(
        tmp_path,
        clean | low_quality | duplicates | contaminated,
        BENCHMARK_ITEMS,
        labels,
    )

    tokens = corpus_pipeline.run(spark, input_dir, f"{input_dir}/out")
    stage_outputs = [
        spark.read.parquet(f"{input_dir}/out/{name}") for name in list(STAGES)[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_outputs
    )
    remaining_injected_ids = [
        {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")} - set(clean)
        for df in stage_outputs
    ]
    assert remaining_injected_ids == [{80, 81, 82, 83}, {82, 83}, {83}, {83}]
    assert dict(collect_sorted_rows(decode_pieces(tokens, piece_model))) == clean | {
        83: f"{generate_text(900, 83)} token=<SECRET> "
    }


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("tables"), {}, BENCHMARK_ITEMS, {1: 1, 2: 1, 5: 0, 7: 0}
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_classifier", [None, None, 1, 1, 2, 8]),
        ("near_duplicates", [None, None, 1, 3, 4, 5, 7, 8]),
        *((name, [None, None, 1, 1, 2, 3, 4, 5, 7, 8]) for name in list(STAGES)[2:]),
    ],
)
def test_stage_handles_nulls_duplicates_long_text_and_conflicting_columns(
    spark, tables, name, expected
):
    long_row = {"doc_id": 8, "text": generate_text(100_000, 8)}
    docs = with_conflicting_columns(
        create_dataframe(spark, DOCUMENT_SCHEMA, [*EDGE_CASE_ROWS, long_row])
    )
    result = STAGES[name](spark, docs, tables)
    rows = result.collect()
    assert (
        sorted((row.doc_id for row in rows), key=lambda doc_id: doc_id or 0) == expected
    )
    if name != "sentencepiece":
        assert result.dtypes == docs.dtypes and all(
            set(row[5:]) == {"mine"} for row in rows
        )


def test_empty_corpus_produces_empty_output(spark, tables):
    assert corpus_pipeline.run(spark, tables).collect() == []
