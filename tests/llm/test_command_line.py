"""Tests for the command-line interface of the corpus jobs."""

import runpy
import sys

from tests.llm.corpora import make_edge_case_corpus


def test_writes_report_to_directory_named_after_job(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        sys,
        "argv",
        ["", "repetition_verdicts", "--input", awkward_dir, "--output", str(tmp_path)],
    )
    runpy.run_module("pentaframe.llm", run_name="__main__")
    assert spark.read.parquet(f"{tmp_path}/repetition_verdicts").count() == len(
        make_edge_case_corpus()
    )
