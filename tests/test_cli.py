"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from pentaframe.cli import all_jobs, main


def test_report_is_written_under_its_name_and_printed(spark, odd_dir, tmp_path, capsys):
    main(
        [
            "cutoff_comparison",
            "--input",
            odd_dir,
            "--output",
            str(tmp_path),
            "--cutoffs",
            "0.2",
            "0.7",
            "--show",
            "1",
        ]
    )
    assert {
        row.cutoff
        for row in spark.read.parquet(f"{tmp_path}/cutoff_comparison").collect()
    } == {0.2, 0.7}
    assert "recall_score" in capsys.readouterr().out


def test_job_writes_its_output_tables(spark, odd_dir, tmp_path):
    main(
        [
            "income_city_report",
            "--input",
            odd_dir,
            "--output",
            str(tmp_path),
            "--extremes",
            "2",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/city_income")
        .filter("richest_rank IS NOT NULL")
        .count()
        == 2
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []
