"""Tests that reports with an equivalent SQL query return the same results as that query."""

import duckdb
import pytest

from pentaframe.llm import reports, reports_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize("job", [reports.repeated_words, reports.near_duplicate_groups])
def test_report_matches_reference_sql(spark, corpus_dir, job):
    report_df = job(spark, corpus_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        sql_result = connection.execute(getattr(reports_sql, job.__name__.upper()))
        assert report_df.columns == [column[0] for column in sql_result.description]
        assert_same_rows(report_df.collect(), sql_result.fetchall())
