"""Tests for importing external files with column mappings. All records, including malformed ones, are synthetic."""

import pytest

from pentaframe.plans.imports import outside_files_import
from pentaframe.plans.income import zip_income
from pentaframe.plans.questions import question_training_tables
from pentaframe.plans.review_text import review_tokens
from pentaframe.plans.scans import scan_class_balance
from tests.support import collect_sorted_rows, write_files

REVIEW_JSON_LINE = (
    '{"business_id": "b", "date": "2024-01-01", "stars": 4, "text": " Good "}\n'
)
INPUT_FILES = {
    "reviews.json/a": REVIEW_JSON_LINE * 2
    + '{}\n\nexport interrupted\n{"stars": "many"}\n',
    "questions.csv/a b": 'qid,question_text,target\n00ff,"Why\n""so""?",1\n00fe,"",\nexport interrupted\n',
    "questions.csv/c": "target,extra,qid,question_text\n0,x,00fd,\n0,x,00fc,too,long\n",
    "scan_labels.csv": "id,label\n007,1\n",
    "income_areas.csv": "State_Name,City,Zip_Code,Median\nOhio,Elm,1,30.0\nOhio,Elm,1,10\nOhio,Elm,1,30.5\n,,,\n",
}


def test_all_records_are_imported_or_quarantined_and_tables_are_readable_downstream(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    imported_df = outside_files_import(
        spark, write_files(tmp_path, INPUT_FILES), output_dir
    )
    assert collect_sorted_rows(imported_df.drop("record_key")) == [
        ("income", None, None, None, None),
        ("income", None, "Elm", 10, None),
        ("income", None, "Elm", 30, None),
        ("manifest", "007", "1", None, None),
        ("question", "00fd", None, 0, None),
        ("question", "00fe", "", None, None),
        ("question", "00ff", 'Why\n"so"?', 1, None),
        ("review", None, None, None, None),
        *[("review", None, " Good ", 4, "2024-01-01")] * 2,
    ]
    assert len(set(collect_sorted_rows(imported_df, "source", "record_key"))) == 10
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/set_aside"), "source", "reason"
    ) == [
        ("income", "unreadable median"),
        *[("question", "malformed line")] * 2,
        ("review", "malformed line"),
        ("review", "unreadable stars"),
    ]
    counts = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/import_counts"),
        "source",
        "imported",
        "set_aside",
    )
    assert counts == [
        ("income", 3, 1),
        ("manifest", 1, 0),
        ("question", 3, 2),
        ("review", 3, 2),
    ]

    assert (
        review_tokens(spark, output_dir).count() == 3
        and question_training_tables(spark, output_dir).count() == 2
    )
    assert (
        collect_sorted_rows(zip_income(spark, output_dir))[1] == ("Elm", 1, 2, 20)
        and scan_class_balance(spark, output_dir).count() == 1
    )


def test_record_keys_are_independent_of_file_layout_with_custom_mapping(
    spark, tmp_path
):
    def import_keyed_rows(dir_name: str, files: dict[str, str]) -> list:
        input_dir = write_files(tmp_path / dir_name, files)
        imported_df = outside_files_import(
            spark,
            input_dir,
            sources=["question"],
            question_columns=["question_text=Q. 1"],
        )
        return collect_sorted_rows(imported_df, "record_key", "content")

    single_file_rows = import_keyed_rows("one", {"questions.csv": "Q. 1\na\nb\na\n"})
    assert single_file_rows == import_keyed_rows(
        "two", {"questions.csv/1": "Q. 1\nb\na\n", "questions.csv/2": "Q. 1\na\n"}
    )


def test_invalid_column_mapping_raises_descriptive_error(spark, tmp_path):
    input_dir = write_files(tmp_path, INPUT_FILES)
    with pytest.raises(ValueError, match="has no column key, only id, label"):
        outside_files_import(
            spark, input_dir, sources=["manifest"], manifest_columns=["scan_id=key"]
        )
    with pytest.raises(ValueError, match="scan_labels has no column id"):
        outside_files_import(
            spark, input_dir, sources=["manifest"], manifest_columns=["id"]
        )
