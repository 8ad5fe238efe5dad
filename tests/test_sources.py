"""Tests that readers and writers preserve data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pentaframe.sources.catalog import SCHEMAS, read_landed, read_table
from pentaframe.sources.csv_files import (
    MULTI_LINE_SETTING,
    read_csv,
    read_csv_strings,
    write_csv,
)
from pentaframe.sources.keyed_table import KeyedTable, VersionedTable
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import settings
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
    write_files,
)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "#x",
        "\\N",
        "a,b",
        "\0",
    ]
    df = create_dataframe(
        spark,
        "a string, n int, b string",
        [(text, i, text) for i, text in enumerate(texts)],
    )
    write_csv(df, str(tmp_path / "t"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "t"), "a string, n int, b string")
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    "table",
    ["income_areas", "businesses", "reviews", "questions", "geocodes", "scan_labels"],
)
def test_tables_round_trip_through_csv_and_json(spark, odd_dir, tmp_path, table):
    source_df = read_table(spark, odd_dir, table)
    write_csv(source_df, str(tmp_path / "csv" / f"{table}.csv"))
    source_df.write.json(str(tmp_path / "json" / f"{table}.json"))
    for file_format in ("csv", "json"):
        reloaded_df = read_table(spark, str(tmp_path / file_format), table)
        assert reloaded_df.schema == StructType.fromDDL(SCHEMAS[table])
        assert_same_rows(reloaded_df.collect(), source_df.collect())


def test_reads_csv_with_explicit_all_string_or_inferred_schema(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_bytes(b'Id,Extra,Median\r\n007,"a,""b""",1.5\r\n8,x,\r\n')
    assert collect_sorted_rows(read_csv(spark, str(path), "median double, id int")) == [
        (None, 8),
        (1.5, 7),
    ]
    assert collect_sorted_rows(read_csv_strings(spark, str(path))) == [
        ("007", 'a,"b"', "1.5"),
        ("8", "x", None),
    ]
    assert read_csv(spark, str(path)).dtypes == [
        ("Id", "int"),
        ("Extra", "string"),
        ("Median", "double"),
    ]


def test_read_csv_handles_varying_column_order_and_float_formatted_integers(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path, {"1.csv": "a,b\n30.0,x\n", "2 b.csv": "b,c,a\ny,,-4\n", "3.csv": ""}
    )
    assert collect_sorted_rows(read_csv(spark, input_dir, "a int, b string")) == [
        (-4, "y"),
        (30, "x"),
    ]


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "scan_labels.csv": "scan_id,label\n"
            + "".join(f"{n},1\n" for n in range(900))
        },
    )
    with settings(
        spark,
        {MULTI_LINE_SETTING: "false", "spark.sql.files.maxPartitionBytes": "1000"},
    ):
        labels = read_table(spark, input_dir, "scan_labels")
        assert labels.rdd.getNumPartitions() > 3 and len(set(labels.collect())) == 900


# Synthetic malformed inputs.
@pytest.mark.parametrize(
    ("name", "content", "message"),
    [
        (
            "questions.csv",
            "qid,question_text,target\n00ff,Why?,1\n",
            "Cannot read qid as bigint: 00ff",
        ),
        ("questions.csv", "question_text,target\nWhy?,1\n", "has no column qid"),
        (
            "questions.csv",
            "qid,question_text,target\n,Why?,1\n",
            "A row of questions has no qid",
        ),
        ("scan_labels.csv", "scan_id,label\nexport interrupted\n", "(?i)malformed"),
        ("reviews.json", '{"text": "Good"}\n', "A row of reviews has no review_id"),
        ("reviews.json", '{"review_id": 1}\nexport interrupted\n', "(?i)malformed"),
        ("reviews.json", '{"review_id": 1, "stars": "many"}\n', "(?i)malformed"),
    ],
)
def test_malformed_input_raises_descriptive_error(
    spark, tmp_path, name, content, message
):
    with pytest.raises(Exception, match=message):
        read_table(
            spark, write_files(tmp_path, {name: content}), name.split(".")[0]
        ).collect()


def test_input_directories_are_searched_in_order(spark, odd_dir, empty_dir, tmp_path):
    assert read_table(spark, f"{tmp_path},{empty_dir},{odd_dir}", "reviews").isEmpty()
    with pytest.raises(
        FileNotFoundError, match="reviews.parquet, reviews.csv, reviews.json"
    ):
        read_table(spark, str(tmp_path), "reviews")


def test_text_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines = [f'"word{i} 1' for i in range(600)]
    table_dir = tmp_path / "word_vector_lines.txt"
    table_dir.mkdir()
    (table_dir / "a").write_text("\n".join(lines[:100]))
    (table_dir / "b").write_text("\n".join(lines[100:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert collect_sorted_rows(
            read_table(spark, str(tmp_path), "word_vector_lines")
        ) == list(enumerate(lines))


def test_reads_landed_files_from_feed_directory(spark, tmp_path):
    for name, body in {
        "history/run2_17.csv": "a\r\né",
        "history/latest.csv": "b",
        "tip/tip_3.json": "c",
    }.items():
        path = tmp_path / "landed_files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode())
    ids = {
        body: file_id
        for file_id, body in read_landed(spark, str(tmp_path), "history").collect()
    }
    assert (
        ids.keys() == {"a\r\né", "b"} and ids["a\r\né"] == 17 and ids["b"] is not None
    )


def test_rerun_overwrites_only_its_own_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    output = OutputFolder(spark, str(tmp_path))
    output.write_table(spark.range(5), "t")
    assert output.write_table(spark.range(2), "t").count() == 2
    with pytest.raises(FileExistsError):
        output.write_table(spark.range(2), "notes.txt")
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_versioned_table_ignores_uncommitted_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in (0, 1):
        table.write(spark.range(version, version + 1), version)
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert (table.next_version(), collect_sorted_rows(table.read())) == (1, [(0, 0)])


def test_keyed_table_upserts_are_idempotent_across_compactions(spark, tmp_path):
    schema = "k string, v int"
    table = KeyedTable(spark, str(tmp_path), schema, ["k"], merge_every=2)
    expected = {}
    assert table.read().isEmpty()
    for version, changes in enumerate(
        [{"a": 1, None: 2}, {"b": 3}, {"a": None}, {}, {None: 4}]
    ):
        assert dict(table.read(before=version).collect()) == expected
        for _ in range(2):
            table.upsert(
                create_dataframe(spark, schema, list(changes.items())), version
            )
        expected |= changes
    assert dict(table.read().collect()) == expected
    assert collect_sorted_rows(
        table.read(matching=create_dataframe(spark, "k string", [(None,), ("z",)]))
    ) == [(None, 4)]
    assert all("version=4" in path for path in table.read().inputFiles())


def test_keyed_table_compacts_in_tiers_and_purges_tombstones(spark, tmp_path):
    schema = "k int, v int"
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["k"],
        merge_every=2,
        is_deleted=F.col("v").isNull(),
    )
    for version in range(9):
        table.upsert(
            create_dataframe(
                spark, schema, [(0, None) if version == 5 else (version, 1)]
            ),
            version,
        )
    assert [key for key, _ in collect_sorted_rows(table.read(before=8))] == [
        1,
        2,
        3,
        4,
        6,
        7,
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/version=6")) == [
        (0, None),
        (6, 1),
    ]
    assert [
        key
        for key, _ in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/version=8"))
    ] == [1, 2, 3, 4, 6, 7, 8]
