"""Helpers for building small test tables and comparing results with reference SQL."""

import json
import math
import random
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pentaframe.sources.catalog import SCHEMAS
from pentaframe.workspace import settings


def create_arrow_table(schema: str, rows: list[dict | tuple]) -> pa.Table:
    """Create an Arrow table from a DDL schema and rows. Columns missing from a dict row are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(
    spark: SparkSession, schema: str, rows: list[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_tables(data_dir: Path, **tables: list[dict | tuple]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(data_dir: Path, files: dict[str, str]) -> str:
    """Write the text files to ``data_dir`` and return the directory path."""
    for name, content in files.items():
        (data_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / name).write_text(content)
    return str(data_dir)


@contextmanager
def another_cluster(spark: SparkSession) -> Iterator[None]:
    """Simulate a different cluster by overriding default parallelism, shuffle partitions and Arrow batch size."""
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "77",
    }
    with settings(spark, overrides), patch.object(
        SparkContext, "defaultParallelism", 19
    ):
        yield


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def split_rows_randomly(rows: list, n_splits: int) -> list[list]:
    """Shuffle the rows with a fixed seed and split them into ``n_splits`` lists."""
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[i::n_splits] for i in range(n_splits)]


def write_batch_file(
    data_dir: Path, table_dir_name: str, rows: list[dict | tuple]
) -> None:
    """Add one whole file of rows to a table's folder, such as ``reviews.json``."""
    table_name, file_format = table_dir_name.split(".")
    table_dir = data_dir / table_dir_name
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = data_dir / "draft"
    arrow_table = create_arrow_table(SCHEMAS[table_name], rows)
    if file_format == "parquet":
        pq.write_table(arrow_table, staging_path)
    else:
        staging_path.write_text(
            "".join(json.dumps(row) + "\n" for row in arrow_table.to_pylist())
        )
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}")


def evaluate(spark: SparkSession, expression: Column, schema: str, rows: list) -> list:
    """Evaluate the expression for each row, preserving order. Single-column rows may be passed as plain values."""
    rows = [row if isinstance(row, (tuple, dict)) else (row,) for row in rows]
    return [
        value
        for (value,) in create_dataframe(spark, schema, rows)
        .select(expression)
        .collect()
    ]


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares non-float values first, so rounding errors do not affect the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows in any order, comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{tuple(left)} != {tuple(right)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
