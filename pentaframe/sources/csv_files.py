"""Read and write CSV files with a header in the spreadsheet and pandas dialect, which doubles embedded quotes.

Values round-trip unchanged: whitespace is preserved, null is written as an empty field and the empty
string as a pair of quotes.
"""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pentaframe.functions.typed_text import parse_or_fail

# Multiline parsing makes files unsplittable (one task each). Disable it for huge files with no multiline fields.
MULTI_LINE_SETTING = "spark.pentaframe.csvMultiLine"

# Corrupt record column: holds the raw text of a record that does not match its file's header.
MALFORMED_COLUMN = "_malformed"

# An empty field is null regardless of nullValue. Override the default, which also reads "" as null.
_UNUSED_NULL_MARKER = "\uffff\ufffe"


def _build_csv_reader(spark: SparkSession, **options: str | bool) -> DataFrameReader:
    dialect = {
        "header": True,
        "escape": '"',
        "multiLine": spark.conf.get(MULTI_LINE_SETTING, "true"),
        "enforceSchema": False,
        "nullValue": _UNUSED_NULL_MARKER,
        "mode": "FAILFAST",
        # Column pruning prevents the parser from detecting records with the wrong number of fields.
        "columnPruning": False,
    }
    return spark.read.options(**{**dialect, **options})


def read_csv_strings(
    spark: SparkSession, path: str, **options: str | bool
) -> DataFrame:
    """Read files that share a header with all columns as strings, preserving leading zeros in IDs.

    Extra options, such as ``sep``, are passed to Spark's CSV reader.
    """
    return _build_csv_reader(spark, **options).csv(path)


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the files under a path by header line, reading only the first split of each."""
    lines = spark.read.text(path)
    if len(lines.inputFiles()) < 2:
        return [[path]]
    first_splits = lines.where(F.col("_metadata.file_block_start") == 0).select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    headers = first_splits.groupBy("file_path").agg(
        F.min_by(F.xxhash64("value"), "place").alias("header")
    )
    groups = headers.groupBy("header").agg(F.collect_list("file_path")).collect()
    return [sorted(map(unquote, files)) for _, files in sorted(groups)] or [[path]]


def read_csv_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    keep_malformed: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read the given columns as strings, regardless of each file's column order.

    A record with more or fewer fields than its header fails the job. With ``keep_malformed``, its raw
    text is stored in :data:`MALFORMED_COLUMN` instead.
    """

    def read_file_group(files: list[str]) -> DataFrame:
        header = _build_csv_reader(spark, **options).csv(files[0]).schema
        if missing := [
            name for name in columns if name.lower() not in map(str.lower, header.names)
        ]:
            raise ValueError(
                f"{files[0]} has no column {', '.join(missing)}, only {', '.join(header.names)}"
            )
        quoted_columns = [f"`{name}`" for name in columns]
        if not keep_malformed:
            return (
                _build_csv_reader(spark, **options)
                .csv(files, header)
                .select(quoted_columns)
            )
        permissive_reader = _build_csv_reader(spark, **options).options(
            mode="PERMISSIVE", columnNameOfCorruptRecord=MALFORMED_COLUMN
        )
        return permissive_reader.csv(
            files, header.add(MALFORMED_COLUMN, "string")
        ).select(*quoted_columns, MALFORMED_COLUMN)

    return reduce(
        DataFrame.union, map(read_file_group, _group_files_by_header(spark, path))
    )


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, **options: str | bool
) -> DataFrame:
    """Read the columns in ``schema``, matching them by name. An unparseable value fails the job.

    Without a schema, all columns are read and their types inferred, at the cost of a second pass.
    """
    if schema is None:
        return read_csv_strings(spark, path, inferSchema=True, **options)
    fields = StructType.fromDDL(schema)
    raw_df = read_csv_columns(spark, path, fields.names, **options)
    return raw_df.select([parse_or_fail(F.col(field.name), field) for field in fields])


def write_csv(
    df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists"
) -> None:
    """Write a folder of CSV files, each with a header."""
    df.write.csv(
        path,
        mode=mode,
        sep=sep,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
