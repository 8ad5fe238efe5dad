"""Input table schemas, path resolution and readers."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.sources import folders
from pentaframe.sources.csv_files import read_csv
from pentaframe.sources.raw_files import (
    read_landed_files,
    read_numbered_lines,
    read_scan_files,
)

SCHEMAS = {
    "income_areas": "area_id bigint, state_name string, city string, zip_code int, median int",
    "businesses": (
        "business_id string, business_name string, address string, city string, state string, "
        "latitude double, longitude double, stars double, categories string"
    ),
    "reviews": "review_id bigint, business_id string, review_date string, stars double, text string",
    "questions": "qid bigint, question_text string, target int",
    "word_vector_lines": "line_no bigint, line string",
    "listing_pages": (
        "page_id bigint, url string, kind string, area string, fetched_at timestamp_ntz, "
        "http_status int, html string"
    ),
    "geocodes": "lookup_id bigint, input_string string, latitude double, longitude double",
    "scan_labels": "scan_id string, label string",
    "scan_files": "file_name string, height int, width int, channels int, pixels binary",
    "game_steps": (
        "episode_id bigint, step int, setup_id bigint, logged_at timestamp_ntz, player array<int>, "
        "monsters array<array<int>>, diamonds array<array<int>>, walls array<array<int>>, "
        "possible_actions array<int>, reward int, end_game boolean, action_taken int, "
        "q_online array<float>, q_target array<float>"
    ),
    "model_outputs": (
        "run_id bigint, example_id bigint, label int, score double, predicted int, scored_at timestamp_ntz"
    ),
    "landed_files": "file_id bigint, folder string, file_name string, body string",
}

# Primary key columns per table. Jobs merge rows with equal keys, so null keys must be rejected.
KEYS = {
    "reviews": ("review_id",),
    "questions": ("qid",),
    "word_vector_lines": ("line_no",),
    "listing_pages": ("page_id",),
    "geocodes": ("lookup_id",),
    "scan_labels": ("scan_id",),
    "scan_files": ("file_name",),
    "game_steps": ("episode_id", "step"),
    "model_outputs": ("run_id", "example_id"),
    "landed_files": ("file_id",),
}

# Readers for tables that can also be loaded from raw files, keyed by path suffix.
_RAW_READERS = {
    "word_vector_lines": {".txt": read_numbered_lines},
    "scan_files": {"": read_scan_files},
    "landed_files": {"": read_landed_files},
}


def find_input(
    spark: SparkSession, input_dir: str, file_names: Collection[str]
) -> tuple[str, str]:
    """Return the name and path of the first of ``file_names`` that exists in the input folder.

    ``input_dir`` may be a comma-separated list of folders, which are searched in order.
    """
    for folder in str(input_dir).split(","):
        for file_name in file_names:
            path = folders.join(folder, file_name)
            if folders.exists(spark, path):
                return file_name, path
    raise FileNotFoundError(f"{input_dir} holds none of {', '.join(file_names)}")


def require_non_null_keys(df: DataFrame, table: str) -> DataFrame:
    """Wrap the key columns so that evaluating a null key fails the job with a clear message."""

    def require_non_null(key: str) -> Column:
        message = f"A row of {table} has no {key}; outside_files_import gives keys to records that lack them"
        return F.coalesce(key, F.raise_error(message))

    return df.withColumns({key: require_non_null(key) for key in KEYS.get(table, ())})


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table from ``<name>.parquet``, ``<name>.csv``, ``<name>.json`` or its raw files.

    Each may be a file or a folder; the first that exists is used. The schema is never inferred and bad
    records are never skipped: a malformed line, an unparseable value or a null key fails the job.
    """
    schema = SCHEMAS[name]
    readers = {
        ".parquet": lambda session, path: session.read.schema(schema).parquet(path),
        ".csv": lambda session, path: read_csv(session, path, schema),
        ".json": lambda session, path: session.read.schema(schema).json(
            path, mode="FAILFAST"
        ),
        **_RAW_READERS.get(name, {}),
    }
    file_name, path = find_input(
        spark, input_dir, [name + suffix for suffix in readers]
    )
    return require_non_null_keys(
        readers[file_name.removeprefix(name)](spark, path), name
    )


def read_landed(spark: SparkSession, input_dir: str, folder: str) -> DataFrame:
    """Read ``file_id`` and ``body`` for the small files in one landing folder."""
    files = read_table(spark, input_dir, "landed_files")
    return files.filter(F.col("folder") == folder).select("file_id", "body")
