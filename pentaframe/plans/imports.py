"""Ingestion of external files into the input tables used by other jobs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.sources import folders
from pentaframe.sources.output import OutputFolder
from pentaframe.sources.outside_files import (
    ImportSource,
    read_records,
    with_surrogate_keys,
)
from pentaframe.workspace import checkpoint, run_concurrently

SOURCES = (
    ImportSource("review", "reviews", "review_id"),
    ImportSource("question", "questions", "qid"),
    ImportSource("manifest", "scan_labels", "record_key"),
    ImportSource("income", "income_areas", "area_id"),
)

# Overview column types, and the table columns that populate them for each source.
_OVERVIEW_TYPES = {"content": "string", "amount": "double", "review_date": "string"}
_OVERVIEW_COLUMNS = {
    "review": {"content": "text", "amount": "stars", "review_date": "review_date"},
    "question": {"content": "question_text", "amount": "target"},
    "manifest": {"content": "label"},
    "income": {"content": "city", "amount": "median"},
}


def _build_overview(source: ImportSource, table: DataFrame) -> DataFrame:
    columns = {
        name: F.col(column) for name, column in _OVERVIEW_COLUMNS[source.name].items()
    }
    return table.select(
        F.lit(source.name).alias("source"),
        F.col(source.key).alias("record_key"),
        "source_id",
        *(
            columns.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in _OVERVIEW_TYPES.items()
        ),
    )


def _import_source(
    records: DataFrame, source: ImportSource, output: OutputFolder
) -> DataFrame:
    """Write a source's valid records, rejected records and counts of each, and return the imported table."""
    records = checkpoint(records)
    is_valid = F.col("reason").isNull()
    counts = records.agg(
        F.count_if(is_valid).alias("imported"), F.count_if(~is_valid).alias("set_aside")
    )
    for name, df in {
        "set_aside": records.filter(~is_valid).drop("record"),
        "import_counts": counts,
    }.items():
        output.write_table(df, folders.join(name, f"source={source.name}"))
    keyed_records = with_surrogate_keys(
        records.filter(is_valid).select("record.*"), source.key
    )
    return output.write_table(keyed_records, f"{source.table}.parquet")


def outside_files_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sources: Sequence[str] = tuple(_OVERVIEW_COLUMNS),
    review_columns: Sequence[str] = (
        "business_id",
        "review_date=date",
        "stars",
        "text",
    ),
    question_columns: Sequence[str] = ("source_id=qid", "question_text", "target"),
    manifest_columns: Sequence[str] = ("scan_id=id", "source_id=id", "label"),
    income_columns: Sequence[str] = (
        "state_name=State_Name",
        "city=City",
        "zip_code=Zip_Code",
        "median=Median",
    ),
) -> DataFrame:
    """Import review, question, manifest and income files, mapping their columns and adding surrogate keys.

    Each of the ``sources`` is read from ``<table>.csv`` or ``<table>.json``. Column mappings are given as
    ``column=field``, or as a single name when both match. Writes ``<table>.parquet`` (so the output folder can
    be used as input to other jobs), ``set_aside`` (rejected records with their reasons) and ``import_counts``.
    Returns an overview of all imported records.
    """
    columns = dict(
        zip(
            _OVERVIEW_COLUMNS,
            (review_columns, question_columns, manifest_columns, income_columns),
        )
    )
    if not sources or not set(sources) <= set(columns):
        raise ValueError(f"The sources must be among {', '.join(columns)}")
    output = OutputFolder(spark, output_dir)

    def load_source(source: ImportSource) -> DataFrame:
        mapping = {
            spec.partition("=")[0]: spec.partition("=")[2] or spec
            for spec in columns[source.name]
        }
        return _build_overview(
            source,
            _import_source(
                read_records(spark, input_dir, source, mapping), source, output
            ),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, load_source, [source for source in SOURCES if source.name in sources]
        ),
    )


JOBS = (outside_files_import,)
