"""Ingest external files, which may have different column names, string or missing IDs, and malformed lines."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pentaframe.functions.json_text import parse_object
from pentaframe.functions.typed_text import is_malformed, parse_value
from pentaframe.operators.ordering import with_row_index
from pentaframe.sources.catalog import SCHEMAS, find_input
from pentaframe.sources.csv_files import MALFORMED_COLUMN, read_csv_columns
from pentaframe.sources.raw_files import read_lines


class ImportSource(NamedTuple):
    """An external file source, its target table, and that table's surrogate key column."""

    name: str
    table: str
    key: str

    def fields(self) -> StructType:
        """Return the import schema: the table's non-key columns, plus ``source_id`` for the record's original ID."""
        schema = StructType.fromDDL(f"{SCHEMAS[self.table]}, source_id string")
        return StructType([field for field in schema if field.name != self.key])


def _read_string_fields(
    spark: SparkSession, input_dir: str, table: str, field_names: list[str]
) -> DataFrame:
    """Read the given fields as strings, keeping the raw text of malformed records."""
    file_name, path = find_input(spark, input_dir, [f"{table}.csv", f"{table}.json"])
    if file_name.endswith(".csv"):
        return read_csv_columns(spark, path, field_names, keep_malformed=True)
    record = parse_object(
        F.col("line"), ", ".join(f"`{name}` string" for name in field_names)
    )
    parsed = (
        read_lines(spark, path)
        .filter(F.col("line").rlike(r"\S"))
        .withColumn("record", record)
    )
    return parsed.select(
        "record.*",
        F.when(F.col("record").isNull(), F.col("line")).alias(MALFORMED_COLUMN),
    )


def read_records(
    spark: SparkSession,
    input_dir: str,
    source: ImportSource,
    mapping: Mapping[str, str],
) -> DataFrame:
    """Read ``<table>.csv`` or ``<table>.json`` as rows with a typed ``record`` and any rejection ``reason``.

    ``mapping`` maps target columns to source fields; unmapped columns are null. Rejected records
    keep their raw ``text``.
    """
    schema = source.fields()
    if unknown := sorted(set(mapping) - set(schema.names)):
        raise ValueError(
            f"{source.table} has no column {', '.join(unknown)}, only {', '.join(schema.names)}"
        )
    raw_df = _read_string_fields(
        spark, input_dir, source.table, sorted(set(mapping.values()))
    )
    raw_columns = {name: F.lit(None).cast("string") for name in schema.names}
    raw_columns |= {name: F.col(f"`{field}`") for name, field in mapping.items()}
    reason = F.coalesce(
        F.when(F.col(MALFORMED_COLUMN).isNotNull(), "malformed line"),
        *(
            F.when(
                is_malformed(raw_columns[name], schema[name].dataType),
                f"unreadable {name}",
            )
            for name in mapping
        ),
    )
    text = F.coalesce(
        MALFORMED_COLUMN,
        F.to_json(F.struct(*(raw_columns[name].alias(name) for name in mapping))),
    )
    record = F.struct(
        *(
            parse_value(raw_columns[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )
    return raw_df.select(
        record.alias("record"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), text).alias("text"),
    )


def with_surrogate_keys(records: DataFrame, key: str) -> DataFrame:
    """Assign surrogate keys to materialized records by content, independent of file names and splits.

    Duplicates get distinct keys in arbitrary order. The tiebreaker spreads them across tasks to avoid skew.
    """
    with_tiebreaker = records.withColumn("_origin", F.monotonically_increasing_id())
    sort_keys = [F.xxhash64(*records.columns), *records.columns, "_origin"]
    return with_row_index(with_tiebreaker, sort_keys, key).select(key, *records.columns)
