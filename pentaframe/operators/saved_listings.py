"""Parsing of listing CSV files saved by older crawls, whose schemas vary between files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaframe.functions.arrays import bind
from pentaframe.functions.csv_text import csv_fields, csv_records

# Maps each listing field to its CSV header.
HEADERS = {
    "address": "Address",
    "building": "Building",
    "price": "Price",
    "beds": "Beds",
    "bathrooms": "Bathrooms",
    "sqft": "Sqrft",
    "href": "href",
}


def _numbered_records(records: Column) -> Column:
    """Return a file's data records, each with its 1-based record number and the parsed header row."""
    return bind(
        csv_fields(F.get(records, 0)),
        lambda header: F.transform(
            F.filter(records, lambda _, index: index > 0),
            lambda text, index: F.struct(
                (index + 1).alias("record_no"),
                text.alias("text"),
                header.alias("header"),
            ),
        ),
    )


def _field_by_header(header: str) -> Column:
    index = F.array_position("header", header).cast("int") - 1
    return F.nullif(F.get("values", index), F.lit(""))


def parse_saved_records(files: DataFrame) -> DataFrame:
    """Parse each file's ``body`` into one row per record, extracting listing fields as strings by header name.

    Empty or missing fields are null. ``rejected_text`` holds the raw record if its field count differs
    from the header's, and is null otherwise.
    """
    records = files.select(
        "file_id", F.inline(bind(csv_records(F.col("body")), _numbered_records))
    )
    is_malformed = F.array_size("values") != F.array_size("header")
    return records.withColumn("values", csv_fields(F.col("text"))).select(
        "file_id",
        "record_no",
        *(_field_by_header(header).alias(name) for name, header in HEADERS.items()),
        F.when(is_malformed, F.col("text")).alias("rejected_text"),
    )
