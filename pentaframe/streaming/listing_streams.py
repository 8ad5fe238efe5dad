"""Streaming extraction of listings from crawled pages."""

from pyspark.sql import DataFrame, SparkSession

from pentaframe.operators.listings import LISTING_FIELDS, extract_valid_listings
from pentaframe.sources.output import OutputFolder
from pentaframe.streaming.runner import FILES_PER_BATCH, append_stream, read_stream


def listing_stream_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append each distinct valid listing once to ``new_listings`` as ``listing_pages.parquet`` grows."""
    pages = read_stream(spark, input_dir, "listing_pages", "parquet", files_per_batch)
    unique_listings = (
        extract_valid_listings(pages).select(*LISTING_FIELDS).dropDuplicates()
    )
    return append_stream(
        unique_listings, OutputFolder(spark, output_dir), "new_listings", interval
    )


JOBS = (listing_stream_table,)
