"""Jobs that parse crawled property pages into a cleaned, geocoded table of homes for sale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.functions.listing_fields import clean_address
from pentaframe.functions.numbers import parse_digits
from pentaframe.operators import listings
from pentaframe.operators.geo import UTM_COLUMNS, attach_coordinates, project_utm
from pentaframe.operators.joins import broadcast_if_small
from pentaframe.operators.listing_history import (
    DETAIL_FIELDS,
    HOME_SCHEMA,
    build_market_report,
    merge_homes,
    summarize_homes,
)
from pentaframe.operators.saved_listings import parse_saved_records
from pentaframe.sources.catalog import read_landed, read_table
from pentaframe.sources.keyed_table import KeyedTable
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import checkpoint, ensure_min_partitions


def _read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, input_dir, "listing_pages"))


def search_url_grid(
    spark: SparkSession, input_dir: str, *, pages: Sequence[int] = (8, 9, 10)
) -> DataFrame:
    """List the search URLs for each area and flag those already fetched, so a crawl can resume."""
    stored_pages = read_table(spark, input_dir, "listing_pages")
    areas = (
        listings.filter_search_pages(stored_pages).select("area").dropna().distinct()
    )
    return listings.with_fetch_status(
        listings.build_page_url_grid(areas, pages), stored_pages
    )


def listing_card_screening(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split search pages into listing cards and flag foreclosures, auctions and cards with no price."""
    return listings.classify_cards(_read_pages(spark, input_dir)).select(
        "page_id", "card_no", "verdict"
    )


def _read_listing_cards(spark: SparkSession, input_dir: str, *fields: str) -> DataFrame:
    return listings.extract_listings(_read_pages(spark, input_dir)).select(
        "page_id", "card_no", *fields
    )


def listing_card_offers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the asking price and the building type from each standard sale card."""
    return _read_listing_cards(spark, input_dir, "price", "building")


def listing_card_rooms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract bedrooms, bathrooms and floor area from each standard sale card."""
    return _read_listing_cards(spark, input_dir, "beds", "bathrooms", "sqft")


def listing_card_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the address and link from each standard sale card, and add a cleaned address for geocoding."""
    cards = _read_listing_cards(spark, input_dir, "address", "href")
    return cards.withColumn("input_string", clean_address(F.col("address")))


def detail_page_fees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each home's monthly HOA fee from its latest stored detail page."""
    return listings.extract_monthly_fees(_read_pages(spark, input_dir))


def listing_duplicate_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count crawled cards and distinct listings per search area."""
    return listings.count_duplicates(_read_pages(spark, input_dir))


def listing_table_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the deduplicated table of houses and condos for sale, with ``hoa`` set to 0. Writes ``listings``."""
    table = listings.build_listing_table(_read_pages(spark, input_dir)).withColumn(
        "hoa", F.lit(0).cast("bigint")
    )
    return OutputFolder(spark, output_dir).write_table(table, "listings")


def listing_lookup_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the detail pages and geocodes still missing for listings, to avoid duplicate requests."""
    distinct_listings = (
        listings.extract_valid_listings(_read_pages(spark, input_dir))
        .select(*listings.LISTING_FIELDS)
        .distinct()
    )
    pages, geocodes = (
        read_table(spark, input_dir, name) for name in ("listing_pages", "geocodes")
    )
    return listings.find_missing_lookups(distinct_listings, pages, geocodes)


def _with_fee_and_coordinates(
    spark: SparkSession, input_dir: str, homes: DataFrame
) -> DataFrame:
    with_fees = listings.attach_fees(homes, _read_pages(spark, input_dir))
    return attach_coordinates(with_fees, read_table(spark, input_dir, "geocodes"))


def listing_map_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build listings from stored pages and add fees, geocodes and UTM coordinates. Writes ``listing_map.csv``."""
    table = listings.build_listing_table(_read_pages(spark, input_dir))
    geocoded = checkpoint(
        project_utm(_with_fee_and_coordinates(spark, input_dir, table))
    )
    OutputFolder(spark, output_dir).write_csv(
        geocoded.drop("row_index"), "listing_map.csv"
    )
    return geocoded.drop("building", "beds", "bathrooms", "sqft")


def geocode_utm_points(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project every geocoded address to UTM coordinates. Writes ``utm_points``."""
    points = project_utm(read_table(spark, input_dir, "geocodes"))
    return (
        OutputFolder(spark, output_dir)
        .write_table(points, "utm_points")
        .select("lookup_id", *UTM_COLUMNS)
    )


def _load_valid_saved_records(
    spark: SparkSession, input_dir: str, output: OutputFolder
) -> DataFrame:
    """Return saved records whose field count matches their header; write the rest to ``rejected_records``."""
    records = checkpoint(
        parse_saved_records(
            ensure_min_partitions(read_landed(spark, input_dir, "listings"))
        )
    )
    is_valid = F.col("rejected_text").isNull()
    rejected = records.filter(~is_valid).select("file_id", "record_no", "rejected_text")
    output.write_table(rejected, "rejected_records")
    return records.filter(is_valid).drop("rejected_text")


def saved_listings_union(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine saved listing CSV files into one deduplicated table with a row index.

    Writes ``saved_listings``. Records with the wrong field count go to ``rejected_records``.
    """
    output = OutputFolder(spark, output_dir)
    records = _load_valid_saved_records(spark, input_dir, output)
    return output.write_table(
        listings.deduplicate_and_index(records, ["file_id", "record_no"]),
        "saved_listings",
    )


def saved_listings_enrich(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the monthly fee, the cleaned address and coordinates to every saved listing record.

    Writes ``enriched_listings.csv``. Records with the wrong field count go to ``rejected_records``.
    """
    output = OutputFolder(spark, output_dir)
    records = _load_valid_saved_records(spark, input_dir, output).withColumn(
        "price", parse_digits(F.col("price"))
    )
    enriched = checkpoint(_with_fee_and_coordinates(spark, input_dir, records))
    output.write_csv(enriched.drop("file_id", "record_no"), "enriched_listings.csv")
    return enriched.select(
        "file_id",
        "record_no",
        "address",
        "href",
        "price",
        "hoa",
        "input_string",
        "latitude",
        "longitude",
    )


def upsert_listings(pages: DataFrame, output: OutputFolder) -> DataFrame:
    """Upsert listings from a batch of pages and return the table of each home's latest listing.

    Only homes on unprocessed pages are written to ``homes``. The page IDs are written to
    ``applied_pages`` last, which commits the update, so a batch that is redelivered or retried
    after an interruption is applied exactly once.
    """
    spark = pages.sparkSession
    homes = KeyedTable(spark, output.claim("homes"), HOME_SCHEMA, ["href"])
    applied_pages = KeyedTable(
        spark, output.claim("applied_pages"), "page_id bigint", ["page_id"]
    )
    version = applied_pages.next_version()

    batch_page_ids = listings.filter_search_pages(pages).select("page_id")
    new_page_ids = broadcast_if_small(
        batch_page_ids.join(applied_pages.read(before=version), "page_id", "left_anti")
    )
    updates = checkpoint(
        summarize_homes(pages.join(new_page_ids, "page_id", "left_semi"))
    )
    homes.upsert(
        merge_homes(
            updates.unionByName(
                homes.read(before=version, matching=updates.select("href"))
            )
        ),
        version,
    )
    applied_pages.upsert(new_page_ids, version)
    return homes.read().select(
        "href", "last_seen.page_id", *DETAIL_FIELDS, "first_price", "sightings"
    )


def listing_table_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each home's latest listing. Run once per batch of pages; batches may arrive in any order.

    All runs must share one output folder; see :func:`upsert_listings`.
    """
    return upsert_listings(
        _read_pages(spark, input_dir), OutputFolder(spark, output_dir)
    )


def area_price_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report home count and median price, price per square foot and monthly fee by area and building type."""
    pages = _read_pages(spark, input_dir)
    return build_market_report(
        summarize_homes(pages, ["area"]), listings.extract_monthly_fees(pages)
    )


JOBS = (
    search_url_grid,
    listing_card_screening,
    listing_card_offers,
    listing_card_rooms,
    listing_card_addresses,
    detail_page_fees,
    listing_duplicate_counts,
    listing_table_build,
    listing_lookup_backlog,
    listing_map_export,
    geocode_utm_points,
    saved_listings_union,
    saved_listings_enrich,
    listing_table_upsert,
    area_price_report,
)
