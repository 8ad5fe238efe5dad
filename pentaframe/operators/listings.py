"""Extract for-sale listings from the crawled pages of a property site."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaframe.functions import listing_fields as fields
from pentaframe.functions.conditions import any_of
from pentaframe.operators.geo import get_latest_geocodes
from pentaframe.operators.joins import lookup_join
from pentaframe.operators.ordering import with_row_index

_EXTRACTORS = {
    "address": fields.extract_address,
    "building": fields.extract_building,
    "price": fields.extract_price,
    "beds": fields.extract_beds,
    "bathrooms": fields.extract_bathrooms,
    "sqft": fields.extract_sqft,
    "href": fields.extract_href,
}
LISTING_FIELDS = tuple(_EXTRACTORS)

# The site's placeholder for an undisclosed address.
UNDISCLOSED_ADDRESS = "(undisclosed Address), Chicago, IL"


def filter_search_pages(pages: DataFrame) -> DataFrame:
    """Return search result pages, regardless of HTTP status."""
    return pages.filter(F.col("kind") == "search")


def classify_cards(pages: DataFrame, keep_empty_pages: bool = False) -> DataFrame:
    """Explode search pages into one row per card with the page columns, ``card_no``, ``card`` and ``verdict``."""
    explode = F.posexplode_outer if keep_empty_pages else F.posexplode
    cards = filter_search_pages(pages).select(
        "*", explode(fields.listing_cards(F.col("html"))).alias("card_no", "card")
    )
    return cards.drop("html").withColumns(
        {
            "card_no": F.col("card_no") + 1,
            "verdict": fields.classify_card(F.col("card")),
        }
    )


def _is_kept() -> Column:
    return F.col("card").isNotNull() & (F.col("verdict") == "kept")


def _card_fields() -> list[Column]:
    return [extract(F.col("card")).alias(name) for name, extract in _EXTRACTORS.items()]


def extract_listings(pages: DataFrame) -> DataFrame:
    """Return the page columns, ``card_no`` and listing fields for each regular sale card, without a shuffle."""
    return (
        classify_cards(pages)
        .filter(_is_kept())
        .select("*", *_card_fields())
        .drop("card", "verdict")
    )


def is_valid_listing() -> Column:
    """Check that a record is a house or condo with nonzero square footage and a disclosed address."""
    invalid_values = {"sqft": 0, "building": "NA", "address": UNDISCLOSED_ADDRESS}
    return ~any_of(
        F.col(name).eqNullSafe(value) for name, value in invalid_values.items()
    )


def extract_valid_listings(pages: DataFrame) -> DataFrame:
    """Extract all valid listings, including duplicates."""
    # A generator extracts the fields once. With a projection, the pushed-down filter would extract them again.
    records = (
        classify_cards(pages)
        .filter(_is_kept())
        .select("*", F.inline(F.array(F.struct(*_card_fields()))))
    )
    return records.drop("card", "verdict").filter(is_valid_listing())


def deduplicate_and_index(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate listings, adding a ``copies`` count and a ``row_index`` by first occurrence in ``order``."""
    deduplicated = records.groupBy(*LISTING_FIELDS).agg(
        F.min(F.struct(*order)).alias("first_seen"), F.count("*").alias("copies")
    )
    first_seen = [F.col("first_seen")[name] for name in order]
    return with_row_index(deduplicated, first_seen).select(
        "row_index", *LISTING_FIELDS, "copies"
    )


def build_listing_table(pages: DataFrame) -> DataFrame:
    """Return the distinct valid listings, indexed in crawl order."""
    return deduplicate_and_index(
        extract_valid_listings(pages), ["page_id", "card_no"]
    ).drop("copies")


def count_duplicates(pages: DataFrame) -> DataFrame:
    """Count pages, cards, kept cards, distinct records and valid records per search area in a single pass."""
    records = (
        classify_cards(pages, keep_empty_pages=True)
        .select(
            "area",
            "card_no",
            F.when(_is_kept(), F.struct(*_card_fields())).alias("record"),
        )
        .groupBy("area", "record")
        .agg(
            F.count_if(F.coalesce("card_no", F.lit(1)) == 1).alias("pages"),
            F.count("card_no").alias("cards"),
        )
        .select(
            "area",
            "pages",
            "cards",
            F.col("record").isNotNull().alias("kept"),
            "record.*",
        )
    )
    return records.groupBy("area").agg(
        F.sum("pages").alias("page_count"),
        F.sum("cards").alias("cards"),
        F.sum(F.when(F.col("kept"), F.col("cards")).otherwise(0)).alias("kept_cards"),
        F.count_if("kept").alias("distinct_records"),
        F.count_if(F.col("kept") & is_valid_listing()).alias("valid_records"),
    )


def extract_monthly_fees(pages: DataFrame) -> DataFrame:
    """Extract the monthly ``fee`` from the latest successfully fetched detail page for each ``href``."""
    detail_pages = pages.filter(
        (F.col("kind") == "detail") & (F.col("http_status") == 200)
    ).select(
        fields.strip_url_scheme(F.col("url")).alias("href"),
        F.struct(
            "fetched_at",
            "page_id",
            fields.extract_monthly_fee(F.col("html")).alias("fee"),
        ).alias("page"),
    )
    return (
        detail_pages.groupBy("href")
        .agg(F.max("page").alias("page"))
        .select("href", "page.page_id", "page.fee")
    )


def attach_fees(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``hoa``, the monthly association fee, defaulting to 0 for homes without a stored detail page."""
    with_fee = lookup_join(
        listings, extract_monthly_fees(pages).select("href", "fee"), "href", "left"
    )
    return with_fee.select(*listings.columns, F.coalesce("fee", F.lit(0)).alias("hoa"))


def find_missing_lookups(
    listings: DataFrame, pages: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Return unresolved detail page and geocode requests, with the number of listings that need each."""
    requests = F.create_map(
        F.lit("detail"),
        "href",
        F.lit("geocode"),
        fields.clean_address(F.col("address")),
    )
    required = (
        listings.select(F.explode(requests).alias("kind", "request"))
        .filter(F.col("request").isNotNull())
        .groupBy("kind", "request")
        .agg(F.count("*").alias("listings"))
    )
    details = extract_monthly_fees(pages).select(F.lit("detail"), "href")
    geocoded = get_latest_geocodes(geocodes).select(F.lit("geocode"), "input_string")
    return required.join(
        details.union(geocoded).toDF("kind", "request"),
        ["kind", "request"],
        "left_anti",
    )


def build_page_url_grid(areas: DataFrame, page_numbers: Sequence[int]) -> DataFrame:
    """Build the search ``url`` for every combination of ``area`` and page number."""
    grid = areas.select("area", F.explode(F.lit(list(page_numbers))).alias("page_no"))
    return grid.withColumn("url", fields.search_url(F.col("area"), F.col("page_no")))


def with_fetch_status(urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the number of fetch ``attempts`` for each ``url`` and whether any succeeded."""
    fetches = pages.groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.bool_or(F.col("http_status") == 200).alias("is_stored"),
    )
    status = urls.join(fetches, "url", "left").select(
        *urls.columns, "attempts", "is_stored"
    )
    return status.fillna({"attempts": 0, "is_stored": False})
