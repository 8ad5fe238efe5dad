"""Track each home's latest listing using summaries that can be merged in any order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.operators.listings import LISTING_FIELDS, extract_valid_listings
from pentaframe.operators.ordering import compute_exact_medians

DETAIL_FIELDS = tuple(name for name in LISTING_FIELDS if name != "href")

_OCCURRENCE_SCHEMA = "struct<fetched_at timestamp_ntz, page_id bigint, card_no int>"
HOME_SCHEMA = (
    "href string, address string, building string, price bigint, beds string, bathrooms double, sqft bigint, "
    f"first_price bigint, first_seen {_OCCURRENCE_SCHEMA}, last_seen {_OCCURRENCE_SCHEMA}, sightings bigint"
)


def merge_homes(homes: DataFrame, page_columns: Sequence[str] = ()) -> DataFrame:
    """Merge summaries by ``href`` using fetch time, so late-arriving pages never overwrite newer data."""
    return homes.groupBy("href").agg(
        *(
            F.max_by(name, "last_seen").alias(name)
            for name in (*DETAIL_FIELDS, *page_columns)
        ),
        F.min_by("first_price", "first_seen").alias("first_price"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    )


def summarize_homes(pages: DataFrame, page_columns: Sequence[str] = ()) -> DataFrame:
    """Summarize valid listings into one :data:`HOME_SCHEMA` row per non-null ``href``.

    ``page_columns`` are taken from each home's latest page.
    """
    occurrence = F.struct("fetched_at", "page_id", "card_no")
    listings = extract_valid_listings(pages).filter(F.col("href").isNotNull())
    initial = {
        "first_price": F.col("price"),
        "first_seen": occurrence,
        "last_seen": occurrence,
        "sightings": F.lit(1),
    }
    return merge_homes(listings.withColumns(initial), page_columns)


def build_market_report(homes: DataFrame, fees: DataFrame) -> DataFrame:
    """Report home counts and exact medians of prices and positive fees per ``area`` and ``building``."""
    measures = {
        "home": F.lit(1),
        "median_price": F.col("price"),
        "median_price_per_sqft": F.try_divide("price", "sqft"),
        "median_fee": F.col("fee"),
    }
    with_fees = homes.join(fees.filter(F.col("fee") > 0), "href", "left")
    return compute_exact_medians(with_fees, ["area", "building"], measures).select(
        "area",
        "building",
        F.col("home_count").alias("homes"),
        F.col("median_price_count").alias("priced_homes"),
        "median_price",
        "median_price_per_sqft",
        F.col("median_fee_count").alias("fee_homes"),
        "median_fee",
    )
