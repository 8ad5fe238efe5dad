"""Enrich DataFrames with geocoded and UTM coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.functions import geo
from pentaframe.functions.listing_fields import clean_address
from pentaframe.operators.joins import lookup_join

UTM_COLUMNS = ("easting", "northing", "zone_number", "zone_letter")


def get_latest_geocodes(geocodes: DataFrame) -> DataFrame:
    """Return the latest geocode with a non-null latitude and longitude for each ``input_string``."""
    valid_geocodes = geocodes.filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return valid_geocodes.groupBy("input_string").agg(
        *(F.max_by(name, "lookup_id").alias(name) for name in ("latitude", "longitude"))
    )


def attach_coordinates(listings: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Add the cleaned address as ``input_string`` and left join its geocoded coordinates."""
    cleaned = listings.withColumn("input_string", clean_address(F.col("address")))
    geocoded = lookup_join(
        cleaned, get_latest_geocodes(geocodes), "input_string", "left"
    )
    return geocoded.select(*cleaned.columns, "latitude", "longitude")


def project_utm(points: DataFrame) -> DataFrame:
    """Add :data:`UTM_COLUMNS` projected from ``latitude`` and ``longitude``; null outside the UTM range."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_utm_range = geo.is_in_utm_range(latitude, longitude)
    east, north = geo.conformal_position(latitude, longitude, F.col("zone_number"))
    easting, northing = geo.grid_position(F.col("_east"), F.col("_north"), latitude < 0)
    return (
        points.withColumn(
            "zone_number",
            F.when(in_utm_range, geo.utm_zone_number(latitude, longitude)),
        )
        .withColumn("zone_letter", F.when(in_utm_range, geo.utm_zone_letter(latitude)))
        .withColumns({"_east": east, "_north": north})
        .withColumns({"easting": easting, "northing": northing})
        .select(*points.columns, *UTM_COLUMNS)
    )
