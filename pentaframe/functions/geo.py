"""Bounding boxes and the Universal Transverse Mercator (UTM) projection."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM grid constants.
_EQUATORIAL_RADIUS = 6_378_137.0
_FLATTENING = 1 / 298.257223563
_CENTRAL_SCALE = 0.9996
_FALSE_EASTING = 500_000.0
_FALSE_NORTHING = 10_000_000.0
_BAND_LETTERS = "CDEFGHJKLMNPQRSTUVWXX"

# Fourth-order Krueger series in the third flattening (Karney 2011, equations 14 and 35).
_N = _FLATTENING / (2 - _FLATTENING)
ECCENTRICITY = (_FLATTENING * (2 - _FLATTENING)) ** 0.5
GRID_RADIUS = (
    _CENTRAL_SCALE * _EQUATORIAL_RADIUS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)
KRUGER_COEFFICIENTS = {
    2: _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    4: 13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    6: 61 * _N**3 / 240 - 103 * _N**4 / 140,
    8: 49561 * _N**4 / 161280,
}


class BoundingBox(NamedTuple):
    """A geographic bounding box, in degrees."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, latitude: Column, longitude: Column) -> Column:
        """Check whether a point is inside the box, excluding the boundary."""
        within_latitudes = (latitude > self.south) & (latitude < self.north)
        return within_latitudes & (longitude > self.west) & (longitude < self.east)


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether the latitude and longitude are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def is_in_utm_range(latitude: Column, longitude: Column) -> Column:
    """Check whether the point is within UTM coverage, which excludes the polar regions."""
    return latitude.between(-80, 84) & longitude.between(-180, 180)


def utm_zone_number(latitude: Column, longitude: Column) -> Column:
    """Return the zone number of a point in UTM range, applying the Norway and Svalbard exceptions."""
    in_norway = (latitude >= 56) & (latitude < 64) & (longitude >= 3) & (longitude < 12)
    in_svalbard = (latitude >= 72) & (longitude >= 0) & (longitude < 42)
    svalbard_zone = (
        F.when(longitude < 9, 31)
        .when(longitude < 21, 33)
        .when(longitude < 33, 35)
        .otherwise(37)
    )
    regular_zone = F.floor((longitude + 180) / 6) % 60 + 1
    return (
        F.when(in_norway, 32)
        .when(in_svalbard, svalbard_zone)
        .otherwise(regular_zone)
        .cast("int")
    )


def utm_zone_letter(latitude: Column) -> Column:
    """Return the latitude band letter of a point in UTM range."""
    return F.substring(
        F.lit(_BAND_LETTERS), (F.floor((latitude + 80) / 8) + 1).cast("int"), 1
    )


def conformal_position(
    latitude: Column, longitude: Column, zone_number: Column
) -> tuple[Column, Column]:
    """Projection step 1: compute (east, north) in radians from the zone origin on the conformal sphere."""
    sin_lat = F.sin(F.radians(latitude))
    tan_conformal = F.sinh(
        F.atanh(sin_lat) - ECCENTRICITY * F.atanh(ECCENTRICITY * sin_lat)
    )
    dlon = F.radians(longitude - (6 * zone_number - 183))
    return F.asinh(F.sin(dlon) / F.hypot(tan_conformal, F.cos(dlon))), F.atan2(
        tan_conformal, F.cos(dlon)
    )


def grid_position(
    east: Column, north: Column, is_southern: Column
) -> tuple[Column, Column]:
    """Projection step 2: convert a conformal position to (easting, northing) in metres."""
    delta_east = sum(
        coeff * F.cos(k * north) * F.sinh(k * east)
        for k, coeff in KRUGER_COEFFICIENTS.items()
    )
    delta_north = sum(
        coeff * F.sin(k * north) * F.cosh(k * east)
        for k, coeff in KRUGER_COEFFICIENTS.items()
    )
    easting = _FALSE_EASTING + GRID_RADIUS * (east + delta_east)
    northing = F.when(is_southern, _FALSE_NORTHING).otherwise(0.0) + GRID_RADIUS * (
        north + delta_north
    )
    return easting, northing
