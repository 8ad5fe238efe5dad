"""Tests for the UTM projection against reference points and its defining properties."""

import numpy as np
import pytest

from pentaframe.operators.geo import project_utm
from tests.support import create_dataframe

RADIUS = 6_378_137.0
SQUARED_ECCENTRICITY = 0.00669437999014


def project_points(spark, points):
    return project_utm(
        create_dataframe(spark, "latitude double, longitude double", points)
    ).collect()


def test_assigns_zones_and_latitude_bands(spark):
    expected_zones = {
        (0, 3): (31, "N"),
        (42, -87): (16, "T"),
        (60, 5): (32, "V"),
        (64, 5): (31, "W"),
        (72, 9): (33, "X"),
        (84, 41.9): (37, "X"),
        (-80, 180): (1, "C"),
        (85, 0): (None, None),
        (0, float("nan")): (None, None),
    }
    assert [
        (row.zone_number, row.zone_letter)
        for row in project_points(spark, list(expected_zones))
    ] == list(expected_zones.values())


def test_longitude_wraps_at_antimeridian_and_out_of_range_points_are_null(spark):
    east, west, out_of_range = project_points(spark, [(10, 180), (10, -180), (10, 181)])
    assert (east.easting, east.northing) == pytest.approx(
        (west.easting, west.northing), abs=1e-6
    )
    assert (out_of_range.easting, out_of_range.northing) == (None, None)


def test_central_meridian_northing_matches_scaled_arc_length(spark):
    for row in project_points(
        spark, [(latitude, -87) for latitude in (0, 12.5, 42, 84, -33)]
    ):
        latitudes = np.linspace(0, np.radians(row.latitude), 200_001)
        radii = (
            RADIUS
            * (1 - SQUARED_ECCENTRICITY)
            / (1 - SQUARED_ECCENTRICITY * np.sin(latitudes) ** 2) ** 1.5
        )
        northing = 0.9996 * np.trapezoid(radii, latitudes) + (
            10_000_000 if row.latitude < 0 else 0
        )
        assert (row.easting, row.northing) == pytest.approx(
            (500_000, northing), abs=1e-4
        )


@pytest.mark.parametrize(
    ("latitude", "longitude"), [(41.9, -89.9), (-33.9, 18.4), (78.2, 20.9)]
)
def test_projection_is_conformal_away_from_central_meridian(spark, latitude, longitude):
    offsets = [(1e-4, 0), (-1e-4, 0), (0, 1e-4), (0, -1e-4)]
    rows = project_points(
        spark,
        [
            (latitude + delta_lat, longitude + delta_lon)
            for delta_lat, delta_lon in offsets
        ],
    )
    north, south, east, west = (complex(row.easting, row.northing) for row in rows)
    lat_rad = np.radians(latitude)
    aspect_ratio = (
        np.cos(lat_rad)
        * (1 - SQUARED_ECCENTRICITY * np.sin(lat_rad) ** 2)
        / (1 - SQUARED_ECCENTRICITY)
    )
    assert (east - west) * 1j == pytest.approx((north - south) * aspect_ratio, rel=1e-7)
