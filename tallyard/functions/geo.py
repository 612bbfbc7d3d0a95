"""Distance calculations using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from tallyard.functions import ColumnOrName, column

# Mean Earth radius, and the rounded mile conversion used to quote shipping distances.
EARTH_RADIUS_METRES = 6371008.8
METRES_PER_MILE = 1609
EARTH_RADIUS_MILES = EARTH_RADIUS_METRES / METRES_PER_MILE
MAX_DISTANCE_MILES = math.pi * EARTH_RADIUS_MILES


def is_finite_point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Return true if both coordinates are finite numbers."""
    return (F.abs(lon) < math.inf) & (F.abs(lat) < math.inf)


def miles_between(
    lon: ColumnOrName,
    lat: ColumnOrName,
    other_lon: ColumnOrName,
    other_lat: ColumnOrName,
    radius_metres: float = EARTH_RADIUS_METRES,
) -> Column:
    """Return the haversine distance in miles: 0 for equal points, null if a coordinate is null."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(sin(radians(column(end) - column(start)) / 2), 2)

    cos_lat_product = cos(radians(lat)) * cos(radians(other_lat))
    haversine_term = haversine(lat, other_lat) + cos_lat_product * haversine(
        lon, other_lon
    )
    # Rounding can push the term just outside [0, 1]. least() skips nulls, hence the null check.
    half_angle = asin(sqrt(least(F.abs(haversine_term), lit(1.0))))
    has_coords = (
        column(lon) + column(lat) + column(other_lon) + column(other_lat)
    ).isNotNull()
    return when(has_coords, half_angle * (2 * radius_metres) / METRES_PER_MILE)


def unit_vector(lon: ColumnOrName, lat: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert longitude and latitude to Cartesian (x, y, z) coordinates on the unit sphere."""
    lon_rad, lat_rad = radians(lon), radians(lat)
    return cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)


def vector_to_lon_lat(
    x: ColumnOrName, y: ColumnOrName, z: ColumnOrName
) -> tuple[Column, Column]:
    """Convert a Cartesian vector of any magnitude to longitude and latitude."""
    return degrees(atan2(y, x)), degrees(atan2(z, hypot(x, y)))


def chord_length(miles: ColumnOrName) -> Column:
    """Convert a great-circle distance in miles to a chord length on the unit sphere."""
    return sin(least(miles, lit(MAX_DISTANCE_MILES)) / (2 * EARTH_RADIUS_MILES)) * 2
