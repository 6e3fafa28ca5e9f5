"""Great-circle distances between coordinates given in degrees."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000.0


class Point(NamedTuple):
    lat: Column
    lon: Column

    @classmethod
    def of(cls, lat: str, lon: str) -> Point:
        """Create a point from latitude and longitude column names."""
        return cls(col(lat), col(lon))


def distance_m(a: Point, b: Point) -> Column:
    """Return the great-circle (haversine) distance in metres."""
    return _arc_length_m(a.lat - b.lat, a.lon - b.lon, _cos(a.lat) * _cos(b.lat))


def min_distance_to_box_m(point: Point, south_west: Point, north_east: Point) -> Column:
    """Return a lower bound on the distance in metres from ``point`` to any point in the bounding box."""
    delta_lat = greatest(
        south_west.lat - point.lat, point.lat - north_east.lat, lit(0.0)
    )
    delta_lon = greatest(
        south_west.lon - point.lon, point.lon - north_east.lon, lit(0.0)
    )
    return _arc_length_m(
        delta_lat,
        delta_lon,
        _cos(point.lat) * least(_cos(south_west.lat), _cos(north_east.lat)),
    )


def _cos(degrees: Column) -> Column:
    return cos(radians(degrees))


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def _arc_length_m(
    delta_lat: Column, delta_lon: Column, cos_lat_product: Column
) -> Column:
    half_chord = sqrt(_haversine(delta_lat) + cos_lat_product * _haversine(delta_lon))
    return 2 * EARTH_RADIUS_M * asin(half_chord)
