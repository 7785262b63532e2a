"""Spherical geometry, using 60 nautical miles per degree of arc."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    floor,
    greatest,
    hypot,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

NM_PER_DEGREE = 60.0
_HALF_DEGREE = math.radians(0.5)


class Point(NamedTuple):
    """A pair of coordinate columns, in degrees."""

    lat: Column
    lon: Column


class Box(NamedTuple):
    """A bounding box defined by numbers or columns. It does not wrap at the antimeridian."""

    lat_min: float | Column
    lat_max: float | Column
    lon_min: float | Column
    lon_max: float | Column

    def contains(self, location: Point) -> Column:
        """Check whether the point is inside the box or on its boundary."""
        return location.lat.between(self.lat_min, self.lat_max) & location.lon.between(
            self.lon_min, self.lon_max
        )


WORLD = Box(-90.0, 90.0, -180.0, 180.0)


def point(lat_col: str, lon_col: str) -> Point:
    """Build a point from two column names."""
    return Point(col(lat_col), col(lon_col))


def position(struct_col: str | None = None) -> Point:
    """Build a point from the `latitude` and `longitude` of the row, or of `struct_col` if given."""
    prefix = f"{struct_col}." if struct_col else ""
    return point(f"{prefix}latitude", f"{prefix}longitude")


def grid_cell(degrees: Column, cells_per_degree: float) -> Column:
    """Return the grid row or column index of a coordinate."""
    return floor(degrees * cells_per_degree)


def great_circle_nm(a: Point, b: Point) -> Column:
    """Return the haversine distance in nautical miles, which stays accurate for points metres apart."""
    sin_half_dlat = sin((b.lat - a.lat) * _HALF_DEGREE)
    sin_half_dlon = sin((b.lon - a.lon) * _HALF_DEGREE)
    haversine = (
        sin_half_dlat**2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin_half_dlon**2
    )
    # For antipodal points, floating-point error can push the haversine above 1.
    return nanvl(asin(sqrt(haversine)), lit(math.pi / 2)) * (
        NM_PER_DEGREE / _HALF_DEGREE
    )


def _east_north(origin: Point, target: Point) -> tuple[Column, Column]:
    """Return the east and north components of the target's unit vector in the local frame at `origin`."""
    lat0 = radians(origin.lat)
    lat = radians(target.lat)
    dlon = radians(target.lon - origin.lon)
    return cos(lat) * sin(dlon), cos(lat0) * sin(lat) - sin(lat0) * cos(lat) * cos(dlon)


def cross_track_nm(start: Point, end: Point, location: Point) -> Column:
    """Return the cross-track distance to the great circle through `start` and `end`, positive to its left."""
    line_east, line_north = _east_north(start, end)
    east, north = _east_north(start, location)
    sine = try_divide(
        line_east * north - line_north * east, hypot(line_east, line_north)
    )
    return F.degrees(asin(greatest(lit(-1.0), least(lit(1.0), sine)))) * NM_PER_DEGREE


def destination(origin: Point, bearing_deg: Column, arc_deg: Column) -> Point:
    """Return the destination point along a great circle, with its longitude wrapped into [-180, 180)."""
    lat = radians(origin.lat)
    bearing = radians(bearing_deg)
    arc = radians(arc_deg)
    # The destination's unit vector, in a frame rotated to put the origin on the prime meridian.
    x = cos(arc) * cos(lat) - sin(arc) * cos(bearing) * sin(lat)
    y = sin(arc) * sin(bearing)
    z = cos(arc) * sin(lat) + sin(arc) * cos(bearing) * cos(lat)
    longitude = origin.lon + F.degrees(atan2(y, x))
    return Point(
        F.degrees(atan2(z, hypot(x, y))), pmod(longitude + 180, lit(360.0)) - 180
    )


def side(distance_nm: Column) -> Column:
    """Classify a signed distance from a gate line as `outbound`, `inbound` or `on_line`."""
    return (
        when(distance_nm > 0, "outbound")
        .when(distance_nm < 0, "inbound")
        .when(distance_nm == 0, "on_line")
    )


def opposite_sides(a: Column, b: Column) -> Column:
    """Check whether two signed distances are non-zero and on opposite sides of the line."""
    return ((a < 0) & (b > 0)) | ((a > 0) & (b < 0))
