"""Great-circle distance and spatial ordering functions using a spherical Earth model."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    coalesce,
    col,
    cos,
    floor,
    lit,
    nanvl,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000.0

# 2**26 cells per axis gives sub-metre resolution.
HILBERT_BITS = 26


class Position(NamedTuple):
    """A latitude and a longitude in degrees."""

    lat: Column
    lng: Column

    def is_known(self) -> Column:
        return self.lat.isNotNull() & self.lng.isNotNull()


def position(prefix: str = "") -> Position:
    """Build a position from the ``<prefix>lat`` and ``<prefix>lng`` columns."""
    return Position(col(f"{prefix}lat"), col(f"{prefix}lng"))


def midpoint(a: Position, b: Position) -> Position:
    """Approximate the midpoint by averaging coordinates, which is accurate enough to group nearby segments."""
    return Position((a.lat + b.lat) / 2, (a.lng + b.lng) / 2)


def distance_m(a: Position, b: Position) -> Column:
    """Return the haversine distance in metres, or null if any coordinate is null."""
    lat_term = sin(radians(b.lat - a.lat) / 2) ** 2
    lng_term = sin(radians(b.lng - a.lng) / 2) ** 2
    haversine = lat_term + cos(radians(a.lat)) * cos(radians(b.lat)) * lng_term
    return _arc_m(sqrt(F.abs(haversine)))


def distance_km(a: Position, b: Position) -> Column:
    return distance_m(a, b) / 1000


def cartesian_m(point: Position) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y, z in metres, avoiding edge cases at the poles and the antimeridian."""
    lat = radians(point.lat)
    lng = radians(point.lng)
    axis_distance = EARTH_RADIUS_M * cos(lat)
    return axis_distance * cos(lng), axis_distance * sin(lng), EARTH_RADIUS_M * sin(lat)


def chord_to_distance_m(chord_m: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, both in metres."""
    return _arc_m(chord_m / (2 * EARTH_RADIUS_M))


def _arc_m(half_chord: Column) -> Column:
    # For antipodal points, floating-point error can push the input just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_M * nanvl(asin(half_chord), lit(math.pi / 2))


def hilbert_index(point: Position, shift_degrees: float = 0.0) -> Column:
    """Return the Hilbert curve index of a position. Rows adjacent in this order are spatially close.

    ``shift_degrees`` offsets the grid, which moves the boundaries where the curve loses locality.
    Null coordinates are treated as zero.
    """
    grid_size = 2**HILBERT_BITS

    def to_cell(degrees: Column) -> Column:
        normalized = (coalesce(degrees, lit(0.0)) + shift_degrees) / 360
        return pmod(floor(normalized * grid_size), lit(grid_size))

    def encode_level(acc: Column, bit_mask: Column) -> Column:
        is_east = acc.x.bitwiseAND(bit_mask) > 0
        is_north = acc.y.bitwiseAND(bit_mask) > 0
        quadrant = when(is_east, when(is_north, 2).otherwise(3)).otherwise(
            is_north.cast("int")
        )
        return struct(
            when(is_north, acc.x)
            .when(is_east, grid_size - 1 - acc.y)
            .otherwise(acc.y)
            .alias("x"),
            when(is_north, acc.y)
            .when(is_east, grid_size - 1 - acc.x)
            .otherwise(acc.x)
            .alias("y"),
            (acc.place * 4 + quadrant).alias("place"),
        )

    bit_masks = lit([2**bit for bit in reversed(range(HILBERT_BITS))])
    initial = struct(
        to_cell(point.lng).alias("x"),
        to_cell(point.lat).alias("y"),
        lit(0).cast("long").alias("place"),
    )
    return aggregate(bit_masks, initial, encode_level).place
