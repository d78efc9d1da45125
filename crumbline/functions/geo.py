"""Geographic expressions: grid cells, great-circle distance, map colours."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0

# Cells per degree of the speed heat-map grid: a cell is 0.005 degrees on a side.
CELLS_PER_DEGREE = 200

# Colour ramp of the speed map: (speed, (red, green, blue)) stops, interpolated
# linearly channel by channel and clamped at both ends.
SPEED_COLOR_STOPS = (
    (0.0, (244, 32, 4)),
    (4.0, (244, 32, 4)),
    (7.0, (209, 83, 4)),
    (10.0, (245, 183, 121)),
    (15.0, (249, 249, 71)),
    (20.0, (4, 244, 32)),
)


def grid_cell(value: Column, cells_per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Index of the grid cell holding a coordinate: floor(value * cells_per_degree)."""
    return F.floor(value.cast("double") * F.lit(float(cells_per_degree))).cast("bigint")


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(a))


def metres_to_lat_degrees(metres: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """Latitude span, in degrees, of an arc of ``metres`` along a meridian."""
    return math.degrees(metres / radius_m)


def _channel(speed: Column, index: int) -> Column:
    stops = SPEED_COLOR_STOPS
    expr = F.when(speed <= stops[0][0], F.lit(float(stops[0][1][index])))
    for (s0, c0), (s1, c1) in zip(stops, stops[1:]):
        v0, v1 = float(c0[index]), float(c1[index])
        expr = expr.when(
            speed <= s1,
            F.lit(v0) + (speed - F.lit(s0)) * F.lit((v1 - v0) / (s1 - s0)),
        )
    return expr.otherwise(F.lit(float(stops[-1][1][index])))


def speed_color(speed: Column) -> Column:
    """RGB colour of a speed on the map ramp, as a struct of unrounded doubles."""
    return F.struct(
        _channel(speed, 0).alias("red"),
        _channel(speed, 1).alias("green"),
        _channel(speed, 2).alias("blue"),
    )
