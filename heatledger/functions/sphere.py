"""Geographic locations as 3D Cartesian coordinates, which avoids special cases at the date line and poles.

The straight-line *chord* between two locations increases with their great-circle distance, so spatial searches
can use simple bounding boxes and convert distances at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_position() -> Column:
    """Check whether ``latitude`` and ``longitude`` are non-null and in range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def position() -> list[Column]:
    """Convert ``latitude`` and ``longitude`` to earth-centred ``x``, ``y`` and ``z`` coordinates in km."""
    latitude = radians("latitude")
    xy_radius = when(F.abs("latitude") == 90, 0.0).otherwise(
        EARTH_RADIUS_KM * cos(latitude)
    )
    return [
        (xy_radius * cos(radians("longitude"))).alias("x"),
        (xy_radius * sin(radians("longitude"))).alias("y"),
        (EARTH_RADIUS_KM * sin(latitude)).alias("z"),
    ]


def length(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(reduce(add, (component * component for component in components)))


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def chord_to_arc(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord_km / (2 * EARTH_RADIUS_KM), lit(1.0)))
