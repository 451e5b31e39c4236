"""Planar geometry in raw degrees, as the monitoring catalog uses it."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def planar_distance(lat1, lon1, lat2, lon2) -> Column:
    """Euclidean distance in degrees, sqrt(dlat^2 + dlon^2); not great-circle."""
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return F.sqrt(dlat * dlat + dlon * dlon)


def bucket_width(radius: float) -> float:
    """The smallest power of two at least ``radius``.

    Dividing a coordinate by a power of two is exact in binary floating point,
    so a point and every site strictly closer than ``radius`` are guaranteed
    to fall in neighbouring buckets."""
    if radius <= 0:
        raise ValueError("radius must be positive")
    return 2.0 ** math.ceil(math.log2(radius))


def bucket_of(coord, width: float) -> Column:
    return F.floor(coord / F.lit(width)).cast("bigint")
