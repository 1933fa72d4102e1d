"""Column expressions for elliptical camp zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def inside_ellipse(x: Column, y: Column, cx: Column, cy: Column, rx: Column, ry: Column) -> Column:
    """``((x - cx) / rx)^2 + ((y - cy) / ry)^2 <= 1``, boundary included.

    False (never null) when a radius is not positive or a coordinate is null.
    """
    dx = F.try_divide(x - cx, rx)
    dy = F.try_divide(y - cy, ry)
    test = (dx * dx + dy * dy) <= F.lit(1.0)
    ok = (rx > 0) & (ry > 0) & x.isNotNull() & y.isNotNull()
    return F.coalesce(ok & test, F.lit(False))


def centre_distance(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    """Euclidean distance from a zone centre."""
    dx = x - cx
    dy = y - cy
    return F.sqrt(dx * dx + dy * dy)
