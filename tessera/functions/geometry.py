"""Geometry as plain double columns.

A point is two doubles ``(x, y)`` with x the longitude when geographic.  A box
is four doubles ``(x1, y1, x2, y2)`` with ``x1 <= x2`` and ``y1 <= y2`` after
normalisation.  Containment is strict: the boundary is outside, so a box of
zero width or height contains nothing.  All builders are JVM-side expressions
that stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in miles used by the great-circle distance.
EARTH_RADIUS_MILES = 3959.0

# Default split point of the four quadrants (longitude, latitude).
DEFAULT_SPLIT = (-73.98829, 40.718708)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number(col) -> Column:
    """True when the value is neither NULL nor NaN (infinity counts)."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def is_finite(col) -> Column:
    """True when the value is a finite double (not NULL, NaN or infinite)."""
    c = _c(col)
    return is_number(c) & (F.abs(c) < F.lit(float("inf")))


def point(x, y) -> Column:
    """A point struct ``(x, y)``; x is the longitude for geographic data."""
    return F.struct(_c(x).cast("double").alias("x"), _c(y).cast("double").alias("y"))


def envelope(x1, y1, x2, y2) -> Column:
    """A box struct with normalised corners (minimum first)."""
    a, b, c, d = (_c(v).cast("double") for v in (x1, y1, x2, y2))
    return F.struct(
        F.least(a, c).alias("x1"),
        F.least(b, d).alias("y1"),
        F.greatest(a, c).alias("x2"),
        F.greatest(b, d).alias("y2"),
    )


def normalised_box_columns(x1: str, y1: str, x2: str, y2: str) -> list[Column]:
    """The four normalised corners as columns named x1, y1, x2, y2.

    ``least``/``greatest`` skip NULL, so callers must first keep rows whose
    four corners are all numbers (see :func:`box_is_valid`).
    """
    return [
        F.least(_c(x1), _c(x2)).cast("double").alias("x1"),
        F.least(_c(y1), _c(y2)).cast("double").alias("y1"),
        F.greatest(_c(x1), _c(x2)).cast("double").alias("x2"),
        F.greatest(_c(y1), _c(y2)).cast("double").alias("y2"),
    ]


def box_is_valid(x1, y1, x2, y2) -> Column:
    """All four corners are numbers (no NULL, no NaN)."""
    return is_number(x1) & is_number(y1) & is_number(x2) & is_number(y2)


def contains(x1, y1, x2, y2, x, y) -> Column:
    """Strict interior test of a normalised box; NULL or NaN never passes."""
    return (
        (_c(x) > _c(x1))
        & (_c(x) < _c(x2))
        & (_c(y) > _c(y1))
        & (_c(y) < _c(y2))
        & ~F.isnan(_c(x))
        & ~F.isnan(_c(y))
    )


def planar_distance(x1, y1, x2, y2) -> Column:
    """Euclidean distance in coordinate units."""
    dx = _c(x1) - _c(x2)
    dy = _c(y1) - _c(y2)
    return F.sqrt(dx * dx + dy * dy)


def haversine_miles(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance in miles.

    ``a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)``, capped at 1,
    ``d = R * 2 * atan2(sqrt(a), sqrt(1 - a))``.  NULL in, NULL out.  The
    cap uses ``when`` rather than ``least`` because ``least`` skips NULL.
    """
    p1, l1, p2, l2 = (F.radians(_c(v).cast("double")) for v in (lat1, lon1, lat2, lon2))
    s_lat = F.sin((p2 - p1) / 2)
    s_lon = F.sin((l2 - l1) / 2)
    a = s_lat * s_lat + F.cos(p1) * F.cos(p2) * s_lon * s_lon
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(radius) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def latitude_band(lat_col, lat0: float, max_miles: float, radius: float = EARTH_RADIUS_MILES) -> Column:
    """A cheap filter implied by ``haversine <= max_miles``.

    The great-circle distance is at least ``R * |dlat|`` whenever both
    latitudes lie in [-90, 90], so rows outside the padded band cannot match.
    Rows with a latitude out of range are kept for the exact test.  Plain
    comparisons let Parquet skip row groups.
    """
    pad = math.degrees(max_miles / radius) * (1 + 1e-9) + 1e-9
    c = _c(lat_col)
    return (c < -90.0) | (c > 90.0) | ((c >= lat0 - pad) & (c <= lat0 + pad))


def quadrant(x, y, split_x: float, split_y: float) -> Column:
    """Quadrant 1 SE, 2 NE, 3 SW, 4 NW around a split point.

    A value on a split line goes south (``y <= split``) and east
    (``x >= split``).  NULL or NaN coordinates give NULL.
    """
    xc, yc = _c(x), _c(y)
    east = xc >= F.lit(split_x)
    south = yc <= F.lit(split_y)
    q = (
        F.when(south & east, F.lit(1))
        .when(~south & east, F.lit(2))
        .when(south & ~east, F.lit(3))
        .otherwise(F.lit(4))
    )
    return F.when(is_number(xc) & is_number(yc), q)


def cell_number(value: Column, size: Column) -> Column:
    """Number of the grid cell of side ``size`` that holds ``value``.

    Numbers beyond the range of a long share the outermost cell, so that far
    coordinates keep their order and never overflow.
    """
    far = 4e18
    return F.floor(F.least(F.greatest(value / size, F.lit(-far)), F.lit(far)))
