"""Column builders: distances, containment and quadrants."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import geometry as g


def test_haversine_known_values(spark):
    rows = [(0.0, 0.0), (0.0, 1.0), (0.0, 180.0), (None, 0.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    out = df.select(g.haversine_miles(F.lit(0.0), F.lit(0.0), "lat", "lon").alias("d")).collect()
    got = [r.d for r in out]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(69.097585, abs=1e-6)
    assert got[2] == pytest.approx(12437.565316, abs=1e-6)
    assert got[3] is None


def test_contains_is_strict_and_rejects_nan(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0), (0.0, 1.0), (4.0, 1.0), (float("nan"), 1.0), (None, 1.0)], "x double, y double"
    )
    out = df.select(g.contains(F.lit(0.0), F.lit(0.0), F.lit(4.0), F.lit(4.0), "x", "y").alias("c")).collect()
    assert [bool(r.c) if r.c is not None else None for r in out] == [True, False, False, False, None]


def test_quadrant_ties_go_south_and_east(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0), (0.0, 1.0), (-1.0, 0.0), (-1.0, 1.0), (float("nan"), 0.0)], "x double, y double"
    )
    out = [r.q for r in df.select(g.quadrant("x", "y", 0.0, 0.0).alias("q")).collect()]
    assert out == [1, 2, 3, 4, None]


def test_latitude_band_never_drops_a_ring_member(spark):
    lat0, hi = 33.42315, 20.0
    lats = [lat0 + d for d in (-0.3, -0.29, -0.2, 0.0, 0.2, 0.29, 0.3, 120.0)]
    df = spark.createDataFrame([(v, -111.549409) for v in lats], "lat double, lon double")
    d = g.haversine_miles("lat", "lon", F.lit(lat0), F.lit(-111.549409))
    rows = df.select(d.alias("d"), g.latitude_band("lat", lat0, hi).alias("band")).collect()
    for r in rows:
        if r.d is not None and not math.isnan(r.d) and r.d <= hi:
            assert r.band
