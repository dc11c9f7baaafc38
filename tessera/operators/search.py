"""Business search: by city and review count, by category and distance ring.

Every search is a filter over the business records plus a projection, so it
runs in one scan with no shuffle.  Distances are computed with native
trigonometric expressions; a latitude band implied by the ring's outer
radius is tested first, which is cheap and lets Parquet skip row groups.
Many city searches run in one pass by joining the records to a small table of
searches (broadcast after counting it) on the lower-cased city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import haversine_miles, latitude_band
from tessera.functions.text import record_line

SEARCH_BROADCAST_ROWS = 100_000


def as_location(location: Sequence) -> tuple[float, float]:
    """``(latitude, longitude)`` from numbers or text, latitude first."""
    lat, lon = location
    return float(lat), float(lon)


def city_condition(city: str, min_reviews: int) -> Column:
    """Lower-cased city equals the lower-cased parameter; at least ``min_reviews``.

    No trimming or Unicode normalisation; NULL never matches.
    """
    return (F.lower(F.col("city")) == F.lower(F.lit(city))) & (F.col("review_count") >= F.lit(min_reviews))


def any_category_condition(wanted: Sequence[str]) -> Column:
    """At least one element equals a wanted value exactly; NULL or empty never matches."""
    if not wanted:
        return F.lit(False)
    hit = F.arrays_overlap(F.col("categories"), F.array(*[F.lit(w) for w in wanted]))
    return F.coalesce(hit, F.lit(False))


def with_distance(df: DataFrame, location: Sequence, name: str = "distance_miles") -> DataFrame:
    lat, lon = as_location(location)
    return df.withColumn(name, haversine_miles(F.col("latitude"), F.col("longitude"), F.lit(lat), F.lit(lon)))


def ring_condition(location: Sequence, lo: float, hi: float) -> Column:
    """Cheap latitude band first, then the exact closed ring on the distance column."""
    lat, _ = as_location(location)
    band = latitude_band(F.col("latitude"), lat, hi)
    return band & F.col("distance_miles").between(F.lit(lo), F.lit(hi))


def by_city(df: DataFrame, city: str, min_reviews: int) -> DataFrame:
    """One ``line`` per matching record, repeats kept."""
    return df.where(city_condition(city, min_reviews)).select(record_line().alias("line"))


def record_lines(df: DataFrame) -> DataFrame:
    """Every record with its output line."""
    return df.select("business_id", record_line().alias("line"))


def distances(df: DataFrame, location: Sequence) -> DataFrame:
    """``(business_id, distance_miles)`` for every record."""
    return with_distance(df.select("business_id", "latitude", "longitude"), location).select(
        "business_id", "distance_miles"
    )


def in_ring(df: DataFrame, location: Sequence, lo: float, hi: float) -> DataFrame:
    """Records with ``lo <= distance <= hi`` and the distance."""
    rows = with_distance(df.select("business_id", "name", "latitude", "longitude"), location)
    return rows.where(ring_condition(location, lo, hi)).select("business_id", "name", "distance_miles")


def any_category(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Records having at least one wanted category, each matching row once."""
    return df.where(any_category_condition(wanted)).select("business_id", "name")


def by_location(df: DataFrame, wanted: Sequence[str], location: Sequence, lo: float, hi: float) -> DataFrame:
    """Upper-cased names of records in a wanted category within the ring."""
    rows = with_distance(df.where(any_category_condition(wanted)), location)
    return rows.where(ring_condition(location, lo, hi)).select(F.upper(F.col("name")).alias("name_upper"))


def by_city_batch(df: DataFrame, searches: Sequence[tuple[str, int]]) -> DataFrame:
    """``(search_index, line)`` for many city searches in one pass over ``df``.

    The searches become a small table keyed by the lower-cased city; the
    records are joined to it on that key, broadcast when its counted size
    allows, and the review minimum is a residual filter.
    """
    spark = df.sparkSession
    table = spark.createDataFrame(
        [(i, c, int(n)) for i, (c, n) in enumerate(searches)],
        "search_index int, city_param string, min_reviews int",
    ).select("search_index", F.lower("city_param").alias("_city_key"), "min_reviews")
    keyed = df.withColumn("_city_key", F.lower(F.col("city")))
    right = F.broadcast(table) if len(searches) <= SEARCH_BROADCAST_ROWS else table
    joined = keyed.join(right, "_city_key", "inner").where(F.col("review_count") >= F.col("min_reviews"))
    return joined.select("search_index", record_line().alias("line"))
