"""Business search jobs over ``business_records``.

The city search writes one ``$``-separated upper-case line per match; the
location search writes upper-cased names of records in wanted categories
within a great-circle ring around a location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import search
from tessera.session import read_table, run_folder
from tessera.sources.readers import read_business_records
from tessera.sources.writers import guard_not_reading, read_snapshot, write_lines, write_table

CITY = "Phoenix"
MIN_REVIEWS = 25
CATEGORIES = ("Fashion", "Food", "Cafes")
LOCATION = (33.42315, -111.549409)
RING = (10.0, 20.0)
# Searches of the batch job: (city, minimum reviews); the accented city is precomposed.
CITY_SEARCHES = (("Phoenix", 25), ("las vegas", 100), ("Montréal", 10), ("Tempe", 0))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "business_records")


def load_business_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed business rows from ``{"BusinessRecords": [...]}`` JSON files."""
    return read_business_records(spark, paths, wrapped=True)


def load_business_json_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed business rows from JSON Lines, one document per line (splits for large files)."""
    return read_business_records(spark, paths, wrapped=False)


def business_by_city_json_lines(spark: SparkSession, paths: str | list[str], out: str | None = None) -> DataFrame:
    """The Phoenix city search straight from JSON Lines business documents."""
    out = out or run_folder(spark, "business_by_city_json_lines")
    return city_search(load_business_json_lines(spark, paths), CITY, MIN_REVIEWS, f"{out}/lines")


def business_by_location_json_lines(spark: SparkSession, paths: str | list[str], out: str | None = None) -> DataFrame:
    """The category and distance-ring search straight from JSON Lines business documents."""
    out = out or run_folder(spark, "business_by_location_json_lines")
    return location_search(load_business_json_lines(spark, paths), CATEGORIES, LOCATION, *RING, f"{out}/names")


def _stored_rows(rows: DataFrame, out_path: str) -> DataFrame:
    """Compute the rows of a search once, into a table beside its text output."""
    return read_snapshot(rows.sparkSession, write_table(rows, f"{out_path}_rows"), schema=rows.schema)


def city_search(records: DataFrame, city: str, min_reviews: int, out_path: str) -> DataFrame:
    """Write the city-search lines as text (replacing old output) and return them.

    A line may hold newlines from the address, so the rows are also stored as
    a table, from which the text is written and the result read.
    """
    lines = _stored_rows(search.by_city(records, city, min_reviews), out_path)
    write_lines(lines, "line", out_path)
    return lines


def business_by_city(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lines of businesses in Phoenix with at least 25 reviews."""
    out = out or run_folder(spark, "business_by_city")
    return city_search(_records(spark, folder), CITY, MIN_REVIEWS, f"{out}/lines")


def location_search(records: DataFrame, categories: Sequence[str], location: Sequence, lo: float, hi: float,
                    out_path: str) -> DataFrame:
    """Write upper-cased names of matches as text (replacing old output) and return them."""
    names = _stored_rows(search.by_location(records, categories, location, lo, hi), out_path)
    write_lines(names, "name_upper", out_path)
    return names


def business_by_location(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Names of businesses in Fashion, Food or Cafes 10 to 20 miles from the location."""
    out = out or run_folder(spark, "business_by_location")
    return location_search(_records(spark, folder), CATEGORIES, LOCATION, *RING, f"{out}/names")


def business_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle miles from every business to the location."""
    return search.distances(_records(spark, folder), LOCATION)


def business_in_ring(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses 10 to 20 miles from the location, with the distance."""
    return search.in_ring(_records(spark, folder), LOCATION, *RING)


def business_any_category(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses with at least one of the wanted categories."""
    return search.any_category(_records(spark, folder), CATEGORIES)


def business_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every business rendered as its city-search output line."""
    return search.record_lines(_records(spark, folder))


def city_search_batch(records: DataFrame, searches: Sequence[tuple[str, int]], out_path: str) -> DataFrame:
    """Answer many city searches in one pass; one text folder per search index, also without matches."""
    lines = _stored_rows(search.by_city_batch(records, searches), out_path)
    guard_not_reading(lines, out_path)
    lines.write.mode("overwrite").partitionBy("search_index").text(out_path)
    matched = {r["search_index"] for r in lines.select("search_index").distinct().collect()}
    for index in set(range(len(searches))) - matched:
        lines.where("false").select("line").write.mode("overwrite").text(f"{out_path}/search_index={index}")
    return lines


def business_by_city_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The four city searches of :data:`CITY_SEARCHES` in one pass."""
    out = out or run_folder(spark, "business_by_city_batch")
    return city_search_batch(_records(spark, folder), CITY_SEARCHES, f"{out}/lines")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
_LINE_SQL = (
    "concat_ws('$', COALESCE(upper(name), ''), COALESCE(upper(full_address), ''), COALESCE(upper(city), ''),"
    " COALESCE(upper(state), ''), COALESCE(CAST(stars AS VARCHAR), ''))"
)
_DISTANCE_SQL = """
  3959.0 * 2 * atan2(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END), sqrt(1 - CASE WHEN a > 1 THEN 1.0 ELSE a END))
"""
_WITH_A_SQL = """
  SELECT *, sin((radians(33.42315) - radians(latitude)) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(33.42315))
              * sin((radians(-111.549409) - radians(longitude)) / 2) ^ 2 AS a
  FROM business_records
"""
BUSINESS_BY_CITY_SQL = f"SELECT {_LINE_SQL} AS line FROM business_records WHERE lower(city) = lower('Phoenix') AND review_count >= 25"
BUSINESS_RECORD_LINES_SQL = f"SELECT business_id, {_LINE_SQL} AS line FROM business_records"
BUSINESS_DISTANCE_SQL = f"SELECT business_id, {_DISTANCE_SQL} AS distance_miles FROM ({_WITH_A_SQL})"
BUSINESS_IN_RING_SQL = f"""
SELECT business_id, name, d AS distance_miles
FROM (SELECT business_id, name, {_DISTANCE_SQL} AS d FROM ({_WITH_A_SQL})) WHERE d >= 10 AND d <= 20
"""
BUSINESS_ANY_CATEGORY_SQL = """
SELECT business_id, name FROM business_records
WHERE list_has_any(categories, ['Fashion', 'Food', 'Cafes'])
"""
BUSINESS_BY_LOCATION_SQL = f"""
SELECT upper(name) AS name_upper
FROM (SELECT name, categories, {_DISTANCE_SQL} AS d FROM ({_WITH_A_SQL}))
WHERE d >= 10 AND d <= 20 AND list_has_any(categories, ['Fashion', 'Food', 'Cafes'])
"""
BUSINESS_BY_CITY_BATCH_SQL = f"""
SELECT s.i AS search_index, {_LINE_SQL} AS line
FROM business_records b JOIN (VALUES (0, 'Phoenix', 25), (1, 'las vegas', 100), (2, 'Montréal', 10),
                                     (3, 'Tempe', 0)) s(i, c, n)
  ON lower(b.city) = lower(s.c) AND b.review_count >= s.n
"""
