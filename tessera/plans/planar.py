"""The planar proximity job over ``plane_points (x, y)`` and ``plane_envelopes``.

Points with both coordinates above 500 and envelopes with all four values
above 900 are stored at paths (replacing earlier contents); the stored tables
are counted, points strictly inside envelopes are found with the grid
containment join, and pairs of contained points closer than 2 units (and not
at the same place) are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clusters
from tessera.operators import proximity as px
from tessera.session import read_table, run_folder
from tessera.sources.writers import read_snapshot, write_table

POINT_THRESHOLD = 500.0
ENVELOPE_THRESHOLD = 900.0
RADIUS = 2.0
SWEEP_RADII = (0.5, 1.0, 2.0, 4.0)
POINT_COLS = ["x", "y"]
ENVELOPE_COLS = list(px.ENVELOPE_CORNERS)


def ingest(source: DataFrame, columns: list[str], threshold: float, store_path: str, fmt: str = "parquet") -> DataFrame:
    """Keep rows with every column strictly above ``threshold``; store and read back.

    A rerun replaces the stored rows (never appends).
    """
    kept = source.select(*columns).where(px.all_above(columns, threshold))
    write_table(kept, store_path, fmt=fmt)
    return read_snapshot(source.sparkSession, store_path, fmt=fmt)


def count_rows(df: DataFrame) -> DataFrame:
    """One row ``row_count``; an empty table gives 0."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def proximity_job(points_source: DataFrame, envelopes_source: DataFrame, folder: str, *,
                  point_threshold: float = POINT_THRESHOLD, envelope_threshold: float = ENVELOPE_THRESHOLD,
                  radius: float = RADIUS, fmt: str = "parquet") -> DataFrame:
    """Store filtered points and envelopes, count both stores, count close pairs.

    Every later step reads the stores written by the earlier ones.  Returns
    one row ``(stored_points, stored_envelopes, close_pairs)``.
    """
    points = ingest(points_source, POINT_COLS, point_threshold, f"{folder}/points", fmt)
    n_points = count_rows(points).first()["row_count"]
    envelopes = ingest(envelopes_source, ENVELOPE_COLS, envelope_threshold, f"{folder}/envelopes", fmt)
    n_envelopes = count_rows(envelopes).first()["row_count"]
    weighted = px.contained_locations(points, envelopes, per_envelope=True)
    pairs = px.count_close_pairs(weighted, radius=radius)
    return pairs.select(
        F.lit(n_points).cast("long").alias("stored_points"),
        F.lit(n_envelopes).cast("long").alias("stored_envelopes"),
        "close_pairs",
    )


def _stored_points(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "planar_points")
    return ingest(read_table(spark, folder, "plane_points"), POINT_COLS, POINT_THRESHOLD, f"{out}/points")


def _stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    out = run_folder(spark, "planar")
    points = _stored_points(spark, folder)
    envelopes = ingest(read_table(spark, folder, "plane_envelopes"), ENVELOPE_COLS, ENVELOPE_THRESHOLD,
                       f"{out}/envelopes")
    return points, envelopes


def points_in_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored points strictly inside stored envelopes, once per containing envelope."""
    points, envelopes = _stored(spark, folder)
    return px.contained_rows(points, envelopes)


def points_in_envelopes_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Stored point rows inside at least one envelope, each row once."""
    points, envelopes = _stored(spark, folder)
    weighted = px.contained_locations(points, envelopes, per_envelope=False)
    return px.repeat_rows(weighted, F.col("w")).select("x", "y")


def close_pair_list(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of contained elements with ``0 < d < 2``."""
    points, envelopes = _stored(spark, folder)
    return px.list_close_pairs(px.contained_locations(points, envelopes, per_envelope=True), radius=RADIUS)


def close_pairs_in_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered close pairs among contained points, a point counting once per envelope."""
    points, envelopes = _stored(spark, folder)
    return px.count_close_pairs(px.contained_locations(points, envelopes, per_envelope=True), radius=RADIUS)


def close_pairs_distinct_in_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered close pairs among points inside any envelope, each point once."""
    points, envelopes = _stored(spark, folder)
    return px.count_close_pairs(px.contained_locations(points, envelopes, per_envelope=False), radius=RADIUS)


def close_pairs_all_points(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered close pairs among all stored points."""
    return px.count_close_pairs(px.locations(_stored_points(spark, folder)), radius=RADIUS)


def density_clusters(spark: SparkSession, folder: str, radius: float = RADIUS, least: int = 10) -> DataFrame:
    """Clusters of crowded places among all planar points; isolated points have no cluster."""
    return clusters.density_clusters(read_table(spark, folder, "plane_points"), radius=radius, least=least)


def close_pairs_radius_sweep(spark: SparkSession, folder: str, radii=SWEEP_RADII) -> DataFrame:
    """Close-pair counts of contained points for several radii from one pair search.

    Shows how the count of :func:`close_pairs_in_envelopes` grows with the
    radius without rerunning the job once per radius.
    """
    points, envelopes = _stored(spark, folder)
    return px.count_close_pairs_by_radius(px.contained_locations(points, envelopes, per_envelope=True), radii)


def approx_close_pairs_in_envelopes(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Sample-based estimate of :func:`close_pairs_in_envelopes`."""
    points, envelopes = _stored(spark, folder)
    return px.estimate_close_pairs(px.contained_rows(points, envelopes), fraction=fraction, radius=RADIUS)


# Reference SQL (DuckDB dialect) over the raw tables: brute-force pair checks.
_CONTAINED_SQL = """
  p AS (SELECT x, y FROM plane_points WHERE x > 500 AND y > 500),
  e AS (SELECT LEAST(column_1, column_3) AS x1, LEAST(column_2, column_4) AS y1,
               GREATEST(column_1, column_3) AS x2, GREATEST(column_2, column_4) AS y2
        FROM plane_envelopes
        WHERE column_1 > 900 AND column_2 > 900 AND column_3 > 900 AND column_4 > 900
          AND NOT isnan(column_1) AND NOT isnan(column_2) AND NOT isnan(column_3) AND NOT isnan(column_4)),
  c AS (SELECT p.x, p.y FROM p JOIN e ON p.x > e.x1 AND p.x < e.x2 AND p.y > e.y1 AND p.y < e.y2
        WHERE NOT isnan(p.x) AND NOT isnan(p.y))
"""
_PAIRS_SQL = """
  SELECT a.x AS a1, a.y AS b1, b.x AS a2, b.y AS b2
  FROM {src} a JOIN {src} b
    ON a.id <> b.id AND b.x > a.x - 2 AND b.x < a.x + 2 AND b.y > a.y - 2 AND b.y < a.y + 2
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) > 0
    AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 2
"""
POINTS_IN_ENVELOPES_SQL = f"WITH {_CONTAINED_SQL} SELECT x, y FROM c"
POINTS_IN_ENVELOPES_DISTINCT_SQL = f"""
WITH {_CONTAINED_SQL.replace("p AS (SELECT x, y", "p AS (SELECT row_number() OVER () AS id, x, y")
                    .replace("c AS (SELECT p.x, p.y", "c AS (SELECT DISTINCT p.id, p.x, p.y")}
SELECT x, y FROM c
"""
CLOSE_PAIR_LIST_SQL = f"""
WITH {_CONTAINED_SQL}, n AS (SELECT row_number() OVER () AS id, x, y FROM c)
{_PAIRS_SQL.format(src="n")}
"""
CLOSE_PAIRS_IN_ENVELOPES_SQL = f"""
WITH {_CONTAINED_SQL}, n AS (SELECT row_number() OVER () AS id, x, y FROM c)
SELECT CAST(COUNT(*) / 2 AS BIGINT) AS close_pairs FROM ({_PAIRS_SQL.format(src="n")})
"""
CLOSE_PAIRS_DISTINCT_IN_ENVELOPES_SQL = f"""
WITH {_CONTAINED_SQL.replace("p AS (SELECT x, y", "p AS (SELECT row_number() OVER () AS id, x, y")
                    .replace("c AS (SELECT p.x, p.y", "c AS (SELECT DISTINCT p.id, p.x, p.y")}
SELECT CAST(COUNT(*) / 2 AS BIGINT) AS close_pairs FROM ({_PAIRS_SQL.format(src="c")})
"""
CLOSE_PAIRS_ALL_POINTS_SQL = f"""
WITH n AS (SELECT row_number() OVER () AS id, x, y FROM plane_points
           WHERE x > 500 AND y > 500 AND NOT isnan(x) AND NOT isnan(y))
SELECT CAST(COUNT(*) / 2 AS BIGINT) AS close_pairs FROM ({_PAIRS_SQL.format(src="n")})
"""
CLOSE_PAIRS_RADIUS_SWEEP_SQL = f"""
WITH {_CONTAINED_SQL}, n AS (SELECT row_number() OVER () AS id, x, y FROM c),
  d AS (SELECT sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
        FROM n a JOIN n b
          ON a.id < b.id AND b.x > a.x - 4 AND b.x < a.x + 4 AND b.y > a.y - 4 AND b.y < a.y + 4),
  r AS (SELECT CAST(radius AS DOUBLE) AS radius FROM (VALUES (0.5), (1.0), (2.0), (4.0)) v(radius))
SELECT r.radius, CAST(COUNT(d.dist) AS BIGINT) AS close_pairs
FROM r LEFT JOIN d ON d.dist > 0 AND d.dist < r.radius
GROUP BY r.radius
"""
