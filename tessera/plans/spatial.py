"""Jobs over geographic points and rectangles (``geo_points``, ``geo_rects``).

The headline job counts the points strictly inside each distinct rectangle
geometry, stores the counts table and writes an ascending file of counts.
The other jobs are its variants (by id, at 32-bit precision, per quadrant
fragment) and the fragment, listing and diagnostic queries around it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.geometry import DEFAULT_SPLIT, box_is_valid, envelope, is_number, point
from tessera.operators import hotspots, quadtree, spatial
from tessera.operators.containment import BOX, containment_join
from tessera.session import read_table, run_folder
from tessera.sources.readers import (
    GEO_POINT_SCHEMA,
    GEO_RECT_SCHEMA,
    read_boxes,
    read_json_lines,
    read_points,
    round_to_real,
)
from tessera.sources.writers import name_table, read_snapshot, store_named, write_csv, write_lines, write_table

POINT_COLS = ("point_id", "longitude", "latitude")
RECT_COLS = ("rect_id", "longitude1", "latitude1", "longitude2", "latitude2")


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "geo_points").select(*POINT_COLS)


def _rects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "geo_rects").select(*RECT_COLS)


def publish_counts(counts: DataFrame, table_path: str, lines_path: str, table: str = "rectangle_counts") -> DataFrame:
    """Store the counts table, write the ascending count file, return the table sorted.

    The table can then be read by its name, ``table``, which led to earlier counts before.

    The count file holds ``count_points`` alone, one per line, ascending;
    part files concatenate in name order.  The stored table is read back so
    the counts are computed once.
    """
    write_table(counts.select(*BOX, "count_points"), table_path)
    stored = name_table(counts.sparkSession, table, table_path, counts.select(*BOX, "count_points").schema)
    write_lines(stored, "count_points", lines_path, order_by=["count_points"])
    return spatial.sort_by_count(stored)


def count_points_in_rectangles(points: DataFrame, rects: DataFrame) -> DataFrame:
    """Counts per distinct rectangle geometry from raw point and rectangle rows."""
    boxes = spatial.boxes_from_corners(rects)
    return spatial.count_points_per_box(spatial.valid_points(points), boxes)


def points_per_rectangle(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Points strictly inside each distinct rectangle geometry, ascending by count.

    Stores the ``(x1, y1, x2, y2, count_points)`` table and a text file of
    the counts alone, then returns the stored rows in ascending order.
    """
    out = out or run_folder(spark, "points_per_rectangle")
    counts = count_points_in_rectangles(_points(spark, folder), _rects(spark, folder))
    return publish_counts(counts, f"{out}/counts", f"{out}/counts_text")


def points_per_rectangle_real(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """As :func:`points_per_rectangle` after rounding coordinates to 32-bit floats."""
    out = out or run_folder(spark, "points_per_rectangle_real")
    points = _points(spark, folder).select(
        "point_id", round_to_real("longitude").alias("longitude"), round_to_real("latitude").alias("latitude")
    )
    rects = _rects(spark, folder).select("rect_id", *[round_to_real(c).alias(c) for c in RECT_COLS[1:]])
    counts = count_points_in_rectangles(points, rects)
    return publish_counts(counts, f"{out}/counts", f"{out}/counts_text")


def points_per_rect_id(spark: SparkSession, folder: str) -> DataFrame:
    """Points strictly inside each rectangle id; exact repeats of a row count once."""
    boxes = spatial.boxes_from_corners(_rects(spark, folder), keep=("rect_id",))
    points = spatial.valid_points(_points(spark, folder))
    return spatial.count_points_per_id(points, boxes, "rect_id")


def join_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Every (rectangle row, point row) pair with the point strictly inside."""
    boxes = spatial.boxes_from_corners(_rects(spark, folder), keep=("rect_id",))
    points = spatial.valid_points(_points(spark, folder))
    return containment_join(points, boxes, x="longitude", y="latitude").select("rect_id", "point_id")


def fragment_points(spark: SparkSession, folder: str, split=DEFAULT_SPLIT) -> DataFrame:
    """Each valid point with its quadrant around the split point."""
    return spatial.point_quadrants(_points(spark, folder), split).select(*POINT_COLS, "quadrant")


def fragment_rects(spark: SparkSession, folder: str, split=DEFAULT_SPLIT) -> DataFrame:
    """Each valid rectangle copied to every quadrant holding one of its corners."""
    return spatial.rect_quadrants(_rects(spark, folder), split).select(*RECT_COLS, "quadrant")


def points_per_quadrant(spark: SparkSession, folder: str, split=DEFAULT_SPLIT) -> DataFrame:
    """Number of valid points in each of the four quadrants."""
    return spatial.points_per_quadrant(_points(spark, folder), split)


def quadrant_partial_counts(spark: SparkSession, folder: str, split=DEFAULT_SPLIT) -> DataFrame:
    """Per-quadrant partial counts of points inside each box, before merging."""
    return spatial.quadrant_partial_counts(_points(spark, folder), _rects(spark, folder), split)


def fragment_table_path(folder: str, prefix: str, quadrant: int) -> str:
    """Path of the stored fragment table ``prefix + quadrant`` (``pointsFragment3``, say)."""
    return f"{folder}/{prefix}/quadrant={quadrant}"


def store_spatial_fragments(points: DataFrame, rects: DataFrame, folder: str, split=DEFAULT_SPLIT) -> DataFrame:
    """Store pointsFragment1..4 and rectFragment1..4 and report their sizes.

    Each input is tagged with its quadrant in one scan and written once with
    ``partitionBy("quadrant")``.  Every partition folder is a table of its
    own holding the source columns only (see :func:`fragment_table_path`),
    so each row is written once, and reading the parent folder gives all
    four fragments with their quadrant.  An empty quadrant gets an empty
    table with the right schema.  The eight tables can then be read by their
    names, ``spark.table("pointsFragment1")`` for one; tables that an earlier
    run named so are replaced.  Sizes come from one grouped count per input.
    """
    spark = points.sparkSession
    tagged = {
        "pointsFragment": spatial.point_quadrants(points, split).select(*POINT_COLS, "quadrant"),
        "rectFragment": spatial.rect_quadrants(rects, split).select(*RECT_COLS, "quadrant"),
    }
    rows = []
    for prefix, df in tagged.items():
        path = f"{folder}/{prefix}"
        write_table(df, path, partition_by=["quadrant"])
        stored = read_snapshot(spark, path, schema=df.schema)
        sizes = {r["quadrant"]: r["n"] for r in stored.groupBy("quadrant").agg(F.count(F.lit(1)).alias("n")).collect()}
        for q in range(1, 5):
            if not sizes.get(q):
                write_table(spark.createDataFrame([], df.drop("quadrant").schema), fragment_table_path(folder, prefix, q))
            name_table(spark, f"{prefix}{q}", fragment_table_path(folder, prefix, q), df.drop("quadrant").schema)
            rows.append((f"{prefix}{q}", int(sizes.get(q, 0))))
    return spark.createDataFrame(rows, "table_name string, row_count long")


def read_spatial_fragments(spark: SparkSession, folder: str, prefix: str, schema) -> DataFrame:
    """The four stored fragment tables of ``prefix`` as one DataFrame with their ``quadrant``."""
    return read_snapshot(spark, f"{folder}/{prefix}", schema=schema)


def write_spatial_fragments(spark: SparkSession, folder: str, split=DEFAULT_SPLIT, out: str | None = None) -> DataFrame:
    """Store the eight quadrant tables and return their row counts."""
    out = out or run_folder(spark, "spatial_fragments")
    return store_spatial_fragments(_points(spark, folder), _rects(spark, folder), out, split)


def count_within_quadrants(points: DataFrame, rects: DataFrame) -> DataFrame:
    """Counts per box from fragments with their ``quadrant``: points meet only boxes of their own, then counts are summed."""
    boxes = spatial.boxes_from_corners(rects, keep=("quadrant",))
    weighted = boxes.groupBy("quadrant", *BOX).agg(F.count(F.lit(1)).alias("_k"))
    pairs = containment_join(points.select("longitude", "latitude", "quadrant"), weighted,
                             x="longitude", y="latitude", on=("quadrant",))
    partial = pairs.groupBy("quadrant", *BOX).agg(F.sum("_k").alias("count_points"))
    return spatial.merge_partial_counts(partial)


def points_per_rectangle_quadrants(spark: SparkSession, folder: str, split=DEFAULT_SPLIT, out: str | None = None) -> DataFrame:
    """Counts per box computed within each stored quadrant fragment, then merged.

    Stores the eight fragment tables, joins each point fragment with the
    rectangle fragment of the same quadrant (the quadrant is an extra
    equi-join key, so the four joins are one plan), sums per box, stores the
    count table and the ascending count file.
    """
    out = out or run_folder(spark, "points_per_rectangle_quadrants")
    points, rects = _points(spark, folder), _rects(spark, folder)
    store_spatial_fragments(points, rects, out, split)
    quadrant = [T.StructField("quadrant", T.IntegerType())]
    pts = read_spatial_fragments(spark, out, "pointsFragment", T.StructType(points.schema.fields + quadrant))
    rcs = read_spatial_fragments(spark, out, "rectFragment", T.StructType(rects.schema.fields + quadrant))
    counts = count_within_quadrants(pts, rcs)
    return publish_counts(counts, f"{out}/counts", f"{out}/counts_text")


def empty_rectangles(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rectangles with no point strictly inside."""
    return spatial.empty_rectangles(_points(spark, folder), _rects(spark, folder))


def rect_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Rectangles the containment jobs skip or normalise, with the reason."""
    return spatial.rect_problems(_rects(spark, folder))


def hot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Score the cells of a grid of 128 by 128 over the city by the points in and around them."""
    points = _points(spark, folder)
    return hotspots.score_cells(points, x="longitude", y="latitude", west=-74.5, south=40.25, side=1 / 128, cells=128)


def quadtree_fragment_points(spark: SparkSession, folder: str, capacity: int = 1000) -> DataFrame:
    """Leaf cell of each valid point in a quadtree split to ``capacity`` points."""
    return quadtree.quadtree_cells(_points(spark, folder), capacity=capacity)


def quadtree_leaf_sizes(spark: SparkSession, folder: str, capacity: int = 1000) -> DataFrame:
    """Points in each quadtree leaf that holds any.

    Confirms the split: only leaves of the greatest depth may hold more than
    ``capacity`` points.
    """
    return quadtree.leaf_sizes(quadtree_fragment_points(spark, folder, capacity))


def approx_distinct_locations_per_rect(spark: SparkSession, folder: str, rsd: float | None = None) -> DataFrame:
    """Distinct point locations strictly inside each distinct box.

    With ``rsd`` unset the count is exact and cheap: locations are
    de-duplicated once (a partial aggregation), boxes are de-duplicated, so
    every joined (box, location) pair is unique and a plain count per box is
    the distinct count.  With ``rsd`` set, a HyperLogLog++ sketch per box is
    used instead and locations are not de-duplicated first.
    """
    points = spatial.valid_points(_points(spark, folder)).select("longitude", "latitude")
    boxes = spatial.boxes_from_corners(_rects(spark, folder)).distinct()
    if rsd is None:
        pairs = containment_join(points.distinct(), boxes, x="longitude", y="latitude",
                                 distinct_by=("longitude", "latitude"))
        agg = F.count(F.lit(1)).cast("double")
    else:
        pairs = containment_join(points, boxes, x="longitude", y="latitude")
        agg = F.approx_count_distinct(F.struct("longitude", "latitude"), rsd).cast("double")
    return pairs.groupBy(*BOX).agg(agg.alias("distinct_locations"))


# Brute-force SQL (DuckDB dialect) over the raw tables, used by the tests to
# check the grid joins: every rectangle is compared with every point.
_VALID_BOXES_SQL = """
  boxes AS (
    SELECT rect_id, longitude1, latitude1, longitude2, latitude2,
           LEAST(longitude1, longitude2) AS x1, LEAST(latitude1, latitude2) AS y1,
           GREATEST(longitude1, longitude2) AS x2, GREATEST(latitude1, latitude2) AS y2
    FROM geo_rects
    WHERE longitude1 IS NOT NULL AND latitude1 IS NOT NULL
      AND longitude2 IS NOT NULL AND latitude2 IS NOT NULL
      AND NOT isnan(longitude1) AND NOT isnan(latitude1)
      AND NOT isnan(longitude2) AND NOT isnan(latitude2)),
  pts AS (
    SELECT point_id, longitude, latitude FROM geo_points
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
      AND NOT isnan(longitude) AND NOT isnan(latitude)),
  pairs AS (
    SELECT b.*, p.point_id, p.longitude, p.latitude
    FROM boxes b JOIN pts p
      ON p.longitude > b.x1 AND p.longitude < b.x2 AND p.latitude > b.y1 AND p.latitude < b.y2)
"""

POINTS_PER_RECTANGLE_SQL = f"""
WITH {_VALID_BOXES_SQL}
SELECT x1, y1, x2, y2, CAST(COUNT(*) AS BIGINT) AS count_points
FROM pairs GROUP BY x1, y1, x2, y2
ORDER BY count_points
"""

POINTS_PER_RECT_ID_SQL = f"""
WITH {_VALID_BOXES_SQL.replace("FROM geo_rects", "FROM (SELECT DISTINCT * FROM geo_rects)")}
SELECT rect_id, CAST(COUNT(*) AS BIGINT) AS count_points FROM pairs GROUP BY rect_id
"""

JOIN_CONTAINS_SQL = f"""
WITH {_VALID_BOXES_SQL}
SELECT rect_id, point_id FROM pairs
"""

POINTS_PER_RECTANGLE_REAL_SQL = (
    "WITH "
    + _VALID_BOXES_SQL.replace(
        "FROM geo_rects",
        "FROM (SELECT rect_id, CAST(CAST(longitude1 AS FLOAT) AS DOUBLE) AS longitude1,"
        " CAST(CAST(latitude1 AS FLOAT) AS DOUBLE) AS latitude1,"
        " CAST(CAST(longitude2 AS FLOAT) AS DOUBLE) AS longitude2,"
        " CAST(CAST(latitude2 AS FLOAT) AS DOUBLE) AS latitude2 FROM geo_rects)",
    ).replace(
        "FROM geo_points",
        "FROM (SELECT point_id, CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS longitude,"
        " CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS latitude FROM geo_points)",
    )
    + """
SELECT x1, y1, x2, y2, CAST(COUNT(*) AS BIGINT) AS count_points
FROM pairs GROUP BY x1, y1, x2, y2
ORDER BY count_points
"""
)

_QUADRANT_SQL = """
  CASE WHEN {y} <= 40.718708 AND {x} >= -73.98829 THEN 1
       WHEN {y} > 40.718708 AND {x} >= -73.98829 THEN 2
       WHEN {y} <= 40.718708 AND {x} < -73.98829 THEN 3
       ELSE 4 END
"""

FRAGMENT_POINTS_SQL = f"""
SELECT point_id, longitude, latitude, {_QUADRANT_SQL.format(x="longitude", y="latitude")} AS quadrant
FROM geo_points
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
"""

FRAGMENT_RECTS_SQL = f"""
WITH boxes AS (
  SELECT * FROM geo_rects
  WHERE longitude1 IS NOT NULL AND latitude1 IS NOT NULL
    AND longitude2 IS NOT NULL AND latitude2 IS NOT NULL
    AND NOT isnan(longitude1) AND NOT isnan(latitude1)
    AND NOT isnan(longitude2) AND NOT isnan(latitude2)),
numbered AS (SELECT row_number() OVER () AS rn, * FROM boxes),
corners AS (
  SELECT rn, {_QUADRANT_SQL.format(x="longitude1", y="latitude1")} AS q FROM numbered
  UNION ALL SELECT rn, {_QUADRANT_SQL.format(x="longitude1", y="latitude2")} FROM numbered
  UNION ALL SELECT rn, {_QUADRANT_SQL.format(x="longitude2", y="latitude1")} FROM numbered
  UNION ALL SELECT rn, {_QUADRANT_SQL.format(x="longitude2", y="latitude2")} FROM numbered)
SELECT n.rect_id, n.longitude1, n.latitude1, n.longitude2, n.latitude2, c.q AS quadrant
FROM numbered n JOIN (SELECT DISTINCT rn, q FROM corners) c ON n.rn = c.rn
"""

POINTS_PER_QUADRANT_SQL = f"""
WITH q AS (SELECT * FROM (VALUES (1), (2), (3), (4)) t(quadrant)),
c AS ({FRAGMENT_POINTS_SQL})
SELECT q.quadrant, CAST(COUNT(c.point_id) AS BIGINT) AS points
FROM q LEFT JOIN c ON q.quadrant = c.quadrant GROUP BY q.quadrant
"""

QUADRANT_PARTIAL_COUNTS_SQL = f"""
WITH pq AS ({FRAGMENT_POINTS_SQL}),
rq AS ({FRAGMENT_RECTS_SQL}),
rb AS (SELECT quadrant, LEAST(longitude1, longitude2) AS x1, LEAST(latitude1, latitude2) AS y1,
              GREATEST(longitude1, longitude2) AS x2, GREATEST(latitude1, latitude2) AS y2 FROM rq)
SELECT rb.quadrant, x1, y1, x2, y2, CAST(COUNT(*) AS BIGINT) AS count_points
FROM rb JOIN pq ON pq.quadrant = rb.quadrant
  AND pq.longitude > x1 AND pq.longitude < x2 AND pq.latitude > y1 AND pq.latitude < y2
GROUP BY rb.quadrant, x1, y1, x2, y2
"""

EMPTY_RECTANGLES_SQL = f"""
WITH {_VALID_BOXES_SQL}
SELECT DISTINCT rect_id, longitude1, latitude1, longitude2, latitude2 FROM boxes b
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.rect_id = b.rect_id)
"""

RECT_PROBLEMS_SQL = """
WITH r AS (SELECT DISTINCT rect_id, longitude1, latitude1, longitude2, latitude2 FROM geo_rects),
v AS (SELECT *, NOT (longitude1 IS NULL OR latitude1 IS NULL OR longitude2 IS NULL OR latitude2 IS NULL
                 OR isnan(longitude1) OR isnan(latitude1) OR isnan(longitude2) OR isnan(latitude2)) AS ok
      FROM r),
b AS (SELECT rect_id, LEAST(longitude1, longitude2) AS x1, LEAST(latitude1, latitude2) AS y1,
             GREATEST(longitude1, longitude2) AS x2, GREATEST(latitude1, latitude2) AS y2 FROM v WHERE ok)
SELECT rect_id, 'null_corner' AS problem FROM v WHERE NOT ok
UNION SELECT rect_id, 'zero_area' FROM v WHERE ok AND (longitude1 = longitude2 OR latitude1 = latitude2)
UNION SELECT rect_id, 'swapped' FROM v WHERE ok AND (longitude1 > longitude2 OR latitude1 > latitude2)
UNION SELECT b1.rect_id, 'shared_geometry' FROM b b1 JOIN b b2
  ON b1.x1 = b2.x1 AND b1.y1 = b2.y1 AND b1.x2 = b2.x2 AND b1.y2 = b2.y2 AND b1.rect_id <> b2.rect_id
"""

APPROX_DISTINCT_LOCATIONS_PER_RECT_SQL = f"""
WITH {_VALID_BOXES_SQL}
SELECT x1, y1, x2, y2, CAST(COUNT(DISTINCT (longitude, latitude)) AS DOUBLE) AS distinct_locations
FROM pairs GROUP BY x1, y1, x2, y2
"""


def points_per_rectangle_csv(spark: SparkSession, points_path: str, rects_path: str) -> DataFrame:
    """Per-box strict-containment counts from two headerless CSV inputs.

    Both files are read as untyped text and every field converted through
    ``decimal(24,20)`` to double; empty fields, non-numbers (NaN included)
    and magnitudes of 10,000 or more become NULL and take no part.
    """
    points = read_points(spark, points_path, precision="decimal")
    rects = read_boxes(spark, rects_path, precision="decimal")
    return count_points_in_rectangles(points, rects)


def points_per_rectangle_json_lines(spark: SparkSession, points_path: str, rects_path: str, out: str | None = None) -> DataFrame:
    """:func:`points_per_rectangle` over JSON Lines inputs, stored and ascending.

    Points are ``{"point_id", "longitude", "latitude"}`` objects and
    rectangles ``{"rect_id", "longitude1", "latitude1", "longitude2",
    "latitude2"}`` objects, one per line, so both inputs split into many
    tasks however large the files are.
    """
    out = out or run_folder(spark, "points_per_rectangle_json_lines")
    points = read_json_lines(spark, points_path, GEO_POINT_SCHEMA)
    rects = read_json_lines(spark, rects_path, GEO_RECT_SCHEMA)
    counts = count_points_in_rectangles(points, rects)
    return publish_counts(counts, f"{out}/counts", f"{out}/counts_text")


def _as_real(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.select(*[F.col(c).cast("float").alias(c) for c in columns])


def load_points(spark: SparkSession, path: str, table: str, out: str) -> DataFrame:
    """Load ``longitude,latitude`` text at 32-bit precision into ``table``, with each row's point as ``geom``.

    A row without both coordinates has no point.  Tables are replaced as by :func:`store_named`.
    """
    rows = _as_real(read_points(spark, path, precision="real"), POINT_COLS[1:])
    whole = is_number("longitude") & is_number("latitude")
    return store_named(rows.withColumn("geom", F.when(whole, point("longitude", "latitude"))), table, out)


def load_rectangles(spark: SparkSession, path: str, table: str, out: str) -> DataFrame:
    """Load text lines of four corners at 32-bit precision into ``table``, with each row's box as ``geom``.

    A row with a null or NaN corner has no box.  Tables are replaced as by :func:`store_named`.
    """
    rows = _as_real(read_boxes(spark, path, precision="real"), RECT_COLS[1:])
    box = F.when(box_is_valid(*RECT_COLS[1:]), envelope(*RECT_COLS[1:]))
    return store_named(rows.withColumn("geom", box), table, out)


def rectangle_count_study(spark: SparkSession, points_path: str, rects_path: str, out: str, split=DEFAULT_SPLIT) -> DataFrame:
    """Load points and rectangles from text, fragment both, count points per rectangle, and report all tables' sizes.

    Stores the tables points, rectangles, pointsFragment1 to 4, rectFragment1
    to 4 and parallelJoinOutputTable below ``out``, replacing earlier ones of
    these names, and the counts alone, ascending, as text in ``out``/counts_text.
    """
    load_points(spark, points_path, "points", out)
    load_rectangles(spark, rects_path, "rectangles", out)
    names = ["points", "rectangles"]
    kinds = {
        "pointsFragment": spatial.point_quadrants(spark.table("points"), split),
        "rectFragment": spatial.rect_quadrants(spark.table("rectangles"), split),
    }
    for prefix, tagged in kinds.items():
        for q in range(1, 5):
            store_named(tagged.where(F.col("quadrant") == q).drop("quadrant"), f"{prefix}{q}", out)
            names.append(f"{prefix}{q}")

    def all_fragments(prefix: str, columns: tuple[str, ...]) -> DataFrame:
        parts = [
            spark.table(f"{prefix}{q}").select(F.lit(q).alias("quadrant"), *[F.col(c).cast("double").alias(c) for c in columns])
            for q in range(1, 5)
        ]
        return reduce(DataFrame.unionByName, parts)

    counts = count_within_quadrants(all_fragments("pointsFragment", POINT_COLS[1:]), all_fragments("rectFragment", RECT_COLS[1:]))
    stored = store_named(counts.select(*BOX, "count_points"), "parallelJoinOutputTable", out)
    names.append("parallelJoinOutputTable")
    write_lines(stored, "count_points", f"{out}/counts_text", order_by=["count_points"])
    sizes = [spark.table(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    return reduce(DataFrame.unionByName, sizes)


def points_per_rectangle_batch(spark: SparkSession, pairs: list[tuple[str, str]], prefix: str) -> DataFrame:
    """The CSV count for each (points file, rectangles file) pair, in order.

    Pair ``i`` (from 0) writes a headerless CSV folder ``prefix + str(i)``
    holding ``count_points`` alone, ascending, replacing any earlier folder.
    Returns ``(pair_index, x1, y1, x2, y2, count_points)`` for all pairs,
    read back from per-pair stored tables.
    """
    results = []
    for i, (points_path, rects_path) in enumerate(pairs):
        counts = points_per_rectangle_csv(spark, points_path, rects_path)
        table = f"{prefix}{i}_table"
        write_table(counts, table)
        stored = read_snapshot(spark, table)
        write_csv(stored.orderBy("count_points").select("count_points"), f"{prefix}{i}")
        results.append(stored.select(F.lit(i).alias("pair_index"), *BOX, "count_points"))
    return reduce(DataFrame.unionByName, results)

WRITE_SPATIAL_FRAGMENTS_SQL = f"""
WITH names AS (SELECT * FROM (VALUES ('pointsFragment', 1), ('pointsFragment', 2), ('pointsFragment', 3),
                                     ('pointsFragment', 4), ('rectFragment', 1), ('rectFragment', 2),
                                     ('rectFragment', 3), ('rectFragment', 4)) t(prefix, quadrant)),
p AS (SELECT quadrant, COUNT(*) AS n FROM ({FRAGMENT_POINTS_SQL}) GROUP BY quadrant),
r AS (SELECT quadrant, COUNT(*) AS n FROM ({FRAGMENT_RECTS_SQL}) GROUP BY quadrant)
SELECT names.prefix || CAST(names.quadrant AS VARCHAR) AS table_name,
       CAST(COALESCE(CASE WHEN names.prefix = 'pointsFragment' THEN p.n ELSE r.n END, 0) AS BIGINT) AS row_count
FROM names LEFT JOIN p ON names.quadrant = p.quadrant LEFT JOIN r ON names.quadrant = r.quadrant
"""

HOT_CELLS_SQL = """
WITH counted AS (
  SELECT x.range AS cell_x, y.range AS cell_y, count(p.point_id) AS points
  FROM range(128) x CROSS JOIN range(128) y LEFT JOIN geo_points p
    ON p.longitude >= -74.5 + x.range / 128.0 AND p.longitude < -74.5 + (x.range + 1) / 128.0
   AND p.latitude >= 40.25 + y.range / 128.0 AND p.latitude < 40.25 + (y.range + 1) / 128.0
  GROUP BY ALL
), around AS (
  SELECT a.cell_x, a.cell_y, a.points, sum(b.points) AS t, count(*) AS k
  FROM counted a JOIN counted b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
  GROUP BY ALL
)
SELECT cell_x::INT AS cell_x, cell_y::INT AS cell_y, points,
  (t - k * m) / nullif(s * sqrt((16384.0 * k - k * k) / 16383), 0) AS z_score
FROM around, (SELECT avg(points) AS m, stddev_pop(points) AS s FROM counted)
"""
