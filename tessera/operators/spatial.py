"""Counting points in boxes, quadrant fragments and box diagnostics.

Counting follows the bag semantics of grouping a join by box geometry: a box
listed k times (under any id) counts every point inside it k times, points
at equal coordinates each count, and boxes with no point are absent.  The
operators first collapse equal boxes to one row with their multiplicity, so
the join carries each geometry once, and the aggregation is partial (map
side) before its only shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import (
    DEFAULT_SPLIT,
    box_is_valid,
    is_number,
    normalised_box_columns,
    quadrant,
)
from tessera.operators.containment import BOX, containment_join, plan_grid, usable_boxes

GEO_CORNERS = ("longitude1", "latitude1", "longitude2", "latitude2")


def boxes_from_corners(rects: DataFrame, corners=GEO_CORNERS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalised boxes ``x1, y1, x2, y2`` of rows whose corners are numbers."""
    return rects.where(box_is_valid(*corners)).select(*keep, *normalised_box_columns(*corners))


def valid_points(points: DataFrame, x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Rows whose two coordinates are numbers (no NULL, no NaN)."""
    return points.where(is_number(x) & is_number(y))


def count_points_per_box(points: DataFrame, boxes: DataFrame, *, x: str = "longitude",
                         y: str = "latitude", **join_options) -> DataFrame:
    """``(x1, y1, x2, y2, count_points)`` for every box holding a point.

    ``boxes`` holds normalised corners, one row per listed box; equal boxes
    multiply the count.
    """
    weighted = boxes.groupBy(*BOX).agg(F.count(F.lit(1)).alias("_k"))
    pairs = containment_join(points.select(x, y), weighted, x=x, y=y, **join_options)
    return pairs.groupBy(*BOX).agg(F.sum("_k").cast("long").alias("count_points"))


def count_points_per_id(points: DataFrame, boxes: DataFrame, id_col: str, *, x: str = "longitude",
                        y: str = "latitude", **join_options) -> DataFrame:
    """``(id, count_points)`` per distinct box id; exact repeats of a row count once."""
    distinct_boxes = boxes.select(id_col, *BOX).distinct()
    pairs = containment_join(points.select(x, y), distinct_boxes, x=x, y=y, **join_options)
    return pairs.groupBy(id_col).agg(F.count(F.lit(1)).cast("long").alias("count_points"))


def sort_by_count(counts: DataFrame) -> DataFrame:
    """Ascending by count; the box breaks ties so the order is repeatable."""
    return counts.orderBy("count_points", *BOX)


def point_quadrants(points: DataFrame, split=DEFAULT_SPLIT, x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Each valid point with its quadrant (1 SE, 2 NE, 3 SW, 4 NW)."""
    return valid_points(points, x, y).withColumn("quadrant", quadrant(x, y, *split))


def rect_quadrants(rects: DataFrame, split=DEFAULT_SPLIT, corners=GEO_CORNERS) -> DataFrame:
    """Each valid rectangle once per distinct quadrant holding one of its corners.

    The four corners are tested on their own and the distinct quadrants
    kept, so a row yields one to four copies, columns unchanged.
    """
    x1, y1, x2, y2 = corners
    qs = F.array_distinct(
        F.array(
            quadrant(x1, y1, *split),
            quadrant(x1, y2, *split),
            quadrant(x2, y1, *split),
            quadrant(x2, y2, *split),
        )
    )
    return rects.where(box_is_valid(*corners)).withColumn("quadrant", F.explode(qs))


def quadrant_partial_counts(points: DataFrame, rects: DataFrame, split=DEFAULT_SPLIT) -> DataFrame:
    """Per (quadrant, box) counts of the quadrant's points in the quadrant's boxes.

    Points are in one quadrant, so summing the partial counts over quadrants
    gives :func:`count_points_per_box` exactly; the quadrant is an extra
    equi-join key next to the grid cell, so points only meet the boxes of
    their own quadrant.
    """
    pq = point_quadrants(points, split).select("longitude", "latitude", "quadrant")
    rq = rect_quadrants(rects, split).select("quadrant", *normalised_box_columns(*GEO_CORNERS))
    weighted = rq.groupBy("quadrant", *BOX).agg(F.count(F.lit(1)).alias("_k"))
    pairs = containment_join(pq, weighted, x="longitude", y="latitude", on=("quadrant",))
    return pairs.groupBy("quadrant", *BOX).agg(F.sum("_k").cast("long").alias("count_points"))


def merge_partial_counts(partials: DataFrame) -> DataFrame:
    """Sum per-quadrant counts of each box."""
    return partials.groupBy(*BOX).agg(F.sum("count_points").cast("long").alias("count_points"))


def points_per_quadrant(points: DataFrame, split=DEFAULT_SPLIT) -> DataFrame:
    """Always four rows ``(quadrant, points)``; empty quadrants give 0."""
    spark = points.sparkSession
    quadrants = spark.range(1, 5).select(F.col("id").cast("int").alias("quadrant"))
    counts = point_quadrants(points, split).groupBy("quadrant").agg(F.count(F.lit(1)).alias("points"))
    return (
        quadrants.join(F.broadcast(counts), "quadrant", "left")
        .select("quadrant", F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("points"))
    )


def empty_rectangles(points: DataFrame, rects: DataFrame, id_col: str = "rect_id") -> DataFrame:
    """Distinct valid rectangles with no point strictly inside, own corners kept."""
    valid = rects.where(box_is_valid(*GEO_CORNERS)).select(id_col, *GEO_CORNERS).distinct()
    with_box = valid.select("*", *normalised_box_columns(*GEO_CORNERS))
    counted = count_points_per_box(points, with_box.select(*BOX))
    return with_box.join(counted.select(*BOX), list(BOX), "left_anti").select(id_col, *GEO_CORNERS)


def rect_problems(rects: DataFrame, id_col: str = "rect_id") -> DataFrame:
    """``(id, problem)`` for rectangles the containment jobs skip or normalise.

    ``null_corner`` for a NULL or NaN corner; for the others ``zero_area``,
    ``swapped`` and ``shared_geometry`` (another id has the same box).
    """
    x1, y1, x2, y2 = GEO_CORNERS
    rows = rects.select(id_col, *GEO_CORNERS).distinct()
    valid = box_is_valid(*GEO_CORNERS)
    base = rows.select(
        id_col,
        F.array_compact(
            F.array(
                F.when(~valid, F.lit("null_corner")),
                F.when(valid & ((F.col(x1) == F.col(x2)) | (F.col(y1) == F.col(y2))), F.lit("zero_area")),
                F.when(valid & ((F.col(x1) > F.col(x2)) | (F.col(y1) > F.col(y2))), F.lit("swapped")),
            )
        ).alias("problems"),
    ).select(id_col, F.explode("problems").alias("problem"))
    boxes = rows.where(valid).select(id_col, *normalised_box_columns(*GEO_CORNERS))
    # Partial min/max per box collapses before the shuffle; a box is shared
    # when two different ids map to it.
    shared_boxes = (
        boxes.groupBy(*BOX)
        .agg(F.min(id_col).alias("_lo"), F.max(id_col).alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select(*BOX)
    )
    shared = boxes.join(shared_boxes, list(BOX), "left_semi").select(id_col, F.lit("shared_geometry").alias("problem"))
    return base.unionByName(shared).distinct()


__all__ = [
    "boxes_from_corners",
    "valid_points",
    "count_points_per_box",
    "count_points_per_id",
    "sort_by_count",
    "point_quadrants",
    "rect_quadrants",
    "quadrant_partial_counts",
    "merge_partial_counts",
    "points_per_quadrant",
    "empty_rectangles",
    "rect_problems",
    "plan_grid",
    "usable_boxes",
]
