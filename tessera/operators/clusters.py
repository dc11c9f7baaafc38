"""Density clusters of planar points.

A point with enough neighbours is a core point; core points joined by chains of
neighbouring core points form a cluster, and other points next to a core point
join its cluster.  Any two points in one cell of the grid are neighbours, so a
crowded cell needs no comparisons: all its points are core points of one
cluster.  Only points in thinly filled cells, a few per cell, are compared with
the points around them.  Clusters are then connected components of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import is_finite, planar_distance
from tessera.operators.closeness import cell_totals, close_pairs_between_cells, in_close_cells
from tessera.operators.components import connected
from tessera.operators.joins import sized_join
from tessera.operators.proximity import DEFAULT_BROADCAST_ROWS, DEFAULT_ROWS_PER_TASK, join_cells
from tessera.session import materialize

#: Points are joined by blocks of this many cells each way, as a power of two.
_BLOCK_BITS = 3


def _in_blocks(places: DataFrame) -> DataFrame:
    """``x, y`` of each place with every block, ``_kx, _ky``, that can hold neighbours.

    Neighbours are at most two cells away.  Many places have these cells all
    in one block, so they come once; the others come for two or four blocks.
    """

    def blocks(cell: str) -> Column:
        return F.explode(F.array_distinct(F.array(*[F.shiftright(F.col(cell) + d, _BLOCK_BITS) for d in (-2, 2)])))

    return places.select("x", "y", "cy", blocks("cx").alias("_kx")).select("x", "y", "_kx", blocks("cy").alias("_ky"))


def _around(few: DataFrame, others: DataFrame, value: Column, radius: float, broadcast_rows: int, rows_per_task: int) -> DataFrame:
    """Each location of ``few`` with each neighbouring one of ``others`` and its ``value``: ``x, y, value``."""
    target = others.select(
        F.col("x").alias("_bx"), F.col("y").alias("_by"), value.alias("value"),
        *[F.shiftright(c, _BLOCK_BITS).alias(k) for c, k in (("cx", "_kx"), ("cy", "_ky"))],
    )
    joined = join_cells(_in_blocks(few), target, broadcast_rows, rows_per_task)
    return joined.where(planar_distance("x", "y", "_bx", "_by") < radius).select("x", "y", "value")


def density_clusters(
    points: DataFrame,
    *,
    radius: float,
    least: int,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """``point_id, cluster_id, is_core`` for every point (``point_id, x, y``) with finite coordinates.

    Points nearer than ``radius`` are neighbours, and each is its own.  A core
    point has at least ``least`` of them.  A cluster's id is the smallest
    ``point_id`` of its core points.  Another point belongs to the cluster
    with the smallest id among its core neighbours', and to none (null) without
    such a neighbour.
    """
    sizes = {"broadcast_rows": broadcast_rows, "rows_per_task": rows_per_task}
    # Adding 0.0 turns a negative zero into a positive one, so that equal places have equal cells.
    rows = points.where(is_finite("x") & is_finite("y")).select(
        "point_id", *[(F.col(c).cast("double") + F.lit(0.0)).alias(c) for c in "xy"]
    )
    places = materialize(
        in_close_cells(rows.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"), F.min("point_id").alias("first")), radius)
    )
    totals = places.groupBy("cx", "cy").agg(F.sum("w").alias("total"))
    full = materialize(totals.where(F.col("total") >= least).select("cx", "cy", F.lit(True).alias("full")))
    judged = materialize(sized_join(places, full, ["cx", "cy"], "left", **sizes))
    thin = judged.where(F.col("full").isNull())
    core_places = materialize(
        _around(thin, places, F.col("w"), radius, **sizes).groupBy("x", "y").agg(F.sum("value").alias("near"))
        .where(F.col("near") >= least).select("x", "y", F.lit(True).alias("dense"))
    )
    core = F.coalesce("full", "dense", F.lit(False))
    judged = materialize(sized_join(judged, core_places, ["x", "y"], "left", **sizes).withColumn("is_core", core).drop("full", "dense"))
    cores = materialize(judged.where("is_core"))
    cells = materialize(cores.groupBy("cx", "cy").agg(F.min("first").alias("id")))
    # Links between cells, each known by the smallest id of its core points.
    between = close_pairs_between_cells(cores, materialize(cell_totals(cores)), radius=radius, **sizes)
    pairs = between.select("acx", "acy", "bcx", "bcy").distinct()
    ends = pairs.join(cells.toDF("acx", "acy", "a"), ["acx", "acy"]).join(cells.toDF("bcx", "bcy", "b"), ["bcx", "bcy"])
    labels = cells.join(connected(ends.select("a", "b"), **sizes), cells["id"] == F.col("node"), "left").select(
        "cx", "cy", F.coalesce("component", "id").alias("cluster_id")
    )
    labelled = materialize(sized_join(cores, materialize(labels), ["cx", "cy"], **sizes))
    edge = (
        _around(judged.where(~F.col("is_core")), labelled, F.col("cluster_id"), radius, **sizes)
        .groupBy("x", "y").agg(F.min("value").alias("cluster_id"))
    )
    known = materialize(
        labelled.select("x", "y", "cluster_id", "is_core").unionByName(edge.select("x", "y", "cluster_id", F.lit(False).alias("is_core")))
    )
    return sized_join(rows, known, ["x", "y"], "left", **sizes).select(
        "point_id", "cluster_id", F.coalesce("is_core", F.lit(False)).alias("is_core")
    )
