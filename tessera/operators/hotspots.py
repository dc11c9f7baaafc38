"""Hot and cold cells of a map grid: how far the points around a cell depart from the average."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score_cells(points: DataFrame, *, x: str, y: str, west: float, south: float, side: float, cells: int) -> DataFrame:
    """``cell_x, cell_y, points, z_score`` for every cell of a grid of ``cells`` by ``cells`` squares.

    The score is the local statistic of Getis and Ord: with the sum ``T`` over a
    cell and its adjoining cells inside the grid, their number ``k``, and mean
    ``m`` and deviation ``s`` of all ``n`` cells,
    ``(T - k m) / (s sqrt((n k - k^2) / (n - 1)))``.  It is null if all cells
    hold equally many points.  A point on a border belongs to the cell east or
    north of it; points outside the grid or without both coordinates don't count.
    """
    n = cells * cells
    placed = points.select(
        F.floor((F.col(x) - west) / side).alias("cell_x"), F.floor((F.col(y) - south) / side).alias("cell_y")
    ).where(F.col(x).between(west, west + side * cells) & F.col(y).between(south, south + side * cells))
    inside = F.col("cell_x").between(0, cells - 1) & F.col("cell_y").between(0, cells - 1)
    # From here on there is at most one row per cell.
    filled = placed.where(inside).groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("points"))
    empty = points.sparkSession.range(n).select(
        (F.col("id") % cells).alias("cell_x"), F.floor(F.col("id") / cells).alias("cell_y"), F.lit(0).cast("long").alias("points")
    )
    counted = filled.unionByName(empty)
    around = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    own = (F.col("a") == 0) & (F.col("b") == 0)
    sums = (
        counted.select("*", F.inline(around))
        .select((F.col("cell_x") + F.col("a")).alias("cell_x"), (F.col("cell_y") + F.col("b")).alias("cell_y"),
                "points", F.when(own, F.col("points")).alias("own"))
        .where(inside)
        .groupBy("cell_x", "cell_y")
        .agg(F.sum("own").alias("points"), F.sum("points").alias("around"))
    )
    # Whole decimals keep the variance exact, so that equal counts give exactly zero.
    count = F.col("points").cast("decimal(19,0)")
    overall = filled.agg(F.coalesce(F.sum("points"), F.lit(0)).alias("total"), F.coalesce(F.sum(count * count), F.lit(0)).alias("squares"))
    total = F.col("total").cast("decimal(19,0)")
    deviation = F.sqrt((F.col("squares") * n - total * total).cast("double")) / n
    width, height = (
        F.lit(3) - (F.col(c) == 0).cast("int") - (F.col(c) == cells - 1).cast("int") for c in ("cell_x", "cell_y")
    )
    k = width * height
    spread = F.col("deviation") * F.sqrt((k * n - k * k) / F.lit(max(n - 1, 1)))
    return sums.join(F.broadcast(overall.select("total", deviation.alias("deviation"))), F.lit(True)).select(
        F.col("cell_x").cast("int").alias("cell_x"),
        F.col("cell_y").cast("int").alias("cell_y"),
        "points",
        F.when(spread > 0, (F.col("around") - k * F.col("total") / n) / spread).alias("z_score"),
    )
