"""Point-in-box joins as grid equi-joins.

Spark has no spatial join: a pure range predicate plans as a nested-loop or
Cartesian product.  Following partition-based spatial-merge join (Patel and
DeWitt, SIGMOD 1996), every box is copied to the grid cells it overlaps and
every point gets the one cell that holds it, so the join becomes an equi-join
on the cell key with the strict containment test as a residual filter.  Each
point lies in exactly one cell per level and each box sits on exactly one
level, so no (box, point) pair is produced twice.

Cells come in levels.  Level ``L`` uses square cells of side
``base * 2**L``; a box is placed on the lowest level where it spans at most
``max_cells_per_axis`` cells per axis, so a huge box never explodes into
millions of cells and small boxes keep tight cells.

Physical strategy, decided from counted sizes, never guessed:

* the exploded box side is broadcast when its row count is within
  ``broadcast_rows`` -- points are then joined in place without a shuffle,
  which also makes hot spots among points harmless;
* otherwise both sides shuffle on the cell key, and cells holding more than
  ``rows_per_task`` points are salted: their points are spread over several
  sub-keys and the box copies for those cells are replicated to each sub-key.
  The hot-cell table is bounded by ``points / rows_per_task`` rows; it is
  broadcast after counting it, and joined by shuffling if it is too large.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import cell_number, contains, is_finite

# Rows of exploded box cells that may be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Points per join key above which a cell is salted in the shuffle strategy.
DEFAULT_ROWS_PER_TASK = 1_000_000

_LV, _CX, _CY, _SALT = "_lv", "_cx", "_cy", "_salt"
BOX = ("x1", "y1", "x2", "y2")
# Cells of this level are infinitely large: every finite coordinate lies in cell 0.
OPEN_LEVEL = 2000


@dataclass(frozen=True)
class GridPlan:
    """How a containment join is laid out: cell sizes and join strategy."""

    base_cell: float
    levels: tuple[int, ...]
    max_cells_per_axis: int
    box_cells: int
    broadcast: bool


def usable_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes that can contain a point: known corners and positive area.

    ``boxes`` must already hold normalised ``x1 <= x2`` and ``y1 <= y2``.
    Zero-width boxes contain nothing under strict containment; a box may be
    open to a side, with an infinite corner.
    """
    known = F.lit(True)
    for corner in BOX:
        known = known & F.col(corner).isNotNull() & ~F.isnan(corner)
    return boxes.where(known & (F.col("x1") < F.col("x2")) & (F.col("y1") < F.col("y2")))


def _is_open() -> Column:
    """True for boxes with an infinite corner."""
    return F.greatest(*[F.abs(F.col(c)) for c in BOX]) == F.lit(float("inf"))


def _level_expr(base: float, k: int) -> Column:
    """Level whose cells a box spans at most ``k`` of per axis.

    Levels below 0 come in steps of four, so that boxes far smaller than the
    base cell get cells of their own size without many levels for the points.
    Open boxes share one level with a single cell.
    """
    side = F.greatest(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    raw = F.ceil(F.log2(side / F.lit(base * max(k - 1, 1))))
    level = F.when(raw >= 0, raw).otherwise(F.ceil(raw / 4) * 4)
    return F.when(_is_open(), F.lit(OPEN_LEVEL)).otherwise(level).cast("int")


def _cell(corner: str, size: Column) -> Column:
    return F.when(_is_open(), F.lit(0).cast("long")).otherwise(cell_number(F.col(corner), size))


def plan_grid(
    boxes: DataFrame,
    *,
    base_cell: float | None = None,
    max_cells_per_axis: int = 4,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> GridPlan:
    """Pick cell sizes and the join strategy from two small passes over boxes.

    The base cell defaults to the lower quartile of box sides, so most boxes
    span a handful of cells.  The boxes must be usable (:func:`usable_boxes`).
    """
    if base_cell is None:
        side = F.greatest(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
        row = boxes.agg(F.percentile_approx(side, 0.25, 1000).alias("q")).first()
        q = row["q"] if row is not None else None
        base_cell = float(q) if q is not None and q > 0 and math.isfinite(q) else 1.0
    lv = _level_expr(base_cell, max_cells_per_axis)
    size = F.lit(base_cell) * F.pow(F.lit(2.0), lv)
    nx = _cell("x2", size) - _cell("x1", size) + 1
    ny = _cell("y2", size) - _cell("y1", size) + 1
    stats = boxes.agg(
        F.coalesce(F.sum(nx * ny), F.lit(0)).alias("cells"),
        F.array_sort(F.collect_set(lv)).alias("levels"),
    ).first()
    levels = tuple(int(v) for v in (stats["levels"] or [0])) or (0,)
    cells = int(stats["cells"] or 0)
    return GridPlan(
        base_cell=base_cell,
        levels=levels,
        max_cells_per_axis=max_cells_per_axis,
        box_cells=cells,
        broadcast=cells <= broadcast_rows,
    )


def explode_box_cells(boxes: DataFrame, plan: GridPlan) -> DataFrame:
    """One row per (box, overlapped cell) with the cell key columns."""
    lv = _level_expr(plan.base_cell, plan.max_cells_per_axis)
    size = F.lit(plan.base_cell) * F.pow(F.lit(2.0), F.col(_LV))
    return (
        boxes.withColumn(_LV, lv)
        .withColumn(_CX, F.explode(F.sequence(_cell("x1", size), _cell("x2", size))))
        .withColumn(_CY, F.explode(F.sequence(_cell("y1", size), _cell("y2", size))))
    )


def point_cells(points: DataFrame, plan: GridPlan, x: str, y: str) -> DataFrame:
    """Add the cell key of each point on every level used by some box."""
    keys = []
    for level in plan.levels:
        size = F.lit(plan.base_cell) * F.pow(F.lit(2.0), F.lit(float(level)))
        keys.append(
            F.struct(
                F.lit(level).alias(_LV),
                cell_number(F.col(x), size).alias(_CX),
                cell_number(F.col(y), size).alias(_CY),
            )
        )
    if len(keys) == 1:
        k = keys[0]
        return points.select("*", k[_LV].alias(_LV), k[_CX].alias(_CX), k[_CY].alias(_CY))
    return points.select("*", F.inline(F.array(*keys)))


def _salted(point_keys: DataFrame, box_keys: DataFrame, rows_per_task: int, distinct_by: tuple[str, ...] = (),
            hot_rows: int = DEFAULT_BROADCAST_ROWS):
    """Spread hot cells over several join keys (shuffle strategy only)."""
    hot = (
        point_keys.groupBy(_LV, _CX, _CY)
        .count()
        .where(F.col("count") > rows_per_task)
        .select(_LV, _CX, _CY, F.ceil(F.col("count") / rows_per_task).cast("int").alias("_n"))
    )
    if hot.count() <= hot_rows:
        hot = F.broadcast(hot)
    # A lost task must give each row the same salt again.  Columns that tell
    # the rows apart do so wherever the rows come from.  Row positions also
    # spread identical points, but only repeat for rows straight from a scan.
    row_hash = F.xxhash64(*(distinct_by or (F.monotonically_increasing_id(),)))
    pk = (
        point_keys.join(hot, [_LV, _CX, _CY], "left")
        .withColumn(_SALT, F.when(F.col("_n").isNull(), 0).otherwise(F.pmod(row_hash, F.col("_n"))).cast("int"))
        .drop("_n")
    )
    bk = (
        box_keys.join(hot, [_LV, _CX, _CY], "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_n"), F.lit(1)) - 1)))
        .drop("_n")
    )
    return pk, bk


def containment_join(
    points: DataFrame,
    boxes: DataFrame,
    *,
    x: str = "x",
    y: str = "y",
    plan: GridPlan | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salt: bool = True,
    on: tuple[str, ...] = (),
    distinct_by: tuple[str, ...] = (),
) -> DataFrame:
    """Every (box row, point row) pair with the point strictly inside.

    ``boxes`` holds normalised ``x1, y1, x2, y2`` plus any payload columns;
    ``points`` holds ``x`` and ``y`` plus payload.  Column names of the two
    sides must not clash.  Repeated rows on either side give repeated pairs.
    Points with a NULL, NaN or infinite coordinate never match.  ``on``
    names extra columns present on both sides that must be equal (a
    fragment number, say); they join as equi-keys next to the cell.  ``salt``
    must be off when ``points`` is a stream: hot cells cannot be counted
    ahead of an unbounded input, so a large box side is then shuffled
    without salting.  ``distinct_by`` names columns that tell the points
    apart; it is needed when ``points`` come out of a shuffle, whose row order
    may differ when a lost task is computed again.
    """
    boxes = usable_boxes(boxes)
    if plan is None:
        plan = plan_grid(boxes, broadcast_rows=broadcast_rows)
    pts = point_cells(points.where(is_finite(x) & is_finite(y)), plan, x, y)
    cells = explode_box_cells(boxes, plan)
    keys = [_LV, _CX, _CY, *on]
    if plan.broadcast:
        joined = pts.join(F.broadcast(cells), keys, "inner")
    elif salt:
        pts, cells = _salted(pts, cells, rows_per_task, distinct_by)
        joined = pts.join(cells, keys + [_SALT], "inner").drop(_SALT)
    else:
        joined = pts.join(cells, keys, "inner")
    inside = contains("x1", "y1", "x2", "y2", x, y)
    return joined.where(inside).drop(_LV, _CX, _CY)
