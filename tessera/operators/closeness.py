"""How many pairs of points lie close to each other, cell by cell, without listing them.

Locations are put in square cells so small that any two in one cell are close.
Most cells hold few locations.  These are sent once to their own block of cells and
to the few blocks around it that can hold close ones, and compared there.

Pairs of neighbouring cells of which one is crowded are settled by the boxes
around their locations where possible: if the boxes' furthest corners are close,
all pairs count and the totals are multiplied; if the boxes are too far apart,
none does.  Otherwise the locations are compared one by one, or, where that would
be many comparisons, both cells are cut into sixteen and their parts go through
the same steps.  So the work for a crowded place does not grow with the square of
its locations.

Coordinates may be as large as 10^9 times the radius; larger ones are close
only to points with the same coordinate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import planar_distance
from tessera.operators.joins import sized_join
from tessera.session import materialize

#: Most comparisons of single locations for one pair of cells.
COMPARED = 4096
#: Locations meet in blocks of this many cells each way, as a power of two.
_BLOCK_BITS = 2
#: Cells at this number of sides from the origin hold points of one coordinate only.
_FAR = 2.0**52
#: With the own cell, these neighbours meet every unordered pair of cells that can hold close points.
_FORWARD = [(dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)]


def close_cell(value: Column, radius: float) -> Column:
    """Number of the cell of a coordinate; cells are squares whose diagonal is just below ``radius``."""
    place = value / F.lit(radius / math.sqrt(2) * (1 - 1e-6))
    far = F.lit(1 << 60) + F.pmod(F.xxhash64(value), F.lit(1 << 60))
    return F.when(F.abs(place) < _FAR, F.floor(place)).otherwise(far)


def in_close_cells(locations: DataFrame, radius: float) -> DataFrame:
    """``locations`` (``x``, ``y``, ...) with the numbers ``cx`` and ``cy`` of their cells."""
    return locations.withColumn("cx", close_cell(F.col("x"), radius)).withColumn("cy", close_cell(F.col("y"), radius))


def cell_totals(locations: DataFrame) -> DataFrame:
    """``cx, cy, n, w, squares`` of each cell: its locations, their total weight and the sum of the squared weights."""
    return locations.groupBy("cx", "cy").agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("w")).alias("squares")
    )


def _sent_ahead(locations: DataFrame) -> DataFrame:
    """``locations`` with each block, ``kx, ky``, that can hold close ones further ahead: two to four blocks."""

    def blocks(cell: str, *steps: int) -> Column:
        return F.explode(F.array_distinct(F.array(*[F.shiftright(F.col(cell) + d, _BLOCK_BITS) for d in steps])))

    return locations.select("*", blocks("cx", 0, 2).alias("kx")).select("*", blocks("cy", -2, 2).alias("ky"))


def _met_in_blocks(locations: DataFrame, radius: float) -> DataFrame:
    """Close locations of different cells, compared one by one: ``acx, acy, bcx, bcy, pairs``.

    The join sorts its sides, so a task holds the locations of one block at a time.
    """
    columns = ["x", "y", "w", "cx", "cy"]
    rows = locations.select(*columns)
    a = _sent_ahead(rows).toDF(*[f"a{c}" for c in columns], "kx", "ky")
    b = rows.select(
        *[F.col(c).alias(f"b{c}") for c in columns], *[F.shiftright(f"c{c}", _BLOCK_BITS).alias(f"k{c}") for c in "xy"]
    )
    ahead = (F.col("bcx") > F.col("acx")) | ((F.col("bcx") == F.col("acx")) & (F.col("bcy") > F.col("acy")))
    close = a.join(b.hint("merge"), ["kx", "ky"]).where(ahead & (planar_distance("ax", "ay", "bx", "by") < radius))
    return close.select("acx", "acy", "bcx", "bcy", (F.col("aw") * F.col("bw")).alias("pairs"))


def _groups(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("w").alias("w"),
        *[f(c).alias(f"{c}{i}") for c in "xy" for i, f in ((1, F.min), (2, F.max))],
    )


def _side(groups: DataFrame, name: str, *keys: str) -> DataFrame:
    """``groups`` as a struct column, beside the columns it is joined on."""
    return groups.select(*keys, F.struct(*groups.columns).alias(name))


def _judged(pairs: DataFrame, radius: float) -> DataFrame:
    """Pairs of groups that may hold close pairs, with whether all of theirs are close."""
    least, most = [], []
    for c in "xy":
        a1, a2, b1, b2 = (F.col(f"{side}.{c}{i}") for side in "ab" for i in (1, 2))
        least.append(F.greatest(b1 - a2, a1 - b2, F.lit(0.0)))
        most.append(F.greatest(b2 - a1, a2 - b1))
    zero = F.lit(0.0)
    return pairs.where(planar_distance(least[0], least[1], zero, zero) < radius).withColumn(
        "all_close", planar_distance(most[0], most[1], zero, zero) < radius
    )


def close_pairs_between_cells(
    locations: DataFrame, totals: DataFrame, *, radius: float, compared: int = COMPARED, **options
) -> DataFrame:
    """Number of close pairs between neighbouring cells: ``acx, acy, bcx, bcy, pairs``, where there are any.

    ``locations`` holds distinct ones with weights, ``x, y, w``, and their
    cells (:func:`in_close_cells`), ``totals`` those of the cells
    (:func:`cell_totals`), both stored.  A pair of different cells may come
    several times, with a part of its close pairs each.  ``options`` go to the
    joins (:func:`sized_join`).
    """
    thin = math.isqrt(compared)
    crowded = totals.where(F.col("n") > thin).select("cx", "cy")
    found = [_met_in_blocks(sized_join(locations, crowded, ["cx", "cy"], "left_anti", **options), radius)]
    if crowded.isEmpty():
        return found[0]
    near = crowded
    for c in ("cx", "cy"):
        near = near.withColumn(c, F.explode(F.array(*[F.col(c) + d for d in range(-2, 3)])))
    members = materialize(
        sized_join(locations, near.distinct(), ["cx", "cy"], "left_semi", **options)
        .select("x", "y", "w", F.struct("cx", "cy").alias("root"), F.lit("").alias("part"))
    )
    cells = _groups(members, "root", "part")
    ahead = F.array(*[F.struct(F.lit(dx).cast("long").alias("dx"), F.lit(dy).cast("long").alias("dy")) for dx, dy in _FORWARD])
    probe = (
        _side(cells, "a").select("a", F.inline(ahead))
        .select("a", (F.col("a.root.cx") + F.col("dx")).alias("kx"), (F.col("a.root.cy") + F.col("dy")).alias("ky"))
    )
    target = _side(cells, "b").select("b", F.col("b.root.cx").alias("kx"), F.col("b.root.cy").alias("ky"))
    pairs = probe.join(target, ["kx", "ky"]).select("a", "b").where(F.greatest("a.n", "b.n") > thin)
    while True:
        judged = materialize(_judged(pairs, radius))
        roots = [F.col(f"{s}.root.{c}").alias(f"{s}{c}") for s in "ab" for c in ("cx", "cy")]
        found.append(judged.where("all_close").select(*roots, (F.col("a.w") * F.col("b.w")).alias("pairs")))
        few = F.col("a.n") * F.col("b.n") <= compared
        unclear = judged.where(~F.col("all_close"))
        single = unclear.where(few).select(
            *[F.struct(f"{s}.root", f"{s}.part").alias(s) for s in "ab"]
        )
        own = members.select(F.struct("root", "part").alias("key"), F.struct("x", "y", "w").alias("p"))
        both = single.join(own.toDF("a", "p"), "a").join(own.toDF("b", "q"), "b")
        close = both.where(planar_distance("p.x", "p.y", "q.x", "q.y") < radius)
        found.append(close.select(*roots, (F.col("p.w") * F.col("q.w")).alias("pairs")))
        crowded = unclear.where(~few)
        if crowded.isEmpty():
            break
        # Each crowded group is cut in four both ways between its outermost locations, so every cut separates some.
        cut = crowded.select(F.explode(F.array("a", "b")).alias("g")).select("g.*").distinct()
        inside = sized_join(members, cut.select("root", "part", "x1", "x2", "y1", "y2"), ["root", "part"], **options)
        quarter = [
            F.when(F.col(f"{c}2") > F.col(f"{c}1"), F.least(F.floor((F.col(c) - F.col(f"{c}1")) / (F.col(f"{c}2") - F.col(f"{c}1")) * 4), F.lit(3))).otherwise(0)
            for c in "xy"
        ]
        members = materialize(
            inside.select("x", "y", "w", "root", F.col("part").alias("whole"), F.concat("part", *[q.cast("string") for q in quarter]).alias("part"))
        )
        parts = _groups(members, "root", "whole", "part")
        keyed = [F.struct(F.col(f"{s}.root").alias("root"), F.col(f"{s}.part").alias("whole")).alias(f"k{s}") for s in "ab"]
        part = parts.select(F.struct("root", "whole").alias("key"), F.struct(*cells.columns).alias("g"))
        pairs = crowded.select(*keyed).join(part.toDF("ka", "a"), "ka").join(part.toDF("kb", "b"), "kb").select("a", "b")
    total = found[0]
    for more in found[1:]:
        total = total.unionByName(more)
    return total


def count_pairs(locations: DataFrame, *, radius: float, **options) -> DataFrame:
    """One row ``close_pairs``: unordered pairs of elements at different places nearer than ``radius``.

    ``locations`` holds distinct finite ones with their number of elements, ``x, y, w``.
    """
    placed = materialize(in_close_cells(locations, radius))
    totals = materialize(cell_totals(placed))
    within = totals.select(((F.col("w") * F.col("w") - F.col("squares")) / 2).cast("long").alias("pairs"))
    between = close_pairs_between_cells(placed, totals, radius=radius, **options)
    return within.unionByName(between.select("pairs")).agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("close_pairs")
    )
