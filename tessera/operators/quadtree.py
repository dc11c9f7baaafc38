"""Quadtree fragmentation of points without moving points through the driver.

The root cell is longitude [-180, 180] x latitude [-90, 90].  A cell with more
than ``capacity`` points, and of depth below ``max_depth``, splits at its
centre into four children numbered like the quadrant fragments (1 SE, 2 NE,
3 SW, 4 NW); a point on a centre line goes south and east.

Every cell boundary at depth ``d`` is a multiple of ``360 / 2**d`` (longitude)
or ``180 / 2**d`` (latitude), which is exactly representable, so each point
gets its exact column and row at the deepest level once.  Interleaving their
bits gives one key with two bits per depth: the points of any cell, at any
depth, lie next to each other in the order of that key.

So a cell holds more than ``capacity`` points exactly if two points that lie
``capacity`` places apart in this order are both in it.  How many leading digits
such a pair shares tells the deepest crowded cell around it, and the most
digits shared by any pair around a point give the point's leaf.  One sort and a few
windows over neighbours answer this for all depths at once: no join, no
table of nodes, and nothing that depends on how many cells are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.functions.geometry import is_number
from tessera.operators.ranks import number_rows

_BITS = 30
#: Points per window task, apart from the neighbours copied in from either side.
_CHUNK_ROWS = 1 << 17


def _exact_index(value: Column, width: float, east_inclusive: bool) -> Column:
    """Index ``j`` of the cell ``[j*w, (j+1)*w)`` (or ``(j*w, (j+1)*w]``) holding value.

    Division is corrected against the exactly representable boundaries, so
    a value within rounding of a boundary still lands on the right side.
    """
    w = F.lit(width)
    if east_inclusive:
        j0 = F.floor(value / w)
        return (
            F.when(value < j0 * w, j0 - 1)
            .when(value >= (j0 + 1) * w, j0 + 1)
            .otherwise(j0)
        )
    j0 = F.ceil(value / w) - 1
    return (
        F.when(value <= j0 * w, j0 - 1)
        .when(value > (j0 + 1) * w, j0 + 1)
        .otherwise(j0)
    )


def with_deep_index(points: DataFrame, x: str, y: str, bits: int = _BITS) -> DataFrame:
    """Add ``_ix``/``_iy``: the cell column and row at depth ``bits``.

    Points outside the root cell, infinitely far ones included, count to the
    cells at its edge.
    """
    n = 1 << bits
    half = n // 2

    def within(c: str, most: float) -> Column:
        return F.least(F.greatest(F.col(c), F.lit(-most)), F.lit(most))

    ix = _exact_index(within(x, 180.0), 360.0 / n, True) + half
    iy = _exact_index(within(y, 90.0), 180.0 / n, False) + half

    def clamp(c: Column) -> Column:
        return F.least(F.greatest(c, F.lit(0)), F.lit(n - 1)).cast("long")

    return points.withColumn("_ix", clamp(ix)).withColumn("_iy", clamp(iy))


def _spread_bits(index: Column) -> Column:
    """The bits of a 30-bit number with a zero before each of them."""
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333), (1, 0x5555555555555555),
    ):
        index = index.bitwiseOR(F.shiftleft(index, shift)).bitwiseAND(F.lit(mask))
    return index


def _shared_depth(a: Column, b: Column) -> Column:
    """Depth of the smallest cell that holds both keys; null if either is null."""
    differing = a.bitwiseXOR(b)
    return F.when(differing == 0, F.lit(_BITS)).otherwise(_BITS - F.ceil(F.length(F.bin(differing)) / 2)).cast("int")


def _crowded_depth(numbered: DataFrame, capacity: int, chunk_rows: int) -> DataFrame:
    """Add ``_crowded``: depth of the deepest cell around each point with over ``capacity`` points, null if none.

    ``numbered`` has ``_key`` and ``_n``, the place in the order of keys.  The
    maximum over the pairs around a point is taken from two running maxima in
    runs of ``capacity + 1`` rows, one up to the point and one from the point
    ``capacity`` places before it, so its cost doesn't grow with the capacity.
    """
    n = F.col("_n")
    chunks = F.sequence(
        F.greatest(F.floor((n - capacity) / chunk_rows), F.lit(0)), F.floor((n + capacity) / chunk_rows)
    )
    spread = numbered.withColumn("_chunk", F.explode(chunks))
    in_chunk = W.partitionBy("_chunk").orderBy("_n")
    first = F.greatest(F.col("_chunk") * chunk_rows - capacity, F.lit(0))
    paired = spread.withColumn("_pair", _shared_depth(F.col("_key"), F.lead("_key", capacity).over(in_chunk))).withColumn(
        "_run", F.floor((n - first) / (capacity + 1))
    )
    run = W.partitionBy("_chunk", "_run")
    so_far = run.orderBy("_n").rowsBetween(W.unboundedPreceding, W.currentRow)
    from_here = run.orderBy(F.desc("_n")).rowsBetween(W.unboundedPreceding, W.currentRow)
    return (
        paired.withColumn("_after", F.max("_pair").over(from_here))
        .withColumn("_before", F.max("_pair").over(so_far))
        .withColumn("_crowded", F.greatest("_before", F.lag("_after", capacity).over(in_chunk)))
        .where(F.col("_chunk") == F.floor(n / chunk_rows))
    )


def quadtree_cells(
    points: DataFrame,
    *,
    capacity: int = 1000,
    max_depth: int = 30,
    chunk_rows: int = _CHUNK_ROWS,
    x: str = "longitude",
    y: str = "latitude",
    id_col: str = "point_id",
) -> DataFrame:
    """``(id, cell)``: the digit string from the root to each point's leaf.

    Points with a null or NaN coordinate are left out.
    """
    if not 0 <= max_depth <= _BITS:
        raise ValueError(f"max_depth must be within 0..{_BITS}")
    indexed = with_deep_index(points.where(is_number(x) & is_number(y)).select(id_col, x, y), x, y)
    key = F.shiftleft(_spread_bits(F.col("_ix")), 1).bitwiseOR(_spread_bits(F.col("_iy")))
    # The row's position spreads points at one place over several tasks.
    keyed = indexed.select(id_col, key.alias("_key"), F.monotonically_increasing_id().alias("_tie"))
    numbered = number_rows(keyed, ["_key", "_tie"], "_n").drop("_tie")
    depth = F.least(F.coalesce(F.col("_crowded"), F.lit(-1)) + 1, F.lit(max_depth))
    # In base 4, a digit of the key is 2 * east + north.
    digits = F.translate(F.lpad(F.conv(F.col("_key").cast("string"), 10, 4), _BITS, "0"), "0123", "3412")
    return _crowded_depth(numbered, capacity, chunk_rows).select(
        id_col, F.substring(digits, F.lit(1), depth).alias("cell")
    )


def leaf_sizes(cells: DataFrame) -> DataFrame:
    """``(cell, depth, points)`` for each leaf in the result of :func:`quadtree_cells`."""
    return cells.groupBy("cell").agg(F.count(F.lit(1)).alias("points")).select("cell", F.length("cell").alias("depth"), "points")
