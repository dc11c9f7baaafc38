"""Planar proximity: threshold filters, containment in envelopes, close pairs.

Close pairs are counted over *locations with weights*: rows at equal
coordinates collapse to one location carrying their multiplicity, so a pile
of repeated points never produces a quadratic block of identical pairs.  Two
different locations at distance ``0 < d < r`` contribute ``w_a * w_b`` pairs;
equal locations (``d = 0``) never pair, as required.

The pair search is a grid equi-join with cells of side ``r``: a location is
compared only with locations in its own cell and the neighbouring cells.  For
an unordered count each location looks at its own cell (pairs ordered by
coordinates) and four forward neighbours, so each pair is met exactly once.

Strategy is decided from counted sizes: the probed side is broadcast when it
is small enough; otherwise both sides shuffle on the cell key and cells with
more than ``rows_per_task`` locations are salted (their locations are spread
over several sub-keys and the probing rows replicated to each).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import box_is_valid, cell_number, is_finite, is_number, planar_distance
from tessera.operators.closeness import count_pairs
from tessera.operators.containment import BOX, containment_join
from tessera.session import materialize

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_ROWS_PER_TASK = 200_000
REPEAT_CHUNK = 10_000
ENVELOPE_CORNERS = ("column_1", "column_2", "column_3", "column_4")

# Forward neighbours: with the own cell (ordered pairs only) they meet every
# unordered pair of nearby cells exactly once.
_FORWARD = ((1, -1), (1, 0), (1, 1), (0, 1))
_ALL = tuple((dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1))


def all_above(columns: list[str], threshold: float) -> Column:
    """Every column strictly above ``threshold``; NULL fails, NaN passes."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) > F.lit(threshold))
    return F.coalesce(cond, F.lit(False))


def envelope_boxes(envelopes: DataFrame, corners=ENVELOPE_CORNERS) -> DataFrame:
    """Normalised boxes of envelope rows whose four values are numbers."""
    a, b, c, d = corners
    return envelopes.where(box_is_valid(*corners)).select(
        F.least(a, c).alias("x1"), F.least(b, d).alias("y1"), F.greatest(a, c).alias("x2"), F.greatest(b, d).alias("y2")
    )


def locations(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """``(x, y, w)``: distinct numeric locations with their row multiplicity."""
    return points.where(is_number(x) & is_number(y)).groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(
        F.count(F.lit(1)).alias("w")
    )


def contained_rows(points: DataFrame, envelopes: DataFrame) -> DataFrame:
    """``(x, y)`` once per (envelope row, point row) with the point strictly inside."""
    boxes = envelope_boxes(envelopes)
    return containment_join(points.select("x", "y"), boxes, x="x", y="y").select("x", "y")


def contained_locations(points: DataFrame, envelopes: DataFrame, *, per_envelope: bool) -> DataFrame:
    """Locations of contained points with their weight in the multiset P.

    ``per_envelope=True``: a point row in m envelopes counts m times.
    Otherwise each contained point row counts once.
    """
    locs = locations(points)
    weighted_boxes = envelope_boxes(envelopes).groupBy(*BOX).agg(F.count(F.lit(1)).alias("_k"))
    pairs = containment_join(locs, weighted_boxes, x="x", y="y", distinct_by=("x", "y"))
    if per_envelope:
        return pairs.groupBy("x", "y").agg(F.sum(F.col("w") * F.col("_k")).alias("w"))
    return pairs.groupBy("x", "y").agg(F.first("w").alias("w"))


def repeat_rows(df: DataFrame, times: Column, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row of ``df`` repeated ``times`` times (a long; zero or less drops it).

    Copies are generated in two explodes, first chunks of at most ``chunk``
    copies and then the copies of each chunk, so no generated array grows
    with the multiplicity of a heavily repeated row.
    """
    n = times.cast("long")
    size = F.lit(chunk).cast("long")
    n_chunks = F.floor((F.col("_rep_n") + size - 1) / size).cast("long")
    in_chunk = F.least(size, F.col("_rep_n") - F.col("_rep_c") * size)
    return (
        df.withColumn("_rep_n", n)
        .where(F.col("_rep_n") > 0)
        .withColumn("_rep_c", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
        .withColumn("_rep_i", F.explode(F.sequence(F.lit(1).cast("long"), in_chunk)))
        .drop("_rep_n", "_rep_c", "_rep_i")
    )


def _cells(df: DataFrame, size: float) -> DataFrame:
    side = F.lit(size)
    return df.withColumn("_cx", cell_number(F.col("x"), side)).withColumn("_cy", cell_number(F.col("y"), side))


def _probe(df: DataFrame, offsets) -> DataFrame:
    keys = F.array(*[F.struct(F.lit(dx).alias("_dx"), F.lit(dy).alias("_dy")) for dx, dy in offsets])
    return (
        df.select("*", F.inline(keys))
        .withColumn("_kx", F.col("_cx") + F.col("_dx"))
        .withColumn("_ky", F.col("_cy") + F.col("_dy"))
    )


def join_cells(probe: DataFrame, target: DataFrame, broadcast_rows: int, rows_per_task: int) -> DataFrame:
    """Join probe keys ``(_kx, _ky)`` to target cells ``(_kx, _ky)``, sized and salted."""
    n_target = target.count()
    if n_target <= broadcast_rows:
        return probe.join(F.broadcast(target), ["_kx", "_ky"], "inner")
    hot = (
        target.groupBy("_kx", "_ky")
        .count()
        .where(F.col("count") > rows_per_task)
        .select("_kx", "_ky", F.ceil(F.col("count") / rows_per_task).cast("int").alias("_n"))
    )
    if hot.count() <= DEFAULT_BROADCAST_ROWS:
        hot = F.broadcast(hot)
    salted_target = (
        target.join(hot, ["_kx", "_ky"], "left")
        .withColumn(
            "_salt",
            F.when(F.col("_n").isNull(), 0).otherwise(F.pmod(F.xxhash64("_bx", "_by"), F.col("_n"))).cast("int"),
        )
        .drop("_n")
    )
    salted_probe = (
        probe.join(hot, ["_kx", "_ky"], "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_n"), F.lit(1)) - 1)))
        .drop("_n")
    )
    return salted_probe.join(salted_target, ["_kx", "_ky", "_salt"], "inner").drop("_salt")


def close_location_pairs(
    left: DataFrame,
    right: DataFrame | None = None,
    *,
    radius: float = 2.0,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Pairs of locations with ``0 < d < radius``: ``(ax, ay, aw, bx, by, bw)``.

    With ``right`` unset, the unordered pairs of ``left`` with itself, each
    once.  Otherwise every ordered pair (a from left, b from right).
    Infinite locations are close to none.
    """
    size = radius * (1 + 1e-9)
    finite = is_finite("x") & is_finite("y")
    left = materialize(left.where(finite))
    right = materialize(right.where(finite)) if right is not None else None
    a = _cells(left.select(F.col("x").alias("_ax"), F.col("y").alias("_ay"), F.col("w").alias("_aw"),
                           F.col("x"), F.col("y")), size)
    src = left if right is None else right
    b = _cells(src, size).select(
        F.col("x").alias("_bx"), F.col("y").alias("_by"), F.col("w").alias("_bw"),
        F.col("_cx").alias("_kx"), F.col("_cy").alias("_ky"),
    )
    if right is None:
        own = _probe(a, [(0, 0)])
        fwd = _probe(a, _FORWARD)
        probe = own.unionByName(fwd)
    else:
        probe = _probe(a, _ALL)
    joined = join_cells(probe.drop("x", "y", "_cx", "_cy"), b, broadcast_rows, rows_per_task)
    d = planar_distance("_ax", "_ay", "_bx", "_by")
    cond = (d > 0) & (d < F.lit(radius))
    if right is None:
        same_cell = (F.col("_dx") == 0) & (F.col("_dy") == 0)
        ordered = (F.col("_ax") < F.col("_bx")) | ((F.col("_ax") == F.col("_bx")) & (F.col("_ay") < F.col("_by")))
        cond = cond & (~same_cell | ordered)
    return joined.where(cond).select(
        F.col("_ax").alias("ax"), F.col("_ay").alias("ay"), F.col("_aw").alias("aw"),
        F.col("_bx").alias("bx"), F.col("_by").alias("by"), F.col("_bw").alias("bw"),
    )


def count_close_pairs(weighted: DataFrame, *, radius: float = 2.0, **options) -> DataFrame:
    """One row ``close_pairs``: unordered pairs of elements with ``0 < d < radius``.

    The pairs are counted without listing them (:mod:`tessera.operators.closeness`).
    """
    return count_pairs(weighted.where(is_finite("x") & is_finite("y")), radius=radius, **options)


def list_close_pairs(weighted: DataFrame, *, radius: float = 2.0, **options) -> DataFrame:
    """``(a1, b1, a2, b2)``: every ordered pair of elements with ``0 < d < radius``.

    Each unordered location pair is found once, then emitted in both
    orientations, ``w_a * w_b`` times each.
    """
    pairs = close_location_pairs(weighted, radius=radius, **options)
    both = F.array(
        F.struct(F.col("ax").alias("a1"), F.col("ay").alias("b1"), F.col("bx").alias("a2"), F.col("by").alias("b2")),
        F.struct(F.col("bx").alias("a1"), F.col("by").alias("b1"), F.col("ax").alias("a2"), F.col("ay").alias("b2")),
    )
    copies = F.col("aw").cast("long") * F.col("bw").cast("long")
    return repeat_rows(pairs.select(copies.alias("_copies"), both.alias("_p")), F.col("_copies")).select(
        F.inline("_p")
    )


def count_close_pairs_by_radius(weighted: DataFrame, radii, **options) -> DataFrame:
    """``(radius, close_pairs)``: unordered pairs with ``0 < d < radius``, per radius.

    One pair search at the largest radius serves every radius: each found
    pair adds its weight product to the counts of the radii beyond its
    distance, all in a single aggregation.
    """
    wanted = sorted({float(r) for r in radii})
    if not wanted or wanted[0] <= 0:
        raise ValueError("radii must be positive")
    return sum_by_radius(close_location_pairs(weighted, radius=wanted[-1], **options), wanted)


def sum_by_radius(pairs: DataFrame, radii: list[float]) -> DataFrame:
    """``(radius, close_pairs)``: found location pairs nearer than each radius, by their weights."""
    wanted = sorted(radii)
    d = planar_distance("ax", "ay", "bx", "by")
    w = F.col("aw").cast("long") * F.col("bw").cast("long")
    sums = [F.coalesce(F.sum(F.when(d < F.lit(r), w)), F.lit(0)).cast("long").alias(f"_r{i}")
            for i, r in enumerate(wanted)]
    rows = F.array(*[F.struct(F.lit(r).alias("radius"), F.col(f"_r{i}").alias("close_pairs"))
                     for i, r in enumerate(wanted)])
    return pairs.agg(*sums).select(F.inline(rows))


def estimate_close_pairs(elements: DataFrame, *, fraction: float = 0.1, seed: int = 17, radius: float = 2.0,
                         **options) -> DataFrame:
    """Estimate the unordered close-pair count from a Bernoulli sample.

    ``elements`` holds one row per element ``(x, y)``.  Each sampled element
    is compared with every element; every close pair has each of its two
    ends sampled with probability ``fraction``, so the ordered count divided
    by ``2 * fraction`` is unbiased.  Work shrinks with the fraction.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    full = locations(elements)
    sample = locations(elements.sample(withReplacement=False, fraction=fraction, seed=seed))
    pairs = close_location_pairs(sample, full, radius=radius, **options)
    ordered = F.coalesce(F.sum(F.col("aw").cast("long") * F.col("bw").cast("long")), F.lit(0))
    sampled = sample.agg(F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("sampled_elements"))
    est = pairs.agg((ordered / F.lit(2.0 * fraction)).alias("close_pairs_estimate"))
    one = [F.lit(1).alias("_one")]
    return est.select("*", *one).join(sampled.select("*", *one), "_one").select(
        "close_pairs_estimate", F.lit(float(fraction)).alias("sample_fraction"), "sampled_elements"
    )
