"""Whitening of vectors with principal components found by spectral divide and conquer.

Spark adds up the vectors and then the products of their centred entries; only
these sums, bounded by the square of the number of dimensions, reach Spark's
driver.  There the covariance, shifted by a number inside its spectrum, is
replaced by its polar factor, found by dynamically weighted Halley steps
(QDWH).  The factor has the eigenvalues 1 and -1 on the two sides of the shift
and so gives the projectors of two invariant subspaces; the covariance is
restricted to each, and both are split again until every block is a multiple
of the identity.  The components are then broadcast, and every vector is
projected where it lies.

Vectors hold whole numbers (``quantized`` makes them), so sums are exact and
don't depend on the order in which tasks finish.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
#: Directions with a smaller share of the largest variance are left out; rounding would dominate them.
NO_VARIANCE = 1e-11


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric non-singular matrix, by QDWH steps."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    try:
        low = min(1.0, 1 / np.linalg.norm(np.linalg.inv(x)))
    except np.linalg.LinAlgError:
        low = EPS
    for _ in range(50):
        square = low * low
        root = np.cbrt(4 * (1 - square) / square**2)
        a = math.sqrt(1 + root) + 0.5 * math.sqrt(8 - 4 * root + 8 * (2 - square) / (square * math.sqrt(1 + root)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * x, np.eye(n)]))
        after = b / c * x + (a - b / c) / math.sqrt(c) * q[:n] @ q[n:].T
        after = (after + after.T) / 2
        low = min(1.0, max(EPS, low * (a + b * square) / (1 + c * square)))
        moved, x = np.linalg.norm(after - x), after
        if moved < np.cbrt(EPS) and 1 - low < 10 * EPS:
            break
    return x


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    matrix = (matrix + matrix.T) / 2
    values, vectors = _split(matrix, EPS * np.linalg.norm(matrix) * max(1, len(matrix)), np.random.default_rng(0))
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _split(block: np.ndarray, tolerance: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    n, mean = len(block), np.trace(block) / max(1, len(block))
    if n < 2 or np.linalg.norm(block - mean * np.eye(n)) <= tolerance:
        return np.diag(block).copy(), np.eye(n)
    diagonal, best = np.diag(block), None
    # A shift close to an eigenvalue leaves that direction on neither side; then the next shift is tried.
    for shift in (np.median(diagonal), mean, *rng.uniform(diagonal.min(), diagonal.max(), 6), *rng.normal(mean, np.linalg.norm(block - mean * np.eye(n)) / n, 6)):
        factor = polar_factor(block - shift * np.eye(n))
        size = round((n + np.trace(factor)) / 2)
        if not 0 < size < n:
            continue
        basis = np.linalg.qr((factor + np.eye(n)) @ rng.standard_normal((n, size)), mode="complete")[0]
        basis = np.linalg.qr((factor + np.eye(n)) @ basis[:, :size], mode="complete")[0]
        turned = basis.T @ block @ basis
        left = np.linalg.norm(turned[:size, size:])
        if best is None or left < best[0]:
            best = left, size, basis, turned
        if left <= tolerance:
            break
    if best is None:
        raise ArithmeticError("no shift splits the spectrum")
    _, size, basis, turned = best
    parts = [_split((t + t.T) / 2, tolerance, rng) for t in (turned[:size, :size], turned[size:, size:])]
    vectors = np.hstack([basis[:, :size] @ parts[0][1], basis[:, size:] @ parts[1][1]])
    return np.concatenate([parts[0][0], parts[1][0]]), vectors


class Components(NamedTuple):
    """Principal components of a table of whole-number vectors."""

    rows: int
    sums: np.ndarray
    #: Eigenvalues of the components kept, falling, and their eigenvectors as columns.
    values: np.ndarray
    vectors: np.ndarray
    #: Share of the whole variance that each component explains.
    explained: np.ndarray
    #: Largest absolute entry of the whitened vectors' covariance minus the identity.
    identity_error: float


def quantized(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``embedding``, each entry ``c`` replaced by ``floor(scale * c)`` as a long.

    Null vectors and vectors with a null or non-finite entry are left out.
    """
    entry = F.col("embedding")
    finite = F.forall(entry, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vectors.where(entry.isNotNull() & finite).select(
        "vec_id", F.transform(entry, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("embedding")
    )


def _matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch with, for each length of its vectors, the places of these rows and their entries."""
    for batch in batches:
        sizes = batch.column(column).value_lengths().to_numpy(zero_copy_only=False)
        entries = batch.column(column).flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            yield batch, rows, entries[starts[rows, None] + np.arange(size)]


def fit(vectors: DataFrame, components: int) -> Components | None:
    """The first ``components`` principal components of all vectors of the most common length.

    ``embedding`` holds longs.  Among equally common lengths the longest
    counts.  Components without variance are left out; without any non-empty
    vector the result is None.
    """
    column = vectors.where(F.size("embedding") > 0).select("embedding")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for _, _, x in _matrices(batches, 0):
            totals[x.shape[1]] = totals.get(x.shape[1], 0) + np.append(x.sum(axis=0), len(x))
        for size, total in totals.items():
            places = np.arange(size + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size + 1, size, np.int32)), pa.array(places), pa.array(total)], names=["size", "i", "total"])

    sums: dict[int, dict[int, int]] = {}
    for r in column.mapInArrow(add, "size int, i int, total long").groupBy("size", "i").agg(F.sum("total").alias("total")).collect():
        sums.setdefault(r["size"], {})[r["i"]] = r["total"]
    if not sums:
        return None
    n, size = max((total[size], size) for size, total in sums.items())
    total = np.array([sums[size][i] for i in range(size)])
    # Centred at the whole number below the mean, all products and most sums are exact.
    centre = total // n
    rest = (total - n * centre) / n

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for _, _, x in _matrices(batches, 0):
            if x.shape[1] == size:
                centred = (x - centre).astype(float)
                products += centred.T @ centred
        i, j = np.divmod(np.arange(size * size, dtype=np.int32), size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(products.ravel())], names=["i", "j", "product"])

    covariance = np.zeros((size, size))
    for i, j, product in column.mapInArrow(multiply, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product")).collect():
        covariance[i, j] = product / n - rest[i] * rest[j]
    values, vectors_ = eigen(covariance)
    keep = min(components, int((values > values[0] * NO_VARIANCE).sum())) if values[0] > 0 else 0
    directions = vectors_[:, :keep]
    scaled = directions / np.sqrt(values[:keep])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(keep)).max(initial=0.0)
    share = values[:keep] / np.trace(covariance) if keep else values[:0]
    return Components(n, total, values[:keep], directions, share, float(error))


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Every vector in the coordinates of the first ``components`` principal components, scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding`` (longs, see
    :func:`quantized`).  There is one row per vector and component, with
    ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors),
    ``deviation``, ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (how far the covariance of all results is from the
    identity).  ``deviation`` is the exact sum of ``(n * x - sum)^2`` over the
    dimensions, a decimal, null beyond 38 digits.

    Null and empty vectors and those of another length than most have no rows.
    Repeated rows count each time.  Directions without variance are no
    components, so an empty table or equal vectors give an empty result.
    """
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    found = fit(vectors, components)
    if found is None or not len(found.values):
        none = vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
        return none
    n, sums = found.rows, found.sums
    sent = vectors.sparkSession.sparkContext.broadcast((found.vectors / np.sqrt(found.values), sums / n))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes, mean = sent.value
        kept = axes.shape[1]
        for batch, rows, x in _matrices(batches, 1):
            if x.shape[1] != len(mean):
                continue
            far = x.shape[1] * (float(n) * np.abs(x - mean).max() + 1) ** 2 >= 2.0**62 or float(n) * np.abs(x).max() >= 2.0**62
            own, total = (x.astype(object), sums.astype(object)) if far else (x, sums)
            squares = ((n * own - total) ** 2).sum(axis=1)
            deviation = pa.array([s if s < 10**38 else None for s in squares.tolist()], pa.decimal128(38, 0))
            spots = np.arange(0, (len(rows) + 1) * kept, kept, dtype=np.int32)
            white = pa.ListArray.from_arrays(pa.array(spots), pa.array(((x - mean) @ axes).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), deviation, white], names=["vec_id", "deviation", "whitened"])

    used = vectors.where(F.size("embedding") > 0).select(F.col("vec_id").cast("long"), "embedding")
    shares = F.array(*[F.lit(float(s)) for s in found.explained])
    return (
        used.mapInArrow(project, schema)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(found.identity_error).alias("identity_error"),
        )
    )
