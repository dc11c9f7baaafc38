"""Exact top-k search by inner product, in tiles.

Queries are taken in batches of bounded size.  Each batch is sent to the
tasks that scan the candidates; a task multiplies the batch with one tile of
candidates after another, keeps the best few per query and tile, and merges
them into its running lists.  Spark then merges the tasks' lists per query in
two steps, so no task sees more than a few lists of a query at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.session import read_table

#: Numbers (rows times dimensions) in one batch of queries.
BATCH_NUMBERS = 1 << 24
#: Queries and candidates whose scores a task holds at once: a table of 2048 x 2048 longs.
TILE_ROWS = 2048
#: Tasks whose lists are merged together in the first step.
MERGE_TASKS = 32
#: Stands for "no candidate"; below every score, and its negative is still a long.
NO_SCORE = -(2**63) + 1


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold only finite numbers."""
    return F.coalesce(
        (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))),
        F.lit(False),
    )


def to_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, as doubles; beyond their range it is the largest one."""
    most = np.finfo(np.float64).max
    with np.errstate(over="ignore"):
        return np.clip(np.floor(scale * vectors.astype(np.float64)), -most, most)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of two whole-number matrices, as longs.

    Uses the fastest number type that holds every partial sum exactly.
    Products beyond the range of a long become its nearest bound.
    """
    with np.errstate(over="ignore"):
        bound = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if bound < 1 << 24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if bound < 1 << 53:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], dtype=object) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, NO_SCORE + 1, 2**63 - 1).astype(np.int64)


def best_columns(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best entries per row, highest score first, ties by smaller id.

    ``ids`` has one row of ids for all, or one per row of ``scores``.
    """
    ids = np.broadcast_to(ids, scores.shape)
    if scores.shape[1] > k:
        # Everything at or above the k-th best score may belong to the answer; ties are settled by id below.
        limit = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        most = int((scores >= limit[:, None]).sum(axis=1).max())
        if most < scores.shape[1]:
            near = np.argpartition(-scores, most - 1, axis=1)[:, :most]
            scores, ids = np.take_along_axis(scores, near, 1), np.take_along_axis(ids, near, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _lists(candidates: DataFrame, queries: list, scale: int, k: int) -> DataFrame:
    """Best ``k`` candidates per query and task, for one batch of queries."""
    by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for size in {len(v) for _, v in queries}:
        own = [(i, v) for i, v in queries if len(v) == size]
        by_size[size] = (np.array([i for i, _ in own]), to_integers(np.array([v for _, v in own]), scale))
    sent = candidates.sparkSession.sparkContext.broadcast(by_size)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {
            size: (np.full((len(q), k), NO_SCORE), np.full((len(q), k), np.iinfo(np.int64).max), np.zeros(len(q), int))
            for size, (q, _) in sent.value.items()
        }
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            for size, (query_ids, query) in sent.value.items():
                rows = np.flatnonzero(sizes == size)
                for at in range(0, len(rows), TILE_ROWS):
                    tile = rows[at : at + TILE_ROWS]
                    shard = to_integers(values[starts[tile, None] + np.arange(size)], scale)
                    for first in range(0, len(query), TILE_ROWS):
                        part = slice(first, first + TILE_ROWS)
                        scores = inner_products(query[part], shard)
                        own = query_ids[part, None] == ids[tile][None, :]
                        scores[own] = NO_SCORE
                        top, names, found = (x[part] for x in best[size])
                        tile_top, tile_names = best_columns(scores, ids[tile], k)
                        top[:], names[:] = best_columns(np.hstack([top, tile_top]), np.hstack([names, tile_names]), k)
                        found += len(tile) - own.sum(axis=1)
        for size, (top, names, found) in best.items():
            real = np.arange(k)[None, :] < found[:, None]
            query_ids = np.broadcast_to(sent.value[size][0][:, None], top.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[real]), pa.array(names[real]), pa.array(top[real])],
                names=["query_id", "vec_id", "score"],
            )

    return candidates.mapInArrow(search, "query_id long, vec_id long, score long").withColumn(
        "task", F.spark_partition_id()
    )


def top_k(
    vectors: DataFrame, is_query: Column, k: int, *, scale: int = 256, batch_numbers: int = BATCH_NUMBERS
) -> DataFrame:
    """The ``k`` best other rows for each query row of ``vectors`` (``vec_id``, ``embedding``).

    Components are rounded down to multiples of ``1 / scale``, so scores are
    exact integers and results do not depend on the order of summation.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query with fewer candidates gets them all.  Null
    vectors and those with null or non-finite components take no part, and
    only vectors of equal length are compared.  Rows that repeat the query's
    id are not its candidates.
    """
    good = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    )
    queries = good.where(is_query)
    numbers = queries.agg(F.sum(F.size("embedding"))).first()[0] or 0
    batches = -(-numbers // batch_numbers)
    lists = None
    for b in range(batches):
        # Each batch is bounded; its lists are stored before the next one is fetched.
        batch = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == b).dropDuplicates(["vec_id"]).collect()
        if batch:
            own = _lists(good, [(r[0], r[1]) for r in batch], scale, k)
            own = own if batches == 1 else stored(own, "top-lists")
            lists = own if lists is None else lists.unionByName(own)
    if lists is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def merged(found: DataFrame, *keys: Column | str) -> DataFrame:
        entry = F.struct((-F.col("score")).alias("low"), "vec_id", "score")
        return found.groupBy("query_id", *keys).agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("best"))

    first = merged(lists, F.floor(F.col("task") / MERGE_TASKS).alias("group"))
    entries = first.select("query_id", F.explode("best").alias("e")).select("query_id", "e.vec_id", "e.score")
    return (
        merged(entries)
        .select("query_id", F.posexplode("best").alias("at", "e"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "e.vec_id", "e.score")
    )


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The five best matches of every vector whose id is divisible by 50, among all others."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % every == 0, k)
