"""Recommendations: which movies users would rate highest among those they haven't rated.

A rating is estimated as the mean of all, plus how far the user and the movie
depart from it, plus the product of their factors, found by alternating least
squares on what is left.  The best movies of a user are found exactly and
without rating all: movies are tried in the order of the highest estimate that
any user of a batch could give them, until no further one can enter a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import sized_join
from tessera.session import materialize

BLOCK_MOVIES = 1024
BATCH_USERS = 512


class Model(NamedTuple):
    mean: float
    #: ``userid, bias, factors`` and ``movieid, bias, factors``.
    users: DataFrame
    movies: DataFrame


def usable_ratings(ratings: DataFrame, lowest: float = 0.5, highest: float = 5.0) -> DataFrame:
    """``userid, movieid, rating`` with the mean of each user's ratings on the scale for a movie."""
    on_scale = ratings.where(F.col("rating").between(lowest, highest))
    return on_scale.groupBy("userid", "movieid").agg(F.avg("rating").alias("rating"))


def fit(
    ratings: DataFrame, *, rank: int = 8, rounds: int = 5, regularisation: float = 1.0, prior: int = 50, seed: int = 5
) -> Model:
    """Learn mean, departures and factors from ``ratings`` (one per user and movie).

    A departure is estimated as if ``prior`` more ratings without any had been
    given; ``regularisation`` holds back the factors in the same way.
    """
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0

    def biases(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg((F.sum("rating") / (F.count(F.lit(1)) + prior)).alias("bias"))

    rest = ratings.withColumn("rating", F.col("rating") - mean)
    movies = materialize(biases(rest, "movieid"))
    # One user may have a tenth of all ratings, so these joins spread the ratings of crowded keys.
    rest = sized_join(rest, movies, ["movieid"]).withColumn("rating", F.col("rating") - F.col("bias")).drop("bias")
    users = materialize(biases(rest, "userid"))
    rest = materialize(sized_join(rest, users, ["userid"]).withColumn("rating", F.col("rating") - F.col("bias")).drop("bias"))
    if rest.isEmpty():
        none = F.array().cast("array<float>").alias("factors")
        return Model(mean, users.select("*", none), movies.select("*", none))
    als = ALS(userCol="userid", itemCol="movieid", rank=rank, maxIter=rounds, regParam=regularisation, seed=seed)
    found = als.fit(rest)
    return Model(
        mean,
        users.join(found.userFactors.toDF("userid", "factors"), "userid"),
        movies.join(found.itemFactors.toDF("movieid", "factors"), "movieid"),
    )


def held_back_errors(ratings: DataFrame, *, seed: int = 11, **settings) -> DataFrame:
    """One row ``model_error, mean_error``: root-mean-square errors on a tenth of ``ratings``, learning from the rest.

    ``mean_error`` is that of always guessing the mean of the rest.  Users and
    movies without other ratings are guessed from what is known of the other side.
    """
    held = F.pmod(F.xxhash64("userid", "movieid", F.lit(seed)), F.lit(10)) == 0
    model = fit(ratings.where(~held), **settings)
    users = model.users.select("userid", F.col("bias").alias("ub"), F.col("factors").alias("uf"))
    joined = ratings.where(held).join(users, "userid", "left").join(model.movies, "movieid", "left")
    product = F.aggregate(F.zip_with("uf", "factors", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    guess = F.lit(model.mean) + F.coalesce("ub", F.lit(0.0)) + F.coalesce("bias", F.lit(0.0)) + F.coalesce(product, F.lit(0.0))
    return joined.agg(
        F.sqrt(F.avg((F.col("rating") - guess) ** 2)).alias("model_error"),
        F.sqrt(F.avg((F.col("rating") - model.mean) ** 2)).alias("mean_error"),
    )


def best_unseen(
    biases: np.ndarray, factors: np.ndarray, users: np.ndarray, seen: list[np.ndarray], k: int, block: int = BLOCK_MOVIES
) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores (bias plus product of factors) of each user's ``k`` best movies outside ``seen``.

    Missing places are -1.  Movies come in blocks by the highest score any of
    the users could give; the search ends when the next block can't matter.
    """
    limit = biases + np.linalg.norm(factors, axis=1) * np.linalg.norm(users, axis=1).max(initial=0.0)
    order = np.argsort(-limit, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    hidden = [np.sort(rank[s]) for s in seen]
    best, places = np.full((len(users), k), -np.inf), np.full((len(users), k), -1)
    for start in range(0, len(order), block):
        own = order[start : start + block]
        # A margin for rounding, so that no equal score is missed.
        if limit[own[0]] + 1e-9 < best[:, -1].min():
            break
        scores = biases[own] + users @ factors[own].T
        for row, ranks in enumerate(hidden):
            a, b = np.searchsorted(ranks, (start, start + len(own)))
            scores[row, ranks[a:b] - start] = -np.inf
        scores = np.hstack([best, scores])
        names = np.hstack([places, np.broadcast_to(own, (len(users), len(own)))])
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        best, places = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    places[best == -np.inf] = -1
    return places, best


def recommend(ratings: DataFrame, *, k: int = 10, **settings) -> DataFrame:
    """``userid, rank, movieid, predicted_rating``: each user's ``k`` best movies without any rating of theirs.

    Users and movies need a rating on the scale to take part.  Users who have
    rated nearly all movies get fewer rows.  The table of movies is sent to
    all tasks: it is a catalogue, about a hundred bytes per movie.
    """
    usable = materialize(usable_ratings(ratings))
    model = fit(usable, **settings)
    movies = sorted(model.movies.collect())
    ids = np.array([m["movieid"] for m in movies], dtype=np.int64)
    table = np.array([m["bias"] for m in movies]), np.array([m["factors"] for m in movies], dtype=float).reshape(len(ids), -1)
    sent = ratings.sparkSession.sparkContext.broadcast((ids, *table))
    # The ids of one user's movies are at most the catalogue.
    seen = ratings.groupBy("userid").agg(F.collect_set("movieid").alias("seen"))
    users = model.users.join(seen, "userid").select("userid", (F.col("bias") + model.mean).alias("base"), "factors", "seen")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, biases, factors = sent.value
        for whole in batches:
            for at in range(0, len(whole), BATCH_USERS):
                batch = whole.slice(at, BATCH_USERS)
                own = np.array(batch.column(2).to_pylist(), dtype=float)
                hidden = []
                for row in batch.column(3):
                    rated = row.values.to_numpy()
                    place = np.minimum(np.searchsorted(known, rated), len(known) - 1)
                    hidden.append(place[known[place] == rated])
                places, scores = best_unseen(biases, factors, own, hidden, k)
                row, column = np.nonzero(places >= 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row)),
                        pa.array((column + 1).astype(np.int32)),
                        pa.array(known[places[row, column]].astype(np.int32)),
                        pa.array(batch.column(1).to_numpy()[row] + scores[row, column]),
                    ],
                    names=["userid", "rank", "movieid", "predicted_rating"],
                )

    return users.mapInArrow(rank, "userid int, rank int, movieid int, predicted_rating double")
