"""Updated fragments, hot cells and recommendations on small rows, against plain computations."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tessera.operators import hotspots, recommendations
from tessera.operators.fragments import B3
from tessera.operators.updates import update_fragments

NAN = float("nan")


def _expected(rows):
    latest = {}
    for user, movie, rating, at in rows:
        value = (at is not None, at or 0, rating is not None, rating is not None and math.isnan(rating), 0.0 if rating is None or math.isnan(rating) else rating)
        latest[user, movie] = max(latest.get((user, movie), value), value)
    found = []
    for key, (*_, given, nan, rating) in latest.items():
        if given:
            fits = {"f1": not nan and rating < 3, "f2": not nan and 2.5 < rating <= 4, "f3": nan or rating > 4}
            found += [(name, *key, "NaN" if nan else rating) for name, fit in fits.items() if fit]
    return sorted(found, key=str)


def _rows(df):
    return sorted(((f, u, m, "NaN" if math.isnan(r) else r) for f, u, m, r in df.collect()), key=str)


def test_updates_in_any_order_leave_the_latest_ratings(spark, scratch_dir):
    rng = random.Random(8)
    values = [None, NAN, 0.5, 2.75, 3.0, 4.0, 4.5, 5.0]
    rows = [(rng.randrange(9), rng.randrange(9), rng.choice(values), rng.choice([None, 1, 2, 3, 4, 5])) for _ in range(400)]
    schema = "userid int, movieid int, rating float, rated_ts int"
    settings = {"scheme": B3, "key": ["userid", "movieid"], "time": "rated_ts", "buckets": 5}
    batches = [rows[:150], rows[150:160], rows[160:], []]
    path = f"{scratch_dir}/forwards"
    for end, batch in zip((150, 160, 400, 400), batches):
        stored = update_fragments(spark.createDataFrame(batch, schema), path, **settings)
        assert _rows(stored) == _expected(rows[:end])
    before = _rows(stored)
    assert _rows(update_fragments(spark.createDataFrame(rows[:200], schema), path, **settings)) == before
    for batch in batches[2::-1]:
        backwards = update_fragments(spark.createDataFrame(batch, schema), f"{scratch_dir}/backwards", **settings)
    assert _rows(backwards) == before


def _scores(counts):
    n = counts.size
    mean, deviation = counts.mean(), counts.std()
    scores = {}
    for (x, y), own in np.ndenumerate(counts):
        near = counts[max(x - 1, 0) : x + 2, max(y - 1, 0) : y + 2]
        k = near.size
        score = None if deviation == 0 else (near.sum() - k * mean) / (deviation * math.sqrt((n * k - k * k) / (n - 1)))
        scores[x, y] = (own, score)
    return scores


@pytest.mark.parametrize("even", [True, False])
def test_every_cell_has_its_score(spark, even):
    rng = np.random.default_rng(1)
    counts = np.full((6, 6), 2) if even else rng.integers(0, 5, (6, 6))
    # Points on the western and southern borders belong to their cell, those on the outer edge to none.
    points = [(10 + x / 2, 20 + y / 2) for (x, y), n in np.ndenumerate(counts) for _ in range(n)]
    points += [(13.0, 21.0), (11.0, 23.0), (9.99, 21.0), (None, 21.0), (NAN, 21.0), (11.0, NAN)]
    table = spark.createDataFrame([tuple(None if v is None else float(v) for v in p) for p in points], "x double, y double")
    area = {"x": "x", "y": "y", "west": 10.0, "south": 20.0, "side": 0.5, "cells": 6}
    found = {(r.cell_x, r.cell_y): (r.points, r.z_score) for r in hotspots.score_cells(table, **area).collect()}
    expected = _scores(counts)
    assert found.keys() == expected.keys()
    for cell, (own, score) in expected.items():
        assert found[cell] == (own, None if score is None else pytest.approx(score))
    none = hotspots.score_cells(table.limit(0), **area).collect()
    assert len(none) == 36 and {(r.points, r.z_score) for r in none} == {(0, None)}


def test_best_unseen_movies_equal_a_full_product():
    rng = np.random.default_rng(2)
    biases, factors, users = rng.normal(size=300), rng.normal(size=(300, 4)) / 9, rng.normal(size=(20, 4))
    seen = [rng.choice(300, size, replace=False) for size in [0, 296, *rng.integers(0, 300, 18)]]
    places, scores = recommendations.best_unseen(biases, factors, users, seen, 10, block=16)
    for user, hidden in enumerate(seen):
        full = biases + factors @ users[user]
        full[hidden] = -np.inf
        order = [p for p in np.argsort(-full)[:10] if full[p] > -np.inf]
        assert [p for p in places[user] if p >= 0] == order
        assert np.allclose(scores[user][: len(order)], full[order])


def test_recommendations_leave_out_every_rated_movie(spark):
    rng = random.Random(3)
    liked = {movie: rng.uniform(1, 5) for movie in range(40)}
    rows = [(u, m, float(min(5, max(0.5, round(2 * (liked[m] + rng.gauss(0, 0.4))) / 2)))) for u in range(30) for m in rng.sample(range(40), 18 if u else 35)]
    rows += [(3, 100, 9.0), (3, 0, None), (50, 1, None), (3, 2, NAN)]
    ratings = spark.createDataFrame(rows, "userid int, movieid int, rating float")
    found = defaultdict(list)
    for r in sorted(recommendations.recommend(ratings).collect()):
        found[r.userid].append((r["rank"], r.movieid, r.predicted_rating))
    rated = defaultdict(set)
    for user, movie, _ in rows:
        rated[user].add(movie)
    assert set(found) == set(range(30))
    for user, own in found.items():
        left = set(range(40)) - rated[user]
        assert [r for r, *_ in own] == list(range(1, min(10, len(left)) + 1))
        assert {m for _, m, _ in own} <= left
        assert [s for *_, s in own] == sorted((s for *_, s in own), reverse=True)
    errors = recommendations.held_back_errors(recommendations.usable_ratings(ratings), prior=2).first()
    assert errors.model_error < 0.7 * errors.mean_error
