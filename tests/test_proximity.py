"""Close pairs and envelope containment against brute force."""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import proximity as px


def _brute_count(elements, radius=2.0):
    n = 0
    for i in range(len(elements)):
        for j in range(i + 1, len(elements)):
            (a, b), (c, d) = elements[i], elements[j]
            dist = math.sqrt((a - c) ** 2 + (b - d) ** 2)
            if 0 < dist < radius:
                n += 1
    return n


def _weighted(spark, elements):
    return px.locations(spark.createDataFrame(elements, "x double, y double"))


def test_same_place_never_pairs_and_ends_are_strict(spark):
    elements = [(0.0, 0.0), (0.0, 0.0), (1.0, 0.0), (2.0, 0.0)]
    w = _weighted(spark, elements)
    assert px.count_close_pairs(w).first().close_pairs == 3
    assert px.list_close_pairs(w).count() == 6


def test_points_counted_once_per_envelope(spark):
    points = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (1.0, 0.0), (2.0, 0.0)], "x double, y double")
    env = spark.createDataFrame([(-1.0, -1.0, 3.0, 1.0), (0.5, -1.0, 1.5, 1.0)],
                                "column_1 double, column_2 double, column_3 double, column_4 double")
    assert px.contained_rows(points, env).count() == 5
    multi = px.contained_locations(points, env, per_envelope=True)
    assert px.count_close_pairs(multi).first().close_pairs == 6
    once = px.contained_locations(points, env, per_envelope=False)
    assert sum(r.w for r in once.collect()) == 4
    assert px.count_close_pairs(once).first().close_pairs == 3


def test_empty_input_gives_zero(spark):
    w = _weighted(spark, [])
    assert px.count_close_pairs(w).first().close_pairs == 0


def test_all_above_null_fails_nan_passes(spark):
    df = spark.createDataFrame([(600.0, 600.0), (None, 600.0), (float("nan"), 700.0), (600.0, 500.0)],
                               "x double, y double")
    assert df.where(px.all_above(["x", "y"], 500)).count() == 2


half = st.integers(min_value=0, max_value=24).map(lambda v: v / 2)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(elements=st.lists(st.tuples(half, half), min_size=0, max_size=45))
def test_pair_count_equals_brute_force_on_both_strategies(spark, elements):
    expected = _brute_count(elements)
    w = _weighted(spark, elements)
    assert px.count_close_pairs(w).first().close_pairs == expected
    salted = px.count_close_pairs(w, broadcast_rows=0, rows_per_task=1).first().close_pairs
    assert salted == expected
    listed = Counter(tuple(r) for r in px.list_close_pairs(w).collect())
    assert sum(listed.values()) == 2 * expected


def test_estimate_is_exact_with_full_sample(spark):
    elements = [(float(i % 7), float(i // 7)) for i in range(40)] + [(1.0, 1.0)]
    df = spark.createDataFrame(elements, "x double, y double")
    est = px.estimate_close_pairs(df, fraction=1.0).first()
    assert est.close_pairs_estimate == _brute_count(elements)
    assert est.sampled_elements == len(elements)


def test_repeat_rows_in_small_chunks(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 3), ("d", 7), ("e", None), ("f", -2)], "k string, n long")
    got = Counter(r.k for r in px.repeat_rows(df, df.n, chunk=3).collect())
    assert got == Counter({"b": 1, "c": 3, "d": 7})


def test_radius_sweep_equals_brute_force_per_radius(spark):
    elements = [(0.0, 0.0), (0.0, 0.0), (0.4, 0.0), (1.0, 0.0), (2.0, 0.0), (3.5, 0.0), (5.0, 5.0), (5.9, 5.9)]
    w = _weighted(spark, elements)
    got = {r.radius: r.close_pairs for r in px.count_close_pairs_by_radius(w, [4.0, 0.5, 1.0, 2.0]).collect()}
    assert got == {r: _brute_count(elements, r) for r in (0.5, 1.0, 2.0, 4.0)}
    listed = px.list_close_pairs(w, radius=1.0).count()
    assert listed == 2 * _brute_count(elements, 1.0)


def test_far_and_infinite_points_pair_only_with_near_ones(spark):
    inf = float("inf")
    points = spark.createDataFrame([(1e300, 5.0), (1e300, 6.0), (inf, 5.0), (inf, 6.0), (3.0, 3.0)], "x double, y double")
    assert px.count_close_pairs(px.locations(points)).first().close_pairs == 1
