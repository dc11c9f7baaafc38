"""Density clusters, connected components and counted close pairs against brute force."""

import math
import random

import pytest

from tessera.operators import closeness, clusters, proximity
from tessera.operators.clusters import density_clusters
from tessera.operators.components import connected


def _components(links):
    low = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def _clusters(points, radius, least):
    near = {i: [j for j, q in points if math.dist(p, q) < radius] for i, p in points}
    core = {i for i in near if len(near[i]) >= least}
    low = {i: i for i in core} | _components([(i, j) for i in core for j in near[i] if j in core])
    return {i: (low[i] if i in core else min((low[j] for j in near[i] if j in core), default=None), i in core) for i in near}


@pytest.mark.parametrize("options", [{}, {"broadcast_rows": 0, "rows_per_task": 2}])
def test_components_of_chains_stars_and_pairs(spark, options):
    order = list(range(100, 160))
    random.Random(3).shuffle(order)
    links = [*zip(order, order[1:]), *[(7, n) for n in range(8, 40)], (3, 2), (2, 3), (5, 5), (60, 61)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long"), **options).collect()}
    assert found == _components([link for link in links if link[0] != link[1]])
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("options", [{}, {"broadcast_rows": 0, "rows_per_task": 3}])
def test_clusters_equal_brute_force(spark, options):
    rng = random.Random(5)
    # A chain through many cells, a crowded place, a repeated point, thin surroundings and points that can't take part.
    places = [(0.7 * i, 3.0) for i in range(60)] + [(50 + rng.random(), 9 + rng.random()) for _ in range(60)]
    places += [(-30.0, -0.0), (-30.0, 0.0)] * 4 + [(-28.5, 0.5)] + [(rng.uniform(40, 60), rng.uniform(0, 18)) for _ in range(130)]
    ids = rng.sample(range(1000), len(places))
    points = list(zip(ids, places))
    odd = [(2000, None, 1.0), (2001, float("nan"), 1.0), (2002, float("inf"), 1.0)]
    table = spark.createDataFrame([(i, *p) for i, p in points] + odd, "point_id long, x double, y double").repartition(3)
    for least in (5, 9):
        found = {r.point_id: (r.cluster_id, r.is_core) for r in density_clusters(table, radius=2.0, least=least, **options).collect()}
        assert found == _clusters(points, 2.0, least)
    assert density_clusters(table.limit(0), radius=2.0, least=5).count() == 0


def test_counts_of_crowded_cells_equal_the_listed_pairs(spark):
    rng = random.Random(6)
    # Two crowded places whose distance is about the radius, so their cells are cut several times.
    places = [(x + round(rng.random(), 2), round(rng.random(), 2), rng.randrange(1, 4)) for x in (0, 2) for _ in range(150)]
    places += [(1e300, 5.0, 1), (1e300, 6.0, 1), (2e300, 5.0, 1)]
    distinct = {(x, y): w for x, y, w in places}
    locations = spark.createDataFrame([(*p, w) for p, w in distinct.items()], "x double, y double, w long")
    pairs = proximity.close_location_pairs(locations, radius=2.0)
    expected = pairs.selectExpr("sum(aw * bw) AS n").first().n
    for compared in (4, 4096):
        assert closeness.count_pairs(locations, radius=2.0, compared=compared).first().close_pairs == expected


def test_locations_are_sent_to_few_blocks_and_meet_all_close_ones(spark):
    cells = [(cx, cy) for cx in range(-9, 9) for cy in range(-9, 9)]
    sent = {}
    for r in closeness._sent_ahead(spark.createDataFrame(cells, "cx long, cy long")).collect():
        sent.setdefault((r.cx, r.cy), []).append((r.kx, r.ky))
    assert sum(map(len, sent.values())) <= 3 * len(cells)
    for cx, cy in cells:
        reached = {((cx + dx) >> 2, (cy + dy) >> 2) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)}
        assert reached <= set(sent[cx, cy])
        assert len(sent[cx, cy]) == len(set(sent[cx, cy]))


def test_crowded_cells_among_thin_ones_are_counted_once(spark):
    rng = random.Random(8)
    places = {(round(rng.uniform(-9, 9), 2), round(rng.uniform(-9, 9), 2)) for _ in range(250)}
    places |= {(round(rng.uniform(0, 1.5), 3), round(rng.uniform(-1, 0.5), 3)) for _ in range(80)}
    weighted = [(*p, rng.randrange(1, 4)) for p in sorted(places)]
    expected = sum(
        a[2] * b[2] for i, a in enumerate(weighted) for b in weighted[:i] if math.hypot(a[0] - b[0], a[1] - b[1]) < 2
    )
    locations = spark.createDataFrame(weighted, "x double, y double, w long")
    for compared in (4, 100, 4096):
        for options in ({}, {"broadcast_rows": 0, "rows_per_task": 20}):
            assert closeness.count_pairs(locations, radius=2.0, compared=compared, **options).first().close_pairs == expected


def test_places_are_sent_to_few_blocks(spark):
    places = spark.range(4096).selectExpr("double(id % 64) AS x", "double(id div 64) AS y", "id % 64 - 32 AS cx", "id div 64 - 32 AS cy")
    sent = {}
    for r in clusters._in_blocks(places).collect():
        sent.setdefault((int(r.x) - 32, int(r.y) - 32), []).append((r._kx, r._ky))
    assert sum(map(len, sent.values())) < 2.5 * len(sent)
    for (cx, cy), blocks in sent.items():
        assert sorted(blocks) == sorted({((cx + dx) // 8, (cy + dy) // 8) for dx in range(-2, 3) for dy in range(-2, 3)})
