"""Quadtree leaves against a direct recursive split."""

import random
from collections import Counter

from tessera.operators.quadtree import leaf_sizes, quadtree_cells


def _recursive(points, capacity, max_depth):
    out = {}

    def split(pts, x0, x1, y0, y1, depth, path):
        if len(pts) <= capacity or depth >= max_depth:
            for pid, _, _ in pts:
                out[pid] = path
            return
        cx, cy = (x0 + x1) / 2, (y0 + y1) / 2
        kids = {1: [], 2: [], 3: [], 4: []}
        for p in pts:
            east, south = p[1] >= cx, p[2] <= cy
            kids[1 if east and south else 2 if east else 3 if south else 4].append(p)
        split(kids[1], cx, x1, y0, cy, depth + 1, path + "1")
        split(kids[2], cx, x1, cy, y1, depth + 1, path + "2")
        split(kids[3], x0, cx, y0, cy, depth + 1, path + "3")
        split(kids[4], x0, cx, cy, y1, depth + 1, path + "4")

    split(points, -180.0, 180.0, -90.0, 90.0, 0, "")
    return out


def test_leaves_match_recursive_split(spark):
    rng = random.Random(5)
    pts = [(i, rng.uniform(-74.3, -73.7), rng.uniform(40.4, 41.0)) for i in range(300)]
    pts += [(1000 + i, -73.98, 40.75) for i in range(12)]
    pts += [(2000, 0.0, 0.0), (2001, 180.0, 90.0), (2002, -180.0, -90.0), (2003, 0.0, 45.0), (2004, 90.0, 0.0)]
    # Far outside the root cell, and infinitely far.
    pts += [(2005, 1e300, 10.0), (2006, float("inf"), 40.7), (2007, -73.9, float("-inf"))]
    df = spark.createDataFrame(pts + [(3000, None, 1.0), (3001, float("nan"), 2.0)],
                               "point_id long, longitude double, latitude double")
    cells = quadtree_cells(df, capacity=10, chunk_rows=64)
    got = {r.point_id: r.cell for r in cells.collect()}
    assert got == _recursive(pts, 10, 30)
    # A capacity above the rows of a chunk, one that nothing exceeds, and shallow trees.
    for capacity, depth in ((100, 30), (1, 7), (500, 30), (10, 0)):
        shallow = quadtree_cells(df, capacity=capacity, max_depth=depth, chunk_rows=32)
        assert {r.point_id: r.cell for r in shallow.collect()} == _recursive(pts, capacity, depth)
    sizes = leaf_sizes(cells).collect()
    assert {r.cell: r.points for r in sizes} == Counter(got.values())
    assert all(r.depth == len(r.cell) and (r.points <= 10 or r.depth == 30) for r in sizes)


def test_small_input_stays_in_the_root(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 2.0)], "point_id long, longitude double, latitude double")
    assert {r.cell for r in quadtree_cells(df, capacity=5).collect()} == {""}


def test_plan_has_no_join(spark):
    df = spark.createDataFrame([(i, float(i % 90), 1.0) for i in range(50)], "point_id long, longitude double, latitude double")
    cells = quadtree_cells(df, capacity=5)
    assert "Join" not in cells._jdf.queryExecution().toString()
