"""Grid containment join against brute force, on both join strategies."""

import pytest
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators.containment import containment_join, plan_grid, usable_boxes
from tessera.operators.spatial import count_points_per_box, sort_by_count

BOX_SCHEMA = "id long, x1 double, y1 double, x2 double, y2 double"
POINT_SCHEMA = "pid long, x double, y double"


def _brute(points, boxes):
    out = Counter()
    for b in boxes:
        for p in points:
            if p[1] is None or p[2] is None:
                continue
            if b[1] < p[1] < b[3] and b[2] < p[2] < b[4]:
                out[(b[0], p[0])] += 1
    return out


def _pairs(spark, points, boxes, **opts):
    pdf = spark.createDataFrame(points, POINT_SCHEMA)
    bdf = spark.createDataFrame(boxes, BOX_SCHEMA)
    rows = containment_join(pdf, bdf, **opts).select("id", "pid").collect()
    return Counter((r.id, r.pid) for r in rows)


def test_boundary_duplicates_and_multiplicity(spark):
    boxes = [(1, 0.0, 0.0, 4.0, 4.0), (2, 0.0, 0.0, 4.0, 4.0), (3, 2.0, 2.0, 6.0, 6.0),
             (4, 10.0, 10.0, 11.0, 11.0), (5, 1.0, 0.0, 1.0, 4.0)]
    points = [(1, 1.0, 1.0), (2, 3.0, 3.0), (3, 3.0, 3.0), (4, 4.0, 3.0), (5, 0.0, 0.0), (6, 5.0, 5.0),
              (7, None, 1.0)]
    pairs = _pairs(spark, points, boxes)
    assert sum(pairs.values()) == 10
    pdf = spark.createDataFrame(points, POINT_SCHEMA)
    bdf = spark.createDataFrame(boxes, BOX_SCHEMA).select("x1", "y1", "x2", "y2")
    counts = [tuple(r) for r in sort_by_count(count_points_per_box(pdf, bdf, x="x", y="y")).collect()]
    assert counts == [(2.0, 2.0, 6.0, 6.0, 4), (0.0, 0.0, 4.0, 4.0, 6)]


def test_box_larger_than_its_cells_still_matches(spark):
    pairs = _pairs(spark, [(1, 2.5, 2.5)], [(1, 0.0, 0.0, 5.0, 5.0)])
    assert pairs == Counter({(1, 1): 1})


def test_empty_points_give_empty_counts_with_schema(spark):
    pdf = spark.createDataFrame([], POINT_SCHEMA)
    bdf = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0)], BOX_SCHEMA).select("x1", "y1", "x2", "y2")
    out = count_points_per_box(pdf, bdf, x="x", y="y")
    assert out.columns == ["x1", "y1", "x2", "y2", "count_points"]
    assert out.count() == 0


def test_plan_has_no_nested_loop_or_python(spark):
    pdf = spark.createDataFrame([(1, 1.0, 1.0)], POINT_SCHEMA)
    bdf = spark.createDataFrame([(1, 0.0, 0.0, 2.0, 2.0)], BOX_SCHEMA)
    plan = containment_join(pdf, bdf)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashJoin" in plan


def test_huge_box_is_placed_on_a_coarse_level(spark):
    boxes = [(1, 0.0, 0.0, 1.0, 1.0), (2, 0.0, 0.0, 1000.0, 1000.0)]
    bdf = usable_boxes(spark.createDataFrame(boxes, BOX_SCHEMA))
    plan = plan_grid(bdf, base_cell=1.0)
    assert len(plan.levels) == 2
    assert plan.box_cells < 100


coord = st.floats(min_value=-20, max_value=20, allow_nan=False).map(lambda v: round(v * 4) / 4)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    points=st.lists(st.tuples(coord, coord), min_size=0, max_size=40),
    boxes=st.lists(st.tuples(coord, coord, coord, coord), min_size=0, max_size=12),
    cell=st.sampled_from([0.25, 1.0, 7.0]),
)
def test_grid_equals_brute_force_on_both_strategies(spark, points, boxes, cell):
    pts = [(i, x, y) for i, (x, y) in enumerate(points)]
    bxs = [(i, min(a, c), min(b, d), max(a, c), max(b, d)) for i, (a, b, c, d) in enumerate(boxes)]
    expected = _brute(pts, bxs)
    bdf = usable_boxes(spark.createDataFrame(bxs, BOX_SCHEMA))
    plan = plan_grid(bdf, base_cell=cell)
    assert _pairs(spark, pts, bxs, plan=plan) == expected
    # Shuffle strategy with every cell salted.
    assert _pairs(spark, pts, bxs, broadcast_rows=0, rows_per_task=1) == expected
    assert _pairs(spark, pts, bxs, broadcast_rows=0, rows_per_task=1, salt=False) == expected


def test_repeated_points_in_a_hot_cell_spread_over_salts(spark):
    from tessera.operators.containment import _salted, explode_box_cells, point_cells

    pts = [(i, 1.5, 1.5) for i in range(40)] + [(100, 3.5, 3.5)]
    bxs = [(1, 1.0, 1.0, 2.0, 2.0), (2, 0.0, 0.0, 4.0, 4.0)]
    assert _pairs(spark, pts, bxs, broadcast_rows=0, rows_per_task=4) == _brute(pts, bxs)
    bdf = usable_boxes(spark.createDataFrame(bxs, BOX_SCHEMA))
    plan = plan_grid(bdf, base_cell=1.0)
    same_place = spark.createDataFrame([(1.5, 1.5)] * 40, "x double, y double")
    keyed, _ = _salted(point_cells(same_place, plan, "x", "y"), explode_box_cells(bdf, plan), 4)
    assert keyed.select("_salt").distinct().count() > 1


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_open_boxes_contain_all_points_on_their_side(spark, broadcast_rows):
    inf = float("inf")
    points = spark.createDataFrame([(i, i - 5.0, 1.0) for i in range(10)] + [(99, inf, 1.0)], "pid long, x double, y double")
    boxes = spark.createDataFrame(
        [(1, 0.0, 0.0, inf, 2.0), (2, -inf, -inf, inf, inf), (3, 0.5, 0.5, 1.5, 1.5)],
        "id long, x1 double, y1 double, x2 double, y2 double",
    )
    found = containment_join(points, boxes, broadcast_rows=broadcast_rows).groupBy("id").count().collect()
    assert {r["id"]: r["count"] for r in found} == {1: 4, 2: 10, 3: 1}


def test_tiny_boxes_do_not_share_one_cell(spark):
    from tessera.operators.containment import explode_box_cells, point_cells

    large = [(i, float(i), 0.0, i + 1.0, 1.0) for i in range(900)]
    tiny = [(1000 + i, i * 1e-3, 0.5, i * 1e-3 + 1e-5, 0.5 + 1e-5) for i in range(250)]
    boxes = spark.createDataFrame(large + tiny, "id long, x1 double, y1 double, x2 double, y2 double")
    points = spark.createDataFrame([(i * 1e-3 + 5e-4, 0.6) for i in range(250)], "x double, y double")
    plan = plan_grid(boxes)
    candidates = point_cells(points, plan, "x", "y").join(explode_box_cells(boxes, plan), ["_lv", "_cx", "_cy"])
    assert candidates.count() < 5 * 250
