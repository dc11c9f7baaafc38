"""Every job with reference SQL returns exactly the rows of that SQL.

The SQL runs in DuckDB over the same Parquet tables and shares no code with
the Spark plans (the joins in SQL are brute force).
"""

import os

import pytest

from conftest import bag, duck_rows
from tessera.plans import business, planar, ratings, spatial
from tessera.streaming import jobs as streams

TABLES = ["movie_ratings", "rating_lines", "geo_points", "geo_rects", "business_records", "plane_points",
          "plane_envelopes"]


def _cases():
    out = []
    for module in (ratings, spatial, business, planar):
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(module, name):
                    out.append((name, getattr(module, name), getattr(module, attr)))
    sql_counts = spatial.POINTS_PER_RECTANGLE_SQL.replace("ORDER BY count_points", "")
    out += [
        ("points_per_rectangle_quadrants", spatial.points_per_rectangle_quadrants, spatial.POINTS_PER_RECTANGLE_SQL),
        ("stream_points_per_rectangle", streams.stream_points_per_rectangle, sql_counts),
        ("stream_rating_lines", streams.stream_rating_lines, ratings.PARSE_RATING_LINES_SQL),
        ("stream_business_by_city", streams.stream_business_by_city, business.BUSINESS_BY_CITY_SQL),
        ("stream_close_pairs_in_envelopes", streams.stream_close_pairs_in_envelopes,
         planar.CLOSE_PAIRS_IN_ENVELOPES_SQL),
    ]
    return out


CASES = _cases()
FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], f))]


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder_name, name, fn, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = bag(fn(spark, folder).collect(), 6)
    expected = bag(duck_rows(sql, folder, TABLES), 6)
    assert got == expected


def test_ascending_order_of_counts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    counts = [r.count_points for r in spatial.points_per_rectangle(spark, folder).collect()]
    assert counts == sorted(counts) and counts


def test_write_spatial_fragments_add_up(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = {r.table_name: r.row_count for r in spatial.write_spatial_fragments(spark, folder).collect()}
    assert len(rows) == 8
    quadrants = {r.quadrant: r.points for r in spatial.points_per_quadrant(spark, folder).collect()}
    assert [rows[f"pointsFragment{q}"] for q in range(1, 5)] == [quadrants[q] for q in range(1, 5)]


def test_rejects_and_good_lines_cover_the_input(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    total = spark.read.parquet(os.path.join(folder, "rating_lines.parquet")).count()
    assert ratings.rating_line_rejects(spark, folder).count() + ratings.parse_rating_lines(spark, folder).count() == total


def test_distinct_locations_within_five_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    exact = bag(duck_rows(spatial.APPROX_DISTINCT_LOCATIONS_PER_RECT_SQL, folder, TABLES), 6)
    sketch = spatial.approx_distinct_locations_per_rect(spark, folder, rsd=0.01).collect()
    exact_by_box = {k[:4]: k[4] for k in exact}
    assert len(sketch) == len(exact_by_box)
    for r in sketch:
        truth = exact_by_box[(round(r.x1, 6), round(r.y1, 6), round(r.x2, 6), round(r.y2, 6))]
        assert abs(r.distinct_locations - truth) <= 0.05 * truth


def test_each_spatial_fragment_is_a_table_even_when_empty(spark, scratch_dir):
    points = spark.createDataFrame([(1, -73.0, 40.0), (2, -73.5, 40.1), (3, None, 40.0)],
                                   "point_id long, longitude double, latitude double")
    rects = spark.createDataFrame([(7, -73.2, 39.9, -72.9, 40.2)],
                                  "rect_id long, longitude1 double, latitude1 double, longitude2 double, latitude2 double")
    sizes = {r.table_name: r.row_count for r in spatial.store_spatial_fragments(points, rects, scratch_dir).collect()}
    assert sizes == {"pointsFragment1": 2, "pointsFragment2": 0, "pointsFragment3": 0, "pointsFragment4": 0,
                     "rectFragment1": 1, "rectFragment2": 0, "rectFragment3": 0, "rectFragment4": 0}
    for name, n in sizes.items():
        table = spark.read.parquet(spatial.fragment_table_path(scratch_dir, name[:-1], int(name[-1])))
        assert table.count() == n
        assert "quadrant" not in table.columns and table.columns[0] in ("point_id", "rect_id")
