"""Loading text into named tables: every kind of malformed line, odd values and replaced tables."""

import os

import pytest
from pyspark.errors import PySparkException

from tessera.plans import ratings, spatial

GOOD = ["1::2::3.5::100", "1::2::3.5::100", "7::8::::", "-3::4::NaN::\r", "5::6::-Infinity::1", "5::6::1.0E10::1"]


def _text(folder, name, lines):
    os.makedirs(f"{folder}/{name}")
    for part in range(2):
        with open(f"{folder}/{name}/{part}.txt", "w", newline="") as file:
            file.writelines(line + "\n" for line in lines[part::2])
    return f"{folder}/{name}"


@pytest.mark.parametrize(
    "bad", ["1::2::3.5", "1::2::3.5::4::5", "", "x::2::3::4", "1::2.0::3::4", "1::99999999999::3::4", "1::2::3,5::4", "1::2::1.0f::4",
            "1::2:: 3::4", "1::2::3::2001-01-01", "1::2::3::4\r\r", "1:2:3:4"]
)
def test_a_malformed_line_fails_the_load_and_keeps_the_table(spark, scratch_dir, bad):
    table = "kept_ratings"
    ratings.load_ratings(spark, _text(scratch_dir, "good", ["1::2::3.0::4"]), table, scratch_dir)
    with pytest.raises(PySparkException):
        ratings.load_ratings(spark, _text(scratch_dir, "bad", [*GOOD, bad]), table, scratch_dir)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, 2, 3.0)]


def test_a_second_load_replaces_the_first(spark, scratch_dir):
    ratings.load_ratings(spark, _text(scratch_dir, "one", ["9::9::5.0::9"]), "replaced_ratings", scratch_dir)
    ratings.load_ratings(spark, _text(scratch_dir, "two", GOOD), "replaced_ratings", scratch_dir)
    found = sorted(str(tuple(r)) for r in spark.table("replaced_ratings").collect())
    expected = [(1, 2, 3.5), (1, 2, 3.5), (7, 8, None), (-3, 4, float("nan")), (5, 6, float("-inf")), (5, 6, 1e10)]
    assert found == sorted(map(str, expected))


def test_rectangles_have_boxes_and_repeat(spark, scratch_dir):
    lines = ["0.5,2.0,-1.5,1.0", "0.5,2.0,-1.5,1.0", "1.0,1.0,1.0,4.0", ",1.0,2.0,3.0", "NaN,1.0,2.0,3.0", "-Infinity,0.0,Infinity,1.0", "0.1,0.0,1.0,1.0"]
    table = spatial.load_rectangles(spark, _text(scratch_dir, "rects", lines), "boxes_of_text", scratch_dir)
    boxes = [None if r.geom is None else tuple(r.geom) for r in table.collect()]
    inf, tenth = float("inf"), 0.10000000149011612
    expected = [(-1.5, 1.0, 0.5, 2.0)] * 2 + [(1.0, 1.0, 1.0, 4.0), None, None, (-inf, 0.0, inf, 1.0), (tenth, 0.0, 1.0, 1.0)]
    assert sorted(map(str, boxes)) == sorted(map(str, expected))


def test_the_study_replaces_its_tables(spark, scratch_dir):
    points = _text(scratch_dir, "points", ["1.0,1.0", "1.0,1.0", "-1.0,1.0", "0.0,0.0", ",5.0", "NaN,1.0"])
    rects = _text(scratch_dir, "rects", ["0.5,0.5,2.0,2.0", "-2.0,-2.0,2.0,2.0", "3.0,3.0,3.0,4.0", ",1.0,1.0,1.0"])
    expected = {"points": 6, "rectangles": 4, "pointsFragment1": 1, "pointsFragment2": 2, "pointsFragment3": 0, "pointsFragment4": 1,
                "rectFragment1": 1, "rectFragment2": 3, "rectFragment3": 1, "rectFragment4": 1, "parallelJoinOutputTable": 2}
    for _ in range(2):
        sizes = spatial.rectangle_count_study(spark, points, rects, f"{scratch_dir}/study", split=(0.0, 0.0))
        assert {r.table_name: r.row_count for r in sizes.collect()} == expected
        counts = {tuple(r)[:4]: r.count_points for r in spark.table("parallelJoinOutputTable").collect()}
        assert counts == {(0.5, 0.5, 2.0, 2.0): 2, (-2.0, -2.0, 2.0, 2.0): 4}
        assert [r.value for r in spark.read.text(f"{scratch_dir}/study/counts_text").collect()] == ["2", "4"]
