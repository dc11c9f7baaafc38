"""Parsing raw rating lines (the lines below are made up for the test)."""

from tessera.operators import ratings as rt

GOOD = ["1::2::3.5::100", "1::2::3.5::100\r", " 7 :: 42 ::4:: -5", "-3::0::-1::0", "1::2::4.199999809265137::1"]
BAD = ["", "   ", "1:2:3:4", "1::2::3", "1::2::3::4::5", "1::2::3,5::4", "1::2::NA::4", "a::2::3::4",
       "1::2::3::2001-01-01", "1::2:: 3::4", "1::2::::4", "99999999999::1::1::1", "1::2::3::4\r\r",
       "1::2::.5::1", "1::2::5.::1", "1::2::1e3::1", "1::2::3::4\n"]


def test_good_and_bad_lines_partition_the_input(spark):
    lines = spark.createDataFrame([(v,) for v in GOOD + BAD], "line string")
    parsed = rt.parse_lines(lines)
    good = rt.good_ratings(parsed).collect()
    bad = rt.rejected_lines(parsed).collect()
    assert len(good) == len(GOOD)
    assert sorted(r.line for r in bad) == sorted(BAD)
    assert all(r.reason for r in bad)
    first = good[0]
    assert (first.userid, first.movieid, first.rating, first.rated_ts) == (1, 2, 3.5, 100)
    spaced = [r for r in good if r.userid == 7][0]
    assert (spaced.movieid, spaced.rating, spaced.rated_ts) == (42, 4.0, -5)


def test_validate_flags_every_problem(spark):
    rows = [(1, 1, None, 5), (1, 2, float("nan"), 5), (1, 3, 4.2, None), (1, 4, 5.5, 5), (1, 5, 4.5, 5)]
    df = spark.createDataFrame(rows, "userid int, movieid int, rating float, rated_ts int")
    problems = sorted((r.movieid, r.problem) for r in rt.validate(df).collect())
    assert problems == [(1, "null_rating"), (2, "out_of_range"), (3, "null_time"), (3, "off_grid"),
                        (4, "out_of_range")]


def test_duplicates_compare_null_equal(spark):
    rows = [(1, 1, None, 5), (1, 1, None, 5), (1, 1, 2.0, 5), (1, 1, 2.0, 6)]
    df = spark.createDataFrame(rows, "userid int, movieid int, rating float, rated_ts int")
    out = rt.duplicates(df).collect()
    assert [(r.rating, r.copies) for r in out] == [(None, 2)]
