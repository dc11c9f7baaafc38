"""Business search rules (the records below are made up for the test)."""

from tessera.operators import search

SCHEMA = ("business_id string, name string, full_address string, city string, state string, "
          "review_count int, stars double, latitude double, longitude double, categories array<string>")


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_city_is_lower_cased_not_trimmed(spark):
    df = _df(spark, [("a", "A", None, "PHOENIX", "az", 25, 4.0, 0.0, 0.0, []),
                     ("b", "B", None, "Phoenix ", "az", 25, 4.0, 0.0, 0.0, []),
                     ("c", "C", None, "Phoenix", "az", 24, 4.0, 0.0, 0.0, []),
                     ("d", "D", None, None, "az", 99, 4.0, 0.0, 0.0, [])])
    assert [r.line for r in search.by_city(df, "Phoenix", 25).collect()] == ["A$$PHOENIX$AZ$4.0"]


def test_record_line_keeps_separators_for_null_fields(spark):
    df = _df(spark, [("a", "a$b", None, "Mesa", "az", 1, 4.0, 0.0, 0.0, None),
                     ("b", "x", "1 Main St\nSte 2", None, None, 1, None, 0.0, 0.0, None)])
    lines = {r.business_id: r.line for r in search.record_lines(df).collect()}
    assert lines["a"] == "A$B$$MESA$AZ$4.0"
    assert lines["b"] == "X$1 MAIN ST\nSTE 2$$$"


def test_categories_match_whole_elements_once(spark):
    df = _df(spark, [("a", "A", None, None, None, 1, 1.0, 0.0, 0.0, ["Food", "Cafes"]),
                     ("b", "B", None, None, None, 1, 1.0, 0.0, 0.0, ["Fast Food"]),
                     ("c", "C", None, None, None, 1, 1.0, 0.0, 0.0, ["food", " Food"]),
                     ("d", "D", None, None, None, 1, 1.0, 0.0, 0.0, []),
                     ("e", "E", None, None, None, 1, 1.0, 0.0, 0.0, None)])
    assert [r.business_id for r in search.any_category(df, ["Fashion", "Food", "Cafes"]).collect()] == ["a"]
    assert search.any_category(df, []).count() == 0


def test_ring_is_closed_and_location_may_be_text(spark):
    df = _df(spark, [("a", "A", None, None, None, 1, 1.0, 0.0, 0.0, ["Food"]),
                     ("b", "B", None, None, None, 1, 1.0, 0.0, 1.0, ["Food"]),
                     ("c", "C", None, None, None, 1, 1.0, None, 1.0, ["Food"])])
    zero = search.in_ring(df, ["0", "0"], 0.0, 0.0).collect()
    assert [r.business_id for r in zero] == ["a"]
    near = search.by_location(df, ["Food"], (0.0, 0.0), 0.0, 69.1).collect()
    assert sorted(r.name_upper for r in near) == ["A", "B"]


def test_batch_equals_single_searches(spark):
    df = _df(spark, [("a", "A", None, "Tempe", "az", 0, 1.0, 0.0, 0.0, None),
                     ("b", "B", None, "Montréal", "qc", 10, 1.0, 0.0, 0.0, None),
                     ("c", "C", None, "MONTRÉAL", "qc", 11, 1.0, 0.0, 0.0, None),
                     ("d", "D", None, "Montreal", "qc", 50, 1.0, 0.0, 0.0, None)])
    searches = [("Tempe", 0), ("Montréal", 10), ("tempe", 1)]
    batch = sorted((r.search_index, r.line) for r in search.by_city_batch(df, searches).collect())
    single = sorted((i, r.line) for i, (c, n) in enumerate(searches) for r in search.by_city(df, c, n).collect())
    assert batch == single and len(batch) == 3
