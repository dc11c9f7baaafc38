"""Readers and writers: round trips, precision, failure on bad input."""

import json
import os

import pytest
from pyspark.errors import PySparkException

from tessera.sources import readers, writers


def test_decimal_precision_drops_large_and_non_numbers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "p.csv")
    with open(path, "w") as f:
        f.write("-73.98829,40.718708\n10000,1\n,2\nNaN,3\n1.5,-2.25\n")
    rows = readers.read_points(spark, path, precision="decimal").collect()
    assert [(r.longitude, r.latitude) for r in rows] == [(-73.98829, 40.718708), (None, 1.0), (None, 2.0),
                                                        (None, 3.0), (1.5, -2.25)]


def test_real_precision_rounds_to_float(spark, scratch_dir):
    path = os.path.join(scratch_dir, "p.csv")
    with open(path, "w") as f:
        f.write("-73.98829,40.718708\n")
    row = readers.read_points(spark, path, precision="real").first()
    assert row.latitude == 40.71870803833008


def test_wrapped_json_round_trip_and_failfast(spark, scratch_dir):
    # Made-up records for the test.
    docs = [{"business_id": "x1", "name": "Café\nA", "categories": ["Food"], "stars": 4.0},
            {"business_id": "x2", "name": "B", "review_count": 3}]
    for i, d in enumerate(docs):
        with open(os.path.join(scratch_dir, f"part{i}.json"), "w") as f:
            json.dump({"BusinessRecords": [d]}, f)
    rows = {r.business_id: r for r in readers.read_business_records(spark, scratch_dir).collect()}
    assert rows["x1"].name == "Café\nA" and rows["x1"].categories == ["Food"]
    assert rows["x2"].review_count == 3 and rows["x2"].stars is None
    with open(os.path.join(scratch_dir, "bad.json"), "w") as f:
        f.write('{"BusinessRecords": [{"business_id": 5, "review_count": "many"}]}')
    with pytest.raises(Exception):
        readers.read_business_records(spark, scratch_dir).collect()


def test_inferred_csv_types_and_names(spark, scratch_dir):
    path = os.path.join(scratch_dir, "xy.csv")
    with open(path, "w") as f:
        f.write("501.5,600.0\n,700.0\nNaN,800.0\n")
    df = readers.read_csv_inferred(spark, path, ["x", "y"])
    assert df.dtypes == [("x", "double"), ("y", "double")]
    assert df.count() == 3


def test_overwrite_of_own_input_is_refused(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    spark.range(3).write.parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(writers.OverwriteOwnInputError):
        writers.write_table(df, path)
    writers.write_table(df, os.path.join(scratch_dir, "u"))
    assert spark.read.parquet(os.path.join(scratch_dir, "u")).count() == 3


def test_sorted_lines_concatenate_in_order(spark, scratch_dir):
    df = spark.createDataFrame([(v,) for v in [5, 1, 4, 2, 3, 2]], "count_points long").repartition(3)
    out = os.path.join(scratch_dir, "lines")
    writers.write_lines(df, "count_points", out, order_by=["count_points"])
    text = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as f:
                text += f.read().split()
    assert text == ["1", "2", "2", "3", "4", "5"]


def test_rating_text_files_parse_like_the_table(spark, scratch_dir):
    from conftest import bag, data_dir
    from tessera.operators import ratings as rt

    table = spark.read.parquet(os.path.join(data_dir(), "rating_lines.parquet"))
    keep = table.where(~table.line.contains("\n"))
    out = os.path.join(scratch_dir, "lines")
    keep.write.option("lineSep", "\n").text(out)
    from_file = rt.good_ratings(rt.parse_lines(readers.read_rating_text(spark, out))).collect()
    from_table = rt.good_ratings(rt.parse_lines(keep)).collect()
    assert bag(from_file) == bag(from_table) and from_file


# Wrapped documents made up for this test, each broken in its own way.
@pytest.mark.parametrize("text", [
    '{"BusinessRecords": [{"name": "a"}]} {"BusinessRecords": [{"name": "b"}]}',
    '{"BusinessRecords": [{"name": "a"}]} tail',
    '{"Records": [{"name": "a"}]}',
    '{"BusinessRecords": [{"name": 5}]}',
])
def test_malformed_wrapped_documents_fail_the_job(spark, scratch_dir, text):
    path = os.path.join(scratch_dir, "records.json")
    with open(path, "w") as file:
        file.write(text)
    with pytest.raises(PySparkException):
        readers.read_business_records(spark, path).collect()


def test_empty_csv_gives_no_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "points")
    spark.createDataFrame([], "x double, y double").write.csv(path)
    assert readers.read_csv_inferred(spark, path, ["x", "y"]).where("x > 500").count() == 0
