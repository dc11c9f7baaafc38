"""Sized equi-join against Spark's plain join, on both strategies."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators.joins import parted, sized_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sized_join_equals_plain_join(spark, how):
    # Key 1 is hot and its rows repeat exactly; key None never matches.
    large = spark.createDataFrame(
        [(1, "a")] * 30 + [(1, "b"), (2, "c"), (3, "d"), (None, "e")], "k int, v string"
    )
    small = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (4, 40)], "k int, w int")
    expected = Counter(tuple(r) for r in large.join(small, ["k"], how).collect())
    for opts in ({}, {"broadcast_rows": 0, "rows_per_task": 4}):
        got = Counter(tuple(r) for r in sized_join(large, small, ["k"], how, **opts).collect())
        assert got == expected


def test_partitions_hold_whole_keys_and_do_not_grow_with_the_table(spark):
    for rows in (2000, 8000):
        table = spark.range(rows).selectExpr("id div 2 AS k", "id AS v")
        placed = parted(table, ["k"], rows_per_task=100).select("k", F.spark_partition_id().alias("p"))
        assert placed.groupBy("k").agg(F.count_distinct("p").alias("n")).where("n > 1").isEmpty()
        assert placed.groupBy("p").count().agg(F.max("count")).first()[0] < 250
