"""Number the rows of a table in order, without a task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.writers import read_snapshot, write_table

#: Bits of ``monotonically_increasing_id`` that hold a row's place in its partition.
_PLACE_BITS = 33


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the row's number from 0, without gaps, in ascending ``order``.

    Rows are range-partitioned, sorted and stored once with their place in
    their partition; only the partitions' row counts reach the driver.  Rows
    that tie in ``order`` all go to one task, so end it with a column that
    tells them apart.
    """
    path = run_folder(df.sparkSession, "numbered_rows")
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    write_table(ordered.withColumn("_place", F.monotonically_increasing_id()), path)
    placed = read_snapshot(df.sparkSession, path)
    part = F.shiftright("_place", _PLACE_BITS).cast("int")
    sizes = {r["part"]: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}
    before = [0]
    for p in range(max(sizes, default=-1) + 1):
        before.append(before[-1] + sizes.get(p, 0))
    starts = F.split(F.lit(",".join(map(str, before))), ",").cast("array<bigint>")
    return placed.withColumn(name, starts[part] + F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)).drop("_place")
