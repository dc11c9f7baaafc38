"""Equi-joins whose strategy is chosen from counted sizes.

The small side is broadcast only after counting it.  Beyond the limit both
sides shuffle; keys of the large side that hold more than ``rows_per_task``
rows are salted so a single hot key (say, a third of all rows) is spread over
several tasks, and the matching rows of the small side are replicated to each
salt.  The hot-key table has at most ``rows / rows_per_task`` entries; it is
broadcast after counting it, and joined by shuffling if it is too large.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_ROWS_PER_TASK = 1_000_000
GROUPED_ROWS_PER_TASK = 500_000


def parted(df: DataFrame, keys: list[str], rows_per_task: int = GROUPED_ROWS_PER_TASK) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one partition, in as many partitions as its counted rows need.

    Grouping by ``keys``, or by them and further columns, then moves no rows
    again, and the groups that a task holds do not grow with the table.
    """
    return df.repartition(max(1, math.ceil(df.count() / rows_per_task)), *keys)


def sized_join(
    large: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    *,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Join ``large`` to ``small`` on equal ``on`` columns.

    ``how`` is one of ``inner``, ``left``, ``left_semi`` or ``left_anti``
    (the large side keeps its rows).
    """
    if small.count() <= broadcast_rows:
        return large.join(F.broadcast(small), on, how)
    hot = (
        large.groupBy(*on)
        .count()
        .where(F.col("count") > rows_per_task)
        .select(*on, F.ceil(F.col("count") / rows_per_task).cast("int").alias("_n"))
    )
    if hot.count() <= DEFAULT_BROADCAST_ROWS:
        hot = F.broadcast(hot)
    # A lost task must give each row the same salt again, in whatever order a
    # shuffle delivers the rows, so the salt depends on the row's contents.
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in large.columns])
    salted_large = (
        large.join(hot, on, "left")
        .withColumn("_salt", F.when(F.col("_n").isNull(), 0).otherwise(F.pmod(row_hash, F.col("_n"))).cast("int"))
        .drop("_n")
    )
    salted_small = (
        small.join(hot, on, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_n"), F.lit(1)) - 1)))
        .drop("_n")
    )
    return salted_large.join(salted_small, list(on) + ["_salt"], how).drop("_salt")
