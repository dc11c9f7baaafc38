"""Small helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder

#: The characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAPS = r"[\x20\x09-\x0D]+"
#: Bytes of rows that a task hands to Python at once.
BATCH_BYTES = 2 << 20


def limit_batches(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """From now on, tasks of this session hand rows to Python in batches of about ``size`` bytes.

    By default a batch holds up to 10,000 rows, often all texts of a task.  The
    task then keeps them and all that is computed from them in memory together.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    The copy on shared storage cuts the lineage, survives lost executors and
    lets later steps read only the columns they need.
    """
    path = run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_rows(docs: DataFrame) -> DataFrame:
    """All rows as ``doc`` with a number, ``row``, that is unique and never null, whatever ids they have.

    They are stored, so that every later step sees the same numbers.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("doc")), "rows")


def long_array(values: Sequence[int]) -> Column:
    """A constant array of longs."""
    if not values:
        return F.array().cast("array<bigint>")
    return F.split(F.lit(",".join(str(int(v)) for v in values)), ",").cast("array<bigint>")


def id_remainder(column: str, modulus: int) -> Column:
    """``crc32`` of the id written as text, modulo ``modulus``: a fixed split of rows into folds."""
    return F.crc32(F.col(column).cast("string")) % modulus


def bounded_sample(df: DataFrame, key: str, rows: int, *, seed: int = 7) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key`` (all, if there are fewer).

    The same rows are chosen on every run.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)) < int(rows / total * (1 << 30)))


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> tuple[DataFrame, int]:
    """Number all rows from 0 without gaps in the given order; return them and their count.

    The rows are range-partitioned, sorted and stored once with their place in
    their partition.  Only the partitions' row counts reach the driver.
    """
    place = "_place"
    placed = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(place, F.monotonically_increasing_id()),
        "numbered",
    )
    part = F.shiftright(place, 33)
    sizes = {r["part"]: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}
    before, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        before.append(total)
        total += sizes.get(p, 0)
    first = F.element_at(long_array(before), (part + 1).cast("int")) if before else F.lit(0)
    return placed.withColumn(name, first + F.col(place).bitwiseAND((1 << 33) - 1)).drop(place), total


def match_ids(df: DataFrame, key: str, ids: DataFrame, how: str, *, broadcast_ids: int = 4_000_000) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``ids`` (``left_semi``) or is not (``left_anti``).

    ``ids`` is a stored table with one column.  Up to ``broadcast_ids`` ids
    are sent to all tasks, so wide rows stay where they are; more are joined
    by shuffling.
    """
    ids = ids.toDF("_id")
    if ids.count() <= broadcast_ids:
        ids = F.broadcast(ids)
    return df.join(ids, df[key] == F.col("_id"), how)
