"""Keyed updates of stored row fragments.

The store holds the current value of every key, once for each fragment whose
range the value fits, or once without a fragment if it fits none: such a value
still replaces older ones.  Keys are dealt by hash into buckets, the table's
partitions, so that an update reads and replaces only the buckets that hold
changed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.fragments import HorizontalScheme
from tessera.session import materialize
from tessera.sources.writers import read_if_stored

BUCKETS = 16


def _current(rows: DataFrame, key: Sequence[str], time: str, value: str) -> DataFrame:
    """The latest row of each key; null times are oldest, and among equal times the highest value counts."""
    latest = F.max(F.struct(time, value)).alias("latest")
    return rows.groupBy(*key).agg(latest).select(*key, f"latest.{value}", f"latest.{time}")


def _fragments(value: Column, scheme: HorizontalScheme) -> Column:
    fitting = F.array_compact(F.array(*[F.when(r.predicate(value), F.lit(name)) for name, r in scheme.fragments]))
    return F.when(F.size(fitting) > 0, fitting).otherwise(F.array(F.lit(None).cast("string")))


def update_fragments(
    changes: DataFrame, path: str, scheme: HorizontalScheme, *, key: Sequence[str], time: str, buckets: int = BUCKETS
) -> DataFrame:
    """Bring the fragments stored at ``path`` up to date with ``changes`` and return them.

    Changes may come late, repeatedly and in any order: for each key the row
    with the latest ``time`` counts, stored or new.  Its value leaves the
    fragments it no longer fits.  The first update makes the store; later ones
    need the same ``buckets``, of which each should fit a few tasks.  Buckets
    are replaced one by one, so nothing else should write to the store meanwhile;
    an update that broke off can be repeated.
    """
    spark, value = changes.sparkSession, scheme.column
    columns = [*key, value, time]
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int").alias("bucket")
    latest = materialize(_current(changes.select(*columns), key, time, value).select("*", bucket))
    touched = [r["bucket"] for r in latest.select("bucket").distinct().collect()]

    def fragmented(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode(_fragments(F.col(value), scheme)).alias("fragment"), *columns, bucket)

    schema = fragmented(latest).schema
    stored = read_if_stored(spark, path, schema).where(F.col("bucket").isin(touched))
    merged = _current(latest.select(*columns).unionByName(stored.select(*columns)), key, time, value)
    # Computed before the old buckets go; sorted, so that readers of one fragment skip the others' row groups.
    rows = materialize(fragmented(merged))
    writer = rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", "fragment").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    return read_if_stored(spark, path, schema).where(F.col("fragment").isNotNull()).select("fragment", *key, value)
