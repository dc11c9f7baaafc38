"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import sized_join
from tessera.session import materialize


def _relinked(links: DataFrame, **options) -> DataFrame:
    """Link each node's neighbours to the smallest of them, where ``links`` lists ``node`` and ``other``."""
    lowest = links.groupBy("node").agg(F.min("other").alias("low"))
    return sized_join(links, lowest, ["node"], **options)


def connected(links: DataFrame, **options) -> DataFrame:
    """``node`` and ``component``, the smallest node that a chain of links leads to, for every linked node.

    ``links`` has the columns ``a`` and ``b`` of one type that can be ordered.
    In turns, a node's larger neighbours and its smaller ones are linked to the
    smallest node around it.  Chains of any length so turn into stars in a few
    rounds, and no round holds more links than the one before.  Nodes with very
    many links are spread by :func:`sized_join`, which gets ``options``.
    """
    stars = materialize(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    )
    state = None
    while True:
        # Larger neighbours: every node tells them the smallest node it knows, itself included.
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _relinked(both, **options).where(F.col("other") > F.col("node")).select(
            F.col("other").alias("node"), F.least("low", "node").alias("other")
        )
        larger = materialize(larger.distinct())
        # Smaller neighbours: a node and all smaller ones around it are linked to the smallest.
        smaller = _relinked(larger, **options).select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
        stars = materialize(smaller.where(F.col("node") != F.col("other")).distinct())
        before, state = state, stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            break
    centres = stars.select(F.col("other").alias("node")).distinct()
    return stars.toDF("node", "component").unionByName(centres.withColumn("component", F.col("node")))
