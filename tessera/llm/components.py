"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has columns ``a`` and ``b``; the result has ``node`` and
    ``label``.  Every round each node takes the smallest label among its
    neighbours and then that label's own label, so long chains shrink fast.
    Labels and links stay distributed; each round's labels are stored once.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("label")
    ), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("low"))
        )
        lower = labels.join(near, "node").select("node", "label", F.least("label", "low").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("label").alias("further"))
        updated = stored(
            lower.join(jump, "low").select("node", F.col("further").alias("label"), (F.col("further") < F.col("label")).alias("moved")),
            "labels",
        )
        labels = updated.select("node", "label")
        if updated.where("moved").isEmpty():
            return labels
