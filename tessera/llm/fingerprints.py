"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A document's shingles (five consecutive words) are hashed to 64 bits; the
sketch keeps every hash below ``fraction`` of the hash space.  Because the
threshold is the same for all documents, the sketch of a union is the union
of the sketches, and a short document can be compared with a very long one:
the share of its kept hashes found in the other estimates its containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm.common import WORD_GAPS, long_array
from tessera.session import read_table

SHINGLE_WORDS = 5
FRACTION = 1 / 8


def word_hashes(text: Column) -> Column:
    """The 64-bit hashes of the words of a text, in order."""
    words = F.filter(F.split(text, WORD_GAPS), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def sketch(hashes: Column, *, width: int = SHINGLE_WORDS, fraction: float = FRACTION) -> Column:
    """The distinct shingle hashes below ``fraction`` of the hash space, ascending.

    ``hashes`` is a column of word hashes.  A text with fewer than ``width``
    words is one shingle; a text without words has an empty sketch.
    """
    last = F.greatest(F.size(hashes) - width, F.lit(0))
    shingles = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(hashes, i + 1, width)))
    limit = int(-(2**63) + fraction * 2**64)
    kept = F.array_sort(F.array_distinct(F.filter(shingles, lambda h: h < F.lit(limit))))
    return F.when(F.size(hashes) > 0, kept).otherwise(F.array().cast("array<bigint>"))


def merge_sketches(a: Column, b: Column) -> Column:
    """Sketch of the two documents taken together."""
    return F.array_sort(F.array_union(a, b))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of both; null if both sketches are empty."""
    common = F.size(F.array_intersect(a, b))
    return common / F.nullif(F.size(a) + F.size(b) - common, F.lit(0))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first document's shingles that the second one holds; null if the first sketch is empty."""
    return F.size(F.array_intersect(a, b)) / F.nullif(F.size(a), F.lit(0))


def fingerprint(text: Column, kept: Column) -> Column:
    """Printable fingerprint: a hash of the whole text, then the sketch, in hexadecimal."""

    def digits(h: Column) -> Column:
        return F.lower(F.lpad(F.hex(h), 16, "0"))

    return F.concat(digits(F.xxhash64(text)), F.lit(":"), F.array_join(F.transform(kept, digits), ""))


def with_next(docs: DataFrame, key: str, value: str, name: str, *, rows_per_block: int = 2000) -> DataFrame:
    """Add to each row the ``value`` of the next row by ``key``; the last row gets the first one's.

    The key range is cut into blocks of about ``rows_per_block`` rows.  Each
    block's first row is also sent to the block before, so every row finds its
    successor in its own block and values are shuffled once.
    """
    keys = docs.select(F.col(key).alias("k"))
    count = keys.count()
    blocks = max(count // rows_per_block, 1)
    quantiles = [i / blocks for i in range(blocks)]
    cuts = keys.agg(F.percentile_approx("k", quantiles, 10000)).first()[0] or []
    inner = sorted(set(cuts[1:]))

    def block(bounds: list[int], k: Column) -> Column:
        return F.size(F.filter(long_array(bounds), lambda c: c <= k))

    heads = sorted(r[0] for r in keys.groupBy(block(inner, F.col("k"))).agg(F.min("k")).select("min(k)").collect())
    own, before = F.col("_block"), F.col("_block") - 1
    is_head = F.array_contains(long_array(heads), F.col(key))
    copies = F.when(is_head, F.array(own, F.when(before > 0, before).otherwise(len(heads)))).otherwise(F.array(own))
    spread = (
        docs.withColumn("_block", block(heads, F.col(key)))
        .withColumn("_copy", F.explode(copies))
        .withColumn("_guest", F.col("_copy") != F.col("_block"))
    )
    if len(heads) == 1:
        first = docs.where(F.col(key) == heads[0]).withColumns({"_block": F.lit(1), "_copy": F.lit(1), "_guest": F.lit(True)})
        spread = docs.withColumns({"_block": F.lit(1), "_copy": F.lit(1), "_guest": F.lit(False)}).unionByName(first)
    window = W.partitionBy("_copy").orderBy("_guest", key)
    return (
        spread.withColumn(name, F.lead(value).over(window)).where(~F.col("_guest")).drop("_block", "_copy", "_guest")
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are.

    The edited text replaces the last half of the code points by as many from
    the start of the next document (by id).  ``near_edited`` and ``near_next``
    estimate the resemblance to the edited text and to the next document: 1
    for equal fingerprints, 0 for different ones of which both sketches are
    empty.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = (
        read_table(spark, folder, "documents")
        .select("doc_id", text.alias("text"))
        .withColumn("words", word_hashes(F.col("text")))
        .select("doc_id", F.struct("text", sketch(F.col("words")).alias("kept")).alias("doc"))
    )
    half = F.floor(F.length("doc.text") / 2).cast("int")
    pairs = with_next(docs, "doc_id", "doc", "next").withColumn(
        "text",
        F.concat(
            F.substring("doc.text", F.lit(1), F.length("doc.text") - half), F.substring("next.text", F.lit(1), half)
        ),
    )
    edited = pairs.withColumn("words", word_hashes(F.col("text"))).select(
        "doc_id", "doc", "next", F.struct("text", sketch(F.col("words")).alias("kept")).alias("edited")
    )

    def near(other: str) -> Column:
        estimate = F.coalesce(resemblance(F.col("doc.kept"), F.col(f"{other}.kept")), F.lit(0.0))
        return F.when(F.col("doc.text") == F.col(f"{other}.text"), 1.0).otherwise(estimate)

    return edited.select(
        "doc_id",
        F.length("doc.text").cast("long").alias("n_chars"),
        F.sha2("edited.text", 256).alias("edited_sha256"),
        fingerprint(F.col("doc.text"), F.col("doc.kept")).alias("fingerprint"),
        fingerprint(F.col("edited.text"), F.col("edited.kept")).alias("edited_fingerprint"),
        near("edited").alias("near_edited"),
        near("next").alias("near_next"),
    )
