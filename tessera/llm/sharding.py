"""Reproducible shuffle into shards by a keyed permutation of row numbers.

Rows are numbered in id order.  A Feistel network over the product of two
moduli, whose domain is only slightly larger than the row count, permutes the
numbers; a number that lands outside the rows is permuted again until it lands
inside (cycle walking).  The permuted number alone tells shard and slot, so
anyone can compute where a row went, or which row fills a slot, without
looking at the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import number_rows
from tessera.session import read_table

#: Longest walk tried; the chance to need more is below (1 / sqrt(rows)) ** 64.
MAX_WALK = 64


def permute(number: Column, rows: int, *, seed: int = 0, rounds: int = 6) -> Column:
    """Map each number in ``0 .. rows - 1`` to another one in that range, one to one."""
    if rows <= 1:
        return number
    a = math.isqrt(rows - 1) + 1
    b = -(-rows // a)

    def mixed(acc: Column, i: Column, half: str, modulus: int) -> Column:
        return F.pmod(F.xxhash64(acc[half], i, F.lit(seed)), F.lit(modulus))

    def one_round(acc: Column, i: Column) -> Column:
        left_turn = i % 2 == 0
        left = F.when(left_turn, (acc["l"] + mixed(acc, i, "r", a)) % a).otherwise(acc["l"])
        right = F.when(left_turn, acc["r"]).otherwise((acc["r"] + mixed(acc, i, "l", b)) % b)
        return F.struct(left.alias("l"), right.alias("r"))

    def network(x: Column) -> Column:
        start = F.struct(((x - x % b) / b).cast("long").alias("l"), (x % b).alias("r"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, one_round, lambda s: s["l"] * b + s["r"])

    walk = min(a * b - rows, MAX_WALK)
    first = network(number)
    if not walk:
        return first
    inside = F.aggregate(
        F.sequence(F.lit(1), F.lit(walk)), first, lambda x, _: F.when(x < rows, x).otherwise(network(x))
    )
    return inside


def shuffle_into_shards(df: DataFrame, key: str, shards: int, *, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to the rows of ``df``.

    Shard sizes differ by one row at most, slots run from 0 without gaps, and
    the same rows get the same places on every run.  Rows are numbered by
    ``key``; rows with equal keys (or a null key, which sorts first) follow in
    the order of their other columns' hash, so exact copies are
    interchangeable.  An empty table gives an empty result.
    """
    tie = "_tie"
    others = [F.col(f"`{c}`") for c in df.columns if c != key]
    numbered, rows = number_rows(df.withColumn(tie, F.xxhash64(*others) if others else F.lit(0)), [key, tie], "row_number")
    place = "_permuted"
    return (
        numbered.withColumn(place, permute(F.col("row_number"), rows, seed=seed))
        .withColumn("shard", (F.col(place) % shards).cast("int"))
        .withColumn("slot", ((F.col(place) - F.col(place) % shards) / shards).cast("long"))
        .drop(place, tie)
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text.

    Only ids, sizes and checksums are shuffled, never texts.  A null text
    counts as empty.  ``grown_shard`` is null: under the law of equal row
    counts another shard moves rows everywhere.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return shuffle_into_shards(docs, "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
