"""Mix sources to target weights, exactly and reproducibly.

Every source gets a target in words.  Its documents, in a fixed random order
and repeated as often as needed, form a stream that is cut into blocks; the
first blocks up to the target are taken.  A splitting tree then deals the
blocks to output shards: each node halves its shards and draws how many blocks
of every source go left from the multivariate hypergeometric distribution, so
shards have equal sizes, each is a fair sample of the mix, and quotas add up
exactly.  A shard's blocks of a source follow one another in the stream, so
the streams are never searched, and each shard is shuffled on its own.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm.common import WORD_GAPS, number_rows, stored, stored_rows
from tessera.session import read_table

#: No document is repeated more often than this.
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: int = MAX_REPEATS) -> dict:
    """Split the total size among the sources by weight, none above ``most`` times its own size.

    What a capped source cannot take is shared again by weight among the rest.
    """
    targets = dict.fromkeys(sizes, 0.0)
    open_, left = {s for s in sizes if sizes[s]}, float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else unit * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def cycling_weights(sources: list[str | None]) -> dict[str | None, int]:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: i % 3 + 1 for i, s in enumerate(ordered)}


def split_quotas(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Deal ``blocks[s]`` blocks of each source to shards; returns quotas by shard and source.

    Recursively halves the shards and draws the left half's blocks without
    replacement.  Shard totals differ by one block at most.
    """
    out = np.zeros((shards, len(blocks)), dtype=np.int64)

    def split(first: int, last: int, quota: np.ndarray) -> None:
        if last - first == 1:
            out[first] = quota
            return
        middle = (first + last) // 2
        total = int(quota.sum())
        left_total = total * (middle - first) // (last - first)
        rng = np.random.default_rng([seed, first, last])
        left = rng.multivariate_hypergeometric(quota, left_total, method="marginals") if left_total else quota * 0
        split(first, middle, left)
        split(middle, last, quota - left)

    split(0, shards, np.asarray(blocks, dtype=np.int64))
    return out


def _small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few rows from constants."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _up_to(window):
    return window.rowsBetween(W.unboundedPreceding, -1)


def _words_before(numbered: DataFrame) -> tuple[DataFrame, dict]:
    """Add ``start``, the words before each row in its source; also the words of each source.

    Sums run over pieces of 4096 rows and groups of 4096 pieces, so that no
    source, however large, is summed in one task.
    """
    pieces = numbered.withColumn("_piece", F.shiftright("_row", 12))
    by_piece = pieces.groupBy("source", "_piece").agg(F.sum("size").alias("_words"))
    by_piece = by_piece.withColumn("_group", F.shiftright("_piece", 12))
    groups = by_piece.groupBy("source", "_group").agg(F.sum("_words").alias("_words"))
    before_group = F.sum("_words").over(_up_to(W.partitionBy("source").orderBy("_group")))
    before_piece = F.sum("_words").over(_up_to(W.partitionBy("source", "_group").orderBy("_piece")))
    before_row = F.sum("size").over(_up_to(W.partitionBy("source", "_piece").orderBy("_row")))
    zero = F.lit(0)
    group_start = groups.select(
        F.col("source").alias("_gs"), F.col("_group").alias("_g"), F.coalesce(before_group, zero).alias("_group_start")
    )
    piece_start = by_piece.withColumn("_in_group", F.coalesce(before_piece, zero)).join(
        group_start, F.col("source").eqNullSafe(F.col("_gs")) & (F.col("_group") == F.col("_g"))
    )
    piece_start = piece_start.select(
        F.col("source").alias("_ps"),
        F.col("_piece").alias("_p"),
        (F.col("_group_start") + F.col("_in_group")).alias("_piece_start"),
    )
    totals = {r["source"]: r["n"] for r in groups.groupBy("source").agg(F.sum("_words").alias("n")).collect()}
    started = (
        pieces.withColumn("_in_piece", F.coalesce(before_row, zero))
        .join(piece_start, F.col("source").eqNullSafe(F.col("_ps")) & (F.col("_piece") == F.col("_p")))
        .withColumn("start", F.col("_piece_start") + F.col("_in_piece"))
    )
    return started.select("row", "doc_id", "source", "size", "start"), totals


def mix(
    sized: DataFrame, shards: int, weights: dict | None = None, *, block_words: int = 1 << 16, seed: int = 0
) -> DataFrame:
    """What the mix takes of each document, and where each copy goes.

    ``sized`` has ``row`` (a number that is unique and never null), ``doc_id``,
    ``source`` and ``size`` (words).  Adds
    ``source_size``, ``target`` (words its source should give) and ``copies``,
    an array of structs: ``words`` taken, output ``shard`` and ``shard_order``,
    the place of the copy in its shard's random order.  Only the last copy
    before a target is taken in part, so every source gives its target to the
    word.  Documents without words have no copies.  Weights default to
    ``cycling_weights``.  One row per source reaches the driver.
    """
    order = ["source", "_draw", "doc_id", "size", "row"]
    # Rows without an id are drawn by their number.
    key = F.when(F.col("doc_id").isNull(), F.col("row"))
    drawn = sized.select("row", "doc_id", "source", "size", F.xxhash64("doc_id", key, F.lit(seed)).alias("_draw"))
    numbered, _ = number_rows(drawn, order, "_row")
    started, totals = _words_before(numbered)
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = share_targets(totals, weights or cycling_weights(sources))
    goals = [min(round(targets[s]), MAX_REPEATS * totals[s]) for s in sources]
    block = max(min(block_words, sum(goals) // (shards * 16)), 1)
    ends = np.cumsum(split_quotas([-(-g // block) for g in goals], shards, seed), axis=0)
    facts = _small_table(
        sized.sparkSession,
        [
            {"_s": s, "source_size": totals[s], "target": targets[s], "_goal": g, "_ends": ends[:, i].tolist()}
            for i, (s, g) in enumerate(zip(sources, goals, strict=True))
        ],
        "_s: string, source_size: bigint, target: double, _goal: bigint, _ends: array<bigint>",
    )

    def copy(k: Column) -> Column:
        at = F.col("start") + F.col("source_size") * k
        return F.struct(
            F.greatest(F.least(F.col("size"), F.col("_goal") - at), F.lit(0)).alias("words"),
            F.size(F.filter("_ends", lambda end: end <= F.floor(at / block))).alias("shard"),
            F.xxhash64("doc_id", key, k, F.lit(seed + 1)).alias("shard_order"),
        )

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), copy), lambda c: c["words"] > 0)
    return (
        started.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("copies", copies)
        .select("row", "doc_id", "source", "size", "source_size", "target", "copies")
    )


def size_documents(docs: DataFrame) -> DataFrame:
    """Row numbers, ids, sources and sizes in words, stored so that texts are read once."""
    row = F.monotonically_increasing_id().alias("row")
    return stored(docs.select(row, "doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def first_words(text: Column, n: Column) -> Column:
    """The first ``n`` words of a text with all that lies between them, line breaks included."""
    # Each piece is a word and the gap after it; a gap at the start is a piece of its own.
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    gap_first = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.regexp_replace(F.array_join(F.slice(pieces, F.lit(1), (n + gap_first).cast("int")), ""), WORD_GAPS + r"\z", "")


def mix_rows(
    docs: DataFrame,
    shards: int = 16,
    weights: dict | None = None,
    *,
    seed: int = 0,
    slice_words: int = 1 << 24,
    least_copies: int = 100,
) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    A document taken more than once is repeated, and one not taken is left
    out.  The copy at which a source reaches its target is taken whole or not
    at all, whichever is nearer; only if it is longer than the target divided
    by ``least_copies`` is it cut after the last word needed.  Null and empty
    texts have no words and are left out; rows that repeat each other are
    separate documents.

    Rows lie together by output shard, each shard in its own random order.  A
    shard is written by as many tasks as it holds multiples of ``slice_words``.
    """
    rows = stored_rows(docs)
    sized = stored(rows.select("row", "doc.doc_id", "doc.source", word_count(F.col("doc.text")).alias("size")), "sizes")
    cut = F.col("words") < F.col("_size")
    short = F.col("_size") * least_copies <= F.col("_target")
    copies = (
        mix(sized, shards, weights, seed=seed)
        .select("row", F.col("size").alias("_size"), F.col("target").alias("_target"), F.explode("copies").alias("_copy"))
        .select("row", "_size", "_target", "_copy.*")
        .where(~short | (F.col("words") * 2 >= F.col("_size")))
        .select("row", "shard", "shard_order", F.when(cut & ~short, F.col("words")).alias("_first"))
    )
    text = F.when(F.col("_first").isNull(), F.col("doc.text")).otherwise(first_words(F.col("doc.text"), F.col("_first")))
    slices = (sized.agg(F.sum("size")).first()[0] or 0) // (shards * slice_words) + 1
    # The order is random, so equal parts of its range hold about as many rows each.
    part = F.floor((F.shiftright("shard_order", 32) + (1 << 31)) * slices / (1 << 32))
    return (
        rows.join(copies, "row")
        .repartitionById(shards * slices, (F.col("shard") * slices + part).cast("int"))
        .sortWithinPartitions("shard", "shard_order")
        .select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
    )


def mix_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """How many words of every document the mix takes, repeats counted, and into which output shards."""
    mixed = mix(size_documents(read_table(spark, folder, "documents")), shards)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return mixed.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), F.col("copies.shard").alias("shards")
    )
