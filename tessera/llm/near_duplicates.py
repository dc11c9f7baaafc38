"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

A document is the set of its word shingles.  For each of 336 hash functions
the smallest hash is compressed to a register of 16 bits: the number of
leading zeros and the ten bits after the first one.  Documents that agree on
all registers of a band become candidates; an estimate of the Jaccard
similarity, corrected for registers that agree by chance, drops most false
ones, and the rest is confirmed on the full sets.

Copies with equal sets are merged before, and the members of a band bucket are
compared with one of them only, first with the smallest id, then with a random
one.  What such stars may miss lies in buckets that still hold unconnected
documents; these documents are joined exactly on their rarest shingles.  So a
large group of copies never produces all its pairs, and neither do documents
that only share a long passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from tessera.llm.common import match_ids, stored, stored_rows
from tessera.llm.components import components
from tessera.session import read_table

BANDS, ROWS = 48, 7
MANTISSA_BITS = 10
REGISTERS = BANDS * ROWS
#: Estimates this far below the threshold are dropped: over five standard deviations of the estimate at 0.8.
MARGIN = 0.12
#: A full cache is emptied; the common words soon return.
CACHED_WORDS = 100_000


class _WordHashes(dict):
    """64-bit hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(text: str | None, width: int, known: _WordHashes) -> np.ndarray:
    """The distinct shingles of a text as ascending 64-bit hashes.

    Words are parted by ASCII white space and A-Z count as a-z.  A text with
    fewer than ``width`` words has one shingle, one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    span = min(width, len(hashes))
    if not span:
        return hashes
    mixed = np.zeros(len(hashes) - span + 1, np.uint64)
    for i in range(span):
        mixed = (mixed ^ hashes[i : len(hashes) - span + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Compressed minima of all hash functions over a set of shingles."""
    rng = np.random.default_rng(12)
    factor = rng.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)
    low = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 256):
        part = shingles[at : at + 256, None] * factor + shift
        low = np.minimum(low, part.min(axis=0))
    fraction, exponent = np.frexp(low.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63)
    mantissa = np.minimum((fraction * 2 - 1) * (1 << MANTISSA_BITS), (1 << MANTISSA_BITS) - 1)
    return (zeros.astype(np.uint16) << MANTISSA_BITS) | np.maximum(mantissa, 0).astype(np.uint16)


def chance_agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Chance that a register agrees for unrelated sets of the given sizes."""
    k = np.arange(64)[:, None]

    def zeros(n: np.ndarray) -> np.ndarray:
        n = np.maximum(n, 1)[None, :]
        return (1 - 0.5 ** (k + 1.0)) ** n - (1 - 0.5**k) ** n

    return (zeros(a) * zeros(b)).sum(axis=0) / (1 << MANTISSA_BITS)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: number of shingles, a 128-bit digest of the set, its registers, and its id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            sets = [shingle_hashes(t.as_py(), width, known) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                    batch.column(2),
                ],
                names=["row", "n", "digest", "registers", "doc_id"],
            )

    return docs.mapInArrow(run, "row long, n long, digest binary, registers binary, doc_id long")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """The full shingle sets, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            sets = [shingle_hashes(t.as_py(), width, known).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["row", "shingles"])

    return docs.mapInArrow(run, "row long, shingles binary")


@F.pandas_udf(DoubleType())
def _estimate(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    """Jaccard similarity estimated from two sketches, corrected for chance."""
    if not len(a):
        return pd.Series([], dtype="float64")
    left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
    agree = (left == right).mean(axis=1)
    chance = chance_agreement(size_a.to_numpy(), size_b.to_numpy())
    return pd.Series((agree - chance) / (1 - chance))


@F.pandas_udf(LongType())
def _common(a: pd.Series, b: pd.Series) -> pd.Series:
    """Number of shingles that two full sets share."""
    sets = ((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b, strict=True))
    return pd.Series([len(np.intersect1d(x, y, assume_unique=True)) for x, y in sets], dtype="int64")


def _sided(table: DataFrame, side: str) -> DataFrame:
    return table.toDF(side, *(f"{c}_{side}" for c in table.columns[1:]))


def _confirmed(pairs: DataFrame, unique: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough: first by estimate, then exactly."""
    sketches = unique.select("row", "n", "registers")
    sizes_fit = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    estimate = _estimate("registers_a", "registers_b", "n_a", "n_b")
    likely = stored(
        pairs.join(_sided(sketches, "a"), "a")
        .join(_sided(sketches, "b"), "b")
        .where(sizes_fit)
        .where(estimate >= percent / 100 - MARGIN)
        .select("a", "b", "n_a", "n_b"),
        "likely-pairs",
    )
    needed = stored(likely.select("a").union(likely.select("b")).distinct(), "needed-ids")
    sets = stored(_sets(match_ids(docs, "row", needed, "left_semi"), width), "shingle-sets")
    full = likely.join(_sided(sets, "a"), "a").join(_sided(sets, "b"), "b")
    common = full.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("both"), _common("shingles_a", "shingles_b").alias("common"))
    return stored(common.where(100 * F.col("common") >= percent * (F.col("both") - F.col("common"))).select("a", "b"), "links")


def _parted(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Rows of those buckets (``key``) that hold more than one component, with each document's ``part``."""
    if labels is None:
        parted = rows.select("key", "row", F.col("row").alias("part"))
    else:
        parted = rows.join(labels, rows["row"] == labels["node"], "left").select(
            "key", "row", F.coalesce("label", "row").alias("part")
        )
    mixed = parted.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return parted.join(mixed.select("key"), "key")


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _stars(parted: DataFrame, order: Column) -> DataFrame:
    """Each bucket's first document by ``order`` paired with all members outside its component."""
    first = F.min(F.struct(order.alias("order"), F.col("row").alias("a"), F.col("part").alias("part_a")))
    centres = parted.groupBy("key").agg(first.alias("first")).select("key", "first.a", "first.part_a")
    return _pairs(parted.join(centres, "key").where("part <> part_a").select("a", F.col("row").alias("b")))


def _rare_matches(parted: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """All pairs across components that can be similar enough, among the documents of ``parted``.

    Two sets that similar must share one of the rarest shingles of each
    (as many as may be missing in the other, plus one).
    """
    members = stored(parted.select("row", "part").distinct(), "open-documents")
    sets = _sets(match_ids(docs, "row", members.select("row"), "left_semi"), width)

    @F.pandas_udf(ArrayType(LongType()))
    def numbers(packed: pd.Series) -> pd.Series:
        return packed.map(lambda x: np.frombuffer(x, np.int64))

    rows = stored(sets.select("row", F.explode(numbers("shingles")).alias("key")), "open-shingles")
    counts = rows.groupBy("key").agg(F.count("*").alias("texts"))
    ranked = rows.join(counts, "key").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("texts", "key"))).alias("all"))
    size = F.size("all")
    rarest = F.slice("all", F.lit(1), (size - F.ceil(size * percent / 100) + 1).cast("int"))
    placed = ranked.select("row", size.alias("n"), F.posexplode(rarest).alias("at", "s")).where("s.texts > 1")
    facts = placed.select(F.col("s.key").alias("key"), "row", "n", "at")
    parts = members.select(F.col("row").alias("node"), "part")
    keyed = stored(facts.join(parts, F.col("row") == F.col("node")).drop("node"), "rare-shingles")
    # Within the largest component of a bucket nothing is left to find, so only the others are joined with all.
    largest = (
        keyed.groupBy("key", "part").agg(F.count("*").alias("m"))
        .groupBy("key").agg(F.max(F.struct("m", "part")).alias("most")).select("key", F.col("most.part").alias("main"))
    )
    others = keyed.join(largest, "key").where("part <> main").drop("main")
    # From a shared shingle on, the shorter rest bounds what the sets can have in common.
    enough = (100 + percent) * (F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))) >= percent * (
        F.col("x.n") + F.col("y.n")
    )
    found = keyed.alias("x").join(
        others.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.part") != F.col("y.part")) & enough
    )
    return _pairs(found.select(F.col("x.row").alias("a"), F.col("y.row").alias("b")))


def _groups(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """What ``find_duplicates`` returns, with the number of each row of ``stored_rows``."""
    docs = rows.select("row", F.col("doc.text").cast("string").alias("text"), F.col("doc.doc_id").cast("long").alias("doc_id"))
    sketched = stored(_sketches(docs, width), "sketches")
    with_words = sketched.where("n > 0")
    # One document stands for all with the same set: the one with the smallest id, if any has an id.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "n", "registers"))
    unique = stored(with_words.groupBy("digest").agg(first.alias("x")).select("x.*", "digest"), "unique-sets")

    def band(i: Column) -> Column:
        return F.xxhash64(i, F.substring(F.col("registers"), i * (2 * ROWS) + 1, F.lit(2 * ROWS)))

    keys = unique.select("row", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("key"))
    buckets = stored(_parted(keys, None), "buckets")
    links = _confirmed(_stars(buckets, F.col("row")), unique, docs, width, percent)
    labels = components(links)

    left = stored(_parted(buckets, labels), "open-buckets")
    links = links.union(_confirmed(_stars(left, F.xxhash64("row", "key")), unique, docs, width, percent))
    labels = components(links)

    left = stored(_parted(left, labels), "open-buckets")
    missed = _confirmed(_rare_matches(left, docs, width, percent), unique, docs, width, percent)
    if not missed.isEmpty():
        labels = components(links.union(missed))

    grouped = unique.join(labels, unique["row"] == labels["node"], "left").select(
        "digest", "no_id", "doc_id", "row", F.coalesce("label", "row").alias("group")
    )
    firsts = grouped.groupBy("group").agg(F.min(F.struct("no_id", "doc_id", "row")).alias("first"))
    firsts = stored(firsts.select("group", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("first")), "firsts")
    sets = grouped.select("digest", "group").join(firsts, "group").drop("group")
    placed = with_words.join(sets, "digest").withColumn("kept", F.col("row") == F.col("first"))
    alone = sketched.where("n = 0").withColumn("component_id", F.col("doc_id")).withColumn("kept", F.lit(True))
    columns = ["row", "doc_id", F.col("n").alias("n_shingles"), "component_id", "kept"]
    return placed.select(*columns).unionByName(alone.select(*columns))


def find_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates among documents with ``doc_id`` and ``text``.

    Documents are linked if their shingle sets (``width`` words) have a
    Jaccard similarity of ``percent`` / 100 or more; a group is everything
    connected by links.  Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id of the group, null if none has one) and ``kept`` (true for
    one row with that id).  Ids may be null or repeated.  Texts without words,
    null ones included, are linked with nothing.
    """
    return _groups(stored_rows(docs.select("doc_id", "text")), width, percent).drop("row")


def keep_first(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group one row with the smallest id stays."""
    rows = stored_rows(docs)
    copies = stored(_groups(rows, width, percent).where("not kept").select("row"), "duplicates")
    return match_ids(rows, "row", copies, "left_anti").select("doc.*")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of two words."""
    return find_duplicates(read_table(spark, folder, "documents"), width=2)
