"""Grouping of spelling variants: words one letter apart, led to their most frequent form.

Two words that differ by one inserted, deleted or replaced letter share their
first or their last half.  Spark brings together the words that share a half
and are about equally long.  In each such group a bit-sliced index holds, for
every position and letter, the set of words with that letter there, one bit per
word.  Reading a word letter by letter, a few word-parallel operations keep the
set of words that agree so far, and the three sets of those that disagree once:
at the same position, one position ahead and one behind.  So one pass finds all
near words in the group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

#: Latin letters, with the two signs that lie between them.
RUNS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most words in one index; larger groups are dealt over several.
INDEXED_WORDS = 4096


def words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``, one row for each run of Latin letters, with A to Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(RUNS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def near_words(group: list[str], indexed: list[int], skip: int) -> Iterator[list[int]]:
    """For each word of ``group``, the places of the indexed words that are one letter away.

    ``indexed`` lists places in ``group``.  All words share their first
    ``skip`` letters and are different.
    """
    letters: dict[tuple[int, str], int] = {}
    lengths: dict[int, int] = {}
    for bit, place in enumerate(indexed):
        word, mark = group[place], 1 << bit
        lengths[len(word)] = lengths.get(len(word), 0) | mark
        for spot in range(skip, len(word)):
            key = spot, word[spot]
            letters[key] = letters.get(key, 0) | mark
    get = letters.get
    everyone = (1 << len(indexed)) - 1
    for word in group:
        same, replaced, longer, shorter = everyone, 0, 0, 0
        for spot in range(skip, len(word)):
            letter = word[spot]
            here = get((spot, letter), 0)
            longer = (longer | same) & get((spot + 1, letter), 0)
            shorter = shorter & get((spot - 1, letter), 0) | same
            replaced = replaced & here | same
            same &= here
        size = len(word)
        found = (
            replaced & ~same & lengths.get(size, 0)
            | (longer | same) & lengths.get(size + 1, 0)
            | shorter & lengths.get(size - 1, 0)
        )
        places = []
        while found:
            low = found & -found
            places.append(indexed[low.bit_length() - 1])
            found ^= low
        yield places


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each group; rows of a group follow each other."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def emit(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "n_near", "form_n", "form"]
        )

    found: list[tuple] = []
    for (_, from_end, size, _), members in groupby(rows(), itemgetter(0, 1, 2, 3)):
        found.extend(_near_in_group(list(members), from_end, size))
        if len(found) >= 10_000:
            yield emit(found)
            found = []
    yield emit(found)


def _near_in_group(members: list[tuple], from_end: bool, size: int) -> Iterable[tuple]:
    group, counts = [m[4] for m in members], [m[5] for m in members]
    indexed = [place for place, m in enumerate(members) if m[6]]
    if len(group) < 2 or not indexed:
        return
    half = size // 2
    oriented = [w[::-1] for w in group] if from_end else group
    for word, n, places in zip(group, counts, near_words(oriented, indexed, size - half if from_end else half)):
        # Two words that are both shorter than this group's size meet in the group made for their own size.
        # Those that share both halves, as "aab" and "ab" may, count only where they share the first.
        near = [
            p
            for p in places
            if (len(word) == size or len(group[p]) == size) and not (from_end and group[p][:half] == word[:half])
        ]
        if near:
            best = min(near, key=lambda p: (-counts[p], group[p]))
            yield word, len(near), counts[best], group[best]


def near_forms(vocabulary: DataFrame, *, indexed_words: int = INDEXED_WORDS) -> DataFrame:
    """For each ``word`` with near words: their number, and the most frequent one with its count.

    ``vocabulary`` has distinct words of at least two letters and their
    counts ``n``.  Returns ``word``, ``n_near``, ``form`` and ``form_n``; ties
    go to the first word in code-point order.
    """
    size = F.length("word")
    # A word meets those of its own length and one letter shorter, and then those one letter longer.
    keyed = (
        vocabulary.withColumn("size", F.explode(F.array(size, size + 1)))
        .withColumn("from_end", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("half", F.floor(F.col("size") / 2).cast("int"))
        .withColumn("half", F.when(F.col("from_end"), F.right("word", F.col("size") - F.col("half"))).otherwise(F.left("word", F.col("half"))))
    )
    key = ["half", "from_end", "size"]
    # A group with more words than one index takes is dealt over several; each still meets every word of the group.
    # There is at most one such group for every indexed_words rows, so their table is small.
    crowded = keyed.groupBy(*key).count().where(F.col("count") > indexed_words)
    crowded = crowded.select(*key, F.ceil(F.col("count") / indexed_words).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (
        keyed.join(F.broadcast(crowded), key, "left")
        .withColumn("own", F.pmod(F.xxhash64("word"), parts).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(*key, "part", "word", F.col("n").cast("long").alias("n"), (F.col("own") == F.col("part")).alias("indexed"))
    )
    found = (
        dealt.repartition(*key, "part")
        .sortWithinPartitions(*key, "part")
        .mapInArrow(_search, "word string, n_near long, form_n long, form string")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("low"), "form", "form_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", "best.form_n"
    )


def group_variants(words: DataFrame, *, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """The vocabulary of ``words`` (one row per occurrence) with each word's more frequent form and its root.

    Words with fewer letters or occurrences are left out.  A word's ``form`` is
    its most frequent near word, if that occurs at least twice as often, else
    null; ``root`` is where the forms lead in the end, the word itself if it has
    none.  ``n`` counts occurrences, ``n_near`` near words, ``form_n`` the form's
    occurrences.  Null words are ignored, and an empty table gives an empty one.
    """
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "vocabulary")
    leads = F.col("form_n") >= 2 * F.col("n")
    forms = stored(
        vocabulary.join(near_forms(vocabulary), "word", "left").select(
            "word",
            F.when(leads, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    # Each round doubles the steps taken.  Counts double with every step, so a handful of rounds is enough.
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stored(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "roots",
        )
        moved = not stepped.where("moved").isEmpty()
        roots = stepped.select("word", "root")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def group_document_words(docs: DataFrame) -> DataFrame:
    """Spelling variants among all words of ``docs`` (see :func:`group_variants`)."""
    return group_variants(words(docs))
