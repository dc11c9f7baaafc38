"""Language identification for texts that may mix several languages.

Each language has a model of letter trigrams.  A document is seen as a mixture:
expectation-maximisation estimates the share of each language from the
likelihoods of the document's trigrams.  Candidate sets grow from the largest
share downwards; each is fitted on its own, and the set with the best
likelihood after a penalty per added language is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample, id_remainder
from tessera.session import read_table

#: Trigrams are hashed to this many cells.
CELLS = 1 << 14
UNDETERMINED = "und"
#: Documents handled together; bounds the size of the dense count table.
TOGETHER = 64
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """Table over all code points; built once per Python process."""
    if not _letters:
        _letters.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    return _letters[0]


def trigram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed trigrams centred on a letter, one row per text.

    Letters are lower-cased; everything else counts as a blank.
    """
    points = [np.frombuffer(t.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for t in texts]
    gap = np.zeros(1, dtype=np.uint32)
    flat = np.concatenate([gap, *(part for p in points for part in (p, gap))]).astype(np.uint32)
    letter = _is_letter()[flat]
    flat = np.where(letter, flat, np.uint32(32))
    owner = np.repeat(np.arange(len(texts)), [len(p) + 1 for p in points])
    a, b, c = (flat[i : len(flat) - 2 + i] for i in range(3))
    mixed = (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77) + c * np.uint32(0xC2B2AE3D)) >> np.uint32(18)
    centre = letter[1:-1]
    cells = owner[: len(a)][centre] * CELLS + mixed[centre]
    return np.bincount(cells, minlength=len(texts) * CELLS).reshape(len(texts), CELLS)


def fit(labelled: DataFrame, *, sample_rows: int = 20_000, smoothing: float = 0.05) -> dict[str, np.ndarray]:
    """Trigram log-probabilities per language from rows with ``text`` and ``lang``.

    Learns from about ``sample_rows`` rows (all, if there are fewer).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for at in range(0, len(texts), TOGETHER):
                counts = trigram_counts(texts[at : at + TOGETHER])
                for lang, row in zip(langs[at : at + TOGETHER], counts, strict=True):
                    totals[lang] = totals.get(lang, 0) + row
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()), pa.array([v.tobytes() for v in totals.values()], pa.binary())],
            names=["lang", "counts"],
        )

    rows = labelled.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    sample = bounded_sample(rows, "doc_id", sample_rows).select("lang", "text").repartition(12)
    totals: dict[str, np.ndarray] = {}
    for lang, counts in sample.mapInArrow(count, "lang string, counts binary").collect():
        totals[lang] = totals.get(lang, 0) + np.frombuffer(counts, dtype=np.int64)
    return {k: np.log((v + smoothing) / (v.sum() + smoothing * CELLS)) for k, v in sorted(totals.items())}


def _mix(counts: np.ndarray, likely: np.ndarray, sizes: np.ndarray, share: np.ndarray, steps: int):
    """Run ``steps`` rounds of expectation-maximisation; returns shares and log-likelihoods per document.

    Columns are the distinct trigrams of one document after another (``sizes``
    of them each) with their ``counts``; rows of ``likely`` and ``share`` are
    languages.  A language with share 0 stays out.
    """
    first = np.cumsum(sizes) - sizes
    total = np.add.reduceat(counts, first)
    for _ in range(steps):
        joint = np.repeat(share, sizes, axis=1) * likely
        joint *= counts / joint.sum(axis=0)
        share = np.add.reduceat(joint, first, axis=1) / total
    return share, np.add.reduceat(counts * np.log((np.repeat(share, sizes, axis=1) * likely).sum(axis=0)), first)


def _choose(
    counts: np.ndarray, likely: np.ndarray, sizes: np.ndarray, penalty: float, least_share: float, steps: int
) -> np.ndarray:
    """Shares of the chosen languages, one column per document."""
    languages = len(likely)
    share, _ = _mix(counts, likely, sizes, np.full((languages, len(sizes)), 1 / languages), steps)
    rank = np.argsort(np.argsort(-share, axis=0, kind="stable"), axis=0)
    charge = penalty * np.log(np.add.reduceat(counts, np.cumsum(sizes) - sizes) + 1)
    chosen = (rank == 0).astype(np.float64)
    best = _mix(counts, likely, sizes, chosen, 0)[1] - charge
    for size in range(2, languages + 1):
        # A set can only gain from a language that the full mixture gives a noticeable share.
        open_ = np.flatnonzero((rank < size).sum(axis=0, where=share >= least_share) == size)
        if not len(open_):
            break
        own = np.repeat(np.isin(np.arange(len(sizes)), open_), sizes)
        start = np.where(rank < size, share, 0)[:, open_]
        fitted, fit_ = _mix(counts[own], likely[:, own], sizes[open_], start / start.sum(axis=0), steps)
        value = fit_ - charge[open_] * size
        better = open_[value > best[open_]]
        best[better] = value[value > best[open_]]
        chosen[:, better] = fitted[:, np.isin(open_, better)]
    return chosen


def infer(
    texts: list[str | None],
    model: dict[str, np.ndarray],
    *,
    penalty: float = 3.0,
    least_share: float = 0.02,
    steps: int = 8,
) -> list[dict[str, float]]:
    """The languages of each text with their shares, largest first; empty if it has no letter."""
    names, logs = list(model), np.array(list(model.values()), dtype=np.float64).reshape(len(model), CELLS)
    # Likelihoods relative to the best language of each trigram keep the numbers in range.
    relative = np.exp(logs - logs.max(axis=0, initial=-np.inf)) + 1e-30
    out: list[dict[str, float]] = []
    for at in range(0, len(texts), TOGETHER):
        part = [t or "" for t in texts[at : at + TOGETHER]]
        table = trigram_counts(part)
        cells = np.flatnonzero(table)
        sizes = np.bincount(cells // CELLS, minlength=len(part))
        shares: list[dict[str, float]] = [{} for _ in part]
        filled = np.flatnonzero(sizes)
        if len(filled) and names:
            counts = table.ravel()[cells].astype(np.float64)
            chosen = _choose(counts, relative[:, cells % CELLS], sizes[filled], penalty, least_share, steps)
            for row, values in zip(filled, chosen.T, strict=True):
                order = [i for i in np.argsort(-values, kind="stable") if values[i] > 0]
                shares[row] = {names[i]: float(values[i]) for i in order}
        out += shares
    return out


def language_shares(text: Column, model: dict[str, np.ndarray]) -> Column:
    """Array of ``(lang, share)`` of each text, largest share first; empty if it has no letter."""

    @F.pandas_udf("array<struct<lang: string, share: double>>")
    def shares(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"lang": k, "share": v} for k, v in m.items()] for m in infer(list(texts), model)])

    return shares(text)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, its share, and all languages found.

    Learns from three of four folds of the documents; ``held_out`` marks the
    fourth.  A text that is null or has no letter is ``und`` with score 0.
    """
    held_out = id_remainder("doc_id", 4) == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_shares(F.col("text"), model).alias("languages"))
    main = F.get("languages", F.lit(0))
    return found.select(
        "doc_id",
        "held_out",
        F.coalesce(main["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(F.least(main["share"], F.lit(1.0)), F.lit(0.0)).alias("score"),
        "languages",
    )
