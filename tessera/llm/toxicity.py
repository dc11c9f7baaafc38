"""Toxicity by compression distance.

Zstandard dictionaries are trained on phrases typical of toxic text and on
phrases typical of ordinary text.  There are two toxic ones: the first holds
what ordinary texts hardly ever say, where one occurrence tells a lot; the
second what they say now and then, but do not keep repeating.  A text is cut
into windows, and each window is compressed with all dictionaries: the better
a toxic one does, the more of its phrases the window holds.  The windows'
differences are summed up in a few numbers per text, and a calibrated logistic
curve turns them into a probability.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample, id_remainder, stored
from tessera.session import read_table

WINDOW_WORDS = 32
#: Blanks before each window.  Zstandard stores a block as it is if compression
#: saves only a few bytes; these always save more, so that a single match counts.
PADDING = b" " * 64
DICTIONARY_BYTES = 840
#: Labelled ordinary texts to learn from; half as many toxic ones join them.
SAMPLE_ROWS = 8000
#: Longest part of a labelled text, in characters, from which phrases are learned.
PASSAGE = 16384
#: Length in bytes of the snippets by which typical phrases are found, and of the longest word starts.
SNIPPET, LONGEST_START = 5, 8
#: Shortest dictionary match.  Two blanks between words let a match that begins with a word be a letter shorter.
LEAST_MATCH, GAP = 7, b"  "
#: A snippet is typical if far more texts of one kind than of the other hold it this often:
#: at all for the first toxic dictionary, repeatedly for the second.
AT_ALL, REPEATED = (1,), (2, 4)


def windows(text: str | None) -> list[bytes]:
    """All words of a text in lower case, in windows of 32."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return [
        PADDING + GAP + GAP.join(words[i : i + WINDOW_WORDS]) + GAP for i in range(0, len(words), WINDOW_WORDS)
    ]


def _snippets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct snippets within words and the longer word starts of a text, as packed integers, and how often each occurs."""
    data = np.frombuffer(b" " + b" ".join(text.encode("utf-8", "replace").lower().split()) + b" ", np.uint8)
    found = [np.zeros(0, np.int64)]
    for length in range(SNIPPET, min(LONGEST_START, len(data)) + 1):
        views = np.lib.stride_tricks.sliding_window_view(data, length)
        if length > SNIPPET:
            views = views[views[:, 0] == 32]
        views = views[(views[:, 1:-1] != 32).all(axis=1)].astype(np.int64)
        found.append(views @ (1 << 8 * np.arange(length)[::-1]))
    codes, times = np.unique(np.concatenate(found), return_counts=True)
    return codes, np.minimum(times, max(AT_ALL + REPEATED)).astype(np.int8)


def _typical(
    own: list[str], other: list[str], often: tuple[int, ...], *, least_texts: int = 5, odds: float = 3.0
) -> dict[bytes, int]:
    """Snippets and word starts far more frequent in ``own`` than in ``other``, with the number of texts that have them.

    Compares the texts that have a snippet at least as many times as ``often``
    says: a word that ordinary texts use now and then is still typical if
    toxic ones keep using it.  A single text that repeats it does not count.
    """
    (codes, times), (other_codes, other_times) = (
        [np.concatenate(x) for x in zip(*map(_snippets, texts), strict=True)] for texts in (own, other)
    )
    scale = (len(other) + 1) / (len(own) + 1)
    typical = []
    for least in often:
        code, n = np.unique(codes[times >= least], return_counts=True)
        there, m = np.unique(other_codes[other_times >= least], return_counts=True)
        elsewhere = np.zeros(len(code))
        _, at, place = np.intersect1d(code, there, assume_unique=True, return_indices=True)
        elsewhere[at] = m[place]
        typical.append(code[(n >= least_texts) & (np.log((n + 0.5) * scale / (elsewhere + 0.5)) >= odds)])
    code, n = np.unique(codes[np.isin(codes, np.concatenate(typical))], return_counts=True)
    texts = {
        c.to_bytes(max(SNIPPET, (c.bit_length() + 7) // 8), "big"): k
        for c, k in zip(code.tolist(), n.tolist(), strict=True)
    }

    def repeats(start: bytes) -> bool:
        """Whether a shorter start, long enough to match, already stands for this one and more."""
        return len(start) > SNIPPET and any(0.8 * texts.get(start[:k], 0) > texts[start] for k in range(LEAST_MATCH - 1, len(start)))

    return {snippet: n for snippet, n in texts.items() if not repeats(snippet)}


def train_dictionary(
    own: list[str], other: list[str], often: tuple[int, ...] = AT_ALL + REPEATED, size: int = DICTIONARY_BYTES
) -> bytes:
    """Dictionary content of the phrases that set ``own`` texts apart from ``other`` ones.

    Greedily adds the phrase that covers most typical snippets not yet
    covered, per byte; the best phrases come last, where references are cheap.
    """
    weight = _typical(own, other, often)

    def spans(phrase: bytes) -> list[tuple[int, int]]:
        inner = [(i, i + SNIPPET) for i in range(len(phrase) - SNIPPET + 1)]
        longest = min(LONGEST_START, len(phrase)) if phrase.startswith(b" ") else 0
        return inner + [(0, end) for end in range(SNIPPET + 1, longest + 1)]

    def parts(phrase: bytes) -> set[bytes]:
        return {phrase[i:j] for i, j in spans(phrase)}

    phrases: set[bytes] = set()
    for word in {w for t in own for w in t.encode("utf-8", "replace").lower().split()}:
        padded = b" " + word + b" "
        hits = [(i, j) for i, j in spans(padded) if padded[i:j] in weight]
        if hits:
            phrases.add(padded[min(hits)[0] : max(j for _, j in hits)])
    covered: set[bytes] = set()

    def gain(phrase: bytes) -> float:
        return sum(weight.get(p, 0) for p in parts(phrase) - covered) / (len(phrase) + 8)

    queue = [(-gain(p), p) for p in phrases]
    heapq.heapify(queue)
    chosen: list[bytes] = []
    while queue and sum(map(len, chosen)) < size:
        _, phrase = heapq.heappop(queue)
        value = gain(phrase)
        if queue and value < -queue[0][0]:
            if value:
                heapq.heappush(queue, (-value, phrase))
        elif value:
            chosen.append(phrase.replace(b" ", GAP))
            covered |= parts(phrase)
    return b"".join(reversed(chosen))[-size:]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, min_match=LEAST_MATCH, window_log=13, hash_log=13, chain_log=13,
        search_log=4, target_length=1, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    # A dictionary needs eight bytes at least.
    content = content.rjust(8, b" ")
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


@dataclass
class Model:
    """The dictionaries and the calibration of the differences."""

    toxic: list[bytes]
    ordinary: bytes
    centre: np.ndarray | float = 0.0
    scale: np.ndarray | float = 1.0
    weights: np.ndarray | None = None

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """Per text its length, and for each toxic dictionary the mean, largest, summed and negative differences."""
        ordinary, toxic = _compressor(self.ordinary), [_compressor(d) for d in self.toxic]
        rows = []
        for text in texts:
            cut = windows(text) or [b""]
            plain = np.array([len(ordinary.compress(w)) for w in cut], dtype=np.float64)
            row = [np.log(len(cut))]
            for compressor in toxic:
                d = plain - [len(compressor.compress(w)) for w in cut]
                row += [d.mean(), min(d.max(), 12), np.log1p(np.maximum(d - 1, 0).sum()), np.minimum(d, 0).mean()]
            rows.append(row)
        return np.array(rows, dtype=np.float64).reshape(len(rows), 1 + 4 * len(toxic))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        x = (self.differences(texts) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))

    def calibrate(self, x: np.ndarray, labels: np.ndarray, *, ridge: float = 0.01) -> None:
        """Fit the logistic curve to the differences of labelled texts by Newton's method."""
        spread = x.std(axis=0)
        # What is the same for all labelled texts tells nothing, and must not for unseen ones.
        self.centre, self.scale = x.mean(axis=0), np.where(spread > 1e-6, spread, np.inf)
        x = np.column_stack([(x - self.centre) / self.scale, np.ones(len(x))])
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
            w -= np.linalg.solve(slope, x.T @ (p - labels) + ridge * w)
        self.weights = w


def _chosen(labels: DataFrame, sample_rows: int) -> DataFrame:
    """About ``sample_rows`` ordinary rows and half as many toxic ones; choosing again from them keeps them all."""
    toxic = bounded_sample(labels.where("toxic = 1"), "doc_id", sample_rows // 2)
    return toxic.unionByName(bounded_sample(labels.where("toxic = 0"), "doc_id", sample_rows))


def fit(labelled: DataFrame, *, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Train on rows with ``text`` and ``toxic`` (0 or 1); null if either label is missing.

    Learns from about ``sample_rows`` ordinary rows and half as many toxic ones: two of three for the
    dictionaries, the rest for the calibration, so that it sees texts that the
    dictionaries have not.  Of a text longer than ``PASSAGE`` characters, the dictionaries
    learn from a passage of that length at a random place; the calibration, like the
    scores, uses whole texts, which stay in the tasks.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(3))
    rows = _chosen(labelled.select("doc_id", "text", "toxic"), sample_rows).where("text is not null")
    room = F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id", F.lit(12)), room) + 1).cast("int")
    passages = rows.where(part > 0).select("doc_id", F.substring("text", start, F.lit(PASSAGE)).alias("text"), "toxic")
    sample = sorted(passages.collect(), key=lambda r: (r["doc_id"], r["text"]))
    bad, good = ([r["text"] for r in sample if r["toxic"] == y] for y in (1, 0))
    if not bad or not good:
        return None
    toxic = [train_dictionary(bad, good, often) for often in (AT_ALL, REPEATED)]
    model = Model(toxic, train_dictionary(good, bad))

    @F.pandas_udf("array<double>")
    def differences(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.differences(list(texts))))

    held = sorted(tuple(r) for r in rows.where(part == 0).select("toxic", differences("text")).collect())
    labels = np.array([y for y, _ in held], dtype=np.float64)
    if len(set(labels)) < 2:
        return None
    model.calibrate(np.array([x for _, x in held]), labels)
    return model


def toxicity(text: Column, model: Model | None) -> Column:
    """Probability that a text is toxic; a null text counts as empty, and without a model it is 0."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(list(texts)))

    return score(text)


def score_documents(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from the labels of two of three folds.

    ``held_out`` marks the fold whose labels were not used.  The rows to learn
    from are chosen in the narrow label table and sent to all tasks, so that
    no text is moved to find them.
    """
    held_out = id_remainder("doc_id", 3) == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = fit(stored(docs.join(F.broadcast(_chosen(labels, SAMPLE_ROWS)), "doc_id"), "toxicity-sample"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
