"""Secret scanning: fixed patterns and a linear-chain conditional random field.

Patterns find credentials of known form.  The random field tags each token as
begin, inside or outside of a secret, from its own shape, the words around it
and features of the whole text; it learns from what the patterns find in a
bounded sample and so also finds secrets that no pattern covers.  Tags are
decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample
from tessera.session import read_table

#: Kinds of pattern in their order of listing: pattern, group that holds the secret, least length of that group.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
TAGGED = "tagged"
KEYWORDS = (b"passw", b"secret", b"token", b"api")
HEX_MARKS = bytes(120 if chr(c) in "0123456789abcdef" else 32 for c in range(256))
OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 4096
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[tuple[Span, int, int]]:
    """Spans of all patterns with the bounds of their secret part, in code points.

    Quick tests on the whole text spare most texts the patterns.
    """
    data = text.encode("utf-8", "replace")
    lower = data.lower()
    possible = {
        "assign": any(word in lower for word in KEYWORDS),
        "access": b"AKIA" in data,
        "hex": b"x" * PATTERNS["hex"][2] in data.translate(HEX_MARKS),
    }
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if possible[kind]:
            for m in pattern.finditer(text):
                if len(m[group]) >= least:
                    found.append(((kind, m.start(), m.end()), m.start(group), m.end(group)))
    return found


def _code(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % FEATURES


def word_features(word: str, names: frozenset[str]) -> list[int]:
    """Hashed features of one token: its shape, length and variety, and its name if it is one of ``names``.

    Words of letters only differ by case, length and name.
    """
    core = word.strip("\"'.,;:()[]{}|=")
    name = core.lower()
    size = min(len(core) // 4, 10)
    if core.isalpha():
        shape, detail, variety = "a" if core.islower() else "A", "letters", "letters"
    else:
        kinds = re.sub(r"[^\W\d_a-z]", "A", re.sub(r"[a-z]", "a", re.sub(r"[0-9]", "0", core)))
        shape = re.sub(r"(.)\1+", r"\1", kinds)
        detail = f"{min(len(shape), 8)} {sum(c.isdigit() for c in core) * 4 // max(len(core), 1)}"
        variety = str(len(set(core)) // 4)
    return [
        _code(f"shape {shape[:6]}"), _code(f"size {size} {detail}"), _code(f"variety {variety} {detail}"),
        _code(f"name {name if name in names else '-'}"), _code(f"last {'a' if word[-1:].isalnum() else word[-1:]}"),
    ]


def text_features(text: str) -> list[int]:
    """Features of the whole text: how much of it is digits and signs, and its length."""
    data = text.encode("utf-8", "replace")
    plain = len(data.translate(None, b"0123456789=:{}[]\"'_/")) if data else 0
    return [_code(f"text {(len(data) - plain) * 20 // max(len(data), 1)}"), _code(f"size {len(data).bit_length()}")]


class _WordScores(dict):
    """Row in ``table`` of each word; a row holds what the word adds to itself, the next and the previous token."""

    def __init__(self, weights: np.ndarray, names: frozenset[str]):
        super().__init__()
        self.weights, self.names = weights, names
        self.classes: dict[tuple[int, ...], int] = {}
        self.table = np.zeros((1024, 3, 3))

    def __missing__(self, word: str) -> int:
        if word.isalpha() and word.lower() not in self.names:
            # All other words of letters with this case and length class have the same features.
            word = ("a" if word.islower() else "A") * (min(len(word) // 4, 10) * 4 or 1)
            if word in self:
                return self[word]
        features = tuple(word_features(word, self.names))
        row = self.classes.get(features)
        if row is None:
            row = self.classes[features] = len(self.classes)
            if row == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[row] = self.weights[:3, features].sum(axis=1)
        if len(word) < 32:
            if len(self) > 400_000:
                self.clear()
            self[word] = row
        return row


class Tagger:
    """Weights of the random field; scores of a token depend on itself, its neighbours and the text."""

    ROLES = 4

    def __init__(self) -> None:
        self.weights = np.zeros((self.ROLES, FEATURES, 3))
        self.steps = np.zeros((3, 3))
        self.names: frozenset[str] = frozenset()

    def scorer(self) -> _WordScores:
        """Scores of words, each computed once."""
        return _WordScores(self.weights, self.names)

    def token_scores(self, text: str, words: list[str], known: _WordScores) -> np.ndarray:
        """Score of each tag for each token."""
        rows = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        parts = known.table[rows]
        scores = parts[:, 0] + self.weights[3, text_features(text)].sum(axis=0)
        scores[1:] += parts[:-1, 1]
        scores[:-1] += parts[1:, 2]
        return scores

    def viterbi(self, scores: np.ndarray) -> list[int]:
        """Best tag sequence; only stretches where a secret is possible are searched.

        Where tag "outside" leads by more than all transitions can make up
        for, it is on the best path, so the stretches are independent.
        """
        tags = [OUTSIDE] * len(scores)
        reach = 2 * (self.steps.max() - self.steps.min())
        open_ = np.flatnonzero(scores[:, 1:].max(axis=1) - scores[:, OUTSIDE] > -reach)
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else []:
            best = scores[run[0]] + (self.steps[OUTSIDE] if run[0] else np.array([0, 0, -np.inf]))
            back = []
            for i in run[1:]:
                through = best[:, None] + self.steps
                back.append(through.argmax(axis=0))
                best = through.max(axis=0) + scores[i]
            last = int((best + (self.steps[:, OUTSIDE] if run[-1] + 1 < len(scores) else 0)).argmax())
            for i, choice in zip(run[::-1], [*back[::-1], None], strict=True):
                tags[i] = last
                last = int(choice[last]) if choice is not None else last
        return tags

    def spans(self, text: str, known: _WordScores) -> list[Span]:
        """Spans of tagged secrets, in code points."""
        tokens = TOKEN.findall(text)
        if not tokens:
            return []
        tags = self.viterbi(self.token_scores(text, tokens, known))
        if not any(tags):
            return []
        found: list[Span] = []
        for m, tag in zip(TOKEN.finditer(text), tags, strict=True):
            if tag == INSIDE and found and found[-1][2] <= m.start() and not text[found[-1][2] : m.start()].strip():
                found[-1] = (TAGGED, found[-1][1], m.end())
            elif tag != OUTSIDE:
                found.append((TAGGED, m.start(), m.end()))
        return found

    def train(self, examples: list[tuple[list[str], list[int], list[int]]], *, rounds: int = 60, rate: float = 0.2) -> None:
        """Maximise the likelihood of tagged windows ``(tokens, tags, text features)`` of equal length."""
        if not examples:
            self.weights[0, :, OUTSIDE] = 1.0
            return
        near: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
        for words, tags, _ in examples:
            near[any(tags)].update({w.strip("\"'.,;:()[]{}|=").lower() for w in words})
        # Names are the words seen near secrets more than elsewhere.
        self.names = frozenset(w for w, n in near[True].items() if w.isalpha() and n >= 5 and n > 3 * near[False][w])
        ids = np.array([[word_features(w, self.names) for w in words] for words, _, _ in examples])
        texts = np.array([t for _, _, t in examples])
        gold = np.eye(3)[np.array([tags for _, tags, _ in examples])]
        n, length = gold.shape[:2]
        pairs = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
        moments = [np.zeros_like(self.weights), np.zeros_like(self.steps)]
        for _ in range(rounds):
            score = self.weights[0][ids].sum(axis=2) + self.weights[3][texts].sum(axis=1)[:, None]
            score[:, 1:] += self.weights[1][ids[:, :-1]].sum(axis=2)
            score[:, :-1] += self.weights[2][ids[:, 1:]].sum(axis=2)
            move = np.exp(self.steps)
            local = np.exp(score - score.max(axis=2, keepdims=True))
            ahead, behind = np.ones_like(local), np.ones_like(local)
            ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
            for t in range(1, length):
                ahead[:, t] = ahead[:, t - 1] @ move * local[:, t]
                ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
            expected = np.zeros((3, 3))
            for t in range(length - 2, -1, -1):
                later = local[:, t + 1] * behind[:, t + 1]
                joint = ahead[:, t, :, None] * move * later[:, None]
                expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
                behind[:, t] = later @ move.T
                behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
            chance = ahead * behind
            miss = gold - chance / chance.sum(axis=2, keepdims=True)
            slope = np.zeros_like(self.weights)
            for role, (seen, gap) in enumerate([(ids, miss), (ids[:, :-1], miss[:, 1:]), (ids[:, 1:], miss[:, :-1])]):
                np.add.at(slope[role], seen, np.broadcast_to(gap[:, :, None], (*seen.shape, 3)))
            np.add.at(slope[3], texts, np.broadcast_to(miss.sum(axis=1)[:, None], (*texts.shape, 3)))
            for value, moment, gain in zip(
                (self.weights, self.steps), moments, (slope - 0.01 * self.weights, pairs - expected), strict=True
            ):
                moment += gain**2
                value += rate * gain / (np.sqrt(moment) + 1e-6)


def _examples(text: str, reach: int = 6) -> list[dict]:
    """Windows around the secrets of a text, and one window elsewhere, with tags from the patterns."""
    tokens = list(TOKEN.finditer(text))
    size = 2 * reach + 1
    if len(tokens) < size:
        return []
    starts = np.array([m.start() for m in tokens])
    tags = np.zeros(len(tokens), dtype=int)
    for _, first, last in sorted((s for s in pattern_spans(text)), key=lambda s: s[1]):
        i, j = int(np.searchsorted(starts, first, side="right")) - 1, int(np.searchsorted(starts, last))
        if not tags[i:j].any():
            tags[i:j] = INSIDE
            tags[i] = BEGIN
    centres = [*np.flatnonzero(tags == BEGIN)[:20], zlib.crc32(text[:99].encode("utf-8", "replace")) % len(tokens)]
    out = []
    for centre in centres:
        at = int(min(max(centre - reach, 0), len(tokens) - size))
        words = [m[0][:200] for m in tokens[at : at + size]]
        out.append({"words": words, "tags": tags[at : at + size].tolist(), "text": text_features(text)})
    return out


def fit(docs: DataFrame, *, sample_rows: int = 20_000) -> Tagger:
    """Train a tagger on what the patterns find in about ``sample_rows`` documents.

    Only short windows of tokens leave the tasks.
    """

    @F.pandas_udf("array<struct<words: array<string>, tags: array<int>, text: array<int>>>")
    def examples(texts: pd.Series) -> pd.Series:
        return texts.map(_examples)

    rows = docs.select("doc_id", "text").where("text is not null")
    windows = bounded_sample(rows, "doc_id", sample_rows).select("doc_id", F.explode(examples("text")).alias("e"))
    marked, plain = F.exists("e.tags", lambda t: t > 0), F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0
    chosen = sorted(windows.where(marked | plain).select("doc_id", "e.*").collect(), key=lambda r: (r[0], r["words"]))
    tagger = Tagger()
    tagger.train([(r["words"], r["tags"], r["text"]) for r in chosen])
    return tagger


def find_secrets(text: Column, tagger: Tagger) -> Column:
    """Array of ``(kind, start, end)`` by start, then kind in listing order; positions in code points.

    All pattern matches are listed, and tagged spans that touch none of them.
    A null text counts as empty.
    """
    order = {kind: i for i, kind in enumerate([*PATTERNS, TAGGED])}

    def scan(value: str | None, known: _WordScores) -> list[dict]:
        value = value or ""
        spans = [s for s, _, _ in pattern_spans(value)]
        spans += [t for t in tagger.spans(value, known) if all(t[2] <= s[1] or s[2] <= t[1] for s in spans)]
        spans.sort(key=lambda s: (s[1], order[s[0]]))
        return [{"kind": k, "start": a, "end": b} for k, a, b in spans]

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = tagger.scorer()
        for texts in batches:
            yield pd.Series([scan(t, known) for t in texts], dtype=object)

    return found(text)


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(acc: Column, span: Column) -> Column:
        gap = F.substring(text, (acc["at"] + 1).cast("int"), (span["start"] - acc["at"]).cast("int"))
        fresh = span["start"] >= acc["at"]
        return F.struct(
            F.when(fresh, F.concat(acc["out"], gap, F.lit(mark))).otherwise(acc["out"]).alias("out"),
            F.greatest(acc["at"], span["end"]).alias("at"),
        )

    def finish(acc: Column) -> Column:
        return F.concat(acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, finish))


def redact_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with secrets in ``text`` replaced; all rows and columns stay."""
    tagger = fit(docs)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    scanned = docs.select(row, find_secrets(F.col("text"), tagger).alias("spans"))
    clean = redacted(F.col("row.text"), F.col("spans"))
    return scanned.select(*[clean.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", find_secrets(F.col("text"), fit(docs)).alias("found"))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != TAGGED)
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed("found").alias("spans"))
