"""Subwords, whitening and spelling variants on small rows made up for these tests."""

import random
from array import array
from collections import Counter

import numpy as np
import pytest

from tessera.llm import spellings, subwords, whitening

TEXTS = ["Hello  world \n x", None, "", " ", "▁ a▁", "日本語 😀 é", "<s> </s> <0x0A>", "\x00\t\r\n", "ab" * 60_000, "same", "same"]


def _library(text):
    library = subwords.load(subwords.default_model()).library
    ids = library.encode(text or "", add_bos=True, add_eos=True)
    return ids, library.decode(ids)


def test_ids_and_texts_equal_the_librarys_on_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")], "doc_id long, text string, ids string")
    model = subwords.default_model()
    rows = subwords.decode(subwords.encode(docs, model), model).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]]
        assert (array("I", row["ids"]).tolist(), row["text"]) == _library(text)
    assert subwords.encode(docs.limit(0), model).count() == 0


def test_random_texts_and_random_ids_equal_the_librarys():
    known, rng = subwords.load(subwords.default_model()), random.Random(1)
    letters = [*"abcdeth in 12 \n\t▁é日\x01\"'.,  -_/(", "the", "ing", " and", "    ", "​", "́"]
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randrange(30)))
        assert array("I", known.encode(text)).tolist() == _library(text)[0]
        ids = [rng.choice([0, 1, 2, 35, 259, 200, 230, 150, rng.randrange(32_000)]) for _ in range(rng.randrange(8))]
        assert known.decode(array("I", ids).tobytes()) == known.library.decode(ids)


@pytest.mark.parametrize("spectrum", [[3.0] * 6, [2.0, 2, 2, 1, 1, 1], [5.0, 4, 3, 2, 1, 0], [1.0, 1e-3, 1e-6, 1e-9, 0, 0], [0.0] * 6, [-3.0, -1, 0, 1, 2, 4]])
def test_eigenvectors_of_any_spectrum(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))
    matrix = turn @ np.diag(spectrum) @ turn.T
    values, vectors = whitening.eigen(matrix)
    assert np.allclose(values, sorted(spectrum, reverse=True), atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(-40, 40, (80, 6)) @ rng.integers(-2, 3, (6, 6)) + 1_000_000
    x[7] = x[8]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(100, None, "x"), (101, [], "x"), (102, [1, 2], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>, component string").repartition(5)
    found = whitening.whiten(vectors, 4).collect()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    got = np.zeros((80, 4))
    assert len(found) == 320
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 80 and r["identity_error"] < 1e-9
        assert int(r["deviation"]) == ((80 * x[r["vec_id"]] - x.sum(axis=0)) ** 2).sum()
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum())
    signs = np.sign((got * expected[:, :4]).sum(axis=0))
    assert np.allclose(got * signs, expected[:, :4], atol=1e-9)
    far = whitening.whiten(spark.createDataFrame([(1, [2**40]), (2, [-(2**40)])], "vec_id long, embedding array<long>"), 4).collect()
    assert [(r["vec_id"], int(r["deviation"]), abs(r["whitened"])) for r in sorted(far)] == [(i, 2**82, 1.0) for i in (1, 2)]
    equal = spark.createDataFrame([(i, [3, 3]) for i in range(4)], "vec_id long, embedding array<long>")
    assert whitening.whiten(equal, 4).count() == whitening.whiten(equal.limit(0), 4).count() == 0


def test_quantized_leaves_out_unusable_vectors(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [float("nan")]), (5, [float("-inf")]), (6, [])]
    found = whitening.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 64)
    assert {r["vec_id"]: r["embedding"] for r in found.collect()} == {1: [32, -1], 6: []}


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _forms(counts):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if _one_apart(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        leads = best is not None and counts[best] >= 2 * n
        rows[word] = [best if leads else None, word, n, len(near), counts[best] if leads else None]
    for word in rows:
        while rows[rows[word][1]][0] is not None:
            rows[word][1] = rows[rows[word][1]][0]
    return {w: tuple(r) for w, r in rows.items()}


@pytest.mark.parametrize("indexed_words", [spellings.INDEXED_WORDS, 7])
def test_near_forms_equal_brute_force(spark, indexed_words):
    rng = random.Random(2)
    counts = {"".join(rng.choices("abé", k=rng.randrange(2, 9))): rng.randrange(1, 60) for _ in range(400)}
    counts |= {"x" * 300: 5, "x" * 299: 9, "x" * 150 + "y" + "x" * 149: 5}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r["word"]: (r["n_near"], r["form"], r["form_n"]) for r in spellings.near_forms(vocabulary, indexed_words=indexed_words).collect()}
    for word in counts:
        near = [w for w in counts if _one_apart(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        assert found.get(word) == ((len(near), best, counts[best]) if near else None)


def test_variants_lead_to_their_root(spark):
    rng = random.Random(4)
    counts = {"receive": 40, "recieve": 3, "receve": 12, "receves": 6, "recevess": 3, "aabbcc": 3, "often": 2, "abc": 50, "überall": 8, "uberall": 4}
    drawn = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(drawn)
    texts = [(i, ", ".join(drawn[i::7]).replace("receive", "ReCeive"), "x") for i in range(7)] + [(8, None, "x"), (8, "", "x"), (None, "12 ÷", "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, word string")
    found = {r["word"]: tuple(r)[1:] for r in spellings.group_document_words(docs).collect()}
    kept = {w: n for w, n in Counter(drawn).items() if n >= 3 and len(w) >= 5}
    assert found == _forms(kept)
    assert found["recevess"][1] == "receive"
    assert spellings.group_document_words(docs.limit(0)).count() == 0
