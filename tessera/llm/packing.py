"""Pack tokenized documents into fixed-length sequences along a space-filling curve.

Token counts of each document are hashed to a few random projections.  The
Hilbert curve through these coordinates gives a key under which similar
documents lie near each other; documents are range-sorted by that key, joined
end to end and cut every ``length`` tokens.  Since all documents form one
stream, only the very last sequence needs padding, however the rows are
partitioned.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.session import read_table

SEQUENCE_TOKENS = 2048
DIMENSIONS = 4
BITS = 10
#: Chunks longer than this are not cached, and a full cache is emptied.
CACHED_CHUNK, CACHED_CHUNKS = 40, 700_000
#: Signs that may follow a word in a chunk.
SIGNS = ".,;:!?#$%&*)"
END_OF_DOCUMENT = 1


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable ones as themselves, the rest from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {**{b: chr(b) for b in plain}, **{b: chr(256 + i) for i, b in enumerate(rest)}}


class _ChunkIds(dict):
    """Ids of chunks between white space, as packed little-endian integers, found once per chunk.

    Most chunks are a word of Latin letters, perhaps with signs after it.  The
    tokenizer keeps such a word and such signs apart, so they are looked up
    apart, and the word goes straight to the merges.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.packed = [i.to_bytes(self.type.itemsize, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.letters = _byte_letters()

    def chunks(self, text: str) -> list[str]:
        # str.split also splits at these four separators, the tokenizer doesn't.
        return text.split() if not any(c in text for c in "\x1c\x1d\x1e\x1f") else re.findall(r"[^ \t\r\n]+", text)

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(SIGNS)
        if word.isalpha() and max(word) < "\u0250" and "\u0130" not in word:
            if word != chunk:
                ids = self[word] + self[chunk[len(word) :]]
            elif word != word.lower():
                ids = self[word.lower()]
            else:
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self.letters)
                ids = b"".join([self.packed[t.id] for t in self.merges.tokenize(word)])
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, dtype=self.type).tobytes()
        if len(chunk) <= CACHED_CHUNK:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids


def encode(docs: DataFrame, tokenizer_file: str, *, seed: int = 0) -> DataFrame:
    """Token ids of each document, with its projections.

    Returns ``doc_id``, ``n`` (ids, with the closing one), ``ids`` (packed
    unsigned integers of 2 or 4 bytes) and ``p0`` ... (mean projection of the ids).
    The tokenizer must be a lower-casing byte-level one that drops white space
    and splits words from signs, so that each chunk can be encoded on its own.
    """
    names = [f"p{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _ChunkIds(tokenizer_file)
        size = max(known.tokenizer.get_vocab_size(), END_OF_DOCUMENT + 1)
        axes = np.random.default_rng(seed).standard_normal((size, DIMENSIONS)).astype(np.float32)
        end = np.array([END_OF_DOCUMENT], dtype=known.type).tobytes()
        for batch in batches:
            packed, points = [], []
            for text in batch.column(1):
                ids = b"".join(map(known.__getitem__, known.chunks(text.as_py() or ""))) + end
                packed.append(ids)
                points.append(axes[np.frombuffer(ids, dtype=known.type)].mean(axis=0))
            counts = np.array([len(x) // known.type.itemsize for x in packed], dtype=np.int64)
            table = np.array(points, dtype=np.float64).reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(packed, pa.binary()), *map(pa.array, table.T)],
                names=["doc_id", "n", "ids", *names],
            )

    schema = "doc_id long, n long, ids binary, " + ", ".join(f"{p} double" for p in names)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer cells, given as one row per point.

    Turns coordinates into the transposed index by undoing rotations from the
    highest bit down, then interleaves the bits (Skilling's method).
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    fix = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        fix ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= fix
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def curve_key(encoded: DataFrame) -> Column:
    """Column with the curve position of each document, ties spread by a hash of its id.

    Coordinates are measured in standard deviations over all documents and
    clipped at three.
    """
    names = [f"p{i}" for i in range(DIMENSIONS)]
    stats = encoded.agg(*[f(p) for p in names for f in (F.avg, F.stddev_pop)]).first()
    middle = np.array([v or 0.0 for v in stats[::2]])
    spread = np.array([v or 1.0 for v in stats[1::2]])

    @F.pandas_udf("long")
    def position(p0: pd.Series, p1: pd.Series, p2: pd.Series, p3: pd.Series) -> pd.Series:
        z = (np.column_stack([p0, p1, p2, p3]) - middle) / spread
        cells = np.clip((z + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1)
        return pd.Series(hilbert_key(cells, BITS))

    tie = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    return F.shiftleft(position(*names), 20) + tie


def pack(docs: DataFrame, tokenizer_file: str, *, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of at most ``length`` tokens, one row per piece of a document.

    Returns ``doc_id``, ``start`` and ``length`` (the piece within its
    document), ``doc_tokens``, ``sequence_id``, ``offset`` (within the
    sequence) and ``ids`` (packed little-endian unsigned 32-bit ids).  Each
    document is closed by one end id, so an empty or null text still fills one
    token.  Repeated ids of documents are packed one after another.  An empty
    table gives no sequences.
    """
    encoded = stored(encode(docs, tokenizer_file), "token-ids")
    key = curve_key(encoded)
    keyed = stored(encoded.select("n", key.alias("key")), "curve-keys")
    # Cut the curve into ranges of about equal row counts; only their token totals reach the driver.
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = keyed.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10000)).first()[0] or []
    cuts = np.array(sorted(set(cuts)), dtype=np.int64)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key, side="right").astype(np.int32))

    ranged = keyed.withColumn("part", range_of("key"))
    totals = {r["part"]: r["n"] for r in ranged.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    first, total = {}, 0
    for part in sorted(totals):
        first[part] = total
        total += totals[part]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = None, 0
        for batch in batches:
            rows = []
            for doc_id, own, ids, n in zip(*(batch.column(i) for i in range(4)), strict=True):
                if own.as_py() != part:
                    part = own.as_py()
                    at = first[part]
                data = ids.as_buffer()
                tokens = np.frombuffer(data, dtype=f"<u{data.size // n.as_py()}").astype("<u4")
                start = 0
                while start < len(tokens):
                    size = min(length - at % length, len(tokens) - start)
                    piece = tokens[start : start + size].tobytes()
                    rows.append((doc_id.as_py(), start, size, len(tokens), at // length, at % length, piece))
                    start, at = start + size, at + size
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    with_range = encoded.withColumn("key", key).withColumn("part", range_of("key"))
    return (
        with_range.select("doc_id", "part", "ids", "n", "key")
        .repartition("part")
        .sortWithinPartitions("part", "key", "doc_id")
        .select("doc_id", "part", "ids", "n")
        .mapInArrow(
            cut,
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace the ids of each piece by their unsigned CRC-32."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; ids are given by their checksum."""
    docs = read_table(spark, folder, "documents")
    return with_checksum(pack(docs, tokenizer_file or default_tokenizer())).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
