"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters.  An agenda holds every pair of adjacent
symbols whose joined text is a piece, best score first and leftmost among
equals; taking a pair joins it and puts the pairs it forms with its new
neighbours on the agenda.  What is no piece in the end becomes bytes.  Where no
piece can reach across, as before a blank, a text is cut, so that each part is
merged once per process and then looked up.

Texts are handled in Arrow batches.  The ids of each newly merged part and each
decoded text are compared with those of the ``sentencepiece`` library; a
difference is an error.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

BLANK = "▁"
LETTERS = "[A-Za-zÀ-ÖØ-öø-ɏ]"
#: Longest part that is remembered, and how many are, so that a process's memory stays bounded.
CACHED_PART = 48
CACHED_PARTS = 400_000


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _each_byte)


class Subwords(dict):
    """Packed ids of the parts of texts, found by merging when a part is first met."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        super().__init__()
        self.missed = 0
        model = ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        kinds = model.SentencePiece
        rules = model.normalizer_spec
        if (
            model.trainer_spec.model_type != model.trainer_spec.BPE
            or not model.trainer_spec.byte_fallback
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not (rules.add_dummy_prefix and rules.escape_whitespaces)
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
        ):
            raise ValueError("only merge-type models with byte pieces and unchanged texts are supported")
        self.library = SentencePieceProcessor(model_file=model_file)
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.ids = normal
        self.costs = {p: -model.pieces[i].score for p, i in normal.items() if len(p) > 1}
        self.blanks = {i for p, i in normal.items() if p[0] == BLANK}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        texts = [p.piece.replace(BLANK, " ").encode() if p.type == kinds.NORMAL else b"" for p in model.pieces]
        texts[self.library.unk_id()] = model.trainer_spec.unk_surface.encode()
        for b, i in enumerate(self.bytes):
            texts[i] = bytes([b])
        self.texts = pa.array(texts, pa.binary())
        if any(BLANK in p.lstrip(BLANK) for p in normal):
            raise ValueError("pieces with a blank after another character are not supported")
        # Texts are cut at line breaks and wherever Latin letters meet anything else.
        if any("\n" in p or len({bool(re.match(LETTERS, c)) for c in p.lstrip(BLANK)}) > 1 for p in self.costs):
            raise ValueError("pieces that join Latin letters or line breaks to other characters are not supported")
        self.parts = re.compile(f"{BLANK}*{LETTERS}+|{BLANK}*(?:(?!{LETTERS})[^{BLANK}\n])+|{BLANK}+|\n")

    def merge(self, part: str) -> list[int]:
        """Ids of one part, by taking the best adjacent pair again and again."""
        size, costs = len(part), self.costs
        # A symbol is a span; ends[start] is its end (0: no symbol starts there), starts[end] its start.
        ends, starts = list(range(1, size + 1)), list(range(-1, size))
        agenda = [(costs[pair], i, i + 2) for i in range(size - 1) if (pair := part[i : i + 2]) in costs]
        heapify(agenda)
        while agenda:
            _, start, end = heappop(agenda)
            middle = ends[start]
            if not start < middle < end or ends[middle] != end:
                continue
            ends[start], starts[end], ends[middle] = end, start, 0
            if end < size and (pair := part[start : ends[end]]) in costs:
                heappush(agenda, (costs[pair], start, ends[end]))
            if start and (pair := part[starts[start] : end]) in costs:
                heappush(agenda, (costs[pair], starts[start], end))
        found, at = [], 0
        while at < size:
            symbol = part[at : ends[at]]
            at = ends[at]
            if symbol in self.ids:
                found.append(self.ids[symbol])
            else:
                found.extend(self.bytes[b] for b in symbol.encode())
        return found

    def __missing__(self, part: str) -> bytes:
        packed = self._checked(part)
        if len(part) <= CACHED_PART:
            # Common parts come early, so a full store is kept until as many others have been missed.
            self.missed += len(self) >= CACHED_PARTS
            if self.missed > CACHED_PARTS:
                self.clear()
                self.missed = 0
            if len(self) < CACHED_PARTS:
                self[part] = packed
        return packed

    def _checked(self, part: str) -> bytes:
        """The merged ids of a part, which must be the library's."""
        ids = self.merge(part)
        # The library puts a blank before a text; a line break keeps it away from the part.
        if self.library.encode("\n" + part.replace(BLANK, " "))[2:] != ids:
            raise ValueError(f"ids of {part[:100]!r} differ from the library's")
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` with the begin and end ids, as packed unsigned 32-bit integers."""
        parts = self.parts.findall(BLANK + text.replace(" ", BLANK)) if text else ()
        return b"".join([array("I", [self.begin]).tobytes(), *map(self.__getitem__, parts), array("I", [self.end]).tobytes()])

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that form no character become one replacement character each."""
        ids = np.frombuffer(packed, np.uint32)
        marks = np.flatnonzero((ids == self.begin) | (ids == self.end))
        runs = [run for run in np.split(ids, np.union1d(marks, marks + 1)) if len(run) and run[0] not in (self.begin, self.end)]
        # The data of an Arrow array of pieces are their bytes, one after the other.
        text = "".join(self.texts.take(pa.array(run)).buffers()[2].to_pybytes().decode(errors="each-byte") for run in runs)
        # The blank that encoding puts before a text goes again, unless it comes from a byte or an unknown piece.
        return text[1:] if runs and int(runs[0][0]) in self.blanks else text


@lru_cache(maxsize=1)
def load(model_file: str) -> Subwords:
    """The vocabulary in ``model_file``, loaded once per process."""
    return Subwords(model_file)


def default_model() -> str:
    """The merge-type model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, ids packed as little-endian unsigned 32-bit integers.

    Begin and end ids are included.  A null or empty text has only these two.
    Other columns are left out, rows with equal or null ids are each encoded,
    and an empty table gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load(model_file)
        for batch in batches:
            packed = [known.encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids`` as from :func:`encode`) with the decoded ``text``; null ids give an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load(model_file)
        for batch in batches:
            texts = []
            for doc_id, packed in zip(batch.column(0), batch.column(1)):
                packed = packed.as_py() or b""
                text = known.decode(packed)
                if known.library.decode(array("I", packed).tolist()) != text:
                    raise ValueError(f"decoded text of document {doc_id} differs from the library's")
                texts.append(text)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of each document's ids, and the digest of the text decoded from them."""
    model = default_model()
    return decode(encode(read_table(spark, folder, "documents"), model), model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
