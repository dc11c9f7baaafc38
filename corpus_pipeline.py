"""Prepare a corpus for training: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept; ``folder`` holds the label tables.  Stages are written
to shared storage one after the other, so a lost executor costs one stage's
tasks at most.  Every stage sets the session to hand texts to Python a few
megabytes at a time, since tasks would otherwise hold thousands of them at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import mixing, near_duplicates, packing, quality, secrets
from tessera.llm.common import limit_batches, stored
from tessera.session import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    limit_batches(spark)
    return quality.keep_good(spark, docs, folder)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    limit_batches(spark)
    return near_duplicates.keep_first(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    limit_batches(spark)
    return secrets.redact_rows(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source as many words as its weight asks for, repeating documents where needed."""
    limit_batches(spark)
    return mixing.mix_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the tokenized documents into sequences of similar texts."""
    limit_batches(spark)
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality", drop_poor),
    ("near-duplicates", drop_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
