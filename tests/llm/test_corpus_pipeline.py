"""The stages that prepare a corpus for training."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_hand_few_long_texts_to_python_at_once(spark, monkeypatch, stage):
    def batch_bytes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes], pa.int64())], names=["bytes"])

    def measured(*args, **options):
        docs = next(a for a in args if hasattr(a, "mapInArrow"))
        return docs.mapInArrow(batch_bytes, "bytes long")

    for module, job in [("quality", "keep_good"), ("near_duplicates", "keep_first"), ("secrets", "redact_rows"),
                        ("mixing", "mix_rows"), ("packing", "pack")]:
        monkeypatch.setattr(getattr(corpus_pipeline, module), job, measured)
    monkeypatch.setenv("TOKENIZER_DIR", "unused")
    docs = spark.range(0, 100, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 40_000).alias("text"))
    spark.conf.unset(BATCH_SETTING)
    try:
        sizes = [r["bytes"] for r in stage(spark, docs, "").collect()]
    finally:
        spark.conf.unset(BATCH_SETTING)
    assert sum(sizes) > 20_000_000
    assert max(sizes) < 5_000_000
