"""Working folders and table lookup.

Jobs that store intermediate or final tables put them under the shared folder
that the cluster names in ``spark.checkpoint.dir``.  When a session on one
machine has no such folder (a laptop or a unit test), one is created once and
registered as the checkpoint directory, so ``DataFrame.checkpoint()`` works as
well.  On a cluster a missing setting is an error: executors would each write
to a disk of their own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared working root; a local session without one gets a new folder."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF_KEY, None) or spark.conf.get(_CONF_KEY, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise ValueError(f"set {_CONF_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tessera-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan (or a
    size check and a join), so it is not recomputed for each.  The reliable
    checkpoint survives the loss of an executor.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
