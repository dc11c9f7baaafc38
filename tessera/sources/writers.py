"""Sinks: path-based tables, headerless CSV and text lines.

Every writer replaces what was at the target ("overwrite").  Overwriting a
path that the same plan still reads would delete the input before it is read,
so writers refuse a target that holds any of the DataFrame's input files.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class OverwriteOwnInputError(ValueError):
    """Raised when a job would overwrite a location it is reading."""


def _norm(path: str) -> str:
    """Comparable form of a path: local paths absolute, other URIs as given."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return os.path.abspath(unquote(parsed.path)).rstrip("/")
    return path.rstrip("/")


def guard_not_reading(df: DataFrame, target: str) -> None:
    """Refuse to overwrite ``target`` when ``df`` reads files below it."""
    t = _norm(target)
    for f in df.inputFiles():
        src = _norm(f)
        if src == t or src.startswith(t + "/"):
            raise OverwriteOwnInputError(f"refusing to overwrite {target}: the job reads {f}")


def write_table(
    df: DataFrame,
    path: str,
    *,
    fmt: str = "parquet",
    partition_by: list[str] | tuple[str, ...] | None = None,
    mode: str = "overwrite",
) -> str:
    """Store ``df`` as a path-based table, replacing earlier contents.

    ``fmt`` is any batch format Spark knows (``parquet`` by default;
    ``delta`` where that package is on the classpath).
    """
    if mode == "overwrite":
        guard_not_reading(df, path)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_snapshot(spark, path: str, *, fmt: str = "parquet", schema=None) -> DataFrame:
    """Current contents of a path-based table."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` if nothing is stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def name_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Make the Parquet table stored at ``path`` readable as ``name``, and read it by that name.

    An earlier table of this name is replaced if its files lie at a path of
    their own; they stay there.  A table whose files the catalog manages is
    not replaced, since that would delete them.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a table that the catalog manages; choose another name")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return spark.table(name)


def store_named(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Store ``df`` in a new folder below ``folder`` under the table name ``name``, and read it by that name.

    The name keeps leading to the earlier rows until all new ones are stored;
    a failed run leaves them in place.
    """
    path = write_table(df, f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}")
    return name_table(df.sparkSession, name, path, df.schema)


def write_csv(df: DataFrame, path: str) -> str:
    """Headerless CSV folder; NULL becomes an empty field."""
    guard_not_reading(df, path)
    df.write.mode("overwrite").option("header", "false").csv(path)
    return path


def write_lines(df: DataFrame, column: str, path: str, *, order_by: list | None = None) -> str:
    """One unquoted line per row of a string column.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files concatenated in name order give the global order.
    """
    guard_not_reading(df, path)
    out = df.select(F.col(column).cast("string").alias("value"), *(order_by or []))
    if order_by:
        out = out.orderBy(*order_by)
    out.select("value").write.mode("overwrite").text(path)
    return path
