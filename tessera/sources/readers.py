"""Readers for the input formats the jobs accept.

* Delimited points and boxes, headerless, read at a chosen precision:
  ``real`` rounds every coordinate to a 32-bit float first (as a database
  ``REAL`` column does), ``decimal`` reads text and converts through
  ``decimal(24,20)`` (magnitudes of 10,000 or more become NULL), and
  ``double`` reads doubles directly.
* Headerless CSV with inferred types and positional names.
* Business documents wrapped as ``{"BusinessRecords": [...]}`` JSON files.
* JSON Lines (one object per line) for points, rectangles and business
  documents; unlike a wrapped file, large inputs split over many tasks.

Readers run in ``FAILFAST`` mode where the format allows, so malformed input
fails the job instead of being dropped silently.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRECISIONS = ("real", "decimal", "double")

BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
    ]
)


def coordinate(text: Column, precision: str) -> Column:
    """Convert a text field to a double coordinate at the given precision."""
    if precision == "decimal":
        # try_cast: an empty field, NaN text or a magnitude >= 10,000 is NULL.
        return text.try_cast("decimal(24,20)").cast("double")
    if precision == "real":
        return text.try_cast("float").cast("double")
    if precision == "double":
        return text.try_cast("double")
    raise ValueError(f"precision must be one of {PRECISIONS}, got {precision!r}")


def round_to_real(col) -> Column:
    """Round a double to the nearest 32-bit float and widen it back."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("float").cast("double")


def read_delimited(spark: SparkSession, path: str, names: list[str], *, sep: str = ",") -> DataFrame:
    """Headerless delimited text with every field kept as a string."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (
        spark.read.option("header", "false")
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def read_points(spark: SparkSession, path: str, *, precision: str = "double",
                names: tuple[str, str] = ("longitude", "latitude")) -> DataFrame:
    """Headerless ``x,y`` CSV as two double columns at ``precision``."""
    raw = read_delimited(spark, path, list(names))
    return raw.select(*[coordinate(F.col(n), precision).alias(n) for n in names])


def read_boxes(spark: SparkSession, path: str, *, precision: str = "double",
               names: tuple[str, str, str, str] = ("longitude1", "latitude1", "longitude2", "latitude2")) -> DataFrame:
    """Headerless ``x1,y1,x2,y2`` CSV as four double columns at ``precision``."""
    raw = read_delimited(spark, path, list(names))
    return raw.select(*[coordinate(F.col(n), precision).alias(n) for n in names])


GEO_POINT_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)

GEO_RECT_SCHEMA = T.StructType(
    [
        T.StructField("rect_id", T.LongType()),
        T.StructField("longitude1", T.DoubleType()),
        T.StructField("latitude1", T.DoubleType()),
        T.StructField("longitude2", T.DoubleType()),
        T.StructField("latitude2", T.DoubleType()),
    ]
)


def read_json_lines(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """JSON Lines with a fixed schema; a missing field is NULL, a malformed line fails the job.

    ``NaN`` and ``Infinity`` number tokens are accepted.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("allowNonNumericNumbers", "true")
        .json(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Headerless CSV with types inferred from the data, named by position.

    Input without any row has no types to infer; its columns are doubles.
    """
    df = (
        spark.read.option("header", "false")
        .option("inferSchema", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if not df.columns:
        return spark.createDataFrame([], T.StructType([T.StructField(n, T.DoubleType()) for n in names]))
    return df.toDF(*names)


_BUSINESS_ARROW = pa.schema(
    [(f, pa.string()) for f in ("business_id", "name", "full_address", "city", "state")]
    + [("review_count", pa.int32())]
    + [(f, pa.float64()) for f in ("stars", "latitude", "longitude")]
    + [("categories", pa.list_(pa.string()))]
)


def _wrapped_documents(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Typed rows of whole ``{"BusinessRecords": [...]}`` texts; anything else in a text raises an error."""
    for batch in files:
        for text in batch.column(0).to_pylist():
            documents = json.loads(text)["BusinessRecords"]
            if not isinstance(documents, list):
                raise ValueError("BusinessRecords must be an array")
            for document in documents:
                for field in ("stars", "latitude", "longitude"):
                    # JSON has no such numbers, so writers quote them.
                    if document.get(field) in ("NaN", "Infinity", "-Infinity"):
                        document[field] = float(document[field])
            for start in range(0, len(documents), 10_000):
                yield pa.RecordBatch.from_pylist(documents[start : start + 10_000], schema=_BUSINESS_ARROW)


def read_business_records(spark: SparkSession, path: str | list[str], *, wrapped: bool = True) -> DataFrame:
    """Business documents, one row per document.

    ``wrapped`` files hold one JSON object ``{"BusinessRecords": [...]}``
    each (read whole, so one file is one task); otherwise the input is JSON
    Lines with one document per line, which splits for large inputs.  A
    wrapped file that is not one valid JSON object, has no ``BusinessRecords``
    or has a field of the wrong type fails the job.
    """
    if wrapped:
        # Spark's own reader stops after the first object of a file and turns
        # numbers into text, so the files are parsed strictly here.
        files = spark.read.text(path, wholetext=True).select("value")
        return files.mapInArrow(_wrapped_documents, BUSINESS_SCHEMA)
    return spark.read.schema(BUSINESS_SCHEMA).option("mode", "FAILFAST").json(path)


def read_rating_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw ``userid::movieid::rating::time`` text files as a ``line`` column.

    Lines are split on ``\\n`` only, so a carriage return before it stays in
    the line (the parser removes one); parse the result with
    :func:`tessera.operators.ratings.parse_lines`.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
