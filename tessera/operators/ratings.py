"""Operators over ratings ``(userid, movieid, rating, rated_ts)``.

Lookups are plain filters that reach the Parquet scan; parsing raw lines,
quality checks and duplicate detection are single-scan column expressions or
one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.ratings import parsed_line, rating_problems

RATING_COLS = ("userid", "movieid", "rating")
RATING_ROW = ("userid", "movieid", "rating", "rated_ts")


def select_rows(
    df: DataFrame,
    *,
    equals: dict[str, object] | None = None,
    above: dict[str, float] | None = None,
    columns: tuple[str, ...] = RATING_COLS,
) -> DataFrame:
    """Rows with ``col == value`` for ``equals`` and ``col > value`` for ``above``.

    Comparisons are strict and NULL fails; NaN is above every number.
    Repeated rows stay.
    """
    return df.where(row_condition(equals=equals, above=above)).select(*columns)


def row_condition(*, equals: dict[str, object] | None = None, above: dict[str, float] | None = None) -> Column:
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, v in (above or {}).items():
        cond = cond & (F.col(c) > F.lit(v))
    return cond


def parse_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Every line with its parse: good lines have a NULL ``reason``."""
    return lines.select(F.col(column).alias("line"), parsed_line(F.col(column)).alias("p")).select("line", "p.*")


def good_ratings(parsed: DataFrame) -> DataFrame:
    """Typed rows of the lines that parse."""
    return parsed.where(F.col("reason").isNull()).select(*RATING_ROW)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that do not parse, unchanged, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line", "reason")


def validate(df: DataFrame) -> DataFrame:
    """One row per (input row, problem); rows without problems are absent."""
    return df.select(*RATING_ROW, F.explode(rating_problems(F.col("rating"), F.col("rated_ts"))).alias("problem"))


def duplicates(df: DataFrame, columns: tuple[str, ...] = RATING_ROW) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies.

    Grouping treats NULL as equal to NULL.  Map-side partial counts collapse
    the copies before the shuffle, so a hot user does not concentrate rows.
    """
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
