"""Text rendering of business records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of the city-search output line, in order.
RECORD_LINE_FIELDS = ("name", "full_address", "city", "state", "stars")


def number_text(col: Column) -> Column:
    """A double as text in shortest decimal form with a fractional digit (4.0, 3.5)."""
    text = col.cast("double").cast("string")
    # Very small and very large doubles print with an exponent; a decimal never does.
    plain = F.regexp_replace(col.cast("double").try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0*$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def record_line(fields: tuple[str, ...] = RECORD_LINE_FIELDS, sep: str = "$") -> Column:
    """Upper-cased text fields and the stars joined by ``sep``, nothing escaped.

    A NULL field becomes empty text and keeps its separators, so every line
    has exactly ``len(fields) - 1`` added separators.
    """
    parts = []
    for f in fields:
        value = number_text(F.col(f)) if f == "stars" else F.upper(F.col(f))
        parts.append(F.coalesce(value, F.lit("")))
    return F.concat_ws(sep, *parts)
