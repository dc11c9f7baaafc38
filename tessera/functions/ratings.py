"""Column builders for raw rating lines and rating quality checks.

A raw line is ``userid::movieid::rating::epoch_seconds``.  One trailing
carriage return is removed; the line must split on ``::`` into exactly four
fields; ASCII spaces around a field are ignored; ids and time are base-10
32-bit integers with an optional minus sign; the rating is a plain decimal
(optional minus, digits, optionally ``.`` and digits).  Everything else is
rejected with a reason.  All checks are native regular expressions and casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the absolute end of input; "$" would also match before a final "\r".
_INT_RE = r"^-?[0-9]+\z"
_DECIMAL_RE = r"^-?[0-9]+(\.[0-9]+)?\z"
_FLOAT_RE = r"^(-?[0-9]+(\.[0-9]+)?([eE]-?[0-9]+)?|NaN|-?Infinity)\z"

# Reasons given to rejected lines, checked in this order.
REJECT_REASONS = ("blank", "field_count", "bad_userid", "bad_movieid", "bad_rating", "bad_time")


def strip_one_cr(col: Column) -> Column:
    """Remove a single trailing carriage return."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def _int_field(text: Column) -> Column:
    """The 32-bit integer of a field, or NULL when it is not one."""
    return F.when(text.rlike(_INT_RE), text.try_cast("int"))


def parsed_line(line: Column) -> Column:
    """A struct ``(userid, movieid, rating, rated_ts, reason)`` for a raw line.

    ``reason`` is NULL for a good line; otherwise the other fields are NULL.
    """
    body = strip_one_cr(line)
    parts = F.split(body, "::", -1)
    field = [F.trim(F.get(parts, i)) for i in range(4)]
    userid = _int_field(field[0])
    movieid = _int_field(field[1])
    rating = F.when(field[2].rlike(_DECIMAL_RE), field[2].try_cast("float"))
    rated_ts = _int_field(field[3])
    reason = (
        F.when(F.trim(body) == "", F.lit("blank"))
        .when(F.size(parts) != 4, F.lit("field_count"))
        .when(userid.isNull(), F.lit("bad_userid"))
        .when(movieid.isNull(), F.lit("bad_movieid"))
        .when(rating.isNull(), F.lit("bad_rating"))
        .when(rated_ts.isNull(), F.lit("bad_time"))
    )
    good = reason.isNull()
    return F.struct(
        F.when(good, userid).alias("userid"),
        F.when(good, movieid).alias("movieid"),
        F.when(good, rating).alias("rating"),
        F.when(good, rated_ts).alias("rated_ts"),
        reason.alias("reason"),
    )


def loaded_line(line: Column) -> Column:
    """A struct ``(userid, movieid, rating, rated_ts)`` of a line written from a table; a malformed line is an error.

    Unlike in raw lines, an empty field is NULL, and a rating may have an
    exponent or be ``NaN``, ``Infinity`` or ``-Infinity``.
    """
    parts = F.split(strip_one_cr(line), "::", -1)
    kinds = {"userid": (_INT_RE, "int"), "movieid": (_INT_RE, "int"), "rating": (_FLOAT_RE, "float"), "rated_ts": (_INT_RE, "int")}
    good, fields = F.size(parts) == 4, []
    for place, (name, (pattern, kind)) in enumerate(kinds.items()):
        text = F.get(parts, place)
        value = F.when(text.rlike(pattern), text.try_cast(kind))
        good = good & ((text == "") | value.isNotNull())
        fields.append(value.alias(name))
    # The error is part of the value, so no plan can leave it out.
    return F.when(F.coalesce(good, F.lit(False)), F.struct(*fields)).otherwise(
        F.raise_error(F.concat(F.lit("malformed rating line: "), line))
    )


def rating_problems(rating: Column, rated_ts: Column) -> Column:
    """Array of problems of one rating row (possibly empty).

    ``null_rating``; ``out_of_range`` for NaN or outside 0.5..5.0;
    ``off_grid`` for an in-range value that is not a multiple of 0.5 as the
    stored float; ``null_time``.
    """
    r = rating.cast("double")
    in_range = (r >= 0.5) & (r <= 5.0) & ~F.isnan(r)
    twice = r * 2
    return F.array_compact(
        F.array(
            F.when(rating.isNull(), F.lit("null_rating")),
            F.when(rating.isNotNull() & ~in_range, F.lit("out_of_range")),
            F.when(in_range & (twice != F.floor(twice)), F.lit("off_grid")),
            F.when(rated_ts.isNull(), F.lit("null_time")),
        )
    )
