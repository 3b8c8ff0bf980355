"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(body: Column | str, fields: str) -> Column:
    """The text as an array of a struct of ``fields`` and an empty one, if it may be one JSON object.

    The body is read inside an array that ends with an empty object, so text after the body, or a
    second object, changes the array's size or makes it unreadable. :func:`is_json_object` tells.
    """
    c = F.col(body) if isinstance(body, str) else body
    return F.from_json(F.concat(F.lit("["), c, F.lit("\n,{}]")), f"array<struct<{fields}>>", {"allowSingleQuotes": "false"})


def is_json_object(body: Column | str, read: Column | str) -> Column:
    """Whether a text is exactly one JSON object, given what :func:`json_object` read from it."""
    c = F.col(body) if isinstance(body, str) else body
    r = F.col(read) if isinstance(read, str) else read
    return F.coalesce(c.rlike(r"^[ \t\r\n]*\{") & (F.size(r) == 2) & r[0].isNotNull(), F.lit(False))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value, null included, is unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, ties to even, as NumPy does.

    The value is first rounded at 8 decimals so that binary noise left by
    different summation orders (for example 2.675 held as 2.67499999...) does
    not flip the result.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(F.rint(c * F.lit(1e8)) / F.lit(10.0 ** (8 - digits))) / F.lit(10.0 ** digits)


def money(c: Column | str, scale: int = 2, precision: int = 20) -> Column:
    """A double amount as a decimal, rounded half up from its shortest text.

    Spark converts a double to decimal through its shortest decimal text, so
    1.005 becomes 1.01.  Null, NaN, infinite and overflowing values give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    finite = ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return F.when(finite, c.try_cast(f"decimal({precision},{scale})"))


# ISO 8601 shapes accepted for creation times: a date, optionally a time
# (T or space separated) with optional seconds and fraction, optionally Z or a
# numeric offset.
ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)
# Unix seconds written as digits, optionally signed and with a fraction.
UNIX_SECONDS_PATTERN = r"^-?\d+(\.\d+)?$"


def parse_iso_utc(text: Column) -> Column:
    """ISO 8601 text to a naive UTC timestamp; null when not ISO or invalid.

    Offsets and ``Z`` are converted to UTC before the zone is dropped.  The
    session time zone must be UTC, which :func:`paylane.session.build_session`
    sets.
    """
    shaped = F.when(text.rlike(ISO_DATETIME_PATTERN), text)
    return shaped.try_cast("timestamp").cast("timestamp_ntz")


def parse_unix_seconds(text: Column) -> Column:
    """Digits as Unix time to a naive UTC timestamp.

    Values above 2e10 are read as milliseconds, the common convention of JSON
    date-time parsers.
    """
    shaped = F.when(text.rlike(UNIX_SECONDS_PATTERN), text).cast("double")
    micros = F.when(F.abs(shaped) > F.lit(2e10), shaped * 1e3).otherwise(shaped * 1e6)
    return F.timestamp_micros(F.round(micros).try_cast("bigint")).cast("timestamp_ntz")


def iso_text(ts: Column) -> Column:
    """A naive timestamp as ISO text: seconds, plus microseconds when non-zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).when(
        micros == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), micros))


def millis_between(start: Column, end: Column) -> Column:
    """Milliseconds from ``start`` to ``end`` at microsecond precision."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1000.0)


def sorted_codes(*codes: Column) -> Column:
    """Sorted distinct array of the non-null codes given."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))


def keep_where(cond: Column, *cols: Column) -> Column:
    """A generator of the given columns for rows where ``cond`` holds, none otherwise.

    ``df.select(keep_where(c, ...))`` is a filter that Catalyst does not push
    below the projection computing ``cond``, so expensive inputs of the
    condition (such as a parsed JSON document) are evaluated once per row.
    """
    return F.inline(F.array_compact(F.array(F.when(cond, F.struct(*cols)))))
