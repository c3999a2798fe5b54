"""Scalar column functions (string, number and time).

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never raise on bad input: a value that cannot be converted
becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last representable second of years 1 to 9999 (UTC).
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing ASCII white space (space, tab, CR, LF, VT, FF)."""
    return F.regexp_replace(col, r"^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$", "")


def strip_non_ascii(col: Column) -> Column:
    """Delete every character outside 7-bit ASCII."""
    return F.regexp_replace(col, r"[^\x00-\x7F]", "")


def is_integer_text(col: Column) -> Column:
    return col.rlike(_INTEGER_TEXT)


def parse_long(col: Column) -> Column:
    """Text holding a whole number (optionally signed and padded) to bigint, else null."""
    return F.when(is_integer_text(col), col.try_cast("bigint"))


def parse_int(col: Column) -> Column:
    return F.when(is_integer_text(col), col.try_cast("int"))


def parse_float(col: Column) -> Column:
    """Text holding a decimal number to float, else null (also for ``5d`` or ``0x1p3``)."""
    return F.when(col.rlike(_DECIMAL_TEXT), col.try_cast("float"))


def split_helpfulness(col: Column) -> tuple[Column, Column]:
    """``"a/b"`` to two ints: the first and second pieces, each null unless an integer."""
    parts = F.split(col, "/")
    return parse_int(F.get(parts, 0)), parse_int(F.get(parts, 1))


def epoch_to_timestamp(col: Column) -> Column:
    """Integer epoch seconds to a timestamp; null when not an integer or outside years 1-9999."""
    seconds = parse_long(col)
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def utc_wall_clock(col: Column) -> Column:
    """A timestamp's UTC wall clock, without a time zone, whatever the session's zone is."""
    seconds = (F.unix_micros(col).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def review_year(col: Column) -> Column:
    """Calendar year in UTC as an int."""
    return F.year(utc_wall_clock(col)).cast("int")


def review_year_text(col: Column) -> Column:
    """Calendar year in UTC as a four-digit string (a categorical feature)."""
    return F.lpad(review_year(col).cast("string"), 4, "0")


def utc_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, with fractional seconds only when non-zero."""
    return utc_wall_clock(col).cast("string")


def complete(*cols: str, types: dict[str, str] | None = None) -> Column:
    """True when none of the columns is null and no float column is NaN."""
    types = types or {}
    cond = F.lit(True)
    for c in cols:
        term = F.col(c).isNotNull()
        if types.get(c) in ("float", "double"):
            term = term & ~F.isnan(F.col(c))
        cond = cond & term
    return cond
