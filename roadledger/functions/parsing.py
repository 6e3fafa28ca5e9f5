"""Strict timestamp and number parsing that distinguishes missing values from invalid ones.

Blank text is treated as missing and parses to null. Invalid text also parses to null, but the ``is_invalid_*``
checks detect it, so callers can reject the input instead of storing an incorrect key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_trunc,
    format_string,
    isnan,
    lit,
    nullif,
    rint,
    try_to_timestamp,
    when,
)

from roadledger.functions.text import WHITESPACE, trim
from roadledger.functions.times import to_local_time

# Spark's casts are much more permissive, accepting a bare year or the suffix in "1.5d", for example.
_TIMESTAMP = r"(?!0000)\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NOT_A_NUMBER = r"[+-]?(?i:nan)"

_STEPS_PER_DEGREE = 100_000.0


def parse_timestamp(text: Column, time_format: str | None = None) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, also accepting ``T`` as the separator.

    ``time_format`` overrides the format with a Spark datetime pattern that has no time zone. Fractional seconds
    are truncated to match the archive, so keys do not change when stored.
    """
    if time_format is None:
        return _cast_if_matches(text, _TIMESTAMP, "timestamp_ntz")
    # Only zoned timestamps parse without raising on invalid input. Use UTC to bypass the session time zone.
    instant = try_to_timestamp(
        concat(trim(text), lit(" +00:00")), lit(f"{time_format} XXX")
    )
    return to_local_time(date_trunc("second", instant), "UTC")


def is_invalid_timestamp(text: Column, parsed: Column) -> Column:
    """Check whether non-blank text failed to parse. Never returns null."""
    return parsed.isNull() & text.isNotNull() & ~_matches(text, "")


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number. NaN is treated as missing."""
    number = _cast_if_matches(text, _DECIMAL, "double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def is_invalid_double(text: Column, parsed: Column) -> Column:
    """Check whether non-blank text other than NaN failed to parse. Never returns null."""
    return parsed.isNull() & text.isNotNull() & ~_matches(text, f"(?:{_NOT_A_NUMBER})?")


def round_coordinate(degrees: Column) -> Column:
    """Round to five decimal places using half-even rounding in double precision.

    The result is part of the incident key, and both ``round`` and ``bround`` break some ties
    differently from existing archives. Adding zero normalizes -0.0 to 0.0.
    """
    return rint(degrees * _STEPS_PER_DEGREE) / _STEPS_PER_DEGREE + 0.0


def parse_coordinate(text: Column) -> Column:
    """Parse a coordinate in degrees and round it to the precision of the incident key."""
    return round_coordinate(parse_double(text))


def format_coordinate(degrees: Column) -> Column:
    """Format a coordinate with exactly five decimal places. Return null for null or NaN."""
    # The decimal cast is several times faster than format_string, which is the fallback on overflow.
    formatted = degrees.try_cast("decimal(18,5)").cast("string")
    return when(
        degrees.isNotNull() & ~isnan(degrees),
        coalesce(formatted, format_string("%.5f", degrees)),
    )


def _matches(text: Column, pattern: str) -> Column:
    """Check for a full match, ignoring surrounding whitespace. The unpadded case is tried first for speed."""
    return text.rlike(rf"\A(?:{pattern}\z|[{WHITESPACE}]*+{pattern}[{WHITESPACE}]*+\z)")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    # The cast already ignores ASCII padding, so the expensive trim only runs for rarer kinds of whitespace.
    return when(
        _matches(text, pattern),
        coalesce(text.try_cast(data_type), trim(text).try_cast(data_type)),
    )
