"""Wall-clock (``timestamp_ntz``) arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` all convert through the session time zone, which shifts
timestamps that fall in one of its daylight-saving gaps.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    convert_timezone,
    expr,
    floor,
    lit,
    replace,
    substring_index,
    trunc,
    unix_micros,
    year,
)

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_ntz_lit(moment: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat(" ") if moment else None).cast("timestamp_ntz")


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return floor(exact_seconds_between(start, end)).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return exact_seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def add_seconds(moment: Column, seconds: Column) -> Column:
    """Add ``seconds`` to a wall-clock timestamp."""
    return moment + seconds * expr("INTERVAL 1 SECOND")


def at_midnight(moment: Column) -> Column:
    """Return 00:00:00 on the same date."""
    return moment.cast("date").cast("timestamp_ntz")


def at_noon(moment: Column) -> Column:
    """Return 12:00:00 on the same date."""
    return at_midnight(moment) + expr("INTERVAL 12 HOURS")


def month_start(moment: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(moment.cast("date"), "month")


def month_number(moment: Column) -> Column:
    """Return the number of months since January 1970, so consecutive months have consecutive numbers."""
    day = moment.cast("date")
    return (year(day) - EPOCH.year) * 12 + F.month(day) - 1


def month_number_to_date(month: Column) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return add_months(lit(EPOCH.date()), month)


def to_local_time(instant: Column, zone: str) -> Column:
    """Convert an instant to wall-clock time in ``zone``."""
    utc_timestamp = timestamp_ntz_lit(EPOCH) + unix_micros(instant) * expr(
        "INTERVAL 1 MICROSECOND"
    )
    return convert_timezone(lit("UTC"), lit(zone), utc_timestamp)


def local_to_utc(moment: Column, zone: str) -> Column:
    """Convert a wall-clock timestamp from ``zone`` to UTC."""
    return convert_timezone(lit(zone), lit("UTC"), moment)


def format_date(moment: Column) -> Column:
    """Format as ``yyyy-MM-dd``."""
    return moment.cast("date").cast("string")


def format_timestamp(moment: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(moment.cast("string"), ".", 1)


def format_iso(moment: Column, offset: str) -> Column:
    """ISO 8601 with the clock unshifted and a fixed offset, as in ``2024-03-01T06:00:00-04:00``."""
    return concat(replace(format_timestamp(moment), lit(" "), lit("T")), lit(offset))
