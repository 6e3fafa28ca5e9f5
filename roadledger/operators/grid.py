"""Regularly spaced sample times (ticks), indexed so that a lifetime maps to an integer range."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, least, lit

from roadledger.functions.times import (
    EPOCH,
    add_seconds,
    at_midnight,
    timestamp_ntz_lit,
    whole_seconds_between,
)

_SECOND = timedelta(seconds=1)
_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class TimeGrid:
    """A grid with a tick every ``step`` of wall-clock time, offset from midnight by ``phase``, up to ``now``.

    ``inclusive`` controls whether a tick that falls exactly on a start, an end or ``now`` is included.
    Ticks are indexed from a fixed origin, so each row's ticks can be computed independently.
    """

    step: timedelta
    now: datetime
    inclusive: bool
    phase: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if self.step < _SECOND or self.step % _SECOND or timedelta(days=1) % self.step:
            raise ValueError(
                f"the step must be whole seconds and divide a day, not {self.step}"
            )

    @property
    def last_tick(self) -> int:
        """The index of the grid's last tick."""
        return (self.now - self._origin(count_equal=self.inclusive)) // self.step

    def time_of(self, tick: Column) -> Column:
        """Convert a tick index to its wall-clock time."""
        return add_seconds(
            timestamp_ntz_lit(EPOCH + self.phase), tick * (self.step // _SECOND)
        )

    def first_tick_from(self, ts: Column) -> Column:
        """Return the first tick at or after ``ts``."""
        return self._tick_before(ts, count_equal=False) + 1

    def first_tick_of_day(self, ts: Column) -> Column:
        """Return the first tick on the date of ``ts``."""
        return self.first_tick_from(at_midnight(ts))

    def first_covered(self, start: Column) -> Column:
        """Return the first tick covered by an interval that begins at ``start``."""
        return self._tick_before(start, count_equal=not self.inclusive) + 1

    def last_covered(self, end: Column) -> Column:
        """Return the last tick covered by an interval that ends at ``end``, even past ``now``; null for a null end."""
        return self._tick_before(end, count_equal=self.inclusive)

    def last_sampled(self, end: Column) -> Column:
        """Return ``last_covered`` capped at the grid's last tick. The result is never null."""
        return least(self.last_covered(end), lit(self.last_tick))

    def _origin(self, count_equal: bool) -> datetime:
        return EPOCH + self.phase + (timedelta(0) if count_equal else _MICROSECOND)

    def _tick_before(self, ts: Column, count_equal: bool) -> Column:
        return floor(
            whole_seconds_between(timestamp_ntz_lit(self._origin(count_equal)), ts)
            / (self.step // _SECOND)
        )
