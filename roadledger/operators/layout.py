"""Key and timestamp column names for a table of lifetimes."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ColumnLayout:
    """Column names used by the lifetime and timeline operators.

    ``key`` identifies an entity across polls; it uses null-safe equality and need not be unique. ``seen`` is the
    time of the poll that observed the row, ``start`` is the entity's start time, and ``end`` is null while it is open.
    """

    key: tuple[str, ...]
    seen: str
    start: str
    end: str
