"""Active rows at each tick of a time grid, computed without a range join.

Counts are derived from a +1 and a -1 delta per row, pre-aggregated before the shuffle, so their cost is
independent of interval length. Windows run over ticks, so they scale with the time range, not data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from roadledger.functions.times import timestamp_ntz_lit
from roadledger.operators.grid import TimeGrid
from roadledger.operators.layout import ColumnLayout

_IDS_PER_CHUNK = 65_536


def is_active_at(layout: ColumnLayout, timestamp: Column, inclusive: bool) -> Column:
    """Return whether the row's interval contains ``timestamp``. If ``inclusive``, both endpoints count."""
    start = col(layout.start)
    end = col(layout.end)
    if inclusive:
        return (start <= timestamp) & (end.isNull() | (end >= timestamp))
    return (start < timestamp) & (end.isNull() | (end > timestamp))


def is_sampled(layout: ColumnLayout, grid: TimeGrid) -> Column:
    """Return whether the row is active at one or more ticks. Never null."""
    first_tick, last_tick = _tick_range(layout, grid)
    return coalesce(first_tick <= last_tick, lit(False))


def earliest_start(df: DataFrame, layout: ColumnLayout) -> DataFrame:
    """Return a single row with ``earliest_start``, which determines the first date of a timeline."""
    return df.agg(F.min(layout.start).alias("earliest_start"))


def generate_ticks(df: DataFrame, layout: ColumnLayout, grid: TimeGrid) -> DataFrame:
    """Generate every ``tick`` from the earliest start date onward. The result is empty if no row has a start."""
    first_tick = grid.first_tick_of_day(col("earliest_start"))
    return _explode_ticks(
        earliest_start(df, layout), grid, first_tick, lit(grid.last_tick)
    ).select("tick")


def interval_grid_join(
    df: DataFrame, layout: ColumnLayout, grid: TimeGrid, since: datetime | None = None
) -> DataFrame:
    """Explode each row into one row per ``tick`` at which it is active, excluding ticks before ``since``."""
    first_tick, last_tick = _tick_range(layout, grid)
    if since is not None:
        first_tick = when(
            first_tick.isNotNull(),
            greatest(first_tick, grid.first_tick_from(timestamp_ntz_lit(since))),
        )
    return _explode_ticks(df, grid, first_tick, last_tick)


def count_changes(
    df: DataFrame,
    layout: ColumnLayout,
    grid: TimeGrid,
    counts: Mapping[str, Column],
    by: Sequence[str] = (),
    since: Column | None = None,
) -> DataFrame:
    """Compute the delta of each count at each ``tick_no``. ``counts`` maps column names to row conditions.

    A zero delta is added on the date of ``since`` so that the series starts there. Deltas do not depend
    on the grid's end, and deltas from several tables can be unioned before ``accumulate_changes``.
    """
    tick_ranges = df.select(
        *by,
        *(condition.cast("int").alias(name) for name, condition in counts.items()),
        grid.first_covered(col(layout.start)).alias("_enter"),
        (grid.last_covered(col(layout.end)) + 1).alias("_exit"),
        (lit(None) if since is None else grid.first_tick_of_day(since))
        .cast("long")
        .alias("_since"),
    )
    covers_tick = col("_enter").isNotNull() & (
        col("_exit").isNull() | (col("_enter") < col("_exit"))
    )
    deltas = [
        (when(covers_tick, col("_enter")), 1),
        (when(covers_tick, col("_exit")), -1),
        (col("_since"), 0),
    ]
    events = array(
        *(
            struct(tick_no.alias("tick_no"), lit(sign).alias("_sign"))
            for tick_no, sign in deltas
        )
    )
    return (
        tick_ranges.select(*by, *counts, inline(events))
        .filter(col("tick_no").isNotNull())
        .groupBy(*by, "tick_no")
        .agg(*(F.sum(col(name) * col("_sign")).alias(name) for name in counts))
    )


def accumulate_changes(
    deltas: DataFrame,
    grid: TimeGrid,
    count_cols: Sequence[str],
    by: Sequence[str] = (),
    keep_idle: bool = True,
) -> DataFrame:
    """Accumulate deltas into counts at every ``tick`` from a group's first delta to the grid's end."""
    tick_window = Window.partitionBy(*by).orderBy("tick_no")
    running_counts = deltas.filter(col("tick_no") <= grid.last_tick).select(
        *by,
        col("tick_no").alias("_from"),
        (lead("tick_no", default=grid.last_tick + 1).over(tick_window) - 1).alias(
            "_through"
        ),
        *(F.sum(name).over(tick_window).alias(name) for name in count_cols),
    )
    if not keep_idle:
        running_counts = running_counts.filter(greatest(lit(0), *count_cols) > 0)
    return _explode_ticks(running_counts, grid, col("_from"), col("_through")).select(
        "tick", *by, *count_cols
    )


def active_counts(
    df: DataFrame,
    layout: ColumnLayout,
    grid: TimeGrid,
    counts: Mapping[str, Column],
    by: Sequence[str] = (),
    keep_idle: bool = True,
) -> DataFrame:
    """Count the active rows at each ``tick``, per group. ``counts`` maps column names to non-null conditions.

    With ``keep_idle``, every group has all ticks from ``generate_ticks``; otherwise only ticks with an active row.
    """
    since = None
    if keep_idle:
        # An ungrouped series gets its start in the same pass; grouped series must share the global earliest start.
        since = earliest_start(df, layout).scalar() if by else col(layout.start)
    return accumulate_changes(
        count_changes(df, layout, grid, counts, by, since),
        grid,
        list(counts),
        by,
        keep_idle,
    )


def active_sets(
    df: DataFrame, layout: ColumnLayout, grid: TimeGrid, id_col: str
) -> DataFrame:
    """Return the sorted integer ``ids`` active at each tick from ``generate_ticks``, or an empty array if none.

    Use ``interval_grid_join`` instead if a tick's array would be too large for one row.
    """
    # Batch ids with the same tick range into small arrays to avoid exploding to one row per id and tick.
    first_tick, last_tick = _tick_range(layout, grid)
    id_chunks = df.groupBy(
        first_tick.alias("_first"),
        last_tick.alias("_last"),
        floor(col(id_col) / _IDS_PER_CHUNK),
    ).agg(collect_list(id_col).alias("ids"))
    ids_by_tick = (
        _explode_ticks(id_chunks, grid, col("_first"), col("_last"))
        .groupBy("tick")
        .agg(sort_array(flatten(collect_list("ids"))).alias("ids"))
    )
    return (
        generate_ticks(df, layout, grid)
        .join(ids_by_tick, "tick", "left")
        .select("tick", _coalesce_empty_array("ids"))
    )


def set_changes(
    df: DataFrame, layout: ColumnLayout, grid: TimeGrid, id_col: str
) -> DataFrame:
    """Return ``n_open`` and the ids that ``entered`` and ``exited`` at each tick from ``generate_ticks``."""
    first_tick, last_tick = _tick_range(layout, grid)
    transition_ticks = array(grid.time_of(first_tick), grid.time_of(last_tick + 1))
    transitions = df.filter(first_tick <= last_tick).select(
        id_col, posexplode(transition_ticks).alias("_exits", "tick")
    )
    transitions = transitions.filter(col("tick") <= grid.time_of(lit(grid.last_tick)))
    changes_by_tick = transitions.groupBy("tick").agg(
        _collect_sorted(when(col("_exits") == 0, col(id_col))).alias("entered"),
        _collect_sorted(when(col("_exits") == 1, col(id_col))).alias("exited"),
    )
    open_counts = active_counts(df, layout, grid, {"n_open": lit(True)})
    return open_counts.join(changes_by_tick, "tick", "left").select(
        "tick",
        "n_open",
        _coalesce_empty_array("entered"),
        _coalesce_empty_array("exited"),
    )


def _tick_range(layout: ColumnLayout, grid: TimeGrid) -> tuple[Column, Column]:
    return grid.first_covered(col(layout.start)), grid.last_sampled(col(layout.end))


def _explode_ticks(
    df: DataFrame, grid: TimeGrid, first_tick: Column, last_tick: Column
) -> DataFrame:
    exploded = df.withColumn(
        "tick",
        explode(
            when(first_tick <= last_tick, sequence(first_tick, last_tick.cast("long")))
        ),
    )
    return exploded.withColumn("tick", grid.time_of(col("tick")))


def _collect_sorted(values: Column) -> Column:
    return sort_array(collect_list(values))


def _coalesce_empty_array(name: str) -> Column:
    return coalesce(col(name), array()).alias(name)
