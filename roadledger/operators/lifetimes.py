"""Derive lifetimes from full snapshots: a new key opens a row, and the first poll without the key closes it.

A row keeps the values it was first seen with, and a closed row never reopens. Any number of polls is
applied in one pass, with the same result as applying them sequentially. Per-key state holds at most one
entry per poll, so it grows with the time span covered rather than with the row count.

A snapshot or replay that is joined to an archive is read more than once, and should be checkpointed.
Its keys are broadcast when they are few, to avoid shuffling the archive for a small change. Callers
that know an upper bound on the key count can pass it as ``n_keys`` to skip the count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from roadledger.functions.times import timestamp_ntz_lit
from roadledger.operators.dealing import window_per_key
from roadledger.operators.hints import broadcast_if_small
from roadledger.operators.keys import first_per_key, join_on_key
from roadledger.operators.layout import ColumnLayout


@dataclass(frozen=True)
class Polls:
    """The polls treated as full snapshots. Other polls neither open nor close rows."""

    table: DataFrame
    first: datetime | None
    last: datetime | None

    @classmethod
    def of(cls, times: DataFrame) -> Polls:
        """Build from a single column of distinct timestamps. At about a dozen per day, they are safe to collect."""
        return cls.listed(
            times.sparkSession, [time for (time,) in times.dropna().collect()]
        )

    @classmethod
    def listed(cls, spark: SparkSession, times: Sequence[datetime]) -> Polls:
        """Build from distinct timestamps. ``table`` has the columns ``poll_ts``, ``poll_no`` and ``next_poll``."""
        times = sorted(times)
        columns = {
            "poll_ts": pa.array(times, pa.timestamp("us")),
            "poll_no": pa.array(range(1, len(times) + 1), pa.int32()),
            "next_poll": pa.array([*times, None][1:], pa.timestamp("us")),
        }
        table = spark.createDataFrame(
            pa.table(columns),
            "poll_ts timestamp_ntz, poll_no int, next_poll timestamp_ntz",
        )
        return cls(
            broadcast_if_small(table, len(times)),
            min(times, default=None),
            max(times, default=None),
        )

    def attach(self, observations: DataFrame, layout: ColumnLayout) -> DataFrame:
        """Filter observations to these polls and add ``poll_no`` and ``next_poll``."""
        # The range filter is pushed down to the scan, which the join alone would not be.
        in_range = observations.filter(
            col(layout.seen).between(
                timestamp_ntz_lit(self.first), timestamp_ntz_lit(self.last)
            )
        )
        return in_range.join(
            self.table.withColumnRenamed("poll_ts", layout.seen), layout.seen
        )


def match_persisting(
    archive: DataFrame,
    snapshot: DataFrame,
    layout: ColumnLayout,
    poll_ts: datetime | None,
) -> DataFrame:
    """Return the archive rows whose key is in the snapshot, or all rows if ``poll_ts`` is None (no poll)."""
    return archive if poll_ts is None else semi_join_snapshot(archive, snapshot, layout)


def match_expired(
    archive: DataFrame,
    snapshot: DataFrame,
    layout: ColumnLayout,
    poll_ts: datetime | None,
) -> DataFrame:
    """Return the archive rows, open or closed, whose key is not in the snapshot. Empty if there was no poll."""
    if poll_ts is None:
        return archive.limit(0)
    return join_on_key(
        archive,
        broadcast_if_small(snapshot.select(*layout.key)),
        layout.key,
        "left_anti",
    )


def match_new(
    archive: DataFrame,
    snapshot: DataFrame,
    layout: ColumnLayout,
    n_keys: int | None = None,
) -> DataFrame:
    """Return the snapshot rows whose key is not in the archive. The snapshot must have one row per key."""
    n_keys = snapshot.count() if n_keys is None else n_keys
    existing_keys = semi_join_snapshot(
        archive.select(*layout.key), snapshot, layout, n_keys
    ).distinct()
    return join_on_key(
        snapshot, broadcast_if_small(existing_keys, n_keys), layout.key, "left_anti"
    )


def semi_join_snapshot(
    df: DataFrame, snapshot: DataFrame, layout: ColumnLayout, n_keys: int | None = None
) -> DataFrame:
    """Return the rows whose key is in the snapshot."""
    return join_on_key(
        df,
        broadcast_if_small(snapshot.select(*layout.key), n_keys),
        layout.key,
        "left_semi",
    )


def close_expired(
    expired: DataFrame, layout: ColumnLayout, end_ts: Column
) -> DataFrame:
    """Set the end time of open rows to ``end_ts``. Existing end times are never overwritten."""
    return expired.withColumn(layout.end, coalesce(col(layout.end), end_ts))


def reconcile(
    archive: DataFrame,
    snapshot: DataFrame,
    layout: ColumnLayout,
    poll_ts: datetime | None,
) -> DataFrame:
    """Merge one snapshot with unique keys into the archive, adding ``outcome`` and ``closed_now``.

    ``outcome`` is persisting, expired or new. A ``poll_ts`` of None means there was no poll, in which
    case every row persists.
    """
    snapshot_keys = broadcast_if_small(
        snapshot.select(*layout.key, lit(True).alias("_shown"))
    )
    joined = join_on_key(archive, snapshot_keys, layout.key, "left")
    is_expired = col("_shown").isNull() & lit(poll_ts is not None)
    labelled = joined.withColumns(
        {
            "outcome": when(is_expired, "expired").otherwise("persisting"),
            "closed_now": is_expired & col(layout.end).isNull(),
        }
    )
    existing_rows = close_expired(
        labelled, layout, when(is_expired, timestamp_ntz_lit(poll_ts))
    ).drop("_shown")
    new_rows = match_new(archive, snapshot, layout).withColumns(
        {"outcome": lit("new"), "closed_now": lit(False)}
    )
    return existing_rows.unionByName(new_rows, allowMissingColumns=True)


def replay(
    observations: DataFrame, polls: Polls, layout: ColumnLayout, order_by: Sequence[str]
) -> DataFrame:
    """Return the first observation of each key, closed at the first later poll that lacks the key."""
    # The end time is the earliest poll that follows an observation of the key but does not contain the key.
    end_ts = array_min(array_except(collect_set("next_poll"), collect_set(layout.seen)))
    first_rows = first_per_key(
        polls.attach(observations, layout),
        layout.key,
        [layout.seen, *order_by],
        _gone=end_ts,
    )
    return first_rows.withColumn(layout.end, col("_gone")).drop(
        "_gone", "poll_no", "next_poll", *order_by
    )


def close_missing_rows(
    open_rows: DataFrame,
    replayed: DataFrame,
    polls: Polls,
    layout: ColumnLayout,
    n_keys: int | None = None,
) -> DataFrame:
    """Close each previously open row at the first poll that lacks its key, if there is one."""
    first_poll = timestamp_ntz_lit(polls.first)
    first_poll_keys = replayed.filter(col(layout.seen) == first_poll).select(
        *layout.key, lit(True).alias("_shown"), col(layout.end).alias("_gone")
    )
    joined = join_on_key(
        open_rows, broadcast_if_small(first_poll_keys, n_keys), layout.key, "left"
    )
    updated = close_expired(
        joined, layout, when(col("_shown"), col("_gone")).otherwise(first_poll)
    )
    return updated.drop("_shown", "_gone")


def apply_replayed(
    archive: DataFrame, replayed: DataFrame, polls: Polls, layout: ColumnLayout
) -> DataFrame:
    """Merge the output of ``replay`` into the archive. Archive-only columns are null in new rows."""
    is_open = col(layout.end).isNull()
    n_keys = replayed.count()
    updated_rows = close_missing_rows(
        archive.filter(is_open), replayed, polls, layout, n_keys
    )
    new_rows = match_new(archive, replayed, layout, n_keys)
    return (
        archive.filter(~is_open)
        .unionByName(updated_rows)
        .unionByName(new_rows, allowMissingColumns=True)
    )


def as_of(archive: DataFrame, layout: ColumnLayout, as_of_ts: datetime) -> DataFrame:
    """Return the archive as of ``as_of_ts``, excluding rows and end times recorded by later polls."""
    cutoff = timestamp_ntz_lit(as_of_ts)
    end = col(layout.end)
    return archive.filter(col(layout.seen) <= cutoff).withColumn(
        layout.end, when(end <= cutoff, end)
    )


def presence_runs(
    observations: DataFrame, polls: Polls, layout: ColumnLayout
) -> DataFrame:
    """Return each maximal run of consecutive polls that contain a key, numbered per key by ``run_no``."""
    poll_numbers = col("numbers")
    run_starts = F.filter(
        poll_numbers,
        lambda poll_no, i: ~get(poll_numbers, i - 1).eqNullSafe(poll_no - 1),
    )
    run_ends = F.filter(
        poll_numbers,
        lambda poll_no, i: ~get(poll_numbers, i + 1).eqNullSafe(poll_no + 1),
    )
    runs = (
        polls.attach(observations, layout)
        .groupBy(*layout.key)
        .agg(sort_array(collect_set("poll_no")).alias("numbers"))
        .select(
            *layout.key,
            posexplode(
                arrays_zip(run_starts.alias("first_no"), run_ends.alias("last_no"))
            ),
        )
        .select(*layout.key, (col("pos") + 1).alias("run_no"), "col.*")
    )
    first_polls = polls.table.selectExpr("poll_no AS first_no", "poll_ts AS first_poll")
    last_polls = polls.table.selectExpr(
        "poll_no AS last_no", "poll_ts AS last_poll", "next_poll AS ended_at"
    )
    n_polls = (col("last_no") - col("first_no") + 1).cast("long").alias("n_polls")
    return (
        runs.join(first_polls, "first_no")
        .join(last_polls, "last_no")
        .select(*layout.key, "run_no", "first_poll", "last_poll", n_polls, "ended_at")
    )


def change_log(
    snapshot_rows: DataFrame,
    polls: Polls,
    layout: ColumnLayout,
    extra_cols: Sequence[str],
) -> DataFrame:
    """Return the keys that appeared, vanished or returned at each ``poll_ts``, passing through ``extra_cols``."""
    ordered_window = Window.partitionBy(*layout.key).orderBy("poll_no")
    prev_poll_no = lag("poll_no").over(ordered_window)
    next_poll_no = lead("poll_no").over(ordered_window)
    flagged = polls.attach(snapshot_rows, layout).withColumns(
        {
            "_arrival": when(prev_poll_no.isNull(), "appeared").when(
                prev_poll_no < col("poll_no") - 1, "returned"
            ),
            "_departure": when(
                ~next_poll_no.eqNullSafe(col("poll_no") + 1), "vanished"
            ),
        }
    )
    events = array(
        struct(col(layout.seen).alias("poll_ts"), col("_arrival").alias("change")),
        struct(col("next_poll").alias("poll_ts"), col("_departure").alias("change")),
    )
    changes = flagged.select(*layout.key, *extra_cols, inline(events)).dropna(
        subset=["poll_ts", "change"]
    )
    return changes.select("poll_ts", *layout.key, "change", *extra_cols)


def versions(
    snapshot_rows: DataFrame, layout: ColumnLayout, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per run of a key's observations with unchanged ``tracked_cols``."""
    key_window = window_per_key(snapshot_rows, layout.key)
    ordered_window = key_window.orderBy(layout.seen)
    tracked_values = struct(*tracked_cols)
    version_starts = snapshot_rows.withColumns(
        {
            "_changed": ~tracked_values.eqNullSafe(
                lag(tracked_values).over(ordered_window)
            ),
            "_remaining": count("*").over(key_window)
            - row_number().over(ordered_window)
            + 1,
        }
    ).filter("_changed")
    return version_starts.select(
        *layout.key,
        row_number().over(ordered_window).alias("version_no"),
        col(layout.seen).alias("valid_from"),
        lead(layout.seen).over(ordered_window).alias("valid_to"),
        (col("_remaining") - lead("_remaining", default=0).over(ordered_window)).alias(
            "n_polls"
        ),
        *tracked_cols,
    )
