"""Streams that incrementally update the archive, or one of its summaries, as polls arrive.

The first batch copies the data that the stream needs from the base archive; later batches do not reread it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, posexplode, when

from roadledger.functions.times import EPOCH, format_date, timestamp_ntz_lit
from roadledger.jobs.csv_archive import load_valid_rows
from roadledger.operators import timeline
from roadledger.operators.counts import merge_partial_counts
from roadledger.plans.activity import noon_grid, six_hour_grid, tick_date
from roadledger.schema import (
    ARCHIVE_COLUMNS,
    CLASSES,
    END,
    INCIDENT,
    KEY,
    SEEN,
    START,
    TEXT_COLUMNS,
    class_flags,
    incident_class,
    mentions_conflict,
)
from roadledger.session import run_concurrently
from roadledger.sources.history import dated_partition, imported_partition
from roadledger.sources.sightings import FLAGS, Capture, rejected_polls
from roadledger.sources.store import (
    PendingVersion,
    Version,
    partitions_in,
    every_partition,
    partitions_since,
    get_partition_names,
)
from roadledger.sources.summaries import write_counts_json
from roadledger.sources.tables import repartition_for_parsing
from roadledger.streaming.batches import StreamRun
from roadledger.streaming.ledger import (
    BatchChanges,
    read_current_archive,
    apply_polls,
    ingest_batch,
)

_SUMMARY_COLUMNS = (SEEN, END, *KEY, "estado")


def reconcile(
    seed_df: DataFrame, capture: Capture, stream: DataFrame, run: StreamRun
) -> Version:
    """Incrementally update the archive, starting from the CSV records in ``seed_df``.

    Rejected polls, and those that arrive out of order, are listed in ``polls_set_aside``.
    """

    def process_batch(pending: PendingVersion, batch_df: DataFrame) -> None:
        def initialize_base() -> None:
            if "base" not in pending:
                valid_df = load_valid_rows(pending, seed_df).withColumnRenamed(
                    "line_no", "row_id"
                )
                pending.write("base", valid_df, imported_partition())

        decoded_df = capture.decode(repartition_for_parsing(batch_df, capture.table))
        run_concurrently(
            pending.spark,
            initialize_base,
            lambda: ingest_batch(pending, capture, decoded_df, set_aside_late=True),
        )
        run_concurrently(
            pending.spark,
            lambda: apply_polls(pending, "base", capture),
            lambda: pending.write(
                "polls_set_aside", rejected_polls(pending.read("polls"))
            ),
        )

    return run.process(stream, process_batch)


def read_reconciled(version: Version) -> DataFrame:
    """Read the archive from a version written by ``reconcile``, filling null text with empty strings."""
    return (
        read_current_archive(version)
        .select(*ARCHIVE_COLUMNS)
        .fillna("", subset=TEXT_COLUMNS)
    )


def open_counts(
    base: DataFrame, capture: Capture, stream: DataFrame, run: StreamRun
) -> Version:
    """Maintain ``open_counts`` by class for each accepted poll, and export the latest counts as JSON to ``now``."""

    def publish(pending: PendingVersion, changes: BatchChanges) -> None:
        opened_at = when(col("from_base"), timestamp_ntz_lit(datetime.min)).otherwise(
            col(SEEN)
        )
        events_df = changes.after.select(
            incident_class(), posexplode(array(opened_at, END)).alias("ends", "poll_ts")
        )
        deltas_df = events_df.dropna().select(
            "clase", "poll_ts", (1 - 2 * col("ends")).alias("change")
        )
        polls_df = changes.polls.table.select(
            explode(lit(list(CLASSES))).alias("clase"),
            "poll_ts",
            lit(1).alias("polled"),
        )
        counts_df = (
            merge_partial_counts([deltas_df, polls_df], ["clase", "poll_ts"])
            .withColumn(
                "n_open",
                F.sum("change").over(Window.partitionBy("clase").orderBy("poll_ts")),
            )
            .filter((col("polled") > 0) & (col("n_open") > 0))
            .select("poll_ts", "clase", "n_open")
        )
        if "open_counts" in pending:
            counts_df = counts_df.union(
                pending.read("open_counts").filter(
                    col("poll_ts") < timestamp_ntz_lit(changes.since)
                )
            )
        written_df = pending.write("open_counts", counts_df)
        write_counts_json(
            written_df.filter(col("poll_ts") == timestamp_ntz_lit(changes.latest_poll)),
            pending.export("now"),
        )

    return _run_summary_stream(base, capture, stream, run, publish)


def daily_summary(
    base: DataFrame,
    capture: Capture,
    stream: DataFrame,
    run: StreamRun,
    now: datetime | None = None,
) -> Version:
    """Maintain the ``daily`` series up to ``now``, or up to the latest poll, correcting past days as needed.

    ``count_changes`` stores the count deltas contributed by each incident partition, so a batch only
    recomputes the partitions that it rewrote.
    """

    def publish(pending: PendingVersion, changes: BatchChanges) -> None:
        grid = noon_grid(now or changes.latest_poll or EPOCH)
        incidents_df = changes.after.select(
            *_SUMMARY_COLUMNS, dated_partition(col(END)).alias("ended")
        )
        if "count_changes" not in pending:
            incidents_df = incidents_df.union(
                base.filter(col(END).isNotNull()).select(*_SUMMARY_COLUMNS, lit(""))
            )
        deltas_df = timeline.count_changes(
            incidents_df, INCIDENT, grid, class_flags(), ["ended"], since=col(START)
        )
        if "count_changes" in pending:
            deltas_df = deltas_df.union(
                pending.read("count_changes").filter(
                    col("ended") < changes.since.date().isoformat()
                )
            )
        totals_df = merge_partial_counts(
            [pending.write("count_changes", deltas_df).drop("ended")], ["tick_no"]
        )
        _upsert_days(
            pending,
            timeline.accumulate_changes(totals_df, grid, CLASSES).select(
                tick_date(), *CLASSES
            ),
        )

    return _run_summary_stream(base, capture, stream, run, publish)


def conflict_timeline(
    base: DataFrame,
    capture: Capture,
    stream: DataFrame,
    run: StreamRun,
    first_tick: datetime,
    now: datetime | None = None,
) -> Version:
    """Maintain the ``timeline`` of open conflicts from ``first_tick`` up to ``now``, or up to the latest poll.

    Conflicts are identified by key, since a backdated one would shift positional ids.
    """

    def publish(pending: PendingVersion, changes: BatchChanges) -> None:
        horizon = now or changes.latest_poll or EPOCH
        recompute_from = first_tick
        if "timeline" in pending:
            is_replayed = ~col("from_base") & (
                col(SEEN) >= timestamp_ntz_lit(changes.since)
            )
            added_or_removed_df = changes.before.unionByName(changes.after).filter(
                mentions_conflict() & is_replayed
            )
            (earliest_start,) = added_or_removed_df.agg(F.min(START)).first()
            earliest_affected = min(
                changes.since,
                earliest_start or datetime.max,
                horizon,
                pending.noted_time("horizon"),
            )
            recompute_from = max(
                first_tick, datetime.combine(earliest_affected.date(), time.min)
            )
        else:
            ended_df = base.filter(
                mentions_conflict() & (col(END) >= timestamp_ntz_lit(first_tick))
            )
            pending.write(
                "ended_conflicts",
                ended_df.select(*_SUMMARY_COLUMNS),
                format_date(col(END)),
            )

        affected_partitions = partitions_since(recompute_from.date())
        conflicts_df = (
            pending.read("followed", affected_partitions)
            .select(*_SUMMARY_COLUMNS)
            .union(pending.read("ended_conflicts", affected_partitions))
            .filter(mentions_conflict())
        )
        conflict_ticks_df = timeline.interval_grid_join(
            conflicts_df, INCIDENT, six_hour_grid(horizon), since=recompute_from
        )
        counts_df = conflict_ticks_df.groupBy("tick", *KEY).agg(
            count("*").alias("n_rows")
        )
        pending.write(
            "timeline", counts_df, format_date(col("tick")), affected_partitions
        )
        pending.note_time("horizon", horizon)

    return _run_summary_stream(base, capture, stream, run, publish)


def _run_summary_stream(
    base: DataFrame,
    capture: Capture,
    stream: DataFrame,
    run: StreamRun,
    publish: Callable[[PendingVersion, BatchChanges], None],
) -> Version:
    """Process the polls with only the columns that summaries need, and call ``publish`` after each batch."""

    def process_batch(pending: PendingVersion, batch_df: DataFrame) -> None:
        def initialize_base() -> None:
            if "base_summary" not in pending:
                pending.write(
                    "base_summary", base.select(*_SUMMARY_COLUMNS), imported_partition()
                )

        run_concurrently(
            pending.spark,
            initialize_base,
            lambda: ingest_batch(pending, capture, batch_df),
        )
        publish(pending, apply_polls(pending, "base_summary", capture))

    return run.process(
        capture.decode(stream).select(
            *capture.order, "landed_at", *FLAGS, *_SUMMARY_COLUMNS
        ),
        process_batch,
    )


def _upsert_days(pending: PendingVersion, daily_df: DataFrame) -> None:
    """Overwrite the year partitions of ``daily`` in which a date was inserted, updated or deleted."""
    year = F.year("fecha")
    affected_partitions = every_partition
    if "daily" in pending:
        diff_df = (
            pending.read_with("daily", daily_df)
            .groupBy(*daily_df.columns)
            .count()
            .filter(col("count") == 1)
        )
        years = get_partition_names(diff_df, year)
        daily_df = daily_df.filter(year.cast("string").isin(years))
        affected_partitions = partitions_in(years)
    pending.write("daily", daily_df, year, affected_partitions)
