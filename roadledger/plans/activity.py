"""Point-in-time incident activity: counts by class and the set of open conflicts.

The two published timelines are similar but differ intentionally. The daily counts sample every noon,
exclude both interval endpoints and use the strict ``is_conflict`` predicate. The conflict map samples
every six hours, includes both endpoints and uses the broader ``mentions_conflict`` predicate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    least,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    row_number,
    sequence,
    struct,
    try_element_at,
    unix_date,
)

from roadledger.functions.times import (
    month_number_to_date,
    format_iso,
    month_number,
    timestamp_ntz_lit,
)
from roadledger.operators import timeline
from roadledger.operators.counts import merge_partial_counts
from roadledger.operators.grid import TimeGrid
from roadledger.operators.ordering import number_rows
from roadledger.schema import (
    CLASSES,
    CONFLICT,
    END,
    INCIDENT,
    LOCAL_ZONE,
    POSITION,
    SEEN,
    START,
    class_flags,
    incident_class,
    is_conflict,
    mentions_conflict,
)


def noon_grid(now: datetime) -> TimeGrid:
    """Return a grid with a tick at every noon strictly before ``now``."""
    return TimeGrid(
        step=timedelta(days=1), phase=timedelta(hours=12), now=now, inclusive=False
    )


def six_hour_grid(now: datetime) -> TimeGrid:
    """Return a grid with ticks at 00:00, 06:00, 12:00 and 18:00, up to and including ``now``."""
    return TimeGrid(step=timedelta(hours=6), now=now, inclusive=True)


def tick_date() -> Column:
    """Return the date of ``tick`` as ``fecha``."""
    return col("tick").cast("date").alias("fecha")


def filter_open_incidents(archive: DataFrame) -> DataFrame:
    """Return the incidents that have not ended."""
    return archive.filter(col(END).isNull())


def open_counts(archive: DataFrame) -> DataFrame:
    """Return ``n_open`` per ``clase``, regardless of start time. Classes with no open incidents are omitted."""
    return (
        filter_open_incidents(archive)
        .groupBy(incident_class())
        .agg(F.count("*").alias("n_open"))
    )


def counts_at(archive: DataFrame, as_of: datetime) -> DataFrame:
    """Count the incidents active at ``as_of`` for both classes: since ended, still ongoing, and total."""
    as_of_ts = timestamp_ntz_lit(as_of)
    is_strictly_active = timeline.is_active_at(INCIDENT, as_of_ts, inclusive=False)
    observed_counts = (
        archive.filter(timeline.is_active_at(INCIDENT, as_of_ts, inclusive=True))
        .groupBy(incident_class())
        .agg(
            count_if(is_strictly_active & col(END).isNotNull()).alias("n_ended"),
            count_if(is_strictly_active & col(END).isNull()).alias("n_ongoing"),
            count_if(is_strictly_active).alias("n_strict"),
            F.count("*").alias("n_inclusive"),
        )
    )
    all_classes = archive.sparkSession.tvf.explode(lit(list(CLASSES))).toDF("clase")
    return merge_partial_counts([observed_counts, all_classes], ["clase"])


def daily_counts(archive: DataFrame, now: datetime) -> DataFrame:
    """Count the incidents of each class active at noon, for every ``fecha`` since the earliest start."""
    return timeline.active_counts(
        archive, INCIDENT, noon_grid(now), class_flags()
    ).select(tick_date(), *CLASSES)


def daily_counts_by(archive: DataFrame, group_col: str, now: datetime) -> DataFrame:
    """Return daily counts for each value of ``group_col``, omitting days with no active incidents."""
    counts = timeline.active_counts(
        archive, INCIDENT, noon_grid(now), class_flags(), [group_col], keep_idle=False
    )
    return counts.select(group_col, tick_date(), *CLASSES)


def hourly_counts_by(archive: DataFrame, group_col: str, now: datetime) -> DataFrame:
    """Return ``n_active`` for every hour since the earliest start and every value of ``group_col``."""
    hourly_grid = TimeGrid(step=timedelta(hours=1), now=now, inclusive=False)
    return timeline.active_counts(
        archive, INCIDENT, hourly_grid, {"n_active": lit(True)}, [group_col]
    )


def number_conflicts(archive: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Return the rows that mention conflicts, with ``id`` 1..N. A backdated conflict renumbers all later ones."""
    return number_rows(archive.filter(mentions_conflict()), order, "id")


def conflict_timeline(conflicts: DataFrame, now: datetime) -> DataFrame:
    """Return the ids from ``number_conflicts`` that were ``open`` at each six-hourly ``time``."""
    active_ids = timeline.active_sets(conflicts, INCIDENT, six_hour_grid(now), "id")
    return active_ids.select(
        format_iso(col("tick"), LOCAL_ZONE).alias("time"), col("ids").alias("open")
    )


def conflict_positions(archive: DataFrame, now: datetime) -> DataFrame:
    """Return the conflict timeline in long format: one row per six-hourly ``tick`` and open conflict."""
    conflict_ticks = timeline.interval_grid_join(
        archive.filter(mentions_conflict()), INCIDENT, six_hour_grid(now)
    )
    return conflict_ticks.select("tick", "row_id", *POSITION)


def conflict_set_changes(archive: DataFrame, now: datetime) -> DataFrame:
    """Return the conflict timeline as deltas: the rows that entered and exited at each six-hourly tick."""
    return timeline.set_changes(
        archive.filter(mentions_conflict()), INCIDENT, six_hour_grid(now), "row_id"
    )


def coverage_by_status(archive: DataFrame, now: datetime) -> DataFrame:
    """For each status, evaluate both conflict predicates and count the rows each timeline never samples."""
    counts = archive.groupBy("estado").agg(
        F.count("*").alias("n_rows"),
        count_if(~timeline.is_sampled(INCIDENT, noon_grid(now))).alias(
            "n_missed_daily"
        ),
        count_if(~timeline.is_sampled(INCIDENT, six_hour_grid(now))).alias(
            "n_missed_six_hourly"
        ),
    )
    return counts.select(
        "estado",
        is_conflict().alias("exact_conflict"),
        coalesce(mentions_conflict(), lit(False)).alias("mentions_conflict"),
        "n_rows",
        "n_missed_daily",
        "n_missed_six_hourly",
    )


def daily_revisions(archive: DataFrame, now: datetime) -> DataFrame:
    """Return the dates and classes whose noon count was revised upward by late-arriving incidents."""
    grid = noon_grid(now)
    classified = archive.select(incident_class(), SEEN, START, END)
    final_counts = timeline.active_counts(
        classified, INCIDENT, grid, {"n_final": lit(True)}, ["clase"], keep_idle=False
    )
    # A row is active but unobserved from its start until it ends or is first seen. This interval is usually short.
    unobserved = classified.withColumn("unknown_until", least(END, SEEN))
    late_counts = (
        timeline.interval_grid_join(
            unobserved, replace(INCIDENT, end="unknown_until"), grid
        )
        .groupBy("tick", "clase")
        .agg(F.count("*").alias("n_added_later"), F.max(SEEN).alias("settled_at"))
    )
    n_known = (col("n_final") - col("n_added_later")).alias("n_known")
    return late_counts.join(final_counts, ["tick", "clase"]).select(
        tick_date(), "clase", n_known, "n_final", "n_added_later", "settled_at"
    )


def conflict_waves(daily: DataFrame) -> DataFrame:
    """Find runs of consecutive days in ``daily_counts`` with conflict counts above the mean, and each run's peak."""
    global_window = Window.partitionBy()
    count = col(CONFLICT)
    above_mean_days = daily.withColumn(
        "high",
        count * F.count("*").over(global_window) > F.sum(count).over(global_window),
    ).filter("high")
    waves = above_mean_days.withColumn(
        "wave", unix_date("fecha") - row_number().over(global_window.orderBy("fecha"))
    )
    return (
        waves.groupBy("wave")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            min_by("fecha", struct(-count, "fecha")).alias("peak_day"),
            F.max(count).alias("peak_active"),
            F.sum(count).alias("conflict_days"),
        )
        .drop("wave")
    )


def monthly_flow(archive: DataFrame, last_month: date) -> DataFrame:
    """Count the incidents reported, ended and still open at month end, per month and cause."""
    start_month = month_number(col(START))
    end_month = month_number(col(END))
    cutoff_month = month_number(lit(last_month))
    incidents = archive.filter(
        (start_month <= cutoff_month) & (col(END).isNull() | (col(END) >= col(START)))
    )
    transitions = incidents.select(
        "evento", posexplode(array(start_month, end_month)).alias("ends", "month")
    )
    counts = (
        transitions.filter(col("month") <= cutoff_month)
        .groupBy("evento", "month")
        .agg(
            struct(
                F.sum(1 - col("ends")).alias("reported"), F.sum("ends").alias("ended")
            ).alias("n")
        )
    )
    counts_by_cause = counts.groupBy("evento").agg(
        map_from_entries(collect_list(struct("month", "n"))).alias("months")
    )
    month_spine = counts_by_cause.withColumn(
        "first", incidents.agg(F.min(start_month)).scalar()
    ).withColumn("month", explode(sequence("first", cutoff_month)))
    n_reported, n_ended = (
        coalesce(try_element_at("months", "month")[field], lit(0))
        for field in ("reported", "ended")
    )
    return month_spine.select(
        month_number_to_date(col("month")).alias("month_start"),
        "evento",
        n_reported.alias("n_reported"),
        n_ended.alias("n_ended"),
    ).withColumn(
        "n_backlog",
        F.sum(col("n_reported") - col("n_ended")).over(
            Window.partitionBy("evento").orderBy("month_start")
        ),
    )
