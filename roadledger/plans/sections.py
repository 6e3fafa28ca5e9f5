"""Metrics per road section: closure periods, downtime and concurrent incidents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    day,
    explode,
    floor,
    greatest,
    last_day,
    least,
    lit,
    sequence,
)

from roadledger.functions.times import (
    SECONDS_PER_DAY,
    exact_seconds_between,
    month_number_to_date,
    month_number,
    timestamp_ntz_lit,
)
from roadledger.operators import overlaps
from roadledger.schema import END, INCIDENT, is_conflict, is_impassable


def closure_episodes(archive: DataFrame, now: datetime) -> DataFrame:
    """Return the continuous periods up to ``now`` during which each section was impassable."""
    closures = archive.filter(is_impassable() & col("seccion").isNotNull()).withColumns(
        {"is_open": col(END).isNull(), END: least(col(END), timestamp_ntz_lit(now))}
    )
    episodes = overlaps.merge_overlaps(
        closures, INCIDENT, ["seccion"], n_incidents=lit(True), n_open=col("is_open")
    )
    return episodes.withColumn("still_open", col("n_open") > 0).drop("n_open")


def monthly_downtime(episodes: DataFrame) -> DataFrame:
    """Sum each section's ``closure_episodes`` by calendar month, in seconds and as a fraction of the month."""
    start = col("episode_start")
    end = col("episode_end")
    month_start, month_end = (
        month_number_to_date(col("month") + offset).cast("timestamp_ntz")
        for offset in (0, 1)
    )
    episode_months = episodes.withColumn(
        "month", explode(sequence(month_number(start), month_number(end)))
    ).withColumn(
        "seconds",
        exact_seconds_between(greatest(start, month_start), least(end, month_end)),
    )
    return (
        episode_months.filter(col("seconds") > 0)
        .groupBy("seccion", month_number_to_date(col("month")).alias("month_start"))
        .agg(
            floor(F.sum("seconds")).cast("long").alias("closed_seconds"),
            count("*").alias("n_episodes"),
        )
        .withColumn(
            "closed_share",
            col("closed_seconds") / (day(last_day("month_start")) * SECONDS_PER_DAY),
        )
    )


def peak_concurrency(archive: DataFrame) -> DataFrame:
    """Return each section's maximum number of concurrent incidents and when it was first reached."""
    return overlaps.peak_concurrency(archive, INCIDENT, ["seccion"]).withColumnRenamed(
        "n_intervals", "n_incidents"
    )


def incidents_during_conflicts(archive: DataFrame) -> DataFrame:
    """For each conflict, count the other incidents on the same section that overlap it in time."""
    section_incidents = archive.filter(col("seccion").isNotNull())
    return overlaps.count_overlaps(
        section_incidents, INCIDENT, ["seccion"], "row_id", is_conflict()
    )
