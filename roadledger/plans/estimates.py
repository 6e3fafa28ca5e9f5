"""Single-pass approximate aggregations that shuffle only small summaries, regardless of input size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    unix_date,
    xxhash64,
)

from roadledger.functions.times import month_start, whole_seconds_between
from roadledger.plans.durations import filter_resolved
from roadledger.plans.geography import geolocated_conflicts
from roadledger.schema import END, KEY, POSITION, SEEN, START, incident_class

# 2**14 HyperLogLog registers take 8 KB and have a standard error of 0.8%.
_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def distinct_incidents(sightings: DataFrame) -> DataFrame:
    """Count sightings and approximate distinct keys per ``poll_date``, plus a grand total row with a null date."""
    daily_sketches = sightings.groupBy(col(SEEN).cast("date").alias("day")).agg(
        count("*").alias("n"), _hll_sketch(KEY).alias("sketch")
    )
    daily_estimates = daily_sketches.groupBy(col("day").alias("poll_date")).agg(
        *_merge_daily_aggregates("n_sightings", "approx_incidents")
    )
    return daily_estimates.unionByName(
        daily_sketches.agg(*_merge_daily_aggregates("n_sightings", "approx_incidents")),
        allowMissingColumns=True,
    )


def rolling_conflict_sites(
    archive: DataFrame, last_day: date, window_days: int = 30
) -> DataFrame:
    """Count the conflicts that started in each date's trailing window and estimate their distinct positions."""
    day = col("day")
    cutoff_day = unix_date(lit(last_day))
    daily_sketches = (
        geolocated_conflicts(archive)
        .groupBy(unix_date(col(START).cast("date")).alias("day"))
        .agg(count("*").alias("n"), _hll_sketch(POSITION).alias("sketch"))
        .filter(day <= cutoff_day)
    )
    window_sketches = daily_sketches.withColumn(
        "day", explode(sequence(day, least(day + window_days - 1, cutoff_day)))
    )
    date_spine = daily_sketches.agg(F.min(day).alias("day")).select(
        explode(sequence(day, cutoff_day)).alias("day")
    )
    return (
        window_sketches.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(date_from_unix_date(day).alias("fecha"))
        .agg(*_merge_daily_aggregates("n_conflicts", "approx_sites"))
    )


def duration_quantiles(archive: DataFrame) -> DataFrame:
    """Estimate the median, p90 and p99 resolution time in seconds, per start month and class."""
    duration_seconds = whole_seconds_between(col(START), col(END))
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        duration_seconds,
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        filter_resolved(archive)
        .groupBy(month_start(col(START)).alias("month_start"), incident_class())
        .agg(
            count("*").alias("n_closed"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def heavy_sections(sightings: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the sections that account for at least ``min_percent`` percent of all sightings.

    Partial aggregation already reduces each task's rows to one count per section, so a sketch would
    save very little. ``approx_sightings`` is therefore exact despite its name.
    """
    counts = sightings.groupBy("seccion").agg(count("*").alias("approx_sightings"))
    with_total = counts.withColumn(
        "n_total", counts.agg(F.sum("approx_sightings")).scalar()
    )
    return with_total.filter(
        col("approx_sightings") * 100 >= col("n_total") * min_percent
    )


def _hll_sketch(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    return hll_sketch_agg(
        xxhash64(*columns, *(col(name).isNull() for name in columns)), _LOG_REGISTERS
    )


def _merge_daily_aggregates(count_name: str, estimate_name: str) -> list[Column]:
    """Return aggregates that sum the daily counts ``n`` and merge the daily sketches into a distinct count estimate."""
    estimate = hll_sketch_estimate(
        hll_union_agg("sketch", allowDifferentLgConfigK=True)
    )
    return [
        coalesce(F.sum("n"), lit(0)).alias(count_name),
        estimate.alias(estimate_name),
    ]
