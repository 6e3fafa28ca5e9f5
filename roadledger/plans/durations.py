"""Incident duration statistics and detection of overdue incidents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    product,
    row_number,
)

from roadledger.functions.times import (
    SECONDS_PER_HOUR,
    hours_between,
    timestamp_ntz_lit,
    whole_seconds_between,
)
from roadledger.operators.keys import join_on_key
from roadledger.operators.quantiles import (
    discrete_quantile,
    cumulative_distribution,
    interpolated_quantile,
)
from roadledger.schema import END, START, incident_class


def filter_resolved(archive: DataFrame) -> DataFrame:
    """Return the rows with a non-null start and an end at or after it."""
    return archive.filter(col(END) >= col(START))


def resolution_stats(archive: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the count of resolved incidents per group and their mean, median, p90 and max duration in hours."""
    distribution = cumulative_distribution(
        filter_resolved(archive), by, hours_between(col(START), col(END)), block_width=1
    )
    return distribution.groupBy(*by).agg(
        F.sum("n").alias("n_closed"),
        (F.sum(col("value") * col("n")) / F.sum("n")).alias("mean_hours"),
        interpolated_quantile(0.5).alias("median_hours"),
        interpolated_quantile(0.9).alias("p90_hours"),
        F.max("value").alias("max_hours"),
    )


def longest_incidents(archive: DataFrame, now: datetime, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` longest incidents per cause. Open incidents are measured up to ``now``."""
    durations = archive.withColumn(
        "duration_seconds", whole_seconds_between(col(START), _coalesce_end(now))
    )
    # Spark applies the rank limit in each task before the shuffle, so a dominant cause does not create skew.
    rank_window = Window.partitionBy("evento").orderBy(
        desc("duration_seconds"), "row_id"
    )
    ranked = durations.filter(col("duration_seconds") >= 0).withColumn(
        "duration_rank", row_number().over(rank_window)
    )
    return ranked.filter(col("duration_rank") <= top_n).select(
        "evento",
        "duration_rank",
        "row_id",
        "seccion",
        "duration_seconds",
        col(END).isNull().alias("still_open"),
    )


def overdue_incidents(
    archive: DataFrame, now: datetime, quantile: float = 0.9
) -> DataFrame:
    """Return the open incidents whose age exceeds the given ``quantile`` of resolution times for their cause."""
    distribution = cumulative_distribution(
        filter_resolved(archive),
        ["evento"],
        whole_seconds_between(col(START), col(END)),
        SECONDS_PER_HOUR,
    )
    thresholds = distribution.groupBy("evento").agg(
        discrete_quantile(quantile).alias("limit_seconds")
    )
    ages = archive.filter(col(END).isNull()).select(
        "row_id",
        "evento",
        "seccion",
        whole_seconds_between(col(START), timestamp_ntz_lit(now)).alias("age_seconds"),
    )
    return join_on_key(ages, thresholds, ["evento"]).filter(
        col("age_seconds") > col("limit_seconds")
    )


def survival_curve(archive: DataFrame, now: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the fraction still unresolved, per class and elapsed hours."""
    elapsed = ceil(hours_between(col(START), _coalesce_end(now))).alias("elapsed_hours")
    counts = (
        archive.filter(_coalesce_end(now) >= col(START))
        .groupBy(incident_class(), elapsed)
        .agg(
            count(END).alias("n_resolved"),
            count_if(col(END).isNull()).alias("n_censored"),
        )
    )
    # Each window partition has at most one row per hour of the longest incident.
    class_window = Window.partitionBy("clase")
    at_risk = F.sum(col("n_resolved") + col("n_censored")).over(
        class_window.orderBy(desc("elapsed_hours"))
    )
    survival = product(1 - col("n_resolved") / col("n_at_risk")).over(
        class_window.orderBy("elapsed_hours")
    )
    return counts.withColumn("n_at_risk", at_risk).select(
        "clase",
        "elapsed_hours",
        "n_at_risk",
        "n_resolved",
        "n_censored",
        survival.alias("survival"),
    )


def _coalesce_end(now: datetime) -> Column:
    return coalesce(col(END), timestamp_ntz_lit(now))
