"""Next-day forecasts of the daily series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    lit,
    median,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from roadledger.operators.counts import merge_partial_counts
from roadledger.schema import CLASSES
from roadledger.session import checkpoint

_RECENT_DAYS = 14
_WEIGHT_STEPS = 10
_MOMENTA = [0.0, 0.2, 0.4, 0.6]


def forecast_daily(
    daily_counts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the actual count and one-day-ahead forecast for each class and date from ``first_day`` to ``last_day``.

    A forecast blends yesterday's count, the moving average and the historical median, plus a momentum term
    for the latest change. Each class uses the blend with the lowest absolute error before ``first_day``;
    squared error would be dominated by a few spikes in conflicts.
    """
    forecast_days = daily_counts.sparkSession.tvf.explode(
        sequence(unix_date(lit(first_day)), unix_date(lit(last_day)))
    )
    gap_filled = merge_partial_counts(
        [daily_counts, forecast_days.select(date_from_unix_date("col").alias("fecha"))],
        ["fecha"],
    )
    is_training_day = col("fecha") < lit(first_day)

    class_window = Window.partitionBy("clase")
    date_window = class_window.orderBy("fecha")
    daily_features = checkpoint(
        gap_filled.unpivot("fecha", list(CLASSES), "clase", "n_actual").withColumns(
            {
                "yesterday": lag("n_actual", 1, 0).over(date_window),
                "day_before": lag("n_actual", 2, 0).over(date_window),
                "recent": zeroifnull(
                    avg("n_actual").over(date_window.rowsBetween(-_RECENT_DAYS, -1))
                ),
                "usual": zeroifnull(
                    median(when(is_training_day, col("n_actual"))).over(class_window)
                ),
            }
        )
    )
    best_blends = (
        _with_candidate_blends(daily_features)
        .groupBy("clase", "blend")
        .agg(
            F.sum(
                when(
                    is_training_day, F.abs(_blended_forecast() - col("n_actual"))
                ).cast("decimal(28,6)")
            ).alias("error")
        )
        .groupBy("clase")
        .agg(min_by("blend", struct("error", "blend")).alias("blend"))
    )
    return (
        daily_features.filter(col("fecha").between(lit(first_day), lit(last_day)))
        .join(best_blends, "clase")
        .select("fecha", "clase", "n_actual", _blended_forecast().alias("forecast"))
    )


def _with_candidate_blends(daily_features: DataFrame) -> DataFrame:
    """Expand each row over the grid of blends. The smallest blend, preferred on ties, is the naive (lag-1) forecast."""
    grid = (
        daily_features.withColumn(
            "on_recent", explode(sequence(lit(0), lit(_WEIGHT_STEPS)))
        )
        .withColumn(
            "on_usual", explode(sequence(lit(0), _WEIGHT_STEPS - col("on_recent")))
        )
        .withColumn("momentum", explode(lit(_MOMENTA)))
    )
    weights = (
        (col(f"on_{name}") / _WEIGHT_STEPS).alias(name) for name in ("recent", "usual")
    )
    return grid.select(
        *daily_features.columns, struct(*weights, "momentum").alias("blend")
    )


def _blended_forecast() -> Column:
    yesterday = col("yesterday")
    mean_reversion = sum(
        col(f"blend.{name}") * (col(name) - yesterday) for name in ("recent", "usual")
    )
    return greatest(
        yesterday
        + mean_reversion
        + col("blend.momentum") * (yesterday - col("day_before")),
        lit(0.0),
    )
