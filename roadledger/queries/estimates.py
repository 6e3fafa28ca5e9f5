"""Approximate aggregates and model predictions. These have no SQL equivalent, so tests check error bounds."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from roadledger.models import (
    causes,
    conflict_risk,
    forecast,
    regions,
    repair,
    resolution,
)
from roadledger.plans import activity, estimates
from roadledger.queries.common import (
    LAST_FULL_DAY,
    NOW,
    SEED,
    load_archive_table,
    table,
)
from roadledger.sources.feed import FEED_RECORDS

# Train/test split dates: models are trained on earlier data and evaluated on later data.
TRAINING_CUTOFF = datetime(2024, 1, 1)
RISK_MONTH = date(2024, 2, 1)


def approx_distinct_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct incidents in the feed, per day and overall."""
    return estimates.distinct_incidents(
        FEED_RECORDS.sightings(table(spark, tables, "feed_records"))
    )


def approx_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate resolution time quantiles per month and class using a quantile sketch."""
    return estimates.duration_quantiles(load_archive_table(spark, tables))


def approx_heavy_sections(spark: SparkSession, tables: str) -> DataFrame:
    """Find approximate heavy hitters: road sections that account for at least 1% of the feed."""
    return estimates.heavy_sections(
        FEED_RECORDS.sightings(table(spark, tables, "feed_records"))
    )


def approx_rolling_conflict_sites(spark: SparkSession, tables: str) -> DataFrame:
    """For each day, estimate the number of distinct sites with a new conflict in a rolling 30-day window."""
    return estimates.rolling_conflict_sites(
        load_archive_table(spark, tables), LAST_FULL_DAY
    )


def predict_resolution_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Predict resolution times for recent incidents with a model trained on previously resolved ones."""
    return resolution.predict_resolution_hours(
        load_archive_table(spark, tables), TRAINING_CUTOFF
    )


def infer_missing_cause(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the cause of incidents that lack one, and of recent incidents for evaluation."""
    return causes.infer_missing_cause(
        load_archive_table(spark, tables), TRAINING_CUTOFF
    )


def predict_section_conflict_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each section's probability of a new conflict in the archive's last full month from prior months."""
    return conflict_risk.predict_section_conflict_risk(
        load_archive_table(spark, tables), RISK_MONTH
    )


def cluster_conflict_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster all conflict locations into eight regions around fitted centroids."""
    return regions.cluster_conflicts(load_archive_table(spark, tables), seed=SEED)


def forecast_daily_active(spark: SparkSession, tables: str) -> DataFrame:
    """Return one-day-ahead forecasts and actual daily counts for the last two months of the series."""
    daily_counts_df = activity.daily_counts(load_archive_table(spark, tables), NOW)
    return forecast.forecast_daily(
        daily_counts_df, TRAINING_CUTOFF.date(), LAST_FULL_DAY
    )


def repair_faulty_end_times(spark: SparkSession, tables: str) -> DataFrame:
    """Return rows closed early by a recording fault, with the fault period and an estimated end time."""
    return repair.estimate_ends(load_archive_table(spark, tables))
