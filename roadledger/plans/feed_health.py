"""Data quality checks for the feed: poll delivery, schema drift and reconciliation between capture formats."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    lit,
    struct,
    when,
)

from roadledger.functions.formats import json_field_types
from roadledger.functions.times import to_local_time, whole_seconds_between
from roadledger.operators.keys import union_all
from roadledger.operators.ordering import number_rows
from roadledger.schema import FEED_FIELDS, KEY, LOCAL_ZONE, SEEN
from roadledger.sources.feed import FEED_PAYLOADS, deduplicate_payloads, with_records
from roadledger.sources.popups import MAP_PAGES
from roadledger.sources.sightings import Capture, is_invalid, normalize_texts

POLL_INTERVAL = timedelta(hours=2)


def delivery_report(
    payloads: DataFrame,
    interval: timedelta = POLL_INTERVAL,
    time_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Report each poll's completion time, the polls missed before it, and whether a later poll completed first."""
    polls = payloads.groupBy("poll_ts").agg(
        count_distinct("payload_id").alias("n_payloads"),
        to_local_time(F.max("landed_at"), time_zone).alias("completed_local"),
    )
    poll_ts = col("poll_ts")
    completed_at = col("completed_local")
    # An unpartitioned window is safe here: aggregation leaves one row per poll, or 12 per day.
    latest_first = Window.orderBy(poll_ts.desc())
    gap_seconds = whole_seconds_between(lead(poll_ts).over(latest_first), poll_ts)
    return polls.select(
        "*",
        whole_seconds_between(poll_ts, completed_at).alias("delay_seconds"),
        gap_seconds.alias("gap_seconds"),
        greatest(floor(gap_seconds / interval.total_seconds() + 0.5) - 1, lit(0)).alias(
            "missed_polls"
        ),
        (F.min(completed_at).over(latest_first) < completed_at).alias("late"),
    )


def schema_drift(payloads: DataFrame) -> DataFrame:
    """Count records by poll, top-level field and JSON type, and flag whether each field is expected."""
    parsed_payloads = with_records(deduplicate_payloads(payloads)).filter(
        col("records").isNotNull()
    )
    return (
        parsed_payloads.select(
            "poll_ts", inline(flatten(json_field_types(col("body"))))
        )
        .groupBy("poll_ts", "field", "json_type")
        .agg(count("*").alias("n_records"))
        .withColumn("expected", col("field").isin(*FEED_FIELDS))
    )


def compare_map_with_feed(pages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count matched keys, unmatched keys and value mismatches for each poll accepted in both capture formats."""
    records = union_all(
        {
            "feed": _prepare_for_comparison(FEED_PAYLOADS, payloads),
            "map": _prepare_for_comparison(MAP_PAGES, pages),
        }
    )
    first_record_aggs = (
        F.min(when((col("source") == source) & col("has_record"), col("record"))).alias(
            source
        )
        for source in ("feed", "map")
    )
    records_by_key = records.groupBy("poll_ts", *KEY).agg(
        *first_record_aggs, bool_or("faulty").alias("faulty")
    )

    in_feed = col("feed").isNotNull()
    on_map = col("map").isNotNull()
    status_differs, weather_differs = (
        in_feed & on_map & ~col("feed")[name].eqNullSafe(col("map")[name])
        for name in ("estado", "clima")
    )
    polls = records_by_key.groupBy("poll_ts").agg(
        count_if(in_feed & on_map).alias("n_both"),
        count_if(in_feed & ~on_map).alias("n_feed_only"),
        count_if(on_map & ~in_feed).alias("n_map_only"),
        count_if(status_differs).alias("n_status_differs"),
        count_if(weather_differs).alias("n_weather_differs"),
        (bool_or(in_feed) & bool_or(on_map) & ~bool_or("faulty")).alias(
            "accepted_in_both"
        ),
    )
    return polls.filter("accepted_in_both").drop("accepted_in_both")


def deduplicate_reports(records: DataFrame) -> DataFrame:
    """Return the first row of each distinct report, with its row count ``n_rows``, numbered by ``first_seen``."""
    reports = records.groupBy(*FEED_FIELDS).agg(
        F.min(struct("poll_ts", "record_id")).alias("first"), count("*").alias("n_rows")
    )
    numbered_reports = number_rows(
        reports.select("first.*", "n_rows"), ["poll_ts", "record_id"], "first_seen"
    )
    return numbered_reports.select("record_id", "poll_ts", "first_seen", "n_rows")


def _prepare_for_comparison(
    capture_format: Capture, raw_captures: DataFrame
) -> DataFrame:
    sort_key = array(*capture_format.order).alias("place")
    return normalize_texts(capture_format.decode(raw_captures)).select(
        col(SEEN).alias("poll_ts"),
        *KEY,
        "has_record",
        (col("unreadable") | is_invalid()).alias("faulty"),
        struct(sort_key, "estado", "clima").alias("record"),
    )
