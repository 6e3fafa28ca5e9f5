"""Streaming job queries. Each runs until it has consumed its entire source table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadledger.queries import sql
from roadledger.queries.common import load_csv_records, load_archive_table
from roadledger.queries.feed import (
    FLATTEN_EVENT_SQL,
    GUARD_SNAPSHOT_SQL,
    TYPED_PAYLOADS,
)
from roadledger.queries.jobs import UPSERTED_ARCHIVE, csv_archive_sql
from roadledger.session import scratch_folder
from roadledger.sources.feed import FEED_PAYLOADS, FEED_RECORDS
from roadledger.sources.tables import stream_table, get_table_path
from roadledger.streaming import archive, sightings
from roadledger.streaming.batches import StreamRun

# The range of six-hour ticks covered by the decoded polls, and the first noon after that range.
FIRST_NEW_TICK = datetime(2024, 3, 1, 6)
LAST_NEW_TICK = datetime(2024, 3, 21)
AFTER_RECORDS = datetime(2024, 3, 21, 12)


def _prepare_stream(
    spark: SparkSession, tables: str, name: str
) -> tuple[DataFrame, StreamRun]:
    scratch_dir = scratch_folder(spark, "stream")
    return stream_table(spark, get_table_path(tables, name), name), StreamRun(
        f"{scratch_dir}/output", f"{scratch_dir}/progress"
    )


def stream_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Update the CSV archive as JSON polls arrive, quarantining rejected and late-arriving polls."""
    version = archive.reconcile(
        load_csv_records(spark, tables),
        FEED_PAYLOADS,
        *_prepare_stream(spark, tables, "feed_payloads"),
    )
    return archive.read_reconciled(version)


STREAM_RECONCILE_SQL = csv_archive_sql(
    f"""
    WITH arrivals AS (
        SELECT poll_ts, max(landed_at) AS arrived FROM feed_payloads JOIN ({GUARD_SNAPSHOT_SQL}) USING (poll_ts)
        WHERE verdict = 'accepted' GROUP BY poll_ts)
    FROM ({TYPED_PAYLOADS}) WHERE fecha_consulta IN (
        SELECT poll_ts FROM arrivals p
        WHERE NOT EXISTS (FROM arrivals q WHERE q.poll_ts > p.poll_ts AND q.arrived < p.arrived))""",
    "payload_id, pos",
)


def stream_open_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count open incidents by class after each poll in the stream."""
    version = archive.open_counts(
        load_archive_table(spark, tables),
        FEED_RECORDS,
        *_prepare_stream(spark, tables, "feed_records"),
    )
    return version.read("open_counts")


STREAM_OPEN_COUNTS_SQL = f"""
    WITH polls AS (
        SELECT poll_ts FROM feed_records LEFT JOIN ({FLATTEN_EVENT_SQL}) USING (record_id)
        GROUP BY poll_ts HAVING count(fecha_consulta) = count(*))
    SELECT poll_ts, {sql.CLASS} AS clase, count(*) AS n_open
    FROM polls JOIN ({UPSERTED_ARCHIVE}) ON poll_ts < {sql.END_OR_NEVER}
        AND poll_ts >= if(action = 'inserted', fecha_consulta, TIMESTAMP '-infinity')
    WHERE action IS NOT NULL OR fecha_fin IS NULL GROUP BY ALL"""


def stream_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Update the daily series from the stream, correcting past days for backdated incidents."""
    stream_df, config = _prepare_stream(spark, tables, "feed_records")
    return archive.daily_summary(
        load_archive_table(spark, tables),
        FEED_RECORDS,
        stream_df,
        config,
        AFTER_RECORDS,
    ).read("daily")


STREAM_DAILY_SUMMARY_SQL = sql.daily_series(
    UPSERTED_ARCHIVE, f"TIMESTAMP '{AFTER_RECORDS}'"
)


def stream_conflict_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Extend the six-hourly timeline of open conflicts as polls arrive."""
    archive_df, (stream_df, config) = load_archive_table(
        spark, tables
    ), _prepare_stream(spark, tables, "feed_records")
    return archive.conflict_timeline(
        archive_df, FEED_RECORDS, stream_df, config, FIRST_NEW_TICK, LAST_NEW_TICK
    ).read("timeline")


STREAM_CONFLICT_TIMELINE_SQL = f"""
    SELECT tick, {sql.KEYS}, count(*) AS n_rows
    FROM generate_series(TIMESTAMP '{FIRST_NEW_TICK}', TIMESTAMP '{LAST_NEW_TICK}', INTERVAL 6 HOUR) ticks(tick)
    JOIN ({UPSERTED_ARCHIVE}) ON {sql.is_active_at("tick", inclusive=True)}
    WHERE {sql.MENTIONS_CONFLICT} GROUP BY ALL"""


def stream_ingest_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Decode streaming payloads into typed sightings exactly once, quarantining invalid input."""
    return sightings.ingest_payloads(
        *_prepare_stream(spark, tables, "feed_payloads")
    ).read("sightings")


STREAM_INGEST_PAYLOADS_SQL = (
    f"SELECT * EXCLUDE (reasons) FROM ({TYPED_PAYLOADS}) WHERE len(reasons) = 0"
)


def stream_new_conflict_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Emit one alert for each conflict that is not already in the archive."""
    stream_df, config = _prepare_stream(spark, tables, "feed_records")
    return sightings.new_conflict_alerts(
        load_archive_table(spark, tables), FEED_RECORDS, stream_df, config
    ).read("alerts")


STREAM_NEW_CONFLICT_ALERTS_SQL = f"""
    SELECT {sql.KEYS} FROM ({FLATTEN_EVENT_SQL}) WHERE {sql.IS_CONFLICT}
    EXCEPT SELECT {sql.KEYS} FROM incident_archive"""


def stream_section_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Count incidents and conflicts per road section in six-hour tumbling windows."""
    return sightings.section_activity(
        FEED_RECORDS, *_prepare_stream(spark, tables, "feed_records")
    ).read("activity")


STREAM_SECTION_ACTIVITY_SQL = f"""
    SELECT time_bucket(INTERVAL 6 HOUR, fecha_consulta) AS period_start, seccion, count(*) AS n_sightings,
           count(DISTINCT ({sql.KEYS})) AS n_incidents,
           count(DISTINCT ({sql.KEYS})) FILTER (WHERE {sql.IS_CONFLICT}) AS n_conflicts
    FROM ({FLATTEN_EVENT_SQL}) GROUP BY ALL"""


def stream_latest_incident_state(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest reported status of each incident, which the archive does not track."""
    version = sightings.latest_incident_state(
        FEED_RECORDS, *_prepare_stream(spark, tables, "feed_records")
    )
    return version.read("state").drop("precedence")


STREAM_LATEST_INCIDENT_STATE_SQL = f"""
    SELECT {sql.KEYS}, min(fecha_consulta) AS first_seen, max(fecha_consulta) AS last_seen, count(*) AS n_sightings,
           {sql.expand_template("first(@ ORDER BY fecha_consulta DESC, record_id) AS @", sightings.LATEST_COLUMNS)}
    FROM ({FLATTEN_EVENT_SQL}) GROUP BY {sql.KEYS}"""
