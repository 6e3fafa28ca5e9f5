"""Batch job queries. Each runs a job against a new output location and returns the result."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadledger.jobs import archive_table, csv_archive, summaries
from roadledger.plans import activity
from roadledger.queries import sql
from roadledger.queries.activity import DAILY_ACTIVE_COUNTS_SQL
from roadledger.queries.archive import GOOD_LINES, SEQUENTIAL_ID_SQL
from roadledger.queries.common import (
    NOW,
    load_csv_records,
    create_scratch_store,
    load_archive_table,
    table,
)
from roadledger.queries.feed import ACCEPTED_PAYLOAD_RECORDS, BUILD_SNAPSHOTS_SQL
from roadledger.queries.popups import JOB_POPUP_SNAPSHOT_SQL
from roadledger.schema import END, POSITION, START, TEXT_COLUMNS
from roadledger.session import scratch_folder
from roadledger.sources import archive_csv
from roadledger.sources import summaries as summary_files
from roadledger.sources.feed import FEED_PAYLOADS, FEED_RECORDS
from roadledger.sources.popups import MAP_PAGES
from roadledger.sources.sightings import Capture
from roadledger.sources.store import Version

# The first midnight after the last landed payload.
AFTER_PAYLOADS = datetime(2024, 3, 6)


def _run_archive_job(
    job: Callable[..., Version], capture: Capture, spark: SparkSession, tables: str
) -> DataFrame:
    version = job(
        load_csv_records(spark, tables),
        capture,
        table(spark, tables, capture.table),
        create_scratch_store(spark, "archive"),
    )
    return csv_archive.read_archive(version)


def _load_numbered_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    archive_df = load_archive_table(spark, tables).select(
        "row_id", "estado", "seccion", START, END, *POSITION
    )
    return activity.number_conflicts(
        archive_df, archive_csv.published_order(["row_id"])
    )


def csv_archive_sql(sightings_sql: str, order: str) -> str:
    """Build SQL that applies all non-empty polls to the CSV archive, replacing null text with empty strings."""
    coalesced_columns = sql.expand_template("coalesce(@, '') AS @", TEXT_COLUMNS)
    return f"""
        SELECT * EXCLUDE (row_id, action) REPLACE ({coalesced_columns}) FROM ({sql.apply_polls(GOOD_LINES, sightings_sql, order)})"""


def _timeline_sql(conflicts_sql: str) -> str:
    return f"SELECT strftime(tick, '%Y-%m-%dT%H:%M:%S-04:00') AS time, ids AS open FROM ({sql.open_sets(conflicts_sql)})"


def job_update_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Apply only the earliest accepted poll to the CSV archive and write a new archive version."""
    return _run_archive_job(csv_archive.update_archive, FEED_PAYLOADS, spark, tables)


JOB_UPDATE_ARCHIVE_SQL = csv_archive_sql(
    f"FROM ({ACCEPTED_PAYLOAD_RECORDS}) QUALIFY fecha_consulta = min(fecha_consulta) OVER ()",
    "payload_id, pos",
)


def job_catch_up_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the full backlog of landed polls to the CSV archive."""
    return _run_archive_job(csv_archive.catch_up_archive, FEED_PAYLOADS, spark, tables)


JOB_CATCH_UP_ARCHIVE_SQL = csv_archive_sql(ACCEPTED_PAYLOAD_RECORDS, "payload_id, pos")


def job_popup_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Update the CSV archive from map pages, as a fallback when the JSON feed is unavailable."""
    return _run_archive_job(csv_archive.catch_up_archive, MAP_PAGES, spark, tables)


JOB_POPUP_ARCHIVE_SQL = csv_archive_sql(JOB_POPUP_SNAPSHOT_SQL, "page_id, pos")


def job_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the CSV archive's daily series and current counts, and return the series."""
    version = summaries.publish_daily_summary(
        load_csv_records(spark, tables), create_scratch_store(spark, "summary"), NOW
    )
    return summary_files.read_daily_csv(spark, version.folder("daily"))


JOB_DAILY_SUMMARY_SQL = sql.daily_series(GOOD_LINES)


def conflict_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Assign sequential IDs to the CSV archive's conflicts in file order and publish their coordinates."""
    conflicts_df = summaries.publish_coordinates(
        load_csv_records(spark, tables), create_scratch_store(spark, "coordinates")
    )
    return conflicts_df.select("id", "line_no", *POSITION)


_CSV_CONFLICTS = f"""
    SELECT row_number() OVER (ORDER BY row_id) AS id, * FROM ({GOOD_LINES}) WHERE {sql.MENTIONS_CONFLICT}"""
CONFLICT_COORDINATES_SQL = (
    f"SELECT id, row_id AS line_no, latitud, longitud FROM ({_CSV_CONFLICTS})"
)


def job_conflict_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the CSV archive's six-hourly open conflict timeline and coordinates, and return the timeline."""
    version = summaries.publish_conflict_timeline(
        load_csv_records(spark, tables), create_scratch_store(spark, "timeline"), NOW
    )
    return summary_files.read_timeline_json(spark, version.folder("timeline"))


JOB_CONFLICT_TIMELINE_SQL = _timeline_sql(_CSV_CONFLICTS)


def job_refresh_outputs(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full scheduled ingestion and summary pipeline, and return control totals for its five outputs."""
    payloads_df = table(spark, tables, "feed_payloads")
    store = create_scratch_store(spark, "refresh")
    version = summaries.refresh_outputs(
        load_csv_records(spark, tables),
        FEED_PAYLOADS,
        payloads_df,
        store,
        AFTER_PAYLOADS,
    )
    return summaries.compute_control_totals(version)


_THEN = f"TIMESTAMP '{AFTER_PAYLOADS}'"
JOB_REFRESH_OUTPUTS_SQL = f"""
    WITH refreshed AS MATERIALIZED ({JOB_CATCH_UP_ARCHIVE_SQL}),
    conflicts AS (SELECT row_number() OVER () AS id, * FROM refreshed WHERE {sql.MENTIONS_CONFLICT}),
    totals(output_name, n_rows, total) AS (
        SELECT 'archive', count(*), count(*) - count(fecha_fin) FROM refreshed
        UNION ALL SELECT 'daily', count(*), sum(conflicto + no_conflicto)
        FROM ({sql.daily_series("FROM refreshed", _THEN)})
        UNION ALL SELECT 'now', count(DISTINCT {sql.CLASS}), count(*) FROM refreshed WHERE fecha_fin IS NULL
        UNION ALL SELECT 'timeline', count(*), sum(len(ids)) FROM ({sql.open_sets("FROM conflicts", _THEN)})
        UNION ALL SELECT 'coordinates', count(*), count(latitud + longitud) FROM conflicts)
    SELECT output_name, n_rows, coalesce(total, 0)::BIGINT AS total FROM totals"""


def job_import_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the CSV archive into the archive table, inserting new incidents and backfilling null end times."""
    return archive_table.import_csv(
        load_archive_table(spark, tables),
        load_csv_records(spark, tables),
        create_scratch_store(spark, "import"),
    )


JOB_IMPORT_ARCHIVE_SQL = f"""
    WITH imported AS (FROM ({GOOD_LINES}) QUALIFY row_number() OVER (PARTITION BY {sql.KEYS} ORDER BY row_id) = 1)
    SELECT a.row_id, if(a.fecha_fin IS NULL AND i.fecha_fin IS NOT NULL, 'closed', 'kept') AS action,
           a.* EXCLUDE (row_id) REPLACE (coalesce(a.fecha_fin, i.fecha_fin) AS fecha_fin)
    FROM incident_archive a LEFT JOIN imported i ON {sql.null_safe_key_match("a", "i")}
    UNION ALL
    SELECT NULL, 'inserted', {sql.COLUMNS} FROM imported i
    WHERE NOT EXISTS (FROM incident_archive a WHERE {sql.null_safe_key_match("a", "i")})"""


def job_upsert_archive_table(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert decoded polls into the archive table without rewriting its history, and return the changed rows."""
    records_df = table(spark, tables, "feed_records")
    store = create_scratch_store(spark, "table")
    return archive_table.upsert_polls(
        load_archive_table(spark, tables), FEED_RECORDS, records_df, store
    ).read("changes")


UPSERTED_ARCHIVE = sql.apply_polls(
    "FROM incident_archive", BUILD_SNAPSHOTS_SQL, "record_id"
)
JOB_UPSERT_ARCHIVE_TABLE_SQL = (
    f"SELECT * FROM ({UPSERTED_ARCHIVE}) WHERE action IS NOT NULL"
)


def sink_daily_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the archive table's daily series to CSV and read it back."""
    output_dir = scratch_folder(spark, "daily")
    summary_files.write_daily_csv(
        activity.daily_counts(load_archive_table(spark, tables), NOW), output_dir
    )
    return summary_files.read_daily_csv(spark, output_dir)


SINK_DAILY_CSV_SQL = DAILY_ACTIVE_COUNTS_SQL


def sink_counts_json(spark: SparkSession, tables: str) -> DataFrame:
    """Write the CSV archive's open incident counts as a single JSON object and read it back as text."""
    output_dir = scratch_folder(spark, "counts")
    valid_df = archive_csv.filter_valid_rows(
        archive_csv.parse_records(load_csv_records(spark, tables))
    )
    summary_files.write_counts_json(activity.open_counts(valid_df), output_dir)
    return spark.read.text(output_dir).toDF("document")


SINK_COUNTS_JSON_SQL = f"""
    SELECT '{{' || coalesce(string_agg(printf('"%s":%d', clase, n), ',' ORDER BY clase), '') || '}}' AS document
    FROM (SELECT {sql.CLASS} AS clase, count(*) AS n FROM ({GOOD_LINES}) WHERE fecha_fin IS NULL GROUP BY ALL)"""


def sink_timeline_json(spark: SparkSession, tables: str) -> DataFrame:
    """Write the archive table's conflict timeline to JSON and read it back."""
    output_dir = scratch_folder(spark, "timeline")
    summary_files.write_timeline_json(
        activity.conflict_timeline(_load_numbered_conflicts(spark, tables), NOW),
        output_dir,
    )
    return summary_files.read_timeline_json(spark, output_dir)


_STORED_CONFLICTS = f"FROM ({SEQUENTIAL_ID_SQL}) JOIN incident_archive USING (row_id)"
SINK_TIMELINE_JSON_SQL = _timeline_sql(_STORED_CONFLICTS)


def project_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the coordinates of each ID in the archive table's conflict timeline."""
    return _load_numbered_conflicts(spark, tables).select("id", *POSITION)


PROJECT_COORDINATES_SQL = f"SELECT id, latitud, longitud {_STORED_CONFLICTS}"


def sink_coordinates_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the result of ``project_coordinates`` to CSV and read it back."""
    output_dir = scratch_folder(spark, "coordinates")
    summary_files.write_coordinates_csv(project_coordinates(spark, tables), output_dir)
    return summary_files.read_coordinates_csv(spark, output_dir)


SINK_COORDINATES_CSV_SQL = PROJECT_COORDINATES_SQL
