"""Point-in-time and time series queries for active incidents in the stored archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from roadledger.functions.times import timestamp_ntz_lit
from roadledger.jobs import summaries
from roadledger.operators import counts, timeline
from roadledger.plans import activity
from roadledger.queries import sql
from roadledger.queries.common import (
    LAST_FULL_DAY,
    NOW,
    PAST_INSTANT,
    create_scratch_store,
    load_archive_table,
)
from roadledger.schema import CLASSES, END, INCIDENT, incident_class, mentions_conflict
from roadledger.sources.summaries import read_counts_json

_THEN = f"TIMESTAMP '{PAST_INSTANT}'"


def filter_open(spark: SparkSession, tables: str) -> DataFrame:
    """Return the incidents that have not ended."""
    return activity.filter_open_incidents(load_archive_table(spark, tables))


FILTER_OPEN_SQL = "SELECT * FROM incident_archive WHERE fecha_fin IS NULL"


def filter_contains(spark: SparkSession, tables: str) -> DataFrame:
    """Return the incidents whose status mentions conflicts."""
    return load_archive_table(spark, tables).filter(mentions_conflict())


FILTER_CONTAINS_SQL = f"SELECT * FROM incident_archive WHERE {sql.MENTIONS_CONFLICT}"


def active_at_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Return the incidents active at ``PAST_INSTANT``, using exclusive start and end bounds."""
    return load_archive_table(spark, tables).filter(
        timeline.is_active_at(
            INCIDENT, timestamp_ntz_lit(PAST_INSTANT), inclusive=False
        )
    )


ACTIVE_AT_STRICT_SQL = f"SELECT * FROM incident_archive WHERE {sql.is_active_at(_THEN)}"


def active_at_inclusive(spark: SparkSession, tables: str) -> DataFrame:
    """Return the incidents active at ``PAST_INSTANT``, using inclusive start and end bounds."""
    return load_archive_table(spark, tables).filter(
        timeline.is_active_at(INCIDENT, timestamp_ntz_lit(PAST_INSTANT), inclusive=True)
    )


ACTIVE_AT_INCLUSIVE_SQL = (
    f"SELECT * FROM incident_archive WHERE {sql.is_active_at(_THEN, inclusive=True)}"
)


def count_active_at(spark: SparkSession, tables: str) -> DataFrame:
    """Count the incidents active at ``PAST_INSTANT`` by class, split by whether they have since ended."""
    return activity.counts_at(load_archive_table(spark, tables), PAST_INSTANT)


COUNT_ACTIVE_AT_SQL = f"""
    SELECT clase, {sql.count_where(f"{sql.is_active_at(_THEN)} AND fecha_fin IS NOT NULL")} AS n_ended,
           {sql.count_where(f"{sql.is_active_at(_THEN)} AND fecha_fin IS NULL")} AS n_ongoing,
           {sql.count_where(sql.is_active_at(_THEN))} AS n_strict,
           {sql.count_where(sql.is_active_at(_THEN, inclusive=True))} AS n_inclusive
    FROM (VALUES ('conflicto'), ('no_conflicto')) classes(clase) LEFT JOIN incident_archive ON clase = {sql.CLASS}
    GROUP BY clase"""


def merge_partial_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count ended and open incidents active at ``PAST_INSTANT`` separately, then sum the counts by class."""
    incidents = active_at_strict(spark, tables)
    partial_counts = [
        incidents.filter(condition)
        .groupBy(incident_class())
        .agg(count("*").alias("n_active"))
        for condition in (col(END).isNotNull(), col(END).isNull())
    ]
    return counts.merge_partial_counts(partial_counts, ["clase"])


MERGE_PARTIAL_COUNTS_SQL = f"""
    SELECT {sql.CLASS} AS clase, count(*) AS n_active FROM ({ACTIVE_AT_STRICT_SQL}) GROUP BY ALL"""


def count_open_now(spark: SparkSession, tables: str) -> DataFrame:
    """Publish and return open incident counts by class, omitting classes with no open incidents."""
    version = summaries.publish_open_counts(
        load_archive_table(spark, tables), create_scratch_store(spark, "counts")
    )
    return read_counts_json(spark, version.folder("now"))


COUNT_OPEN_NOW_SQL = f"SELECT {sql.CLASS} AS clase, count(*) AS n_open FROM ({FILTER_OPEN_SQL}) GROUP BY ALL"


def earliest_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the earliest incident start time, which determines the first date of the timelines."""
    return timeline.earliest_start(load_archive_table(spark, tables), INCIDENT)


EARLIEST_REPORT_SQL = (
    "SELECT min(fecha_reporte) AS earliest_start FROM incident_archive"
)


def daily_noon_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Generate the noon ticks at which the daily series is sampled."""
    return timeline.generate_ticks(
        load_archive_table(spark, tables), INCIDENT, activity.noon_grid(NOW)
    )


DAILY_NOON_GRID_SQL = f"SELECT tick FROM {sql.noon_ticks('incident_archive')}"


def step_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Generate the six-hour ticks at which the conflict map is sampled."""
    return timeline.generate_ticks(
        filter_contains(spark, tables), INCIDENT, activity.six_hour_grid(NOW)
    )


STEP_GRID_SQL = f"SELECT tick FROM {sql.six_hour_ticks(f'({FILTER_CONTAINS_SQL})')}"


def daily_active_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the conflicts and other incidents active at noon on each day of the archive."""
    return activity.daily_counts(load_archive_table(spark, tables), NOW)


DAILY_ACTIVE_COUNTS_SQL = sql.daily_series("FROM incident_archive")


def pivot_zero_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot six-hourly active counts to one column per class, filling missing counts with zero."""
    incidents = load_archive_table(spark, tables).select("*", incident_class())
    grid = activity.six_hour_grid(NOW)
    class_counts = timeline.active_counts(
        incidents, INCIDENT, grid, {"n": lit(True)}, ["clase"], keep_idle=False
    )
    return counts.pivot_zero_fill(
        class_counts,
        timeline.generate_ticks(incidents, INCIDENT, grid),
        "clase",
        CLASSES,
        "n",
    )


PIVOT_ZERO_FILL_SQL = f"""
    SELECT tick, count(row_id) FILTER (WHERE {sql.IS_CONFLICT}) AS conflicto,
           count(row_id) FILTER (WHERE NOT {sql.IS_CONFLICT}) AS no_conflicto
    FROM {sql.six_hour_ticks("incident_archive")} LEFT JOIN incident_archive ON {sql.is_active_at("tick", inclusive=True)}
    GROUP BY tick"""


def hourly_active_by_cause(spark: SparkSession, tables: str) -> DataFrame:
    """Count the incidents active at each hour for every cause in the archive."""
    return activity.hourly_counts_by(load_archive_table(spark, tables), "evento", NOW)


HOURLY_ACTIVE_BY_CAUSE_SQL = f"""
    WITH hours AS (
        SELECT unnest(range(min(fecha_reporte)::DATE::TIMESTAMP, {sql.NOW}, INTERVAL 1 HOUR)) AS tick
        FROM incident_archive),
    cells AS (SELECT tick, unnest((SELECT list(DISTINCT evento) FROM incident_archive)) AS evento FROM hours),
    counted AS (
        SELECT tick, evento, count(*) AS n FROM hours JOIN incident_archive ON {sql.is_active_at("tick")} GROUP BY ALL)
    SELECT cells.*, coalesce(n, 0) AS n_active
    FROM cells LEFT JOIN counted ON counted.tick = cells.tick AND counted.evento IS NOT DISTINCT FROM cells.evento"""


def section_daily_active(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily counts of active conflicts and other incidents for each road section."""
    return activity.daily_counts_by(load_archive_table(spark, tables), "seccion", NOW)


SECTION_DAILY_ACTIVE_SQL = f"""
    SELECT seccion, tick::DATE AS fecha, {sql.count_where(sql.IS_CONFLICT)} AS conflicto,
           {sql.count_where(f"NOT {sql.IS_CONFLICT}")} AS no_conflicto
    FROM ({DAILY_NOON_GRID_SQL}) JOIN incident_archive ON {sql.is_active_at("tick")} GROUP BY ALL"""


def interval_grid_join(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per six-hour tick and active conflict, for maps too large to store as arrays."""
    return activity.conflict_positions(load_archive_table(spark, tables), NOW)


INTERVAL_GRID_JOIN_SQL = f"""
    SELECT tick, row_id, latitud, longitud
    FROM ({STEP_GRID_SQL}) JOIN ({FILTER_CONTAINS_SQL}) ON {sql.is_active_at("tick", inclusive=True)}"""


def active_id_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row IDs of the conflicts active at each six-hour tick, in ascending order."""
    return timeline.active_sets(
        filter_contains(spark, tables), INCIDENT, activity.six_hour_grid(NOW), "row_id"
    )


ACTIVE_ID_SETS_SQL = sql.open_sets(
    f"SELECT row_id AS id, * FROM ({FILTER_CONTAINS_SQL})"
)


def conflict_set_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the conflicts that enter and exit the active set between consecutive six-hour ticks."""
    return activity.conflict_set_changes(load_archive_table(spark, tables), NOW)


CONFLICT_SET_CHANGES_SQL = f"""
    SELECT tick, len(ids) AS n_open, list_filter(ids, lambda id: NOT list_contains(previous, id)) AS entered,
           list_filter(previous, lambda id: NOT list_contains(ids, id)) AS exited
    FROM (SELECT *, coalesce(lag(ids) OVER (ORDER BY tick), []) AS previous FROM ({ACTIVE_ID_SETS_SQL}))"""


def timeline_coverage_by_status(spark: SparkSession, tables: str) -> DataFrame:
    """For each status, compare the two conflict predicates and count the incidents each timeline never samples."""
    return activity.coverage_by_status(load_archive_table(spark, tables), NOW)


TIMELINE_COVERAGE_BY_STATUS_SQL = f"""
    WITH sampled AS (
        SELECT estado, EXISTS (FROM {sql.noon_ticks("incident_archive")} WHERE {sql.is_active_at("tick")}) AS daily,
               EXISTS (FROM {sql.six_hour_ticks("incident_archive")} WHERE {sql.is_active_at("tick", inclusive=True)})
                   AS six_hourly
        FROM incident_archive)
    SELECT estado, {sql.IS_CONFLICT} AS exact_conflict, coalesce({sql.MENTIONS_CONFLICT}, false) AS mentions_conflict,
           count(*) AS n_rows, {sql.count_where("NOT daily")} AS n_missed_daily,
           {sql.count_where("NOT six_hourly")} AS n_missed_six_hourly
    FROM sampled GROUP BY estado"""


def daily_series_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much late-arriving incidents have changed historical daily counts."""
    return activity.daily_revisions(load_archive_table(spark, tables), NOW)


DAILY_SERIES_REVISIONS_SQL = f"""
    SELECT tick::DATE AS fecha, {sql.CLASS} AS clase, {sql.count_where("fecha_consulta <= tick")} AS n_known,
           count(*) AS n_final, n_final - n_known AS n_added_later, max(fecha_consulta) AS settled_at
    FROM ({DAILY_NOON_GRID_SQL}) JOIN incident_archive ON {sql.is_active_at("tick")}
    GROUP BY 1, 2 HAVING n_added_later > 0"""


def conflict_waves(spark: SparkSession, tables: str) -> DataFrame:
    """Return runs of consecutive days with above-average active conflict counts, and the peak of each run."""
    return activity.conflict_waves(daily_active_counts(spark, tables))


CONFLICT_WAVES_SQL = f"""
    WITH days AS (SELECT *, conflicto > avg(conflicto) OVER () AS high FROM ({DAILY_ACTIVE_COUNTS_SQL}))
    SELECT min(fecha) AS first_day, max(fecha) AS last_day, count(*)::INTEGER AS n_days,
           first(fecha ORDER BY conflicto DESC, fecha) AS peak_day, max(conflicto) AS peak_active,
           sum(conflicto)::BIGINT AS conflict_days
    FROM (SELECT *, count_if(NOT high) OVER (ORDER BY fecha) AS wave FROM days) WHERE high GROUP BY wave"""


def monthly_incident_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Count the incidents that began, ended and remained open, by month and cause."""
    return activity.monthly_flow(load_archive_table(spark, tables), LAST_FULL_DAY)


MONTHLY_INCIDENT_FLOW_SQL = f"""
    WITH used AS (
        FROM incident_archive WHERE fecha_reporte < DATE '2024-03-01' AND {sql.END_OR_NEVER} >= fecha_reporte),
    months AS (
        SELECT generate_series(date_trunc('month', min(fecha_reporte)), TIMESTAMP '2024-02-01', INTERVAL 1 MONTH)
        FROM used)
    SELECT month::DATE AS month_start, evento,
           {sql.count_where("date_trunc('month', fecha_reporte) = month")} AS n_reported,
           {sql.count_where("date_trunc('month', fecha_fin) = month")} AS n_ended,
           {sql.count_where(f"fecha_reporte < next_month AND {sql.END_OR_NEVER} >= next_month")} AS n_backlog
    FROM (SELECT *, month + INTERVAL 1 MONTH AS next_month FROM (SELECT *, unnest((FROM months)) AS month FROM used))
    GROUP BY ALL"""
