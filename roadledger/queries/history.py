"""Queries that derive incident lifetimes by comparing snapshots with the archive and with each other."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.times import timestamp_ntz_lit
from roadledger.jobs import archive_table
from roadledger.operators import lifetimes
from roadledger.plans import archive, history
from roadledger.queries import sql
from roadledger.queries.common import create_scratch_store, load_archive_table, table
from roadledger.queries.feed import BUILD_SNAPSHOTS_SQL, FLATTEN_EVENT_SQL
from roadledger.schema import ARCHIVE_COLUMNS, INCIDENT, KEY, SEEN, TEXT_COLUMNS
from roadledger.sources.feed import FEED_RECORDS

_SNAPSHOT = f"""
    snapshot AS MATERIALIZED (
        SELECT {sql.COLUMNS} FROM ({BUILD_SNAPSHOTS_SQL}) QUALIFY fecha_consulta = min(fecha_consulta) OVER ())"""
_POLL_TIME = "(SELECT min(fecha_consulta) FROM snapshot)"
_IS_SHOWN = f"EXISTS (FROM snapshot s WHERE {sql.null_safe_key_match('a', 's')})"
_HAS_EXPIRED = f"({_POLL_TIME} IS NOT NULL AND NOT {_IS_SHOWN})"
_IS_STORED = (
    f"EXISTS (FROM incident_archive a WHERE {sql.null_safe_key_match('a', 's')})"
)
_NUMBERED_POLLS = f"""
    shown AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY fecha_consulta) AS poll_no FROM ({BUILD_SNAPSHOTS_SQL})),
    polls AS (SELECT DISTINCT poll_no, fecha_consulta AS poll_ts FROM shown)"""


def _load_earliest_snapshot(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, datetime | None]:
    return archive.earliest_snapshot(FEED_RECORDS, table(spark, tables, "feed_records"))


def _load_snapshots(
    spark: SparkSession, tables: str, *columns: str
) -> tuple[DataFrame, lifetimes.Polls]:
    validation_result = FEED_RECORDS.assess(table(spark, tables, "feed_records"))
    return validation_result.snapshots((SEEN, *KEY, *columns)), validation_result.polls


def _load_archive_with_sightings(spark: SparkSession, tables: str) -> DataFrame:
    sightings_df = FEED_RECORDS.sightings(table(spark, tables, "feed_records"))
    return archive.union_with_sightings(load_archive_table(spark, tables), sightings_df)


def match_persisting(spark: SparkSession, tables: str) -> DataFrame:
    """Return archive rows still present in the earliest accepted poll, keeping their archived values."""
    snapshot_df, poll_ts = _load_earliest_snapshot(spark, tables)
    return lifetimes.match_persisting(
        load_archive_table(spark, tables), snapshot_df, INCIDENT, poll_ts
    )


MATCH_PERSISTING_SQL = (
    f"WITH {_SNAPSHOT} SELECT * FROM incident_archive a WHERE NOT {_HAS_EXPIRED}"
)


def match_expired(spark: SparkSession, tables: str) -> DataFrame:
    """Return archive rows absent from the earliest accepted poll, whether open or closed."""
    snapshot_df, poll_ts = _load_earliest_snapshot(spark, tables)
    return lifetimes.match_expired(
        load_archive_table(spark, tables), snapshot_df, INCIDENT, poll_ts
    )


MATCH_EXPIRED_SQL = (
    f"WITH {_SNAPSHOT} SELECT * FROM incident_archive a WHERE {_HAS_EXPIRED}"
)


def match_new(spark: SparkSession, tables: str) -> DataFrame:
    """Return incidents in the earliest accepted poll that have no match in the archive."""
    snapshot_df, _ = _load_earliest_snapshot(spark, tables)
    return lifetimes.match_new(load_archive_table(spark, tables), snapshot_df, INCIDENT)


MATCH_NEW_SQL = f"WITH {_SNAPSHOT} SELECT * FROM snapshot s WHERE NOT {_IS_STORED}"


def close_expired(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ``match_expired`` rows, setting the end time of open rows to the poll timestamp."""
    snapshot_df, poll_ts = _load_earliest_snapshot(spark, tables)
    expired_df = lifetimes.match_expired(
        load_archive_table(spark, tables), snapshot_df, INCIDENT, poll_ts
    )
    return lifetimes.close_expired(expired_df, INCIDENT, timestamp_ntz_lit(poll_ts))


CLOSE_EXPIRED_SQL = f"""
    WITH {_SNAPSHOT}
    SELECT * REPLACE (coalesce(fecha_fin, {_POLL_TIME}) AS fecha_fin) FROM incident_archive a WHERE {_HAS_EXPIRED}"""


def reconcile_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the earliest accepted poll with the archive, labelling each row persisting, expired or new."""
    snapshot_df, poll_ts = _load_earliest_snapshot(spark, tables)
    reconciled_df = lifetimes.reconcile(
        load_archive_table(spark, tables), snapshot_df, INCIDENT, poll_ts
    )
    return reconciled_df.select("row_id", "outcome", "closed_now", *ARCHIVE_COLUMNS)


RECONCILE_SNAPSHOT_SQL = f"""
    WITH {_SNAPSHOT},
    stored AS (SELECT *, {_HAS_EXPIRED} AS expired FROM incident_archive a)
    SELECT row_id, if(expired, 'expired', 'persisting') AS outcome, expired AND fecha_fin IS NULL AS closed_now,
           * EXCLUDE (row_id, expired) REPLACE (coalesce(fecha_fin, if(expired, {_POLL_TIME}, NULL)) AS fecha_fin)
    FROM stored
    UNION ALL
    SELECT NULL, 'new', false, * FROM snapshot s WHERE NOT {_IS_STORED}"""


def replay_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild and write the incident archive from scratch by replaying the landed polls."""
    version = archive_table.rebuild(
        FEED_RECORDS,
        table(spark, tables, "feed_records"),
        create_scratch_store(spark, "replay"),
    )
    return version.read("incidents").select(*ARCHIVE_COLUMNS)


REPLAY_SNAPSHOTS_SQL = f"""
    SELECT {sql.COLUMNS}
    FROM ({sql.apply_polls("FROM incident_archive WHERE false", BUILD_SNAPSHOTS_SQL, "record_id")})"""


def poll_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the snapshots to a change feed of ``appeared``, ``vanished`` and ``returned`` events."""
    passthrough_columns = ("estado", "seccion")
    return lifetimes.change_log(
        *_load_snapshots(spark, tables, *passthrough_columns),
        INCIDENT,
        passthrough_columns,
    )


POLL_CHANGE_LOG_SQL = f"""
    WITH {_NUMBERED_POLLS}
    SELECT fecha_consulta AS poll_ts, {sql.KEYS},
           if(EXISTS (FROM shown b WHERE {sql.null_safe_key_match("a", "b")} AND b.poll_no < a.poll_no), 'returned', 'appeared')
               AS change,
           estado, seccion
    FROM shown a WHERE NOT EXISTS (FROM shown b WHERE {sql.null_safe_key_match("a", "b")} AND b.poll_no = a.poll_no - 1)
    UNION ALL
    SELECT poll_ts, {sql.KEYS}, 'vanished', estado, seccion
    FROM shown a JOIN polls p ON p.poll_no = a.poll_no + 1
    WHERE NOT EXISTS (FROM shown b WHERE {sql.null_safe_key_match("a", "b")} AND b.poll_no = p.poll_no)"""


def presence_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Return each incident's runs of consecutive polls, including reappearances that the archive ignores."""
    records_df = table(spark, tables, "feed_records")
    return lifetimes.presence_runs(
        FEED_RECORDS.sightings(records_df),
        FEED_RECORDS.assess(records_df).polls,
        INCIDENT,
    )


PRESENCE_RUNS_SQL = f"""
    WITH {_NUMBERED_POLLS},
    runs AS (
        SELECT {sql.KEYS}, min(fecha_consulta) AS first_poll, max(fecha_consulta) AS last_poll, count(*) AS n_polls
        FROM (SELECT *, poll_no - row_number() OVER (PARTITION BY {sql.KEYS} ORDER BY poll_no) AS run FROM shown)
        GROUP BY {sql.KEYS}, run)
    SELECT {sql.KEYS}, (row_number() OVER (PARTITION BY {sql.KEYS} ORDER BY first_poll))::INTEGER AS run_no,
           first_poll, last_poll, n_polls, (SELECT min(poll_ts) FROM polls WHERE poll_ts > last_poll) AS ended_at
    FROM runs"""


def premature_closures(spark: SparkSession, tables: str) -> DataFrame:
    """Return incidents that were permanently closed when absent from one poll but later reappeared in the feed."""
    return history.premature_closures(presence_runs(spark, tables))


PREMATURE_CLOSURES_SQL = f"""
    WITH runs AS MATERIALIZED ({PRESENCE_RUNS_SQL})
    SELECT {sql.expand_template("a.@", KEY)}, a.ended_at AS closed_at, max(b.last_poll) AS last_seen, count(*) AS n_returns,
           sum(b.n_polls)::BIGINT AS n_polls_lost, count(b.ended_at) < count(*) AS still_reported
    FROM runs a JOIN runs b ON {sql.null_safe_key_match("a", "b")} WHERE a.run_no = 1 AND b.run_no > 1 GROUP BY ALL"""


def status_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate road status transitions during incidents, which the archive does not record."""
    snapshots_df, _ = _load_snapshots(spark, tables, "estado")
    return history.status_transitions(
        lifetimes.versions(snapshots_df, INCIDENT, ["estado"])
    )


STATUS_TRANSITIONS_SQL = f"""
    WITH changes AS (
        SELECT {sql.KEYS}, fecha_consulta, estado FROM ({BUILD_SNAPSHOTS_SQL})
        QUALIFY estado IS DISTINCT FROM lag(estado) OVER (PARTITION BY {sql.KEYS} ORDER BY fecha_consulta)),
    steps AS (
        SELECT lag(estado) OVER earlier AS from_estado, estado AS to_estado,
               {sql.seconds_between("lag(fecha_consulta) OVER earlier", "fecha_consulta")} / 3600 AS hours
        FROM changes WINDOW earlier AS (PARTITION BY {sql.KEYS} ORDER BY fecha_consulta))
    SELECT from_estado, to_estado, count(*) AS n_changes, avg(hours) AS mean_hours_before
    FROM steps WHERE hours IS NOT NULL GROUP BY ALL"""


def attribute_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build an SCD Type 2 history of incident attributes. The archive keeps only the first version."""
    snapshots_df, _ = _load_snapshots(spark, tables, *TEXT_COLUMNS)
    return lifetimes.versions(snapshots_df, INCIDENT, TEXT_COLUMNS)


ATTRIBUTE_HISTORY_SQL = f"""
    WITH compared AS (
        SELECT *, [{sql.TEXTS}] IS DISTINCT FROM lag([{sql.TEXTS}])
            OVER (PARTITION BY {sql.KEYS} ORDER BY fecha_consulta)
                  AS changed
        FROM ({BUILD_SNAPSHOTS_SQL})),
    numbered AS (
        SELECT *, (count_if(changed) OVER (PARTITION BY {sql.KEYS} ORDER BY fecha_consulta))::INTEGER AS version_no
        FROM compared)
    SELECT {sql.KEYS}, version_no, min(fecha_consulta) AS valid_from,
           lead(min(fecha_consulta)) OVER (PARTITION BY {sql.KEYS} ORDER BY version_no) AS valid_to,
           count(*) AS n_polls, {sql.TEXTS}
    FROM numbered GROUP BY {sql.KEYS}, version_no, {sql.TEXTS}"""


def union_all(spark: SparkSession, tables: str) -> DataFrame:
    """Union the archive with all valid feed records, keeping duplicates and tagging each row with its source."""
    return _load_archive_with_sightings(spark, tables).select(
        "source", "source_id", *ARCHIVE_COLUMNS
    )


UNION_ALL_SQL = f"""
    SELECT 'archive' AS source, row_id AS source_id, {sql.COLUMNS} FROM incident_archive
    UNION ALL
    SELECT 'feed', * FROM ({FLATTEN_EVENT_SQL})"""


def mark_all_but_last(spark: SparkSession, tables: str) -> DataFrame:
    """Return superseded rows: all but the last row per key, ordering archive rows before feed records."""
    return archive.superseded_rows(_load_archive_with_sightings(spark, tables))


MARK_ALL_BUT_LAST_SQL = f"""
    SELECT source, source_id, {sql.KEYS}, estado,
           row_number()
               OVER (PARTITION BY {sql.KEYS} ORDER BY source, if(source = 'feed', fecha_consulta, NULL), source_id)
               AS occurrence
    FROM ({UNION_ALL_SQL}) QUALIFY occurrence < count(*) OVER (PARTITION BY {sql.KEYS})"""
