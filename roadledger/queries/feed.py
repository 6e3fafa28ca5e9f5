"""Queries that parse and validate the JSON feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.jobs import intake, snapshots
from roadledger.plans import feed_health
from roadledger.queries import sql
from roadledger.queries.common import create_scratch_store, table
from roadledger.schema import FEED_FIELDS, FEED_OBJECTS, FEED_PLAIN_FIELDS
from roadledger.sources.feed import FEED_RECORDS

_DESCRIPTIONS = [fields[0] for name, fields in FEED_OBJECTS.items() if name != "estado"]


def _typed_sql(id_columns: str, flattened_sql: str) -> str:
    """Build SQL that converts flattened records to typed archive columns, with validation errors in ``reasons``."""
    return f"""
    SELECT {id_columns}, poll_ts AS fecha_consulta, {sql.time_of("fecha_registro_hora")} AS fecha_reporte,
           NULL::TIMESTAMP AS fecha_fin,
           {sql.parse_coordinate("latitud_inicio_seccion")} AS latitud,
           {sql.parse_coordinate("longitud_inicio_seccion")} AS longitud,
           {sql.joined("codigo_estado", "descripcion_estado")} AS estado,
           {sql.joined("inicio_seccion", "fin_seccion")} AS seccion,
           {sql.normalized("descripcion_evento")} AS evento,
           {sql.normalized("descripcion_clima")} AS clima,
           {sql.normalized("descripcion_horario_de_corte")} AS horario_de_corte,
           {sql.normalized("descripcion_tipo_carretera")} AS tipo_de_carretera,
           {sql.normalized("descripcion_transitable_con_desvio")} AS alternativa_de_circulacion_o_desvios,
           {sql.normalized("descripcion_restriccion_vehicular")} AS restriccion_vehicular,
           coalesce({sql.normalized("descr_sector")}, '') AS sector,
           {sql.normalized("descripcion_trabajos_conservacion_vial")} AS trabajos_de_conservacion_vial,
           list_filter([
               if({sql.is_invalid_number("latitud_inicio_seccion")} OR {sql.is_invalid_number("longitud_inicio_seccion")},
                  'bad_coordinate', NULL),
               if({sql.junk_time("fecha_registro_hora")}, 'bad_time', NULL),
               if({sql.expand_template("@ IS NULL", _DESCRIPTIONS, " OR ")}, 'null_description', NULL),
               if(has_status, NULL, 'null_status')], lambda reason: reason IS NOT NULL) AS reasons
    FROM ({flattened_sql})"""


_PAYLOADS = """
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body) = 'ARRAY' AND len(list_filter(json_type(body, '$[*]'), lambda t: t <> 'OBJECT')) = 0
             THEN json_extract(body, '$[*]') END END AS records
    FROM (SELECT DISTINCT * FROM feed_payloads)"""
_ELEMENTS = f"""
    SELECT payload_id, (generate_subscripts(records, 1) - 1)::INTEGER AS pos, poll_ts, unnest(records) AS record
    FROM ({_PAYLOADS})"""
_NESTED = ", ".join(
    f"record ->> '$.{name}.{field}' AS {field}"
    for name, fields in FEED_OBJECTS.items()
    for field in fields
)
_PAYLOAD_LEAVES = f"""
    SELECT payload_id, pos, poll_ts, {sql.expand_template("record ->> '$.@' AS @", FEED_PLAIN_FIELDS)}, {_NESTED},
           coalesce(json_type(record, '$.estado') = 'OBJECT', false) AS has_status
    FROM ({_ELEMENTS})"""
_RECORD_LEAVES = f"""
    SELECT record_id, poll_ts, {sql.expand_template("@", FEED_PLAIN_FIELDS)}, {sql.expand_template("@.*", FEED_OBJECTS)},
           estado IS NOT NULL AS has_status
    FROM feed_records"""

TYPED_RECORDS = _typed_sql("record_id", _RECORD_LEAVES)
TYPED_PAYLOADS = _typed_sql("payload_id, pos", _PAYLOAD_LEAVES)


def scan_snapshot_json(spark: SparkSession, tables: str) -> DataFrame:
    """Parse payloads into one row of raw strings per incident, quarantining unreadable payloads."""
    return intake.validate_payloads(
        table(spark, tables, "feed_payloads"), create_scratch_store(spark, "payloads")
    )


SCAN_SNAPSHOT_JSON_SQL = f"SELECT * EXCLUDE (has_status) FROM ({_PAYLOAD_LEAVES})"


def quarantine_bad_records(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine feed records that would fail ingestion and return each with all its rejection reasons."""
    quarantined_df = intake.validate_records(
        table(spark, tables, "feed_records"), create_scratch_store(spark, "records")
    )
    return quarantined_df.select("record_id", "poll_ts", "reasons")


QUARANTINE_BAD_RECORDS_SQL = f"""
    SELECT record_id, fecha_consulta AS poll_ts, reasons FROM ({TYPED_RECORDS}) WHERE len(reasons) > 0"""


def flatten_event(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten each valid feed record into the fifteen cleaned and typed archive columns."""
    return FEED_RECORDS.sightings(table(spark, tables, "feed_records"))


FLATTEN_EVENT_SQL = (
    f"SELECT record_id, {sql.COLUMNS} FROM ({TYPED_RECORDS}) WHERE len(reasons) = 0"
)


def guard_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Accept or reject each landed poll as a whole, so an empty or invalid poll cannot close incidents."""
    return intake.validate_polls(
        table(spark, tables, "feed_payloads"), create_scratch_store(spark, "polls")
    )


GUARD_SNAPSHOT_SQL = f"""
    WITH delivered AS (
        SELECT poll_ts, count(*) AS n_payloads, count(*) - count(records) AS n_unreadable
        FROM ({_PAYLOADS}) GROUP BY ALL),
    counted AS (
        SELECT delivered.*, count(pos) AS n_records, {sql.count_where("len(reasons) > 0")} AS n_invalid
        FROM delivered LEFT JOIN ({TYPED_PAYLOADS}) ON fecha_consulta = poll_ts GROUP BY ALL)
    SELECT *, CASE WHEN n_unreadable > 0 THEN 'unreadable' WHEN n_invalid > 0 THEN 'invalid'
                   WHEN n_records = 0 THEN 'empty' ELSE 'accepted' END AS verdict
    FROM counted"""

ACCEPTED_PAYLOAD_RECORDS = f"""
    FROM ({TYPED_PAYLOADS})
    WHERE fecha_consulta IN (SELECT poll_ts FROM ({GUARD_SNAPSHOT_SQL}) WHERE verdict = 'accepted')"""


def build_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return snapshots of the accepted polls, deduplicated to one row per incident per poll."""
    version = snapshots.build_snapshots(
        FEED_RECORDS,
        table(spark, tables, "feed_records"),
        create_scratch_store(spark, "snapshots"),
    )
    return version.read("snapshots")


BUILD_SNAPSHOTS_SQL = f"""
    SELECT record_id, {sql.COLUMNS} FROM ({TYPED_RECORDS})
    QUALIFY max(len(reasons)) OVER (PARTITION BY fecha_consulta) = 0
        AND row_number() OVER (PARTITION BY fecha_consulta, {sql.KEYS} ORDER BY record_id) = 1"""


def feed_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Report the JSON fields and types in each poll to detect schema drift."""
    return feed_health.schema_drift(table(spark, tables, "feed_payloads"))


FEED_SCHEMA_DRIFT_SQL = f"""
    WITH fields AS (
        SELECT payload_id, pos, poll_ts, unnest(json_keys(record)) AS field,
               unnest(json_type(record, '$.*')) AS kind, generate_subscripts(json_keys(record), 1) AS place
        FROM ({_ELEMENTS})),
    last_values AS (
        SELECT poll_ts, field, arg_max(kind, place) AS kind FROM fields GROUP BY payload_id, pos, poll_ts, field)
    SELECT poll_ts, field,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS n_records, field IN ({sql.expand_template("'@'", FEED_FIELDS)}) AS expected
    FROM last_values GROUP BY ALL"""


def poll_delivery_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report gaps in the two-hour polling schedule and polls that arrived out of order."""
    return feed_health.delivery_report(table(spark, tables, "feed_payloads"))


POLL_DELIVERY_REPORT_SQL = f"""
    WITH polls AS (
        SELECT poll_ts, count(DISTINCT payload_id) AS n_payloads,
               make_timestamp(max(epoch_us(landed_at))) - INTERVAL 4 HOUR AS completed_local
        FROM feed_payloads GROUP BY poll_ts)
    SELECT *, {sql.whole_seconds_between("poll_ts", "completed_local")} AS delay_seconds,
           {sql.whole_seconds_between("lag(poll_ts) OVER (ORDER BY poll_ts)", "poll_ts")} AS gap_seconds,
           greatest((gap_seconds + 3600) // 7200 - 1, 0) AS missed_polls,
           EXISTS (FROM polls q WHERE q.poll_ts > p.poll_ts AND q.completed_local < p.completed_local) AS late
    FROM polls p"""


def distinct_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate feed reports and number them in order of first occurrence."""
    return feed_health.deduplicate_reports(table(spark, tables, "feed_records"))


DISTINCT_FIRST_SEEN_SQL = f"""
    WITH firsts AS (
        SELECT record_id, poll_ts, count(*) OVER report AS n_rows FROM feed_records
        WINDOW report AS (PARTITION BY to_json(row({sql.expand_template("@", FEED_FIELDS)})))
        QUALIFY row_number() OVER (report ORDER BY poll_ts, record_id) = 1)
    SELECT record_id, poll_ts, row_number() OVER (ORDER BY poll_ts, record_id) AS first_seen, n_rows FROM firsts"""
