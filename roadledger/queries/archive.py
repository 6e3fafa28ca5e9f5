"""Queries that read, export, sort and validate the archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadledger.jobs import csv_archive, intake
from roadledger.operators import keys, lifetimes, ordering
from roadledger.plans import activity, archive
from roadledger.queries import sql
from roadledger.queries.common import (
    SEED,
    load_csv_records,
    create_scratch_store,
    load_archive_table,
)
from roadledger.schema import (
    ARCHIVE_COLUMNS,
    INCIDENT,
    KEY,
    POSITION,
    START,
    TEXT_COLUMNS,
    TIME_COLUMNS,
)
from roadledger.sources.archive_csv import csv_line, published_order

AS_OF = datetime(2023, 8, 15, 12)

_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_FIELDS = f"""
    SELECT line_no, regexp_full_match(line, '{",".join([_FIELD] * len(ARCHIVE_COLUMNS))}') AS well_formed,
           list_transform(regexp_extract_all(line || ',', '{_FIELD},', 1),
                          lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM archive_lines WHERE NOT starts_with(line, 'fecha_consulta,')"""
_NAMED_FIELDS = ", ".join(
    f"fields[{index}] AS {name}" for index, name in enumerate(ARCHIVE_COLUMNS, 1)
)
_PUBLISHED_ORDER = "fecha_reporte NULLS LAST, seccion NULLS LAST, latitud NULLS LAST, longitud NULLS LAST, row_id"


def scan_archive_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Read the CSV archive as strings, preserving empty fields and null-like values such as n/a."""
    return intake.validate_archive_text(
        load_csv_records(spark, tables), create_scratch_store(spark, "lines")
    )


SCAN_ARCHIVE_RAW_SQL = (
    f"SELECT line_no, {_NAMED_FIELDS} FROM ({_FIELDS}) WHERE well_formed"
)


def scan_archive_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the CSV archive into typed columns, flagging and quarantining invalid lines."""
    return intake.validate_archive(
        load_csv_records(spark, tables), create_scratch_store(spark, "lines")
    )


SCAN_ARCHIVE_TYPED_SQL = f"""
    WITH assessed AS (
        SELECT *, CASE WHEN NOT well_formed THEN 'bad_shape'
                       WHEN {sql.expand_template(sql.junk_time("@"), TIME_COLUMNS, " OR ")} THEN 'bad_time'
                       WHEN {sql.expand_template(sql.is_invalid_number("@"), POSITION, " OR ")} THEN 'bad_coordinate' END AS problem
        FROM (SELECT line_no, well_formed, {_NAMED_FIELDS} FROM ({_FIELDS})))
    SELECT line_no, problem, {sql.expand_template(sql.time_of("@") + " AS @", TIME_COLUMNS)},
           {sql.expand_template(sql.parse_coordinate("@") + " AS @", POSITION)}, {sql.expand_template("nullif(@, '') AS @", TEXT_COLUMNS)}
    FROM assessed WHERE problem IS NULL
    UNION ALL BY NAME
    SELECT line_no, problem FROM assessed WHERE problem IS NOT NULL"""

GOOD_LINES = f"SELECT line_no AS row_id, {sql.COLUMNS} FROM ({SCAN_ARCHIVE_TYPED_SQL}) WHERE problem IS NULL"


def sink_archive_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Export the archive table in the published CSV format and return each row's CSV line."""
    archive_df = load_archive_table(spark, tables)
    csv_archive.export_archive(archive_df, create_scratch_store(spark, "export"))
    return archive_df.select("row_id", csv_line().alias("line"))


_QUOTED = r"""if(regexp_matches(@, '[,"\r\n]'), '"' || replace(@, '"', '""') || '"', coalesce(@, ''))"""
SINK_ARCHIVE_CSV_SQL = f"""
    SELECT row_id, concat_ws(',',
        {sql.expand_template("coalesce(strftime(@, '%Y-%m-%d %H:%M:%S'), '')", TIME_COLUMNS)},
        {sql.expand_template("if(NOT isnan(@), printf('%.5f', @), '')", POSITION)},
        {sql.expand_template(_QUOTED, TEXT_COLUMNS)}) AS line
    FROM incident_archive"""


def sort_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Number the archive rows in the published sort order: by start time, then road section."""
    archive_df = load_archive_table(spark, tables).select(
        "row_id", START, "seccion", *POSITION
    )
    numbered_df = ordering.number_rows(
        archive_df, published_order(["row_id"]), "sort_pos"
    )
    return numbered_df.select("row_id", "sort_pos", START, "seccion", *POSITION)


SORT_ARCHIVE_SQL = f"""
    SELECT row_id, row_number() OVER (ORDER BY {_PUBLISHED_ORDER}) AS sort_pos, fecha_reporte, seccion, latitud,
           longitud
    FROM incident_archive"""


def sequential_id(spark: SparkSession, tables: str) -> DataFrame:
    """Assign sequential IDs 1..N to the archived conflicts in the published sort order."""
    archive_df = load_archive_table(spark, tables).select(
        "row_id", "estado", START, "seccion", *POSITION
    )
    return activity.number_conflicts(archive_df, published_order(["row_id"])).select(
        "id", "row_id"
    )


SEQUENTIAL_ID_SQL = f"""
    SELECT row_number() OVER (ORDER BY {_PUBLISHED_ORDER}) AS id, row_id
    FROM incident_archive WHERE {sql.MENTIONS_CONFLICT}"""


def shuffle_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each archive row a position in a seeded, reproducible random order."""
    archive_df = load_archive_table(spark, tables).select("row_id", START, "seccion")
    shuffled_df = ordering.shuffle_rows(archive_df, ["row_id"], SEED, "shuffled_pos")
    return shuffled_df.select("row_id", "shuffled_pos", START, "seccion")


def keep_singleton_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return archive rows whose incident key occurs exactly once."""
    return keys.filter_unique_keys(load_archive_table(spark, tables), KEY)


KEEP_SINGLETON_KEYS_SQL = f"SELECT * FROM incident_archive QUALIFY count(*) OVER (PARTITION BY {sql.KEYS}) = 1"


def archive_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Return a point-in-time view of the archive at ``AS_OF``."""
    return lifetimes.as_of(load_archive_table(spark, tables), INCIDENT, AS_OF)


ARCHIVE_AS_OF_SQL = f"""
    SELECT * REPLACE (if(fecha_fin <= TIMESTAMP '{AS_OF}', fecha_fin, NULL) AS fecha_fin)
    FROM incident_archive WHERE fecha_consulta <= TIMESTAMP '{AS_OF}'"""


def archive_integrity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report rows with invalid lifetimes, invalid keys or duplicate keys that would distort aggregates."""
    return archive.audit_integrity(load_archive_table(spark, tables))


ARCHIVE_INTEGRITY_AUDIT_SQL = f"""
    WITH checked AS (
        SELECT row_id, fecha_reporte IS NULL AS missing_start, latitud IS NULL OR longitud IS NULL AS missing_position,
               NOT missing_position AND NOT {sql.IN_AREA} AS outside_area,
               fecha_fin < fecha_reporte AS end_before_start, fecha_fin <= fecha_consulta AS end_not_after_first_poll,
               fecha_reporte > fecha_consulta AS start_after_first_poll, coalesce(estado, '') = '' AS missing_status,
               count(*) OVER (PARTITION BY {sql.KEYS}) > 1 AS repeated_key
        FROM incident_archive)
    SELECT row_id, problem FROM checked UNPIVOT (found FOR problem IN (COLUMNS(* EXCLUDE (row_id)))) WHERE found"""


def localize_archive_times(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the local time zone to the archive's naive timestamps, for systems that use UTC."""
    return archive.localize_times(load_archive_table(spark, tables))


LOCALIZE_ARCHIVE_TIMES_SQL = """
    SELECT row_id, fecha_consulta + INTERVAL 4 HOUR AS consulta_utc, fecha_reporte + INTERVAL 4 HOUR AS reporte_utc,
           fecha_fin + INTERVAL 4 HOUR AS fin_utc, strftime(fecha_reporte, '%Y-%m-%dT%H:%M:%S-04:00') AS reporte_iso,
           fecha_reporte::DATE::TIMESTAMP AS local_midnight, fecha_reporte::DATE + INTERVAL 12 HOUR AS local_noon
    FROM incident_archive"""
