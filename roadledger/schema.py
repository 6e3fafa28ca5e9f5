"""The road-incident data model: archive columns, feed fields, input tables and status classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from roadledger.functions.text import classify_in_set
from roadledger.operators.layout import ColumnLayout

SEEN = "fecha_consulta"
START = "fecha_reporte"
END = "fecha_fin"
TIME_COLUMNS = (SEEN, START, END)
POSITION = ("latitud", "longitud")
TEXT_COLUMNS = (
    "estado",
    "seccion",
    "evento",
    "clima",
    "horario_de_corte",
    "tipo_de_carretera",
    "alternativa_de_circulacion_o_desvios",
    "restriccion_vehicular",
    "sector",
    "trabajos_de_conservacion_vial",
)
ARCHIVE_COLUMNS = (*TIME_COLUMNS, *POSITION, *TEXT_COLUMNS)

# The feed has no incident ID, so the start time and coordinates form the natural key.
KEY = (START, *POSITION)
INCIDENT = ColumnLayout(key=KEY, seen=SEEN, start=START, end=END)

# Timestamps are stored in local time at this fixed UTC offset (no daylight saving time).
LOCAL_ZONE = "-04:00"

# Accented column names used in CSV headers and map popups.
ACCENTED_NAMES = {
    "seccion": "sección",
    "alternativa_de_circulacion_o_desvios": "alternativa_de_circulación_o_desvios",
    "restriccion_vehicular": "restricción_vehicular",
    "trabajos_de_conservacion_vial": "trabajos_de_conservación_vial",
}

# Feed record fields: top-level scalars, then nested structs. All leaf values are strings.
FEED_PLAIN_FIELDS = (
    "fecha_registro_hora",
    "latitud_inicio_seccion",
    "longitud_inicio_seccion",
    "inicio_seccion",
    "fin_seccion",
    "descr_sector",
)
FEED_OBJECTS = {
    "estado": ("codigo_estado", "descripcion_estado"),
    "evento": ("descripcion_evento",),
    "clima": ("descripcion_clima",),
    "horario_corte": ("descripcion_horario_de_corte",),
    "tipo_carretera": ("descripcion_tipo_carretera",),
    "transitable_con_desvio": ("descripcion_transitable_con_desvio",),
    "restriccion_vehicular": ("descripcion_restriccion_vehicular",),
    "trabajos_conservacion": ("descripcion_trabajos_conservacion_vial",),
}
FEED_FIELDS = (*FEED_PLAIN_FIELDS, *FEED_OBJECTS)


def columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    """Build the DDL string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


ARCHIVE_SCHEMA = ", ".join(
    [
        columns_ddl(TIME_COLUMNS, "timestamp_ntz"),
        columns_ddl(POSITION, "double"),
        columns_ddl(TEXT_COLUMNS, "string"),
    ]
)
FEED_SCHEMA = ", ".join(
    [columns_ddl(FEED_PLAIN_FIELDS, "string")]
    + [
        f"{name} struct<{columns_ddl(fields, 'string')}>"
        for name, fields in FEED_OBJECTS.items()
    ]
)

TABLE_SCHEMAS = {
    "incident_archive": f"row_id bigint, {ARCHIVE_SCHEMA}",
    "archive_lines": "line_no bigint, line string",
    "feed_records": f"record_id bigint, poll_ts timestamp_ntz, landed_at timestamp_ltz, {FEED_SCHEMA}",
    "feed_payloads": (
        "payload_id bigint, poll_ts timestamp_ntz, landed_at timestamp_ltz, http_status int, body string"
    ),
    "map_pages": "page_id bigint, poll_ts timestamp_ntz, url string, html string",
    "pages": "page_id bigint, url string, html string",
    "proxy_exports": "run_id bigint, page int, payload string",
    "proxy_listings": "page_id bigint, run_id bigint, layout string, html string",
    "proxy_types": "code string, label string",
}

# Feed status values and the two incident classes reported in the summaries.
CONFLICT_STATUS = "e - no transitable por conflictos sociales"
CONFLICT_WORD = "conflictos"
IMPASSABLE_WORDS = "no transitable"
CONFLICT = "conflicto"
NO_CONFLICT = "no_conflicto"
CLASSES = (CONFLICT, NO_CONFLICT)

# Bounding box of the road network, in degrees.
LATITUDE_RANGE = (-23, -9)
LONGITUDE_RANGE = (-70, -57)


def published_name(column: str) -> str:
    """Return an archive column's name as it appears in CSV headers and popups."""
    return ACCENTED_NAMES.get(column, column)


def is_conflict() -> Column:
    """Check whether the road is closed by a social conflict. Exact match used for counts; never null."""
    return col("estado").eqNullSafe(CONFLICT_STATUS)


def mentions_conflict() -> Column:
    """Check whether the status mentions conflicts, even if the road is passable. Substring match used for maps."""
    return col("estado").contains(CONFLICT_WORD)


def is_impassable() -> Column:
    """Check whether the road is closed for any reason."""
    return col("estado").contains(IMPASSABLE_WORDS)


def incident_class() -> Column:
    """Return the ``clase`` column: conflicto if the status equals ``CONFLICT_STATUS``, otherwise no_conflicto."""
    return classify_in_set(
        col("estado"), [CONFLICT_STATUS], CONFLICT, NO_CONFLICT
    ).alias("clase")


def class_flags() -> dict[str, Column]:
    """Return one predicate per incident class, for use in conditional counts."""
    return {CONFLICT: is_conflict(), NO_CONFLICT: ~is_conflict()}


def is_within_bounds(latitude: Column, longitude: Column) -> Column:
    """Check whether a point is in the road network's bounding box. Zero, swapped and unsigned coordinates fail."""
    return latitude.between(*LATITUDE_RANGE) & longitude.between(*LONGITUDE_RANGE)


def is_position_in_bounds() -> Column:
    """Check whether the row's coordinates are in the road network's bounding box."""
    return is_within_bounds(col("latitud"), col("longitud"))
