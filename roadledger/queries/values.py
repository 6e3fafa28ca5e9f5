"""Queries that show each cleaning step's input and output, for tracing how a stored value was derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, lower

from roadledger.functions import markup, parsing, text, times
from roadledger.queries import sql
from roadledger.queries.addresses import EXTRACT_TABLE_ROWS_SQL
from roadledger.queries.archive import SCAN_ARCHIVE_RAW_SQL
from roadledger.queries.common import load_csv_records, load_archive_table, table
from roadledger.queries.popups import EXTRACT_FRAGMENTS_SQL
from roadledger.schema import (
    END,
    LOCAL_ZONE,
    POSITION,
    SEEN,
    START,
    TIME_COLUMNS,
    incident_class,
)
from roadledger.sources import address_lists, popups, sightings


def _record_fields(spark: SparkSession, tables: str, *fields: str) -> DataFrame:
    return table(spark, tables, "feed_records").select("record_id", *fields)


def _starts(spark: SparkSession, tables: str) -> DataFrame:
    return load_archive_table(spark, tables).select("row_id", START)


def normalize_text(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase and trim each reported cause."""
    causes_df = _record_fields(spark, tables, "evento.descripcion_evento")
    return causes_df.withColumn(
        "evento", text.normalize_field(col("descripcion_evento"))
    )


NORMALIZE_TEXT_SQL = f"""
    SELECT *, {sql.normalized("descripcion_evento")} AS evento FROM (SELECT record_id, evento.* FROM feed_records)"""


def normalize_key(spark: SparkSession, tables: str) -> DataFrame:
    """Return each distinct bold label in the popups with its normalized name and occurrence count."""
    fragments_df = popups.extract_fragments(table(spark, tables, "map_pages"))
    label_counts_df = (
        fragments_df.select(inline(markup.bold_labels(col("fragment"))))
        .groupBy("label")
        .agg(count("*").alias("n"))
    )
    return label_counts_df.withColumn(
        "name", text.normalize_key(markup.text_of(col("label")))
    )


_LABEL_TEXT = sql.decoded("regexp_replace(label, '<[^>]*>', '', 'g')")
NORMALIZE_KEY_SQL = rf"""
    WITH labels AS (
        SELECT unnest(regexp_extract_all(fragment, '(?is)<b(?:\s[^>]*)?>(.*?)</b>', 1)) AS label
        FROM ({EXTRACT_FRAGMENTS_SQL}))
    SELECT *, {sql.normalized(f"translate({_LABEL_TEXT}, ' :', '_')")} AS name
    FROM (SELECT label, count(*) AS n FROM labels GROUP BY label)"""


def join_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Concatenate each record's start and end locations into a road section name."""
    locations_df = _record_fields(spark, tables, "inicio_seccion", "fin_seccion")
    return locations_df.withColumn(
        "seccion",
        text.normalize_text(
            text.join_labels(col("inicio_seccion"), col("fin_seccion"))
        ),
    )


JOIN_LABELS_SQL = f"""
    SELECT record_id, inicio_seccion, fin_seccion, {sql.joined("inicio_seccion", "fin_seccion")} AS seccion
    FROM feed_records"""


def default_if_blank(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize each record's free-text sector description, defaulting to an empty string."""
    sector = text.null_to_empty(text.normalize_field(col("descr_sector")))
    return _record_fields(spark, tables, "descr_sector").withColumn("sector", sector)


DEFAULT_IF_BLANK_SQL = f"""
    SELECT record_id, descr_sector, coalesce({sql.normalized("descr_sector")}, '') AS sector FROM feed_records"""


def parse_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each reported start time as a timestamp, distinguishing invalid values from blanks."""
    start = col("fecha_registro_hora")
    parsed_df = _record_fields(spark, tables, "fecha_registro_hora").withColumn(
        "parsed", parsing.parse_timestamp(start)
    )
    return parsed_df.withColumn(
        "junk", parsing.is_invalid_timestamp(start, col("parsed"))
    )


PARSE_TIMESTAMP_SQL = f"""
    SELECT record_id, fecha_registro_hora, {sql.time_of("fecha_registro_hora")} AS parsed,
           {sql.junk_time("fecha_registro_hora")} AS junk
    FROM feed_records"""


def parse_double(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each reported latitude as a double, distinguishing invalid values from blanks."""
    latitude = col("latitud_inicio_seccion")
    parsed_df = _record_fields(spark, tables, "latitud_inicio_seccion").withColumn(
        "parsed", parsing.parse_double(latitude)
    )
    return parsed_df.withColumn(
        "junk", parsing.is_invalid_double(latitude, col("parsed"))
    )


PARSE_DOUBLE_SQL = f"""
    SELECT record_id, latitud_inicio_seccion, {sql.parse_number("latitud_inicio_seccion")} AS parsed,
           {sql.is_invalid_number("latitud_inicio_seccion")} AS junk
    FROM feed_records"""


def round_coordinate(spark: SparkSession, tables: str) -> DataFrame:
    """Round the reported coordinates to five decimal places, the precision used in the incident key."""
    coordinates_df = _record_fields(
        spark, tables, *(f"{name}_inicio_seccion" for name in POSITION)
    )
    return coordinates_df.withColumns(
        {
            name: parsing.parse_coordinate(col(f"{name}_inicio_seccion"))
            for name in POSITION
        }
    )


ROUND_COORDINATE_SQL = f"""
    SELECT record_id, {sql.expand_template("@_inicio_seccion", POSITION)},
           {sql.expand_template(sql.parse_coordinate("@_inicio_seccion") + " AS @", POSITION)}
    FROM feed_records"""


def stamp_poll(spark: SparkSession, tables: str) -> DataFrame:
    """Add the archive's poll timestamp and a null end timestamp to each record."""
    return sightings.add_poll_timestamps(_record_fields(spark, tables, "poll_ts"))


STAMP_POLL_SQL = (
    f"SELECT record_id, poll_ts AS {SEEN}, NULL::TIMESTAMP AS {END} FROM feed_records"
)


def coerce_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Cast well-formed CSV rows to typed columns, preserving the valid values of partially invalid rows."""
    typed_df = sightings.coerce_schema(
        load_csv_records(spark, tables).filter("well_formed"), TIME_COLUMNS
    )
    return typed_df.select(
        "line_no", *TIME_COLUMNS, *POSITION, "bad_time", "bad_coordinate"
    )


COERCE_SCHEMA_SQL = f"""
    SELECT line_no, {sql.expand_template(sql.time_of("raw.@") + " AS @", TIME_COLUMNS)},
           {sql.expand_template(sql.parse_coordinate("raw.@") + " AS @", POSITION)},
           {sql.expand_template(sql.junk_time("raw.@"), TIME_COLUMNS, " OR ")} AS bad_time,
           {sql.expand_template(sql.is_invalid_number("raw.@"), POSITION, " OR ")} AS bad_coordinate
    FROM ({SCAN_ARCHIVE_RAW_SQL}) raw"""


def classify_in_set(spark: SparkSession, tables: str) -> DataFrame:
    """Map each archived status to the incident class used in the summaries."""
    return load_archive_table(spark, tables).select(
        "row_id", "estado", incident_class()
    )


CLASSIFY_IN_SET_SQL = (
    f"SELECT row_id, estado, {sql.CLASS} AS clase FROM incident_archive"
)


def to_wall_clock(spark: SparkSession, tables: str) -> DataFrame:
    """Return each record's ``landed_at`` in local time alongside its poll timestamp."""
    landed_local = times.to_local_time(col("landed_at"), LOCAL_ZONE).alias(
        "landed_local"
    )
    return table(spark, tables, "feed_records").select(
        "record_id", "poll_ts", landed_local
    )


TO_WALL_CLOCK_SQL = """
    SELECT record_id, poll_ts, make_timestamp(epoch_us(landed_at)) - INTERVAL 4 HOUR AS landed_local
    FROM feed_records"""


def localize_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each archived start time from local time to UTC."""
    return _starts(spark, tables).withColumn(
        "utc", times.local_to_utc(col(START), LOCAL_ZONE)
    )


LOCALIZE_ZONE_SQL = "SELECT row_id, fecha_reporte, fecha_reporte + INTERVAL 4 HOUR AS utc FROM incident_archive"


def at_noon(spark: SparkSession, tables: str) -> DataFrame:
    """Return each archived start time alongside noon on the same date."""
    return _starts(spark, tables).withColumn("noon", times.at_noon(col(START)))


AT_NOON_SQL = "SELECT row_id, fecha_reporte, fecha_reporte::DATE + INTERVAL 12 HOUR AS noon FROM incident_archive"


def at_midnight(spark: SparkSession, tables: str) -> DataFrame:
    """Truncate each archived start time to midnight."""
    return _starts(spark, tables).withColumn("midnight", times.at_midnight(col(START)))


AT_MIDNIGHT_SQL = "SELECT row_id, fecha_reporte, fecha_reporte::DATE::TIMESTAMP AS midnight FROM incident_archive"


def format_values(spark: SparkSession, tables: str) -> DataFrame:
    """Render the archived start times and coordinates in every output format."""
    start = col(START)
    return load_archive_table(spark, tables).select(
        "row_id",
        times.format_timestamp(start).alias("start_time"),
        times.format_date(start).alias("start_date"),
        times.format_iso(start, LOCAL_ZONE).alias("start_iso"),
        *(parsing.format_coordinate(col(name)).alias(name) for name in POSITION),
    )


FORMAT_VALUES_SQL = f"""
    SELECT row_id, strftime(fecha_reporte, '%Y-%m-%d %H:%M:%S') AS start_time,
           strftime(fecha_reporte, '%Y-%m-%d') AS start_date,
           strftime(fecha_reporte, '%Y-%m-%dT%H:%M:%S-04:00') AS start_iso,
           {sql.expand_template("if(NOT isnan(@), printf('%.5f', @), NULL) AS @", POSITION)}
    FROM incident_archive"""


def format_template(spark: SparkSession, tables: str) -> DataFrame:
    """Format each proxy listing row as ``scheme://ip:port``, regardless of table layout."""
    proxies_df = address_lists.extract_table_rows(
        table(spark, tables, "proxy_listings")
    )
    return proxies_df.select(
        "page_id", "pos", address_lists.address(lower("proxy_type"))
    )


FORMAT_TEMPLATE_SQL = f"""
    SELECT page_id, pos,
           coalesce(lower(proxy_type), 'None') || '://' || coalesce(ip, 'None') || ':' || coalesce(port, 'None')
               AS address
    FROM ({EXTRACT_TABLE_ROWS_SQL})"""
