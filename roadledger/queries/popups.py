"""Queries that extract incidents and labels from stored HTML pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, posexplode

from roadledger.jobs import snapshots
from roadledger.plans import feed_health
from roadledger.queries import sql
from roadledger.queries.common import create_scratch_store, table
from roadledger.queries.feed import ACCEPTED_PAYLOAD_RECORDS
from roadledger.schema import POSITION
from roadledger.sources import popups, web_pages


def filter_not_contains(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw non-video popups, each with its index among all popups on its page."""
    exploded_popups = posexplode(popups.popup_calls(col("html"))).alias(
        "place", "popup"
    )
    return (
        table(spark, tables, "map_pages")
        .select("page_id", exploded_popups)
        .filter(popups.is_incident_popup(col("popup")))
    )


FILTER_NOT_CONTAINS_SQL = r"""
    WITH pages AS (
        SELECT page_id, regexp_extract_all(html, '\.bindPopup\(''<img alt="" src=[^\n]*') AS calls FROM map_pages)
    FROM (SELECT page_id, (generate_subscripts(calls, 1) - 1)::INTEGER AS place, unnest(calls) AS popup FROM pages)
    WHERE NOT contains(popup, 'youtube')"""


def extract_fragments(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the HTML fragment of each incident popup from the stored map pages."""
    return popups.extract_fragments(table(spark, tables, "map_pages")).select(
        "page_id", "pos", "fragment"
    )


EXTRACT_FRAGMENTS_SQL = f"""
    SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY place) - 1)::INTEGER AS pos,
           replace(popup, $$' + '$$, '') AS fragment
    FROM ({FILTER_NOT_CONTAINS_SQL})"""


def extract_label_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per label-value pair in each popup."""
    records_df = popups.with_label_values(extract_fragments(spark, tables))
    return records_df.select(
        "page_id", "pos", explode("fields").alias("label", "value")
    )


EXTRACT_LABEL_VALUES_SQL = rf"""
    WITH listed AS (
        SELECT page_id, pos, regexp_extract_all(fragment, '(?is)<b(\s[^>]*)?>.*?</b>[^<]*') AS elements
        FROM ({EXTRACT_FRAGMENTS_SQL})),
    bold AS (
        SELECT page_id, pos, len(elements) AS n, generate_subscripts(elements, 1) AS place, unnest(elements) AS element
        FROM listed),
    taken AS (
        SELECT page_id, pos, place, regexp_replace(element, '</[bB]>[^<]*$|<[^>]*>', '', 'g') AS inside,
               regexp_extract(element, '</[bB]>([^<]*)$', 1) AS after
        FROM bold WHERE place > n - 2 OR regexp_matches(element, '^[^>]*\s(?i:style)="[^"]*color: #f5b041'))
    SELECT page_id, pos, {sql.normalized(f"translate({sql.decoded('inside')}, ' :', '_')")} AS label,
           arg_max({sql.normalized(sql.decoded("after"))}, place) AS value
    FROM taken GROUP BY ALL"""


def records_to_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot each popup's fields into string columns, listing unmapped labels in ``other_labels``."""
    records_df = popups.popup_records(table(spark, tables, "map_pages"))
    return records_df.select("page_id", "pos", *popups.POPUP_COLUMNS, "other_labels")


_VALUES = ", ".join(
    f"max(value) FILTER (WHERE label = '{label}') AS {name}"
    for name, label in popups.POPUP_COLUMNS.items()
)
_LABELS = sql.expand_template("'@'", popups.POPUP_COLUMNS.values())
RECORDS_TO_COLUMNS_SQL = f"""
    SELECT page_id, pos, {_VALUES},
           coalesce(list(label ORDER BY label) FILTER (WHERE label NOT IN ({_LABELS})), []) AS other_labels
    FROM ({EXTRACT_FRAGMENTS_SQL}) LEFT JOIN ({EXTRACT_LABEL_VALUES_SQL}) USING (page_id, pos)
    GROUP BY page_id, pos"""


def job_popup_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return typed snapshots of the map pages, excluding polls with invalid values."""
    version = snapshots.build_popup_snapshots(
        table(spark, tables, "map_pages"), create_scratch_store(spark, "popups")
    )
    return version.read("snapshots")


JOB_POPUP_SNAPSHOT_SQL = f"""
    WITH accepted AS (
        FROM ({RECORDS_TO_COLUMNS_SQL}) JOIN map_pages USING (page_id)
        QUALIFY NOT bool_or({sql.junk_time("fecha_reporte")} OR {sql.expand_template(sql.is_invalid_number("@"), POSITION, " OR ")})
            OVER (PARTITION BY poll_ts))
    SELECT page_id, pos, poll_ts AS fecha_consulta, {sql.time_of("fecha_reporte")} AS fecha_reporte,
           NULL::TIMESTAMP AS fecha_fin, {sql.expand_template(sql.parse_coordinate("@") + " AS @", POSITION)}, {sql.TEXTS}
    FROM accepted"""


def compare_map_with_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the incidents reported by the map pages and the JSON feed for each poll."""
    return feed_health.compare_map_with_feed(
        table(spark, tables, "map_pages"), table(spark, tables, "feed_payloads")
    )


COMPARE_MAP_WITH_FEED_SQL = f"""
    WITH in_feed AS MATERIALIZED (
        FROM ({ACCEPTED_PAYLOAD_RECORDS})
        QUALIFY row_number() OVER (PARTITION BY fecha_consulta, {sql.KEYS} ORDER BY payload_id, pos) = 1),
    on_map AS MATERIALIZED (
        FROM ({JOB_POPUP_SNAPSHOT_SQL})
        QUALIFY row_number() OVER (PARTITION BY fecha_consulta, {sql.KEYS} ORDER BY page_id, pos) = 1)
    SELECT coalesce(f.fecha_consulta, m.fecha_consulta) AS poll_ts, count(payload_id + page_id) AS n_both,
           {sql.count_where("page_id IS NULL")} AS n_feed_only, {sql.count_where("payload_id IS NULL")} AS n_map_only,
           count(payload_id + page_id) FILTER (WHERE f.estado IS DISTINCT FROM m.estado) AS n_status_differs,
           count(payload_id + page_id) FILTER (WHERE f.clima IS DISTINCT FROM m.clima) AS n_weather_differs
    FROM in_feed f FULL JOIN on_map m ON f.fecha_consulta = m.fecha_consulta AND {sql.null_safe_key_match("f", "m")}
    GROUP BY 1 HAVING count(payload_id) > 0 AND count(page_id) > 0"""


def extract_broken_markup(spark: SparkSession, tables: str) -> DataFrame:
    """Extract bold labels and their trailing text from pages with unclosed or misnested tags."""
    return web_pages.extract_labels(table(spark, tables, "pages"))
