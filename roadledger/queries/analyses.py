"""Duration, cause, section, geospatial and road network queries over the archive table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans import causes, durations, geography, network, places, sections
from roadledger.queries import sql
from roadledger.queries.common import NOW, load_archive_table

_END_OR_NOW = f"coalesce(fecha_fin, {sql.NOW})"
_INTERVALS = f"SELECT *, {sql.END_OR_NEVER} AS until FROM incident_archive WHERE fecha_reporte < until"
_PLACED_CONFLICTS = f"""
    SELECT *, floor(latitud * 10)::INTEGER AS cell_lat, floor(longitud * 10)::INTEGER AS cell_lon
    FROM incident_archive WHERE {sql.MENTIONS_CONFLICT} AND {sql.IN_AREA}"""
_PLACES = """list_filter(
    [regexp_extract(seccion, '(?s)^(.*?) - (.*)$', 1), regexp_extract(seccion, '(?s)^(.*?) - (.*)$', 2)],
    lambda place: place NOT IN ('', 'none'))"""

# Connected components: label each node with the smallest node reachable from it.
# Requires ``nodes(node)`` and ``links(a, b)``, with each edge listed in both directions.
_COMPONENTS = """
    reach(node, other) AS (SELECT node, node FROM nodes UNION SELECT node, b FROM reach JOIN links ON a = other),
    components AS (SELECT node, min(other) AS least, count(*) AS size FROM reach GROUP BY node)"""


def resolution_time_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute resolution time statistics by cause and road type, with exact quantiles."""
    return durations.resolution_stats(
        load_archive_table(spark, tables), ["evento", "tipo_de_carretera"]
    )


RESOLUTION_TIME_STATS_SQL = f"""
    SELECT evento, tipo_de_carretera, count(*) AS n_closed, avg(hours) AS mean_hours,
           quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours, max(hours) AS max_hours
    FROM (SELECT *, {sql.seconds_between("fecha_reporte", "fecha_fin")} / 3600 AS hours FROM incident_archive)
    WHERE hours >= 0 GROUP BY ALL"""


def slowest_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten longest-running incidents for each cause."""
    return durations.longest_incidents(load_archive_table(spark, tables), NOW)


SLOWEST_INCIDENTS_SQL = f"""
    SELECT evento,
           (row_number() OVER (PARTITION BY evento ORDER BY duration_seconds DESC, row_id))::INTEGER AS duration_rank,
           row_id, seccion, duration_seconds, fecha_fin IS NULL AS still_open
    FROM (SELECT *, {sql.whole_seconds_between("fecha_reporte", _END_OR_NOW)} AS duration_seconds FROM incident_archive)
    WHERE duration_seconds >= 0 QUALIFY duration_rank <= 10"""


def overdue_open_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Return open incidents older than the 90th percentile resolution time for their cause."""
    return durations.overdue_incidents(load_archive_table(spark, tables), NOW)


OVERDUE_OPEN_INCIDENTS_SQL = f"""
    WITH limits AS (
        SELECT evento AS cause,
               list_sort(list({sql.whole_seconds_between("fecha_reporte", "fecha_fin")}))[(9 * count(*) + 9) // 10]
                   AS limit_seconds
        FROM incident_archive WHERE fecha_fin >= fecha_reporte GROUP BY evento)
    SELECT row_id, evento, seccion, {sql.whole_seconds_between("fecha_reporte", sql.NOW)} AS age_seconds, limit_seconds
    FROM incident_archive JOIN limits ON evento IS NOT DISTINCT FROM cause
    WHERE fecha_fin IS NULL AND age_seconds > limit_seconds"""


def resolution_survival_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve by elapsed hour, treating open incidents as right-censored."""
    return durations.survival_curve(load_archive_table(spark, tables), NOW)


RESOLUTION_SURVIVAL_CURVE_SQL = f"""
    WITH counted AS (
        SELECT {sql.CLASS} AS clase, ceil({sql.seconds_between("fecha_reporte", _END_OR_NOW)} / 3600)::BIGINT AS elapsed_hours,
               count(fecha_fin) AS n_resolved, count(*) - count(fecha_fin) AS n_censored
        FROM incident_archive WHERE {_END_OR_NOW} >= fecha_reporte GROUP BY ALL),
    at_risk AS (
        SELECT clase, elapsed_hours,
               (sum(n_resolved + n_censored) OVER (PARTITION BY clase ORDER BY elapsed_hours DESC))::BIGINT
                   AS n_at_risk,
               n_resolved, n_censored
        FROM counted)
    SELECT *, product(1 - n_resolved / n_at_risk) OVER (PARTITION BY clase ORDER BY elapsed_hours) AS survival
    FROM at_risk"""


def weather_cause_lift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the lift of each incident cause under each weather condition."""
    return causes.weather_lift(load_archive_table(spark, tables))


WEATHER_CAUSE_LIFT_SQL = """
    SELECT clima, evento, count(*) AS n_incidents,
           count(*) / sum(count(*)) OVER (PARTITION BY clima) AS share_of_weather,
           share_of_weather / (sum(count(*)) OVER (PARTITION BY evento) / sum(count(*)) OVER ()) AS lift
    FROM incident_archive WHERE clima <> '' AND evento <> '' GROUP BY clima, evento"""


def section_closure_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each road section's overlapping or adjacent closure intervals into episodes."""
    return sections.closure_episodes(load_archive_table(spark, tables), NOW)


SECTION_CLOSURE_EPISODES_SQL = f"""
    WITH closures AS (
        SELECT *, least(fecha_fin, {sql.NOW}) AS until FROM incident_archive
        WHERE {sql.IS_IMPASSABLE} AND seccion IS NOT NULL AND fecha_reporte < until),
    marked AS (
        SELECT *, coalesce(fecha_reporte > max(until) OVER (
            PARTITION BY seccion ORDER BY fecha_reporte, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
            AS begins
        FROM closures)
    SELECT seccion, min(fecha_reporte) AS episode_start, max(until) AS episode_end, count(*) AS n_incidents,
           bool_or(fecha_fin IS NULL) AS still_open
    FROM (SELECT *, count_if(begins) OVER (PARTITION BY seccion ORDER BY fecha_reporte, row_id) AS episode FROM marked)
    GROUP BY seccion, episode"""


def monthly_section_downtime(spark: SparkSession, tables: str) -> DataFrame:
    """Compute downtime per road section and month, counting overlapping closures once."""
    return sections.monthly_downtime(section_closure_episodes(spark, tables))


MONTHLY_SECTION_DOWNTIME_SQL = f"""
    WITH months AS (
        SELECT *, unnest(range(date_trunc('month', episode_start), episode_end, INTERVAL 1 MONTH)) AS month
        FROM ({SECTION_CLOSURE_EPISODES_SQL}))
    SELECT seccion, month::DATE AS month_start,
           (sum(epoch_us(least(episode_end, month + INTERVAL 1 MONTH)) - epoch_us(greatest(episode_start, month)))
               // 1000000)::BIGINT AS closed_seconds,
           count(*) AS n_episodes, closed_seconds / {sql.seconds_between("month", "month + INTERVAL 1 MONTH")} AS closed_share
    FROM months GROUP BY seccion, month"""


def peak_concurrency_by_section(spark: SparkSession, tables: str) -> DataFrame:
    """Return each road section's peak number of concurrent incidents and when it was first reached."""
    return sections.peak_concurrency(load_archive_table(spark, tables))


PEAK_CONCURRENCY_BY_SECTION_SQL = f"""
    WITH intervals AS ({_INTERVALS}),
    at_each_start AS (
        SELECT a.seccion, a.fecha_reporte, count(*) AS active
        FROM intervals a JOIN intervals b
            ON a.seccion IS NOT DISTINCT FROM b.seccion AND b.fecha_reporte <= a.fecha_reporte
                AND a.fecha_reporte < b.until
        GROUP BY a.row_id, a.seccion, a.fecha_reporte)
    SELECT seccion, count(*) AS n_incidents, max(active) AS peak_active,
           first(fecha_reporte ORDER BY active DESC, fecha_reporte) AS peak_at
    FROM at_each_start GROUP BY seccion"""


def incidents_during_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """For each conflict, count the non-conflict incidents on its road section that overlap it in time."""
    return sections.incidents_during_conflicts(load_archive_table(spark, tables))


INCIDENTS_DURING_CONFLICTS_SQL = f"""
    WITH intervals AS ({_INTERVALS})
    SELECT c.row_id, c.seccion, count(o.row_id) AS n_overlapping,
           {sql.count_where("o.fecha_reporte >= c.fecha_reporte")} AS n_started_during
    FROM (FROM intervals WHERE {sql.IS_CONFLICT} AND seccion IS NOT NULL) c
    LEFT JOIN (FROM intervals WHERE NOT {sql.IS_CONFLICT}) o
        ON o.seccion = c.seccion AND o.fecha_reporte < c.until AND c.fecha_reporte < o.until
    GROUP BY ALL"""


def repair_misplaced_points(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate positions for incidents excluded from maps due to missing, unsigned or swapped coordinates."""
    return geography.repair_coordinates(load_archive_table(spark, tables))


REPAIR_MISPLACED_POINTS_SQL = f"""
    WITH unplaced AS (FROM incident_archive WHERE {sql.IN_AREA} IS NOT TRUE),
    centres AS (
        SELECT seccion, avg(latitud) AS lat, avg(longitud) AS lon
        FROM incident_archive WHERE {sql.IN_AREA} GROUP BY ALL),
    guesses(row_id, preference, repair, latitud, longitud) AS (
        SELECT row_id, 1, 'unsigned', -abs(latitud), -abs(longitud) FROM unplaced
        UNION ALL SELECT row_id, 2, 'swapped', -abs(longitud), -abs(latitud) FROM unplaced
        UNION ALL SELECT row_id, 3, 'section', lat, lon FROM unplaced JOIN centres USING (seccion)
        UNION ALL SELECT row_id, 4, 'unknown', NULL, NULL FROM unplaced)
    SELECT * EXCLUDE (preference) FROM guesses WHERE {sql.IN_AREA} OR repair = 'unknown'
    QUALIFY preference = min(preference) OVER (PARTITION BY row_id)"""


def conflict_hotspot_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Rank 0.1-degree grid cells by conflict count within each month."""
    return geography.hotspot_cells(load_archive_table(spark, tables))


CONFLICT_HOTSPOT_CELLS_SQL = f"""
    SELECT date_trunc('month', fecha_reporte)::DATE AS month_start, cell_lat, cell_lon, count(*) AS n_conflicts,
           count(DISTINCT fecha_reporte::DATE) AS n_days,
           (rank() OVER (PARTITION BY month_start ORDER BY count(*) DESC))::INTEGER AS cell_rank
    FROM ({_PLACED_CONFLICTS}) WHERE fecha_reporte IS NOT NULL GROUP BY 1, 2, 3"""


def recurring_conflict_sites(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact coordinates where conflicts started on at least two distinct days."""
    return geography.recurring_sites(load_archive_table(spark, tables))


RECURRING_CONFLICT_SITES_SQL = f"""
    WITH days AS (
        SELECT DISTINCT latitud, longitud, fecha_reporte::DATE AS day FROM ({_PLACED_CONFLICTS}) WHERE day IS NOT NULL)
    SELECT latitud, longitud, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day,
           min(gap)::INTEGER AS min_gap_days, max(gap)::INTEGER AS max_gap_days
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY latitud, longitud ORDER BY day) AS gap FROM days)
    GROUP BY ALL HAVING count(*) >= 2"""


def nearest_open_conflict(spark: SparkSession, tables: str) -> DataFrame:
    """Find the nearest open conflict within 50 km of each open non-conflict incident."""
    return geography.nearest_open_conflict(load_archive_table(spark, tables))


NEAREST_OPEN_CONFLICT_SQL = f"""
    WITH placed AS (
        SELECT row_id, latitud, longitud, coalesce({sql.MENTIONS_CONFLICT}, false) AS conflict
        FROM incident_archive WHERE fecha_fin IS NULL AND {sql.IN_AREA}),
    distances AS (
        SELECT o.row_id, c.row_id AS conflict_row_id, round(2 * 6371000 * asin(sqrt(
            pow(sin(radians(o.latitud - c.latitud) / 2), 2)
            + cos(radians(o.latitud)) * cos(radians(c.latitud)) * pow(sin(radians(o.longitud - c.longitud) / 2), 2)
            )))::BIGINT AS distance_m
        FROM placed o JOIN placed c ON c.latitud BETWEEN o.latitud - 1 AND o.latitud + 1
        WHERE c.conflict AND NOT o.conflict AND distance_m <= 50000)
    SELECT row_id, conflict_row_id, distance_m FROM placed LEFT JOIN distances USING (row_id) WHERE NOT conflict
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance_m, conflict_row_id) = 1"""


def conflict_cell_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster adjacent high-conflict grid cells into zones using connected components."""
    return geography.conflict_zones(load_archive_table(spark, tables))


CONFLICT_CELL_CLUSTERS_SQL = f"""
    WITH RECURSIVE nodes AS (
        SELECT [cell_lat, cell_lon] AS node, count(*) AS n_conflicts FROM ({_PLACED_CONFLICTS})
        GROUP BY node QUALIFY count(*) >= avg(count(*)) OVER ()),
    links AS (
        SELECT x.node AS a, y.node AS b FROM nodes x JOIN nodes y
            ON y.node[1] BETWEEN x.node[1] - 1 AND x.node[1] + 1 AND y.node[2] BETWEEN x.node[2] - 1 AND x.node[2] + 1),
    {_COMPONENTS}
    SELECT node[1] AS cell_lat, node[2] AS cell_lon, n_conflicts, least[1] AS zone_lat, least[2] AS zone_lon,
           size AS zone_cells, (sum(n_conflicts) OVER (PARTITION BY least))::BIGINT AS zone_conflicts
    FROM nodes JOIN components USING (node)"""


def blocked_corridors(spark: SparkSession, tables: str) -> DataFrame:
    """Group each day's impassable road sections into connected corridors."""
    return network.blocked_corridors(load_archive_table(spark, tables), NOW)


BLOCKED_CORRIDORS_SQL = f"""
    WITH RECURSIVE nodes AS (
        SELECT DISTINCT struct_pack(fecha := tick::DATE, seccion) AS node, {_PLACES} AS places
        FROM {sql.noon_ticks("incident_archive")} JOIN incident_archive ON {sql.is_active_at("tick")}
        WHERE {sql.IS_IMPASSABLE} AND seccion IS NOT NULL),
    ends AS (SELECT node, unnest(places) AS place FROM nodes),
    links AS (
        SELECT x.node AS a, y.node AS b FROM ends x JOIN ends y ON x.node.fecha = y.node.fecha AND x.place = y.place),
    {_COMPONENTS}
    SELECT node.fecha, node.seccion, least.seccion AS corridor, size AS n_sections FROM components"""


def isolated_road_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the known road network, excluding sections with an active closure."""
    return network.isolated_regions(load_archive_table(spark, tables))


ISOLATED_ROAD_REGIONS_SQL = f"""
    WITH RECURSIVE roads AS (
        SELECT {_PLACES} AS places, {sql.count_where(f"fecha_fin IS NULL AND {sql.IS_IMPASSABLE}")} AS closures
        FROM incident_archive GROUP BY seccion),
    nodes AS (SELECT DISTINCT unnest(places) AS node FROM roads),
    links AS (SELECT unnest(places) AS a, unnest(list_reverse(places)) AS b FROM roads WHERE closures = 0),
    {_COMPONENTS}
    SELECT node AS place, least AS region_name, size AS n_places FROM components"""


def incident_identity_chains(spark: SparkSession, tables: str) -> DataFrame:
    """Link archive rows of the same incident whose key changed after a start time or position correction."""
    return network.identity_chains(load_archive_table(spark, tables))


INCIDENT_IDENTITY_CHAINS_SQL = f"""
    WITH RECURSIVE nodes AS (SELECT row_id AS node FROM incident_archive),
    links AS (
        SELECT unnest([x.row_id, y.row_id]) AS a, unnest([y.row_id, x.row_id]) AS b
        FROM incident_archive x JOIN incident_archive y ON x.seccion = y.seccion AND x.fecha_fin = y.fecha_consulta
        WHERE x.fecha_reporte = y.fecha_reporte OR (x.latitud = y.latitud AND x.longitud = y.longitud)),
    {_COMPONENTS}
    SELECT row_id, least AS chain_id, size AS chain_rows, min(fecha_reporte) OVER chain AS chain_start,
           if(count(fecha_fin) OVER chain = size, max(fecha_fin) OVER chain, NULL) AS chain_end
    FROM incident_archive JOIN components ON node = row_id WINDOW chain AS (PARTITION BY least)"""


def resolve_sector_places(spark: SparkSession, tables: str) -> DataFrame:
    """Build a gazetteer by grouping sector descriptions that refer to the same location."""
    return places.build_gazetteer(load_archive_table(spark, tables))
