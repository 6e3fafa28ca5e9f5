"""Geospatial analysis of incidents. Coordinates outside the road network's bounds are treated as unknown.

The bounds cover fewer than 20,000 grid cells of 0.1 degrees, which limits the size of every window over cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    datediff,
    desc,
    explode,
    expr,
    floor,
    get,
    lit,
    rank,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from roadledger.functions.times import month_start
from roadledger.operators.components import with_component
from roadledger.operators.keys import join_on_key
from roadledger.operators.nearest import nearest_within
from roadledger.schema import (
    END,
    POSITION,
    START,
    is_position_in_bounds,
    mentions_conflict,
    is_within_bounds,
)
from roadledger.session import checkpoint

_CELLS_PER_DEGREE = 10

# Adjacency is symmetric, so four of a cell's eight neighbours are enough to find every edge.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def geolocated_conflicts(archive: DataFrame) -> DataFrame:
    """Return the rows that mention conflicts and have valid coordinates."""
    return archive.filter(mentions_conflict() & is_position_in_bounds())


def repair_coordinates(archive: DataFrame) -> DataFrame:
    """Estimate coordinates for rows where they are missing or invalid, recording the method in ``repair``.

    Missing minus signs and swapped coordinates are corrected exactly. Other rows are imputed with the
    centroid of their section, or remain ``unknown``.
    """
    # Sum as decimals so the result does not depend on row order.
    mean_coords = (
        F.sum(col(name).cast("decimal(8,5)")).cast("double") / count("*")
        for name in POSITION
    )
    centroids = (
        archive.filter(is_position_in_bounds() & col("seccion").isNotNull())
        .groupBy("seccion")
        .agg(*mean_coords)
    )
    invalid_rows = join_on_key(
        archive.filter(~is_position_in_bounds().eqNullSafe(True)),
        centroids.toDF("seccion", "mean_lat", "mean_lon"),
        ["seccion"],
        "left",
    )
    neg_lat, neg_lon = (-F.abs(name) for name in POSITION)
    candidates = {
        "unsigned": (neg_lat, neg_lon),
        "swapped": (neg_lon, neg_lat),
        "section": (col("mean_lat"), col("mean_lon")),
    }
    first_valid = coalesce(
        *(
            when(
                is_within_bounds(lat, lon),
                struct(lit(method).alias("repair"), lat.alias("lat"), lon.alias("lon")),
            )
            for method, (lat, lon) in candidates.items()
        )
    )
    method = coalesce(first_valid["repair"], lit("unknown")).alias("repair")
    return invalid_rows.select(
        "row_id",
        method,
        first_valid["lat"].alias("latitud"),
        first_valid["lon"].alias("longitud"),
    )


def hotspot_cells(archive: DataFrame) -> DataFrame:
    """Count conflicts by start month and grid cell, and rank the cells within each month."""
    day_bitmask = bit_or(expr(f"shiftleft(1L, day(CAST({START} AS date)))"))
    cells = (
        geolocated_conflicts(archive)
        .filter(col(START).isNotNull())
        .groupBy(month_start(col(START)).alias("month_start"), *_cell_columns())
        .agg(
            count("*").alias("n_conflicts"),
            bit_count(day_bitmask).cast("long").alias("n_days"),
        )
    )
    rank_window = Window.partitionBy("month_start").orderBy(desc("n_conflicts"))
    return cells.withColumn("cell_rank", rank().over(rank_window))


def recurring_sites(archive: DataFrame) -> DataFrame:
    """Return the exact coordinates where conflicts began on two or more dates, with the gaps between dates."""
    # The collected set stays small: at most one entry per date for each site.
    sites = (
        geolocated_conflicts(archive)
        .groupBy(*POSITION)
        .agg(sort_array(collect_set(col(START).cast("date"))).alias("days"))
        .filter(size("days") >= 2)
    )
    gaps = transform("days", lambda day, i: datediff(day, get("days", i - 1)))
    return sites.select(
        *POSITION,
        size("days").cast("long").alias("n_days"),
        array_min("days").alias("first_day"),
        array_max("days").alias("last_day"),
        array_min(gaps).alias("min_gap_days"),
        array_max(gaps).alias("max_gap_days"),
    )


def nearest_open_conflict(archive: DataFrame, radius_m: int = 50_000) -> DataFrame:
    """Find the nearest open conflict within ``radius_m`` of each open non-conflict incident."""
    is_target = coalesce(mentions_conflict(), lit(False)).alias("is_target")
    open_incidents = checkpoint(
        archive.filter(col(END).isNull() & is_position_in_bounds()).select(
            "row_id", *POSITION, is_target
        )
    )
    matches = nearest_within(
        open_incidents.filter("NOT is_target"),
        open_incidents.filter("is_target"),
        POSITION,
        "row_id",
        radius_m,
    )
    return matches.select(
        "row_id", col("nearest_id").alias("conflict_row_id"), "distance_m"
    )


def conflict_zones(archive: DataFrame) -> DataFrame:
    """Assign each grid cell with at least the mean conflict count to a zone of adjacent dense cells."""
    n_conflicts = col("n_conflicts")
    global_window = Window.partitionBy()
    cells = (
        geolocated_conflicts(archive)
        .groupBy(*_cell_columns())
        .agg(count("*").alias("n_conflicts"))
    )
    is_dense = n_conflicts * count("*").over(global_window) >= F.sum(n_conflicts).over(
        global_window
    )
    dense_cells = checkpoint(
        cells.withColumn("dense", is_dense).filter("dense").drop("dense")
    )

    neighbour_ids = array(
        *(
            _cell_id(lat_offset, lon_offset)
            for lat_offset, lon_offset in _NEIGHBOUR_OFFSETS
        )
    )
    candidate_edges = dense_cells.select(
        _cell_id().alias("cell"), explode(neighbour_ids).alias("neighbour")
    )
    edges = candidate_edges.join(
        dense_cells.select(_cell_id().alias("neighbour")), "neighbour", "left_semi"
    )

    zone_window = Window.partitionBy("component")
    first_cell = F.min(struct("cell_lat", "cell_lon")).over(zone_window)
    return with_component(dense_cells, _cell_id(), edges).select(
        *dense_cells.columns,
        first_cell["cell_lat"].alias("zone_lat"),
        first_cell["cell_lon"].alias("zone_lon"),
        count("*").over(zone_window).alias("zone_cells"),
        F.sum(n_conflicts).over(zone_window).alias("zone_conflicts"),
    )


def _cell_columns() -> list[Column]:
    return [
        floor(col(coord_col) * _CELLS_PER_DEGREE).cast("int").alias(cell_col)
        for coord_col, cell_col in zip(POSITION, ("cell_lat", "cell_lon"))
    ]


def _cell_id(lat_offset: int = 0, lon_offset: int = 0) -> Column:
    return concat_ws(",", col("cell_lat") + lat_offset, col("cell_lon") + lon_offset)
