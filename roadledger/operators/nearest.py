"""Exact nearest-neighbour join on the sphere, with a per-point cost that barely grows with target density.

Targets are indexed in a hierarchical grid. At each level, a point prunes the cells that cannot contain
anything nearer than its best candidate so far, and it is finally compared with the few targets in the
remaining cells. The area must not reach a pole or the antimeridian.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    explode,
    floor,
    least,
    lit,
    posexplode,
    radians,
    sequence,
    struct,
)

from roadledger.functions.geo import (
    EARTH_RADIUS_M,
    Point,
    distance_m,
    min_distance_to_box_m,
)
from roadledger.operators.keys import join_on_key
from roadledger.session import checkpoint

SITES_PER_CELL = 64
_FINEST_CELL_DEGREES = 1e-5
_CELLS_PER_SIDE = 4


def nearest_within(
    df: DataFrame,
    targets: DataFrame,
    coord_cols: tuple[str, str],
    id_col: str,
    radius_m: int,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Add ``nearest_id`` and ``distance_m`` to each row; both are null if no target is within the radius.

    ``coord_cols`` names the latitude and longitude columns in both tables. Distances are rounded to whole
    metres, and ties are broken by the lowest ``id_col``.
    """
    point = Point.of(*coord_cols)
    site = Point.of("site_lat", "site_lon")
    lowest_ids = (
        targets.dropna(subset=list(coord_cols)).groupBy(*coord_cols).agg(F.min(id_col))
    )
    sites = checkpoint(lowest_ids.toDF("site_lat", "site_lon", "nearest_id"))
    radius_rad = (radius_m + 1) / EARTH_RADIUS_M
    sizes = _cell_sizes(sites, site, math.degrees(radius_rad), sites_per_cell)

    # ``bound`` is the distance to the nearest site so far. A site up to a metre farther may still tie after rounding.
    may_contain_nearest = col("least") <= col("bound") + 1
    min_sample_distance = F.min("to_sample").over(Window.partitionBy(*coord_cols))
    points = (
        df.select(*coord_cols).dropna().distinct().withColumn("bound", lit(radius_m))
    )
    candidates = _candidate_cells(points, point, radius_rad, sizes[0])
    for parent_size, size in pairwise(sizes):
        candidates = (
            candidates.withColumnRenamed("cell", "parent")
            .join(_summarize_cells(sites, site, size, parent_size), "parent")
            .withColumn(
                "least",
                min_distance_to_box_m(
                    point, Point.of("south", "west"), Point.of("north", "east")
                ),
            )
            .filter(may_contain_nearest)
            .withColumn(
                "to_sample",
                distance_m(point, Point.of("sample.site_lat", "sample.site_lon")),
            )
            .withColumn("bound", least("bound", min_sample_distance))
            .filter(may_contain_nearest)
            .select(*coord_cols, "bound", "cell")
        )

    nearest = (
        candidates.join(sites.withColumn("cell", _cell_index(site, sizes[-1])), "cell")
        .withColumn("distance_m", floor(distance_m(point, site) + 0.5))
        .filter(col("distance_m") <= radius_m)
        .groupBy(*coord_cols)
        .agg(F.min(struct("distance_m", "nearest_id")).alias("best"))
    )
    return join_on_key(
        df,
        nearest.select(*coord_cols, "best.nearest_id", "best.distance_m"),
        coord_cols,
        "left",
    )


def _cell_sizes(
    sites: DataFrame, site: Point, radius_degrees: float, sites_per_cell: int
) -> list[float]:
    """Return cell sizes from about the search radius down to the first at which no cell exceeds ``sites_per_cell``."""
    # Powers of two divide exactly, so every cell lies within a single parent cell.
    sizes = [2.0 ** math.ceil(math.log2(radius_degrees))]
    while sizes[-1] > _FINEST_CELL_DEGREES:
        sizes.append(sizes[-1] / _CELLS_PER_SIDE)
    cells = sites.select(
        posexplode(array(*(_cell_index(site, size) for size in sizes))).alias(
            "level", "cell"
        )
    )
    dense_cells = (
        cells.groupBy("level", "cell").count().filter(col("count") > sites_per_cell)
    )
    (max_dense_level,) = dense_cells.agg(F.max("level")).first()
    return sizes[: 1 if max_dense_level is None else max_dense_level + 2]


def _cell_index(point: Point, size: float) -> Column:
    return struct(
        floor(point.lat / size).alias("y"), floor(point.lon / size).alias("x")
    )


def _summarize_cells(
    sites: DataFrame, site: Point, size: float, parent_size: float
) -> DataFrame:
    """Return the non-empty cells of one level, each with the bounding box of its sites and one sample site."""
    return sites.groupBy(
        _cell_index(site, parent_size).alias("parent"),
        _cell_index(site, size).alias("cell"),
    ).agg(
        F.min(site.lat).alias("south"),
        F.max(site.lat).alias("north"),
        F.min(site.lon).alias("west"),
        F.max(site.lon).alias("east"),
        F.min(struct(*site)).alias("sample"),
    )


def _candidate_cells(
    points: DataFrame, point: Point, radius_rad: float, size: float
) -> DataFrame:
    def explode_cell_range(centre: Column, degrees: Column | float) -> Column:
        return explode(
            sequence(floor((centre - degrees) / size), floor((centre + degrees) / size))
        )

    lon_delta = F.degrees(
        asin(least(math.sin(radius_rad) / cos(radians(point.lat)), lit(1.0)))
    )
    exploded = points.withColumn(
        "y", explode_cell_range(point.lat, math.degrees(radius_rad))
    )
    exploded = exploded.withColumn("x", explode_cell_range(point.lon, lon_delta))
    return exploded.select(*points.columns, struct("y", "x").alias("cell"))
