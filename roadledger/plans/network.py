"""Graph analysis of the archive: places linked by road sections, and rows that belong to the same incident."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)

from roadledger.operators import timeline
from roadledger.operators.components import with_component
from roadledger.operators.keys import join_on_key, with_group_totals
from roadledger.plans.activity import noon_grid, tick_date
from roadledger.schema import END, INCIDENT, POSITION, SEEN, START, is_impassable
from roadledger.session import checkpoint

_PLACE_SEPARATOR = " - "
_MISSING_PLACE_VALUES = ("", "none")


def parse_section_places(section: Column) -> Column:
    """Parse a section name of the form ``a - b`` into an array of at most two place names."""
    endpoints = split(section, _PLACE_SEPARATOR, 2)
    return F.filter(
        endpoints,
        lambda place: section.contains(_PLACE_SEPARATOR)
        & ~place.isin(*_MISSING_PLACE_VALUES),
    )


def blocked_corridors(archive: DataFrame, now: datetime) -> DataFrame:
    """Group the sections that are impassable at noon each day into corridors connected by shared places."""
    closures = archive.filter(is_impassable() & col("seccion").isNotNull())
    noon_counts = timeline.active_counts(
        closures,
        INCIDENT,
        noon_grid(now),
        {"n": lit(True)},
        ["seccion"],
        keep_idle=False,
    )
    blocked = checkpoint(
        noon_counts.select(
            tick_date(), "seccion", parse_section_places(col("seccion")).alias("places")
        )
    )

    # Prefix node IDs with the date so a single connected components run covers all dates independently.
    date_prefix = col("fecha").cast("string")
    src, dst = (concat(date_prefix, lit("@"), get("places", i)) for i in (0, 1))
    node_id = coalesce(src, concat(date_prefix, lit("#"), "seccion"))
    components = with_component(
        blocked, node_id, blocked.select(src, dst).toDF("a", "b").dropna()
    )
    corridors = with_group_totals(
        components, ["component"], corridor=F.min("seccion"), n_sections=count("*")
    )
    return corridors.select("fecha", "seccion", "corridor", "n_sections")


def isolated_regions(archive: DataFrame) -> DataFrame:
    """Label every known place with the region reachable from it, given the ongoing road closures."""
    sections = checkpoint(
        archive.groupBy("seccion")
        .agg((count_if(is_impassable() & col(END).isNull()) == 0).alias("passable"))
        .select(parse_section_places(col("seccion")).alias("places"), "passable")
    )
    places = sections.select(explode("places").alias("place")).distinct()
    edges = sections.filter(col("passable") & (size("places") == 2)).select(
        get("places", 0), get("places", 1)
    )
    components = with_component(places, col("place"), edges)
    regions = with_group_totals(
        components, ["component"], region_name=F.min("place"), n_places=count("*")
    )
    return regions.drop("component")


def identity_chains(archive: DataFrame) -> DataFrame:
    """Assign every row to a chain of rows that represent the same incident across key corrections.

    A row continues another if it was first seen on the same section in the poll that closed the other,
    and has the same start time or the same coordinates.
    """
    edges = checkpoint(_continuation_edges(archive))
    components = with_component(
        archive.select("row_id", START, END), col("row_id"), edges
    )
    chains = with_group_totals(
        components,
        ["component"],
        chain_id=F.min("row_id"),
        chain_rows=count("*"),
        chain_start=F.min(START),
        chain_end=when(count(END) == count("*"), F.max(END)),
    )
    return chains.select("row_id", "chain_id", "chain_rows", "chain_start", "chain_end")


def _continuation_edges(archive: DataFrame) -> DataFrame:
    """Build edges linking closed rows and their continuations, as a star per match group rather than all pairs."""
    has_coords = col("latitud").isNotNull() & col("longitud").isNotNull()
    match_keys = array(
        when(
            col(START).isNotNull(),
            struct(START, *(lit(None).alias(name) for name in POSITION)),
        ),
        when(has_coords, struct(lit(None).alias(START), *POSITION)),
    )
    join_keys = ["seccion", "poll_ts", "kept"]
    events = (
        archive.select(
            "row_id", "seccion", SEEN, END, explode(match_keys).alias("kept")
        )
        .select(
            "row_id",
            "seccion",
            "kept",
            posexplode(array(SEEN, END)).alias("ends", "poll_ts"),
        )
        .dropna(subset=join_keys)
    )
    match_groups = (
        events.groupBy(*join_keys)
        .agg(
            F.min("row_id").alias("centre"),
            (F.min("ends") < F.max("ends")).alias("has_both_sides"),
        )
        .filter("has_both_sides")
    )
    return (
        join_on_key(events, match_groups, join_keys)
        .filter(col("row_id") != col("centre"))
        .select("centre", "row_id")
    )
