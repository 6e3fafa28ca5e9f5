"""Writers and readers for the four published summaries. Output file names sort in row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    explode,
    from_json,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

from roadledger.schema import CLASSES, POSITION, columns_ddl


def write_daily_csv(series: DataFrame, folder: str) -> None:
    """Write a single CSV file sorted by date. The series has one row per day regardless of archive size."""
    series.select("fecha", *CLASSES).repartition(1).sortWithinPartitions(
        "fecha"
    ).write.csv(folder, header=True)


def read_daily_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily series as ``fecha`` and one count column per class."""
    return spark.read.schema(f"fecha date, {columns_ddl(CLASSES, 'bigint')}").csv(
        folder, header=True
    )


def write_counts_json(counts: DataFrame, folder: str) -> None:
    """Write a single JSON object that maps ``clase`` to ``n_open``."""
    entries = sort_array(collect_list(struct("clase", "n_open")))
    counts.agg(to_json(map_from_entries(entries))).write.text(folder)


def read_counts_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read the open counts as ``clase`` and ``n_open`` columns."""
    return spark.read.text(folder).select(
        explode(from_json("value", "map<string,bigint>")).alias("clase", "n_open")
    )


def write_timeline_json(timeline: DataFrame, folder: str) -> None:
    """Write ``time`` and ``open`` as JSON Lines, sorted by time."""
    timeline.orderBy("time").select("time", "open").write.json(folder)


def read_timeline_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read the timeline as ``time`` and the array of ids that were ``open`` at that time."""
    return spark.read.schema("time string, open array<bigint>").json(folder)


def write_coordinates_csv(conflicts: DataFrame, folder: str) -> None:
    """Write ``id`` and coordinates as CSV files sorted by id, without rounding."""
    conflicts.select("id", *POSITION).orderBy("id").write.csv(folder, header=True)


def read_coordinates_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``id`` and coordinates of each conflict."""
    return spark.read.schema(f"id bigint, {columns_ddl(POSITION, 'double')}").csv(
        folder, header=True
    )
