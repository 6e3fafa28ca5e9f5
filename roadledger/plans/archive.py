"""Archive maintenance: merging imports, running data quality checks and exporting timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when, zeroifnull

from roadledger.functions.text import matching_condition_names
from roadledger.functions.times import at_midnight, at_noon, format_iso, local_to_utc
from roadledger.operators import lifetimes
from roadledger.operators.keys import join_on_key, union_all
from roadledger.operators.ordering import mark_all_but_last, number_rows
from roadledger.schema import (
    ARCHIVE_COLUMNS,
    END,
    INCIDENT,
    KEY,
    LOCAL_ZONE,
    SEEN,
    START,
    is_position_in_bounds,
)
from roadledger.session import checkpoint
from roadledger.sources.sightings import Capture


def earliest_snapshot(
    capture_format: Capture, raw_df: DataFrame
) -> tuple[DataFrame, datetime | None]:
    """Return the first accepted poll, deduplicated by key, and its timestamp, or an empty DataFrame and None."""
    earliest = capture_format.assess_earliest(raw_df, n_polls=1)
    return (
        checkpoint(earliest.snapshots().select(*ARCHIVE_COLUMNS)),
        earliest.polls.first,
    )


def merge_import(archive: DataFrame, imported: DataFrame) -> DataFrame:
    """Merge an import with unique keys and return the previously open and new rows, each with its ``action``.

    Existing values take precedence: the import only inserts new incidents and fills in missing end times,
    so it cannot change a closed row. The action is ``kept``, ``closed`` or ``inserted``.
    """
    imported_ends = imported.filter(col(END).isNotNull()).select(
        *KEY, col(END).alias("imported_end")
    )
    matched = join_on_key(archive.filter(col(END).isNull()), imported_ends, KEY, "left")
    previously_open = lifetimes.close_expired(
        matched, INCIDENT, col("imported_end")
    ).drop("imported_end")
    inserted = lifetimes.match_new(archive, imported, INCIDENT)
    return (
        previously_open.withColumn(
            "action", when(col(END).isNull(), "kept").otherwise("closed")
        )
        .unionByName(
            inserted.withColumn("action", lit("inserted")), allowMissingColumns=True
        )
        .select("row_id", "action", *ARCHIVE_COLUMNS)
    )


def with_row_ids(archive: DataFrame) -> DataFrame:
    """Assign the next sequential ids to merged rows that have no ``row_id``, ordered by first-seen time."""
    has_id = col("row_id").isNotNull()
    new_rows = number_rows(archive.filter(~has_id), [SEEN, *KEY], "row_id")
    max_id = archive.agg(zeroifnull(F.max("row_id"))).scalar()
    return archive.filter(has_id).unionByName(
        new_rows.withColumn("row_id", col("row_id") + max_id)
    )


def union_with_sightings(archive: DataFrame, sightings: DataFrame) -> DataFrame:
    """Union archive rows and sightings, in that order, tagging each with its ``source`` and ``source_id``."""
    return union_all(
        {
            "archive": archive.select(
                col("row_id").alias("source_id"), *ARCHIVE_COLUMNS
            ),
            "feed": sightings.select(
                col("record_id").alias("source_id"), *ARCHIVE_COLUMNS
            ),
        }
    )


def superseded_rows(unioned: DataFrame) -> DataFrame:
    """Return the key, status and ``occurrence`` of each row superseded by a later row with the same key."""
    poll_ts = when(col("source") == "feed", col(SEEN)).alias("poll_ts")
    # Checkpoint because sorting scans its input twice and sightings are expensive to parse.
    df = checkpoint(
        unioned.select("source", "source_id", *KEY, "estado", "source_no", poll_ts)
    )
    return mark_all_but_last(df, KEY, ["source_no", "poll_ts", "source_id"]).drop(
        "source_no", "poll_ts"
    )


def audit_integrity(archive: DataFrame) -> DataFrame:
    """Return one row per ``row_id`` and ``problem``, such as invalid intervals, invalid keys and duplicates."""
    duplicate_keys = (
        archive.groupBy(*KEY).agg((count("*") > 1).alias("repeated")).filter("repeated")
    )
    is_position_missing = col("latitud").isNull() | col("longitud").isNull()
    checks = {
        "missing_start": col(START).isNull(),
        "missing_position": is_position_missing,
        "outside_area": ~is_position_missing & ~is_position_in_bounds(),
        "end_before_start": col(END) < col(START),
        "end_not_after_first_poll": col(END) <= col(SEEN),
        "start_after_first_poll": col(START) > col(SEEN),
        "missing_status": col("estado").isNull() | (col("estado") == ""),
        "repeated_key": col("repeated"),
    }
    with_duplicate_flag = join_on_key(archive, duplicate_keys, KEY, "left")
    return with_duplicate_flag.select(
        "row_id", explode(matching_condition_names(checks)).alias("problem")
    )


def localize_times(archive: DataFrame, offset: str = LOCAL_ZONE) -> DataFrame:
    """Convert each row's timestamps to UTC and format its start with an explicit UTC offset."""
    start = col(START)
    return archive.select(
        "row_id",
        local_to_utc(col(SEEN), offset).alias("consulta_utc"),
        local_to_utc(start, offset).alias("reporte_utc"),
        local_to_utc(col(END), offset).alias("fin_utc"),
        format_iso(start, offset).alias("reporte_iso"),
        at_midnight(start).alias("local_midnight"),
        at_noon(start).alias("local_noon"),
    )
