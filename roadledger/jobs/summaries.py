"""Jobs that publish the archive summaries: ``daily``, ``now``, ``timeline`` and ``coordinates``.

All outputs of a run are committed atomically, so readers never see ids from one archive version with
coordinates from another.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, zeroifnull

from roadledger.jobs import csv_archive
from roadledger.operators.keys import union_all
from roadledger.plans import activity
from roadledger.schema import CONFLICT, END, NO_CONFLICT, POSITION, START
from roadledger.session import checkpoint, run_concurrently
from roadledger.sources import summaries
from roadledger.sources.sightings import Capture
from roadledger.sources.store import PendingVersion, Store, Version

_SUMMARY_COLUMNS = (START, END, *POSITION, "estado")


def publish_daily_summary(records: DataFrame, output: Store, now: datetime) -> Version:
    """Publish the ``daily`` series (CSV) and the ``now`` open counts (JSON) from CSV records."""
    with output.commit() as pending_version:
        _write_counts(
            pending_version,
            csv_archive.load_valid_rows(pending_version, records, _SUMMARY_COLUMNS),
            now,
        )
    return pending_version


def publish_conflict_timeline(
    records: DataFrame, output: Store, now: datetime
) -> Version:
    """Publish the six-hourly ``timeline`` (JSON) and the ``coordinates`` of its conflicts (CSV) from CSV records."""
    with output.commit() as pending_version:
        _write_map(
            pending_version,
            csv_archive.load_valid_rows(pending_version, records, _SUMMARY_COLUMNS),
            now,
        )
    return pending_version


def publish_coordinates(records: DataFrame, output: Store) -> DataFrame:
    """Publish only ``coordinates`` from CSV records and return the numbered conflicts."""
    with output.commit() as pending_version:
        conflicts = activity.number_conflicts(
            csv_archive.load_valid_rows(pending_version, records, _SUMMARY_COLUMNS),
            ["line_no"],
        )
        summaries.write_coordinates_csv(
            conflicts, pending_version.export("coordinates")
        )
    return conflicts


def publish_open_counts(archive: DataFrame, output: Store) -> Version:
    """Publish only the ``now`` open counts from an archive table."""
    with output.commit() as pending_version:
        summaries.write_counts_json(
            activity.open_counts(archive), pending_version.export("now")
        )
    return pending_version


def refresh_outputs(
    seed: DataFrame, capture: Capture, landed: DataFrame, output: Store, now: datetime
) -> Version:
    """Run the scheduled refresh: apply new polls to the CSV archive and publish all of its summaries.

    A rerun with the same polls and the same ``now`` commits nothing.
    """
    with output.commit() as pending_version:
        csv_archive.roll_back_for_late_data(pending_version, output, landed)
        csv_archive.apply_pending_polls(pending_version, seed, capture, landed)
        summary_inputs = [
            pending_version.datasets["archive"]["folders"],
            now.isoformat(" "),
        ]
        if pending_version.notes.get("summarised") != summary_inputs:
            # Conflict ids are row positions in the published files, so build the summaries from those files.
            archive = checkpoint(
                csv_archive.read_typed_rows(pending_version).select(
                    "line_no", *_SUMMARY_COLUMNS
                )
            )
            _write_counts(pending_version, archive, now)
            _write_map(pending_version, archive, now)
            pending_version.notes["summarised"] = summary_inputs
    return pending_version


def compute_control_totals(version: Version) -> DataFrame:
    """Compute ``n_rows`` and a control ``total`` for each of the five outputs by reading back its files."""
    spark = version.spark
    outputs = {
        "archive": (csv_archive.read_archive_records(version), col(END) == ""),
        "daily": (
            summaries.read_daily_csv(spark, version.folder("daily")),
            col(CONFLICT) + col(NO_CONFLICT),
        ),
        "now": (
            summaries.read_counts_json(spark, version.folder("now")),
            col("n_open"),
        ),
        "timeline": (
            summaries.read_timeline_json(spark, version.folder("timeline")),
            size("open"),
        ),
        "coordinates": (
            summaries.read_coordinates_csv(spark, version.folder("coordinates")),
            col("latitud").isNotNull() & col("longitud").isNotNull(),
        ),
    }
    totals = {
        name: df.agg(
            count("*").alias("n_rows"),
            zeroifnull(F.sum(measure.cast("long"))).alias("total"),
        )
        for name, (df, measure) in outputs.items()
    }
    return union_all(totals).select(
        col("source").alias("output_name"), "n_rows", "total"
    )


def _write_counts(
    pending_version: PendingVersion, archive: DataFrame, now: datetime
) -> None:
    run_concurrently(
        pending_version.spark,
        partial(
            summaries.write_daily_csv,
            activity.daily_counts(archive, now),
            pending_version.export("daily"),
        ),
        partial(
            summaries.write_counts_json,
            activity.open_counts(archive),
            pending_version.export("now"),
        ),
    )


def _write_map(
    pending_version: PendingVersion, archive: DataFrame, now: datetime
) -> None:
    conflicts = activity.number_conflicts(archive, ["line_no"])
    run_concurrently(
        pending_version.spark,
        partial(
            summaries.write_coordinates_csv,
            conflicts,
            pending_version.export("coordinates"),
        ),
        partial(
            summaries.write_timeline_json,
            activity.conflict_timeline(conflicts, now),
            pending_version.export("timeline"),
        ),
    )
