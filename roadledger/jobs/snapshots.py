"""Jobs that build the cleaned ``snapshots`` table and record ``rejected_polls``.

A run overwrites only the polls in its input, so reruns never create duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, translate

from roadledger.functions.times import format_date, format_timestamp
from roadledger.operators.dealing import is_partitioned_for_write
from roadledger.schema import SEEN
from roadledger.sources.archive_csv import published_order
from roadledger.sources.popups import MAP_PAGES
from roadledger.sources.sightings import Capture, rejected_polls
from roadledger.sources.store import (
    Store,
    Version,
    partitions_in,
    every_partition,
    no_partition,
    get_partition_names,
)


def build_snapshots(capture: Capture, landed: DataFrame, output: Store) -> Version:
    """Write the first row of each incident in each accepted poll, partitioned by date."""
    validation = capture.assess(landed)
    return _write_snapshots(
        validation.snapshots(partition=format_date(col(SEEN))),
        validation.verdicts,
        output,
        format_date,
    )


def build_popup_snapshots(
    pages: DataFrame, output: Store, time_format: str | None = None
) -> Version:
    """Write all popups from accepted map page polls, including duplicates, in one sorted partition per poll."""
    validation = replace(MAP_PAGES, time_format=time_format).assess(pages)
    return _write_snapshots(
        validation.sightings(),
        validation.verdicts,
        output,
        _poll_partition_name,
        published_order(MAP_PAGES.order),
    )


def _poll_partition_name(poll_ts: Column) -> Column:
    return translate(format_timestamp(poll_ts), " -:", "T")


def _write_snapshots(
    snapshots: DataFrame,
    verdicts: DataFrame,
    output: Store,
    partition_fn: Callable[[Column], Column],
    sort_columns: Sequence[Column] = (),
) -> Version:
    rejected = rejected_polls(verdicts)
    partitions_to_overwrite = every_partition
    with output.commit() as pending_version:
        if "snapshots" in pending_version:
            partitions_to_overwrite = partitions_in(
                get_partition_names(verdicts, partition_fn(col("poll_ts")))
            )
            existing_rows = pending_version.read("snapshots", partitions_to_overwrite)
            unchanged_rows = existing_rows.join(
                verdicts, col(SEEN) == col("poll_ts"), "left_anti"
            )
            if is_partitioned_for_write(snapshots):
                # Write the unchanged polls in these partitions separately to avoid reshuffling the new rows.
                pending_version.write(
                    "snapshots",
                    unchanged_rows,
                    partition_fn(col(SEEN)),
                    partitions_to_overwrite,
                )
                partitions_to_overwrite = no_partition
            else:
                snapshots = snapshots.unionByName(unchanged_rows)
            rejected = rejected.unionByName(
                pending_version.read("rejected_polls").join(
                    verdicts, "poll_ts", "left_anti"
                )
            )
        pending_version.write(
            "snapshots",
            snapshots,
            partition_fn(col(SEEN)),
            partitions_to_overwrite,
            sort_columns,
        )
        pending_version.set_aside("rejected_polls", rejected, replacing=every_partition)
    return pending_version
