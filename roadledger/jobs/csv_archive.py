"""Incrementally update the published CSV archive from landed polls.

The output contains the ``archive``, the ``bad_lines`` from the seed archive, and the poll history from
which the next run resumes. When late data arrives, the job resumes from the latest unaffected version,
or from the seed if there is none, so the seed must not be modified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadledger.functions.times import timestamp_ntz_lit
from roadledger.jobs.polls import (
    validate_pending_polls,
    find_first_late_poll,
    require_replayable_polls,
)
from roadledger.operators.lifetimes import Polls, apply_replayed
from roadledger.schema import ARCHIVE_COLUMNS, INCIDENT, TEXT_COLUMNS
from roadledger.session import checkpoint, run_concurrently
from roadledger.sources import archive_csv
from roadledger.sources.sightings import Capture
from roadledger.sources.store import PendingVersion, Store, Version, every_partition


def update_archive(
    seed: DataFrame, capture: Capture, landed: DataFrame, output: Store
) -> Version:
    """Apply the earliest accepted poll that ``output`` has not processed. No-op if there is none.

    ``seed`` contains the initial CSV records, used if the output has no archive yet. When late data arrives,
    the run instead reprocesses polls up to the last one applied by the previous run.
    """
    with output.commit() as pending:
        last_poll = pending.noted_time("last_poll")
        if roll_back_for_late_data(pending, output, landed):
            apply_pending_polls(
                pending,
                seed,
                capture,
                landed.filter(col("poll_ts") <= timestamp_ntz_lit(last_poll)),
            )
        else:
            apply_pending_polls(pending, seed, capture, landed, max_polls=1)
    return pending


def catch_up_archive(
    seed: DataFrame,
    capture: Capture,
    landed: DataFrame,
    output: Store,
    polls_per_version: int | None = None,
) -> Version:
    """Like ``update_archive``, but process the entire backlog.

    Any number of polls is applied in a single pass over the archive. Set ``polls_per_version`` to commit
    more often, so an interrupted run loses less work.
    """
    while True:
        with output.commit() as pending:
            roll_back_for_late_data(pending, output, landed)
            applied_polls = apply_pending_polls(
                pending, seed, capture, landed, polls_per_version
            )
        if polls_per_version is None or applied_polls.last is None:
            return pending


def export_archive(archive: DataFrame, output: Store) -> Version:
    """Publish an archive table as CSV, replacing the previous export."""
    with output.commit() as pending:
        archive_csv.write_archive(archive, pending.export("archive"))
    return pending


def read_archive_records(version: Version) -> DataFrame:
    """Read the raw CSV records of a version's archive."""
    return archive_csv.read_written(version.spark, version.folder("archive"))


def read_typed_rows(version: Version) -> DataFrame:
    """Read a version's archive as typed rows, with ``line_no`` in published order."""
    return archive_csv.filter_valid_rows(
        archive_csv.parse_records(read_archive_records(version))
    )


def read_archive(version: Version) -> DataFrame:
    """Read a version's archive columns. CSV cannot distinguish null from empty strings, so both are read as empty."""
    return (
        read_typed_rows(version)
        .select(*ARCHIVE_COLUMNS)
        .fillna("", subset=TEXT_COLUMNS)
    )


def load_valid_rows(
    pending: PendingVersion,
    records: DataFrame,
    columns: Sequence[str] = ARCHIVE_COLUMNS,
) -> DataFrame:
    """Parse CSV records once, quarantine invalid ones, and return ``line_no`` and ``columns`` for the valid rows."""
    parsed = checkpoint(
        archive_csv.parse_records(records).select(
            "line_no", "problem", "line", *columns
        )
    )
    pending.set_aside(
        "bad_lines", archive_csv.bad_lines(parsed), replacing=every_partition
    )
    return archive_csv.filter_valid_rows(parsed)


def roll_back_for_late_data(
    pending: PendingVersion, output: Store, landed: DataFrame
) -> bool:
    """Restore the latest unaffected version if late data has arrived. Return whether a rollback occurred."""
    if not (late_poll := find_first_late_poll(pending, landed)):
        return False

    def is_valid_restore_point(version: Version) -> bool:
        # A version that predates an earlier correction may be missing rows from a different poll.
        precedes_late_poll = (version.noted_time("last_poll") or late_poll) < late_poll
        return (
            precedes_late_poll
            and version.is_intact()
            and not find_first_late_poll(version, landed)
        )

    versions = map(output.version, reversed(output.numbers()))
    pending.restore(
        next(
            filter(is_valid_restore_point, versions), Version(output.spark, output.root)
        )
    )
    require_replayable_polls(pending, output.current(), landed)
    return True


def apply_pending_polls(
    pending: PendingVersion,
    seed: DataFrame,
    capture: Capture,
    landed: DataFrame,
    max_polls: int | None = None,
) -> Polls:
    """Write the updated archive to the pending version and return the applied polls."""

    def replay() -> tuple[DataFrame, Polls]:
        validated = validate_pending_polls(pending, capture, landed, max_polls)
        return checkpoint(validated.replay()), validated.polls

    if "archive" in pending:
        replayed, polls = replay()
        if polls.last is None:
            return polls
        archive = checkpoint(read_typed_rows(pending))
    else:
        (replayed, polls), archive = run_concurrently(
            pending.spark, replay, lambda: load_valid_rows(pending, seed)
        )
    archive_csv.write_archive(
        apply_replayed(archive, replayed, polls, INCIDENT), pending.export("archive")
    )
    return polls
