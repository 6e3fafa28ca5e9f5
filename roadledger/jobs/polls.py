"""Incremental poll selection and progress tracking for batch jobs.

Each version stores a ``last_poll`` high-water mark and, in ``past_polls``, the row count of every poll up to it.
If the next run finds late data (extra rows in a processed poll, or a new poll before the mark), the job rolls back
and replays from that poll. Any number of incremental runs therefore gives the same result as a single run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from roadledger.functions.times import timestamp_ntz_lit
from roadledger.sources.sightings import (
    PollValidationResult,
    Capture,
    rejected_polls,
    join_with_polls,
)
from roadledger.sources.store import (
    PendingVersion,
    Version,
    every_partition,
    no_partition,
)


def find_first_late_poll(version: Version, landed: DataFrame) -> datetime | None:
    """Return the timestamp of the earliest poll with late-arriving rows missing from ``version``, if any."""
    if "last_poll" not in version.notes:
        return None
    poll_counts = _count_rows_per_poll(
        landed.filter(~_is_after_last_poll(version))
    ).join(_read_recorded_poll_counts(version), "poll_ts", "left")
    return (
        poll_counts.filter(col("n_rows") > zeroifnull("n_rows_then"))
        .agg(F.min("poll_ts"))
        .first()[0]
    )


def truncate_poll_history(pending_version: PendingVersion, since: datetime) -> None:
    """Remove polls at or after ``since`` from the history. The caller must roll back their changes."""
    retained_polls = pending_version.write(
        "past_polls",
        pending_version.read("past_polls").filter(
            col("poll_ts") < timestamp_ntz_lit(since)
        ),
    )
    del pending_version.notes["last_poll"]
    pending_version.note_time(
        "last_poll", retained_polls.agg(F.max("poll_ts")).first()[0]
    )


def require_replayable_polls(
    target_version: Version, latest_version: Version, landed: DataFrame
) -> None:
    """Raise ``ValueError`` if rows ingested after ``target_version`` are no longer in the landing area for replay."""
    poll_counts = (
        _read_recorded_poll_counts(latest_version)
        .filter(_is_after_last_poll(target_version))
        .join(_count_rows_per_poll(landed), "poll_ts", "left")
    )
    if (
        incomplete_poll_ts := poll_counts.filter(
            zeroifnull("n_rows") < col("n_rows_then")
        )
        .agg(F.min("poll_ts"))
        .first()[0]
    ):
        raise ValueError(
            f"late rows require the poll of {incomplete_poll_ts} to be applied again, but it is no longer all there"
        )


def validate_pending_polls(
    pending_version: PendingVersion,
    capture: Capture,
    landed: DataFrame,
    max_polls: int | None = None,
) -> PollValidationResult:
    """Validate the polls after the high-water mark. The caller must apply the accepted ones.

    Rows of rejected polls are quarantined exactly once in ``rejected_<table>``.
    """
    pending_rows = landed.filter(_is_after_last_poll(pending_version))
    validation = (
        capture.assess(pending_rows)
        if max_polls is None
        else capture.assess_earliest(pending_rows, max_polls)
    )
    _quarantine_rejected_polls(
        pending_version,
        f"rejected_{capture.table}",
        pending_rows,
        rejected_polls(validation.verdicts),
    )
    if validation.polls.last is not None:
        record_processed_polls(pending_version, pending_rows, validation.polls.last)
    return validation


def record_processed_polls(
    pending_version: PendingVersion, landed: DataFrame, last_poll: datetime | None
) -> None:
    """Append the row counts of polls up to ``last_poll`` to the history and update the high-water mark."""
    pending_version.write(
        "past_polls",
        _count_rows_per_poll(
            landed.filter(col("poll_ts") <= timestamp_ntz_lit(last_poll))
        ),
        replacing=no_partition,
    )
    pending_version.note_time("last_poll", last_poll)


def _quarantine_rejected_polls(
    pending_version: PendingVersion,
    dataset_name: str,
    pending_rows: DataFrame,
    rejected: DataFrame,
) -> None:
    if dataset_name in pending_version:
        # If a poll gained rows after it was rejected, its quarantined rows are stale and its verdict may have changed.
        quarantined = pending_version.read(dataset_name)
        poll_counts = _count_rows_per_poll(pending_rows).join(
            _count_rows_per_poll(quarantined).toDF("poll_ts", "n_held"), "poll_ts"
        )
        stale_polls = poll_counts.filter(col("n_rows") > col("n_held"))
        if not stale_polls.isEmpty():
            quarantined = pending_version.set_aside(
                dataset_name,
                quarantined.join(stale_polls, "poll_ts", "left_anti"),
                replacing=every_partition,
            )
        rejected = rejected.join(
            _count_rows_per_poll(quarantined), "poll_ts", "left_anti"
        )
    if not rejected.isEmpty():
        pending_version.set_aside(dataset_name, join_with_polls(pending_rows, rejected))


def _is_after_last_poll(version: Version) -> Column:
    last_poll = version.noted_time("last_poll")
    return (
        lit(True)
        if last_poll is None
        else col("poll_ts") > timestamp_ntz_lit(last_poll)
    )


def _count_rows_per_poll(df: DataFrame) -> DataFrame:
    return df.groupBy("poll_ts").agg(count("*").alias("n_rows"))


def _read_recorded_poll_counts(version: Version) -> DataFrame:
    return version.read("past_polls").withColumnRenamed("n_rows", "n_rows_then")
