"""Maintain the archive as a Parquet table, ``incidents``, when it is too large to rewrite on every poll.

Closed rows are appended to partitions by start month. Open rows have a dedicated partition, the only one
that a merge rewrites. Rows closed by a poll are also partitioned by end week, so late-arriving data
only rewrites the weeks since its poll. ``adopted`` stores the keys of imported rows that have no id. These
look like rows inserted by polls, but must be preserved during a late-data rollback.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trunc, when

from roadledger.functions.times import timestamp_ntz_lit
from roadledger.jobs.csv_archive import load_valid_rows
from roadledger.jobs.polls import (
    validate_pending_polls,
    find_first_late_poll,
    truncate_poll_history,
    record_processed_polls,
    require_replayable_polls,
)
from roadledger.models import repair
from roadledger.operators import lifetimes
from roadledger.operators.keys import first_per_key, join_on_key
from roadledger.plans.archive import merge_import, with_row_ids
from roadledger.schema import ARCHIVE_COLUMNS, END, INCIDENT, KEY, SEEN
from roadledger.session import checkpoint, run_concurrently
from roadledger.sources.history import (
    OPEN_PARTITION,
    dated_partition,
    imported_partition,
    find_new_rows,
)
from roadledger.sources.sightings import PollValidationResult, Capture, rejected_polls
from roadledger.sources.store import (
    PendingVersion,
    Store,
    Version,
    partitions_in,
    no_partition,
    partitions_since,
)


def upsert_polls(
    seed: DataFrame, capture: Capture, raw_polls: DataFrame, output: Store
) -> Version:
    """Upsert unprocessed polls into the table and write the changed rows to ``changes``.

    ``seed`` is the initial archive, used if the output has no table yet. When late data arrives, all polls from
    the late one onward are rolled back and merged again, and ``changes`` covers them all. A run without new input
    leaves both the table and ``changes`` unchanged.
    """
    with output.commit() as pending:
        late_poll = find_first_late_poll(pending, raw_polls)
        if late_poll:
            truncate_poll_history(pending, late_poll)
            require_replayable_polls(pending, output.current(), raw_polls)
            _roll_back_polls(pending, late_poll)
        validated = validate_pending_polls(pending, capture, raw_polls)
        if "incidents" not in pending:
            _merge_polls(
                pending,
                _initialize_table(pending, seed).filter(col(END).isNull()),
                validated,
            )
        elif late_poll or validated.polls.last is not None:
            _merge_polls(
                pending,
                pending.read("incidents", partitions_in({OPEN_PARTITION})),
                validated,
            )
    return pending


def import_csv(seed: DataFrame, records: DataFrame, output: Store) -> DataFrame:
    """Merge an external CSV archive into the table and return all rows with their merge ``action``.

    ``seed`` is used if the output has no table yet. Importing the same file is idempotent.
    """
    with output.commit() as pending:
        existing = (
            pending.read("incidents")
            if "incidents" in pending
            else _initialize_table(pending, seed)
        )
        imported = checkpoint(
            first_per_key(load_valid_rows(pending, records), KEY, ["line_no"])
        )
        written_rows = _replace_open_rows(
            pending, merge_import(existing, imported), imported_partition()
        )
        _record_imported_keys(pending, written_rows.filter(col("action") == "inserted"))
    return written_rows.unionByName(
        existing.filter(col(END).isNotNull()).withColumn("action", lit("kept"))
    )


def rebuild(capture: Capture, raw_polls: DataFrame, output: Store) -> Version:
    """Rebuild the table from polls only, regardless of their arrival order."""
    with output.commit() as pending:
        pending.restore(Version(output.spark, output.root))
        validated = capture.assess(raw_polls)
        incidents = validated.replay().select(
            lit(None).cast("long").alias("row_id"), "*"
        )
        run_concurrently(
            output.spark,
            lambda: pending.write("incidents", incidents, _polled_row_partition()),
            lambda: pending.set_aside(
                "rejected_polls", rejected_polls(validated.verdicts)
            ),
            lambda: record_processed_polls(pending, raw_polls, validated.polls.last),
        )
    return pending


def repair_ends(archive: DataFrame, output: Store) -> Version:
    """Write a copy of the archive with invalid end times replaced by estimates, plus the ``estimates`` table.

    Polls are still merged into the original archive, so ``output`` must be a different location.
    """
    with output.commit() as pending:
        if pending.datasets and "estimates" not in pending:
            raise ValueError(f"{output.root} belongs to another job")
        incidents = with_row_ids(archive)
        estimates = pending.write("estimates", repair.estimate_ends(incidents))
        pending.write(
            "incidents",
            repair.apply_estimates(incidents, estimates),
            imported_partition(),
        )
    return pending


def _merge_polls(
    pending: PendingVersion, open_rows: DataFrame, validated: PollValidationResult
) -> None:
    replayed = checkpoint(validated.replay())
    n_keys = replayed.count()
    previously_open = lifetimes.close_missing_rows(
        open_rows, replayed, validated.polls, INCIDENT, n_keys
    )
    new_rows = find_new_rows(
        replayed, n_keys, open_rows, partial(pending.read, "incidents")
    )
    merged_rows = previously_open.withColumn(
        "action", when(col(END).isNotNull(), "closed")
    ).unionByName(
        new_rows.withColumn("action", lit("inserted")), allowMissingColumns=True
    )
    written_rows = _replace_open_rows(pending, merged_rows, _polled_row_partition())
    pending.write(
        "changes",
        written_rows.dropna(subset="action").select(
            "row_id", "action", *ARCHIVE_COLUMNS
        ),
    )


def _roll_back_polls(pending: PendingVersion, since: datetime) -> None:
    """Delete rows inserted by polls at or after ``since``, and reopen the rows those polls closed."""
    partition_filter = partitions_since(since.date() - timedelta(days=since.weekday()))
    cutoff = timestamp_ntz_lit(since)
    incidents = pending.read("incidents", partition_filter).withColumn(
        END, when(col(END) < cutoff, col(END))
    )
    is_delete_candidate = (col("row_id").isNull() & (col(SEEN) >= cutoff)).eqNullSafe(
        True
    )
    retained_rows = incidents.filter(~is_delete_candidate)
    if "adopted" in pending:
        retained_rows = retained_rows.union(
            join_on_key(
                incidents.filter(is_delete_candidate),
                pending.read("adopted"),
                KEY,
                "left_semi",
            )
        )
    pending.write(
        "incidents", retained_rows, _polled_row_partition(), replacing=partition_filter
    )


def _initialize_table(pending: PendingVersion, seed: DataFrame) -> DataFrame:
    """Write the seed's closed rows and return the seed. Its open rows are written by the first merge."""
    pending.write("incidents", seed.filter(col(END).isNotNull()), imported_partition())
    _record_imported_keys(pending, seed)
    return seed


def _record_imported_keys(pending: PendingVersion, imported: DataFrame) -> None:
    open_without_id = imported.filter(col("row_id").isNull() & col(END).isNull())
    pending.write(
        "adopted", open_without_id.select(*KEY).distinct(), replacing=no_partition
    )


def _replace_open_rows(
    pending: PendingVersion, merged_rows: DataFrame, partition: Column
) -> DataFrame:
    """Overwrite the open partition, append closed rows to their monthly partitions, and return rows with ``action``."""
    checkpointed = checkpoint(merged_rows)
    pending.write(
        "incidents",
        checkpointed.drop("action"),
        partition,
        replacing=partitions_in({OPEN_PARTITION}),
    )
    return checkpointed


def _polled_row_partition() -> Column:
    """Return the partition expression for rows that are open or were closed by a poll."""
    return dated_partition(trunc(col(END).cast("date"), "week"))
