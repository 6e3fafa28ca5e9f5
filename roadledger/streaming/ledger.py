"""Incremental processing of a stream of polls on top of a read-only base archive.

The rows of one poll may arrive across batches and in any order. A late row can invalidate a poll that was
already applied, or show that an incident never left the feed. Each batch therefore rolls the archive back to
the earliest affected poll and replays the polls from there, which normally means only the batch's own.

State is stored in three tables: ``sightings``, partitioned by date; ``polls``, with their verdicts; and
``followed``, partitioned by end date, which holds only the rows that were open in the base archive or added since.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit, when

from roadledger.functions.times import format_date, timestamp_ntz_lit
from roadledger.operators import lifetimes
from roadledger.operators.lifetimes import Polls
from roadledger.schema import ARCHIVE_COLUMNS, END, INCIDENT, KEY, SEEN
from roadledger.session import checkpoint
from roadledger.sources.history import OPEN_PARTITION, dated_partition, find_new_rows
from roadledger.sources.sightings import (
    ACCEPTED,
    FLAGS,
    Capture,
    get_accepted_polls,
    validate_polls,
    normalize_texts,
)
from roadledger.sources.store import (
    PendingVersion,
    PartitionFilter,
    Version,
    partitions_in,
    no_partition,
    partitions_since,
)


class BatchChanges(NamedTuple):
    """The changes made by one batch. ``since`` is the earliest affected poll time, or ``datetime.max`` if none.

    ``before`` and ``after`` are the old and new contents of the rewritten ``followed`` partitions. ``polls``
    holds the polls applied from ``since`` onwards, and ``latest_poll`` is the latest one applied overall.
    """

    since: datetime
    before: DataFrame
    after: DataFrame
    polls: Polls
    latest_poll: datetime | None


def ingest_batch(
    pending: PendingVersion,
    capture: Capture,
    decoded_df: DataFrame,
    set_aside_late: bool = False,
) -> None:
    """Append a batch of decoded rows to ``sightings``, and update the verdicts in ``polls``.

    With ``set_aside_late``, a poll that finished arriving after a later accepted poll gets the verdict
    ``late`` and is not applied.
    """
    decoded_df = _add_unreadable_responses(pending, capture, decoded_df)
    ingested_df = pending.write(
        "sightings",
        decoded_df,
        format_date(col(SEEN)),
        replacing=no_partition,
        clustered=True,
    )
    _update_poll_verdicts(pending, ingested_df, set_aside_late)


def apply_polls(
    pending: PendingVersion, base_table: str, capture: Capture
) -> BatchChanges:
    """Apply the changes recorded by ``ingest_batch`` on top of ``base_table``, partitioned by ``imported_partition``."""
    verdicts_df = pending.read("polls")
    since, latest_poll = verdicts_df.agg(
        F.min(when(col("affected"), col("poll_ts"))),
        F.max(when(col("verdict") == ACCEPTED, col("poll_ts"))),
    ).first()
    since = since or datetime.max
    recent_partitions = partitions_since(since.date())
    replay_from = timestamp_ntz_lit(since)

    if "followed" in pending:
        before_df = pending.read("followed", recent_partitions)
    else:
        before_df = pending.read(
            base_table, partitions_in({OPEN_PARTITION})
        ).withColumn("from_base", lit(True))
    rolled_back_df = before_df.filter(
        col("from_base") | (col(SEEN) < replay_from)
    ).withColumn(END, when(col(END) < replay_from, col(END)))

    def read_historical_keys(partition_filter: PartitionFilter) -> DataFrame:
        keys_df = pending.read(base_table, partition_filter).select(*KEY)
        if "followed" in pending:
            return keys_df.union(
                pending.read(
                    "followed",
                    lambda name: partition_filter(name) and not recent_partitions(name),
                ).select(*KEY)
            )
        return keys_df

    polls = get_accepted_polls(verdicts_df.filter(col("poll_ts") >= replay_from))
    columns = [name for name in before_df.columns if name in ARCHIVE_COLUMNS]
    sightings_df = (
        pending.read("sightings", recent_partitions)
        .filter("has_record")
        .select(*capture.order, *columns)
    )
    replayed_df = checkpoint(
        normalize_texts(lifetimes.replay(sightings_df, polls, INCIDENT, capture.order))
    )
    n_keys = replayed_df.count()
    previously_open_df = lifetimes.close_missing_rows(
        rolled_back_df.filter(col(END).isNull()), replayed_df, polls, INCIDENT, n_keys
    )
    new_df = find_new_rows(
        replayed_df, n_keys, rolled_back_df, read_historical_keys
    ).withColumn("from_base", lit(False))
    merged_df = (
        rolled_back_df.filter(col(END).isNotNull())
        .unionByName(previously_open_df)
        .unionByName(new_df, allowMissingColumns=True)
    )
    after_df = pending.write(
        "followed", merged_df, dated_partition(col(END)), recent_partitions
    )
    return BatchChanges(since, before_df, after_df, polls, latest_poll)


def read_current_archive(version: Version) -> DataFrame:
    """Read the full archive with the polls applied so far. Requires the complete base archive in ``base``."""
    closed_df = version.read("base", lambda partition: partition != OPEN_PARTITION)
    return closed_df.unionByName(version.read("followed").drop("from_base"))


def _add_unreadable_responses(
    pending: PendingVersion, capture: Capture, decoded_df: DataFrame
) -> DataFrame:
    """Add the unreadable responses that the stream cannot deliver, skipping polls already flagged as unreadable."""
    if not capture.unstreamed:
        return decoded_df
    unstreamed_df = capture.unstreamed(pending.spark)
    if "polls" in pending:
        unstreamed_df = unstreamed_df.join(
            pending.read("polls").filter("unreadable"), "poll_ts", "left_anti"
        )
    return decoded_df.union(capture.decode(unstreamed_df).select(decoded_df.columns))


def _update_poll_verdicts(
    pending: PendingVersion, ingested_df: DataFrame, set_aside_late: bool
) -> None:
    """Update ``polls``. A poll is ``affected`` if its acceptance changed, or if it is accepted and has new rows."""
    flags_df = ingested_df.select(
        col(SEEN).alias("poll_ts"),
        *FLAGS,
        "landed_at",
        lit(None).cast("string").alias("verdict"),
    )
    if "polls" in pending:
        flags_df = flags_df.unionByName(pending.read("polls").drop("affected"))
    is_accepted = col("verdict").eqNullSafe(ACCEPTED)
    polls_df = validate_polls(
        flags_df,
        landed_at=F.max("landed_at"),
        grew=bool_or(col("verdict").isNull()),
        was_accepted=bool_or(is_accepted),
    )
    if set_aside_late:
        # An unpartitioned window is safe here: there is one row per poll, about 12 per day.
        superseded_at = F.min(when(is_accepted, col("landed_at"))).over(
            Window.orderBy(desc("poll_ts"))
        )
        is_late = is_accepted & (superseded_at < col("landed_at"))
        polls_df = polls_df.withColumn(
            "verdict", when(is_late, "late").otherwise(col("verdict"))
        )
    is_affected = (is_accepted != col("was_accepted")) | (is_accepted & col("grew"))
    pending.write(
        "polls",
        polls_df.withColumn("affected", is_affected).drop("grew", "was_accepted"),
    )
