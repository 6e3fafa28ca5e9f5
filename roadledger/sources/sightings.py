"""Type coercion, record validation and poll validation shared by all capture formats.

A sighting is one incident as reported by one poll. A poll is accepted or rejected as a whole, because
dropping only an invalid record would make its incident appear to have ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, when

from roadledger.functions.parsing import (
    is_invalid_double,
    is_invalid_timestamp,
    parse_coordinate,
    parse_timestamp,
)
from roadledger.functions.text import matching_condition_names, normalize_field
from roadledger.functions.times import timestamp_ntz_lit
from roadledger.operators import lifetimes
from roadledger.operators.dealing import (
    PARTITION,
    deal,
    is_partitioned_for_write,
    profile_key_skew,
)
from roadledger.operators.hints import (
    broadcast_if_small,
    built_once,
    with_columns_no_pushdown,
)
from roadledger.operators.keys import first_per_key
from roadledger.operators.lifetimes import Polls
from roadledger.schema import (
    ARCHIVE_COLUMNS,
    END,
    INCIDENT,
    POSITION,
    SEEN,
    START,
    TEXT_COLUMNS,
)
from roadledger.session import checkpoint

ACCEPTED = "accepted"

# Validation flags on decoded rows. A response with no records produces one row with has_record set to false.
RECORD_FAULTS = ("bad_coordinate", "bad_time", "null_description", "null_status")
FLAGS = ("has_record", "unreadable", *RECORD_FAULTS)

# Up to this many polls are pushed down as an IN filter, so that the scan skips the others.
_MAX_LISTED_POLLS = 200


@dataclass(frozen=True)
class Capture:
    """An input format for raw polls.

    ``decoder`` converts raw rows into the archive columns, ``landed_at``, the ``FLAGS`` and the ``order``
    columns, which order the records within a poll. It may leave text unnormalized, because normalization
    is deferred until after filtering. ``parses_documents`` indicates that checkpointing its output is
    cheaper than decoding twice. ``time_format`` is the format of the reported start times, as passed to
    ``parse_timestamp``, and ``unstreamed`` reads any raw rows that the streaming source skips.
    """

    table: str
    decoder: Callable[[DataFrame, str | None], DataFrame]
    order: tuple[str, ...]
    parses_documents: bool
    time_format: str | None = None
    unstreamed: Callable[[SparkSession], DataFrame] | None = None

    def decode(self, raw_df: DataFrame) -> DataFrame:
        """Decode raw rows into sightings with validation flags."""
        return self.decoder(raw_df, self.time_format)

    def sightings(self, raw_df: DataFrame) -> DataFrame:
        """Return all valid records, including those from rejected polls."""
        return normalize_texts(filter_valid_records(self.decode(raw_df), self.order))

    def assess(self, raw_df: DataFrame) -> PollValidationResult:
        """Validate every poll."""
        decoded, verdicts = self._decode_and_assess(raw_df)
        return PollValidationResult(
            decoded, verdicts, get_accepted_polls(verdicts), self.order
        )

    def assess_earliest(self, raw_df: DataFrame, n_polls: int) -> PollValidationResult:
        """Validate polls in time order until ``n_polls`` are accepted or none remain.

        The backlog is decoded in batches of increasing size, and each batch is decoded only once.
        """
        # Safe to collect: the list grows by only a dozen polls per day.
        pending = sorted(
            poll_ts
            for (poll_ts,) in raw_df.select("poll_ts").dropna().distinct().collect()
        ) or [None]
        batches = []
        accepted = []
        batch_size = 2 * n_polls
        while pending and len(accepted) < n_polls:
            batch_polls = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            in_batch = col("poll_ts").between(
                timestamp_ntz_lit(batch_polls[0]), timestamp_ntz_lit(batch_polls[-1])
            )
            decoded, verdicts = self._decode_and_assess(raw_df.filter(in_batch))
            batches.append((decoded, verdicts))
            accepted += sorted(
                poll.poll_ts
                for poll in verdicts.filter(col("verdict") == ACCEPTED).collect()
            )
        decoded, verdicts = (
            reduce(lambda acc, df: acc.union(df), dfs) for dfs in zip(*batches)
        )
        if len(accepted) >= n_polls:
            verdicts = verdicts.filter(
                col("poll_ts") <= timestamp_ntz_lit(accepted[n_polls - 1])
            )
        return PollValidationResult(
            decoded,
            verdicts,
            Polls.listed(raw_df.sparkSession, accepted[:n_polls]),
            self.order,
        )

    def _decode_and_assess(self, raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        decoded = (
            checkpoint(self.decode(raw_df))
            if self.parses_documents
            else self.decode(raw_df)
        )
        return decoded, checkpoint(
            validate_polls(decoded.withColumnRenamed(SEEN, "poll_ts"))
        )


@dataclass(frozen=True)
class PollValidationResult:
    """Decoded rows, the per-poll ``verdicts``, and the accepted ``polls``."""

    decoded: DataFrame
    verdicts: DataFrame
    polls: Polls
    order: tuple[str, ...]

    def sightings(self) -> DataFrame:
        """Return all records from the accepted polls."""
        records = filter_valid_records(self.decoded, self.order)
        return normalize_texts(
            self.polls.attach(records, INCIDENT).select(records.columns)
        )

    def snapshots(
        self, columns: Sequence[str] = ARCHIVE_COLUMNS, partition: Column | None = None
    ) -> DataFrame:
        """Return the first record for each key in each accepted poll.

        Rows that repeat all text columns across polls are repartitioned by key, so later per-key operations need no
        shuffle. Narrower rows do not justify the cost of skew profiling. If a ``partition`` derived from the poll time
        is given, rows are always repartitioned for writing instead. Either adds the ``operators.dealing`` columns.
        """
        df = self.sightings().select(*self.order, *columns)
        key = [*INCIDENT.key, SEEN]
        has_repeated_text = self.polls.first != self.polls.last and set(
            TEXT_COLUMNS
        ) <= set(columns)
        if partition is not None or has_repeated_text:
            sizes, is_hot_key = profile_key_skew(
                self.polls.attach(self.decoded, INCIDENT), INCIDENT.key, partition
            )
            deduplicated_hot_df = first_per_key(df.filter(is_hot_key), key, self.order)
            # Sightings of one incident repeat the same text, so sorting them together improves shuffle compression.
            non_hot_df = df.filter(~is_hot_key).sortWithinPartitions(*key)
            df = deal(
                non_hot_df.unionByName(deduplicated_hot_df),
                INCIDENT.key,
                partition,
                sizes,
            )
        return first_per_key(
            df, [*key, PARTITION] if is_partitioned_for_write(df) else key, self.order
        )

    def replay(self) -> DataFrame:
        """Rebuild the archive from the accepted polls alone."""
        records = filter_valid_records(self.decoded, self.order)
        return normalize_texts(
            lifetimes.replay(records, self.polls, INCIDENT, self.order)
        )


def filter_valid_records(decoded: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the decoded rows that contain a record with no validation errors."""
    return decoded.filter(col("has_record") & ~is_invalid()).select(
        *order, *ARCHIVE_COLUMNS
    )


def join_with_polls(raw_df: DataFrame, polls: DataFrame) -> DataFrame:
    """Inner-join raw rows with ``polls`` on ``poll_ts``."""
    poll_times = [
        poll_ts for (poll_ts,) in polls.select("poll_ts").take(_MAX_LISTED_POLLS + 1)
    ]
    if len(poll_times) > _MAX_LISTED_POLLS:
        return raw_df.join(broadcast_if_small(polls), "poll_ts")
    filtered_df = raw_df.filter(
        col("poll_ts").isin([timestamp_ntz_lit(poll_ts) for poll_ts in poll_times])
    )
    return filtered_df.join(broadcast_if_small(polls, len(poll_times)), "poll_ts")


def normalize_texts(df: DataFrame) -> DataFrame:
    """Lowercase and trim the archive text columns present in ``df``."""
    return df.withColumns(
        {name: _normalize_column(name) for name in df.columns if name in TEXT_COLUMNS}
    )


@built_once
def _normalize_column(column: str) -> Column:
    return normalize_field(col(column))


def add_poll_timestamps(df: DataFrame) -> DataFrame:
    """Rename ``poll_ts`` to the ``SEEN`` column and set the end time to null."""
    return df.withColumnRenamed("poll_ts", SEEN).withColumn(
        END, timestamp_ntz_lit(None)
    )


def coerce_schema(
    df: DataFrame, times: Sequence[str] = (START,), time_format: str | None = None
) -> DataFrame:
    """Parse the ``times`` and coordinate columns from strings, adding ``bad_time`` and ``bad_coordinate`` flags."""
    raw_cols, parsed_cols, flags = _build_coercion_exprs(tuple(times), time_format)
    return with_columns_no_pushdown(
        df.withColumns(raw_cols).withColumns(parsed_cols), **flags
    ).drop(*raw_cols)


@built_once
def _build_coercion_exprs(
    times: tuple[str, ...], time_format: str | None
) -> tuple[dict[str, Column], ...]:
    raw_cols = {f"{name}_text": col(name) for name in (*times, *POSITION)}
    parsed_cols = {name: parse_timestamp(col(name), time_format) for name in times}
    parsed_cols |= {name: parse_coordinate(col(name)) for name in POSITION}
    flags = {name: col(name) for name in parsed_cols}
    flags["bad_time"] = reduce(
        or_, (is_invalid_timestamp(col(f"{name}_text"), col(name)) for name in times)
    )
    flags["bad_coordinate"] = reduce(
        or_, (is_invalid_double(col(f"{name}_text"), col(name)) for name in POSITION)
    )
    return raw_cols, parsed_cols, flags


def is_invalid() -> Column:
    """Return whether a decoded record has any validation error."""
    return reduce(or_, map(col, RECORD_FAULTS))


def reasons() -> Column:
    """Return the names of all failed checks for a decoded row or validated poll, in alphabetical order."""
    return matching_condition_names(
        {name: col(name) for name in (*RECORD_FAULTS, "unreadable")}
    ).alias("reasons")


def verdict(unreadable: Column, invalid: Column, has_record: Column) -> Column:
    """Classify a poll as unreadable, invalid, empty or accepted, in that order of precedence."""
    return (
        when(unreadable, "unreadable")
        .when(invalid, "invalid")
        .when(~has_record, "empty")
        .otherwise(ACCEPTED)
    ).alias("verdict")


def validate_polls(flagged: DataFrame, **agg_exprs: Column) -> DataFrame:
    """Aggregate validation flags into a verdict per ``poll_ts``. Earlier verdicts can be revalidated with new rows."""
    polls = flagged.groupBy("poll_ts").agg(
        *(bool_or(flag).alias(flag) for flag in FLAGS),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    return polls.select(
        "*", verdict(col("unreadable"), is_invalid(), col("has_record"))
    )


def get_accepted_polls(verdicts: DataFrame) -> Polls:
    """Return the accepted polls, which are allowed to open and close incidents."""
    return Polls.of(verdicts.filter(col("verdict") == ACCEPTED).select("poll_ts"))


def rejected_polls(verdicts: DataFrame) -> DataFrame:
    """Return the rejected polls, each with its ``verdict`` and ``reasons``."""
    return verdicts.filter(col("verdict") != ACCEPTED).select(
        "poll_ts", "verdict", reasons()
    )
