"""Streams over individual sightings. They never close incidents, so each record is validated independently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    stack,
    struct,
    to_json,
    when,
)

from roadledger.functions.times import (
    EPOCH,
    add_seconds,
    at_midnight,
    format_date,
    timestamp_ntz_lit,
)
from roadledger.operators import lifetimes
from roadledger.operators.dealing import deal, count_rows_per_partition
from roadledger.plans.activity import six_hour_grid
from roadledger.schema import FEED_FIELDS, INCIDENT, KEY, SEEN, is_conflict
from roadledger.session import checkpoint
from roadledger.sources import feed
from roadledger.sources.history import (
    dated_partition,
    finalized_partition,
    partition_filter_for_keys,
    find_new_rows,
)
from roadledger.sources.sightings import (
    Capture,
    is_invalid,
    normalize_texts,
    reasons,
    filter_valid_records,
)
from roadledger.sources.store import (
    PendingVersion,
    PartitionFilter,
    Version,
    partitions_in,
    no_partition,
    partitions_since,
    get_partition_names,
)
from roadledger.streaming.batches import StreamRun

LATEST_COLUMNS = ("estado", "clima", "trabajos_de_conservacion_vial")

# Keys seen within this window before the latest poll are looked up first. Affects the data scanned, not results.
_RECENT_LOOKBACK = timedelta(days=1)

# Start hours of the ``six_hour_grid`` periods.
_PERIOD_START_HOURS = (0, 6, 12, 18)


def ingest_payloads(
    payloads_df: DataFrame, run: StreamRun, capture: Capture = feed.FEED_PAYLOADS
) -> Version:
    """Append each payload's valid records to ``sightings`` exactly once, despite duplicate or late deliveries.

    Unreadable payloads and invalid records go to ``quarantine``, with their rejection reasons and their text.
    """
    poll_date = format_date(col("poll_ts"))

    def process_batch(pending: PendingVersion, batch_df: DataFrame) -> None:
        if capture.unstreamed:
            unstreamed_df = capture.unstreamed(pending.spark)
            if "quarantine" in pending:
                unstreamed_df = unstreamed_df.join(
                    pending.read("quarantine"), "payload_id", "left_anti"
                )
            batch_df = batch_df.unionByName(unstreamed_df)
        if "payloads" in pending:
            # Duplicates share a poll time, so only this batch's date partitions need to be scanned.
            ingested_df = pending.read(
                "payloads", partitions_in(get_partition_names(batch_df, poll_date))
            )
            batch_df = batch_df.join(ingested_df, "payload_id", "left_anti")
        parsed_df = feed.with_records(feed.deduplicate_payloads(batch_df))
        new_payloads_df = checkpoint(
            parsed_df.withColumn("body", when(col("records").isNull(), col("body")))
        )
        records_df = feed.explode_records(new_payloads_df).withColumn(
            "record", struct(*FEED_FIELDS)
        )
        decoded_df = feed.decode_exploded(records_df, capture.time_format)

        unreadable_df = new_payloads_df.filter(col("records").isNull()).select(
            "payload_id",
            lit(None).cast("int").alias("pos"),
            "poll_ts",
            lit(["unreadable"]).alias("reasons"),
            "body",
        )
        invalid_df = decoded_df.filter(is_invalid()).select(
            "payload_id", "pos", SEEN, reasons(), to_json("record")
        )
        valid_df = normalize_texts(
            filter_valid_records(decoded_df, feed.FEED_PAYLOADS.order)
        )
        pending.write("sightings", valid_df, format_date(col(SEEN)), no_partition)
        pending.set_aside("quarantine", unreadable_df.union(invalid_df))
        pending.write(
            "payloads",
            new_payloads_df.select("payload_id", "poll_ts"),
            poll_date,
            no_partition,
        )

    return run.process(payloads_df, process_batch)


def new_conflict_alerts(
    archive: DataFrame, capture: Capture, stream: DataFrame, run: StreamRun
) -> Version:
    """Append to ``alerts`` each conflict key that is not in the archive or in an earlier alert.

    The first batch stores ``archive_keys``. ``lately`` caches the conflicts seen in the last day, so they
    can be matched without scanning older partitions.
    """

    def process_batch(pending: PendingVersion, batch_df: DataFrame) -> None:
        def read_historical_keys(partition_filter: PartitionFilter) -> DataFrame:
            return pending.read_with(
                "alerts",
                pending.read("archive_keys", partition_filter),
                partition_filter,
            )

        if "archive_keys" not in pending:
            pending.write("archive_keys", archive.select(*KEY), finalized_partition())
        last_seen_df = checkpoint(_get_last_seen(batch_df))
        n_keys, latest_poll = last_seen_df.agg(count("*"), F.max(SEEN)).first()
        new_conflicts_df = find_new_rows(
            last_seen_df,
            n_keys,
            pending.read_with("lately", last_seen_df.limit(0)),
            read_historical_keys,
        )
        pending.write(
            "alerts", new_conflicts_df.select(*KEY), finalized_partition(), no_partition
        )
        _update_latest_poll(pending, latest_poll)
        is_recent = col(SEEN) >= timestamp_ntz_lit(_get_recent_cutoff(pending))
        pending.write(
            "lately",
            _get_last_seen(pending.read_with("lately", last_seen_df)).filter(is_recent),
        )

    return run.process(
        capture.sightings(stream).filter(is_conflict()).select(*KEY, SEEN),
        process_batch,
    )


def section_activity(capture: Capture, stream: DataFrame, run: StreamRun) -> Version:
    """Maintain ``activity``: sighting, incident and conflict counts per section and six-hour period.

    Distinct counts are not additive, so ``period_incidents`` stores one row per period and incident.
    """
    grid = six_hour_grid(datetime.max)
    day = format_date(col("period_start"))
    sightings_df = capture.sightings(stream).select(
        grid.time_of(grid.last_covered(col(SEEN))).alias("period_start"),
        "seccion",
        *KEY,
        lit(1).alias("n_sightings"),
        is_conflict().alias("conflict"),
    )

    def aggregate_by_incident(df: DataFrame) -> DataFrame:
        return _aggregate_by_period(
            df, ["seccion", *KEY], n_sightings=F.sum, conflict=bool_or
        )

    def aggregate_by_section(incidents_df: DataFrame) -> DataFrame:
        counts_df = incidents_df.withColumns(
            {"n_incidents": lit(1), "n_conflicts": col("conflict").cast("int")}
        )
        return _aggregate_by_period(
            counts_df,
            ["seccion"],
            n_sightings=F.sum,
            n_incidents=F.sum,
            n_conflicts=F.sum,
        )

    def process_batch(pending: PendingVersion, batch_df: DataFrame) -> None:
        updates_df = checkpoint(aggregate_by_incident(batch_df))
        affected_partitions = partitions_in(get_partition_names(updates_df, day))
        merged_df = pending.read_with(
            "period_incidents", updates_df, affected_partitions
        )
        row_counts = count_rows_per_partition(merged_df, day)
        if "period_incidents" in pending and pending.folders(
            "period_incidents", affected_partitions
        ):
            merged_df = aggregate_by_incident(merged_df)
        incidents_df = pending.write(
            "period_incidents",
            deal(merged_df, ["seccion", *KEY], day, row_counts),
            day,
            affected_partitions,
        )
        pending.write(
            "activity",
            deal(aggregate_by_section(incidents_df), ["seccion"], day, row_counts),
            day,
            affected_partitions,
        )

    return run.process(sightings_df, process_batch)


def latest_incident_state(
    capture: Capture, stream: DataFrame, run: StreamRun
) -> Version:
    """Maintain ``state``: each incident's first and last seen times, sighting count and latest values.

    The table is partitioned by last seen date, so incidents that have left the feed are not rewritten.
    """
    partition_col = dated_partition(col("last_seen"))
    # The first record in the latest poll takes precedence, so invert the positions for ``max`` to select it.
    precedence = array(*(bitwise_not(name) for name in capture.order))
    sightings_df = capture.sightings(stream).select(
        *KEY,
        col(SEEN).alias("first_seen"),
        col(SEEN).alias("last_seen"),
        lit(1).alias("n_sightings"),
        *LATEST_COLUMNS,
        precedence.alias("precedence"),
    )

    def aggregate_by_incident(df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy(*KEY).agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("n_sightings").alias("n_sightings"),
            F.max(struct("last_seen", "precedence", *LATEST_COLUMNS)).alias("latest"),
        )
        return aggregated_df.select("*", "latest.*").select(df.columns)

    def process_batch(pending: PendingVersion, batch_df: DataFrame) -> None:
        updates_df = checkpoint(aggregate_by_incident(batch_df))
        affected_partitions = no_partition
        n_keys, latest_poll = updates_df.agg(count("*"), F.max("last_seen")).first()
        if "state" in pending:
            recent_partitions = partitions_since(_get_recent_cutoff(pending).date())
            older_partitions = partition_filter_for_keys(
                lifetimes.match_new(
                    pending.read("state", recent_partitions),
                    updates_df,
                    INCIDENT,
                    n_keys,
                )
            )
            candidates_df = pending.read(
                "state", lambda name: recent_partitions(name) or older_partitions(name)
            )
            affected_partitions = partitions_in(
                get_partition_names(
                    lifetimes.semi_join_snapshot(
                        candidates_df, updates_df, INCIDENT, n_keys
                    ),
                    partition_col,
                )
            )
            updates_df = aggregate_by_incident(
                pending.read_with("state", updates_df, affected_partitions)
            )
        pending.write("state", updates_df, partition_col, affected_partitions)
        _update_latest_poll(pending, latest_poll)

    return run.process(sightings_df, process_batch)


def _aggregate_by_period(
    df: DataFrame, group_cols: Sequence[str], **agg_funcs: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate the named columns by ``period_start`` and ``group_cols``. They must include ``n_sightings``.

    Incidents tend to span several periods, so a day's periods are pivoted into the columns of one row and
    unpivoted afterwards. This shuffles ``group_cols`` once per day instead of once per period.
    """
    period_start = col("period_start")
    # Rows with a null period use the hour 0 columns of a null day.
    dated_df = df.withColumns(
        {
            "day": at_midnight(period_start),
            "hour": coalesce(F.hour(period_start), lit(0)),
        }
    )
    agg_exprs, stack_args = [], []
    for hour in _PERIOD_START_HOURS:
        for name, agg_func in agg_funcs.items():
            agg_exprs.append(
                agg_func(when(col("hour") == hour, col(name))).alias(f"{name}_{hour}")
            )
        stack_args += [lit(hour), *(col(f"{name}_{hour}") for name in agg_funcs)]
    return (
        dated_df.groupBy("day", *group_cols)
        .agg(*agg_exprs)
        .select(
            "day",
            *group_cols,
            stack(lit(len(_PERIOD_START_HOURS)), *stack_args).alias("hour", *agg_funcs),
        )
        .filter(col("n_sightings").isNotNull())
        .select(
            add_seconds(col("day"), col("hour") * 3600).alias("period_start"),
            *group_cols,
            *agg_funcs,
        )
    )


def _get_last_seen(sightings_df: DataFrame) -> DataFrame:
    return sightings_df.groupBy(*KEY).agg(F.max(SEEN).alias(SEEN))


def _update_latest_poll(pending: PendingVersion, poll_ts: datetime | None) -> None:
    pending.note_time(
        "latest_poll",
        max(filter(None, (poll_ts, pending.noted_time("latest_poll"))), default=None),
    )


def _get_recent_cutoff(version: Version) -> datetime:
    return (version.noted_time("latest_poll") or EPOCH) - _RECENT_LOOKBACK
