"""Jobs that validate landed input and quarantine invalid rows with the rejection reason.

Each job validates its entire input, so a rerun overwrites the previous run's quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from roadledger.plans import addresses
from roadledger.schema import ARCHIVE_COLUMNS
from roadledger.session import checkpoint
from roadledger.sources import archive_csv, feed
from roadledger.sources.address_lists import read_paged_export
from roadledger.sources.sightings import ACCEPTED, join_with_polls
from roadledger.sources.store import Store, every_partition


def validate_archive_text(records: DataFrame, output: Store) -> DataFrame:
    """Return well-formed CSV records as raw strings and quarantine the rest in ``bad_lines``."""
    _quarantine(
        output,
        "bad_lines",
        archive_csv.bad_lines(
            archive_csv.parse_records(records.filter("NOT well_formed"))
        ),
    )
    return records.filter("well_formed").select("line_no", *ARCHIVE_COLUMNS)


def validate_archive(records: DataFrame, output: Store) -> DataFrame:
    """Return every CSV record, typed or flagged with a ``problem``. Flagged records are also written to ``bad_lines``."""
    parsed = checkpoint(archive_csv.parse_records(records))
    _quarantine(output, "bad_lines", archive_csv.bad_lines(parsed))
    return parsed.drop("line")


def validate_payloads(payloads: DataFrame, output: Store) -> DataFrame:
    """Return the records of parseable payloads as raw strings and quarantine other payloads in ``unreadable_payloads``."""
    is_unreadable = col("records").isNull()
    parsed = checkpoint(
        feed.with_records(feed.deduplicate_payloads(payloads)).withColumn(
            "body", when(is_unreadable, col("body"))
        )
    )
    _quarantine(
        output, "unreadable_payloads", parsed.filter(is_unreadable).drop("records")
    )
    records = feed.explode_records(parsed.filter(size("records") > 0))
    return records.select("payload_id", "pos", "poll_ts", *feed.leaf_fields())


def validate_records(records: DataFrame, output: Store) -> DataFrame:
    """Write the invalid records unchanged, with their ``reasons``, to ``bad_records``, and return them."""
    return _quarantine(output, "bad_records", feed.invalid_records(records))


def validate_polls(payloads: DataFrame, output: Store) -> DataFrame:
    """Return each poll's ``verdict`` and quarantine the payloads of rejected polls in ``rejected_payloads``."""
    polls = checkpoint(feed.guard_polls(payloads))
    rejected = polls.filter(col("verdict") != ACCEPTED).select("poll_ts", "verdict")
    _quarantine(
        output,
        "rejected_payloads",
        join_with_polls(payloads, rejected).dropDuplicates(["payload_id"]),
    )
    return polls


def validate_paged_export(exports: DataFrame, output: Store) -> DataFrame:
    """Return the entries of a paged export and record runs that hit an invalid page in ``failed_runs``."""
    export = read_paged_export(exports)
    _quarantine(output, "failed_runs", export.failed_runs)
    return export.entries


def collect_proxy_lists(
    exports: DataFrame, listings: DataFrame, types: DataFrame, output: Store, seed: int
) -> DataFrame:
    """Write and return each run's randomly ordered ``addresses``. Record skipped sources in ``failed_sources``."""
    collected = addresses.collect_addresses(exports, listings, types)
    with output.commit() as pending_version:
        pending_version.set_aside(
            "failed_sources", collected.failed_sources, replacing=every_partition
        )
        return pending_version.write(
            "addresses", addresses.rank_addresses(collected.addresses, seed)
        )


def _quarantine(output: Store, dataset_name: str, df: DataFrame) -> DataFrame:
    with output.commit() as pending_version:
        return pending_version.set_aside(dataset_name, df, replacing=every_partition)
