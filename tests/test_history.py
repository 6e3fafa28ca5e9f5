"""Test partition pruning: after the first poll, jobs and streams read only the months that could contain a new key."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from roadledger.jobs import archive_table
from roadledger.sources.feed import FEED_RECORDS
from roadledger.sources.store import Store, Version
from roadledger.sources.tables import read_table
from roadledger.streaming import archive, sightings
from tests.rows import CONFLICT, at, make_incident, write_parquet
from tests.test_streams import FileStreamHarness, make_conflict_record

YEAR_OLD = datetime(2023, 1, 20)
RETURNING = datetime(2023, 6, 1)
# One closed incident per month of 2023, plus one that has been open since January.
HISTORY = [
    *(
        make_incident(
            month, datetime(2023, month, 1), datetime(2023, month, 2), estado=CONFLICT
        )
        for month in range(1, 13)
    ),
    make_incident(0, YEAR_OLD, estado=CONFLICT),
]


def upsert(base, capture, feed):
    polls_df = read_table(base.sparkSession, str(feed.folder), feed.table)
    return archive_table.upsert_polls(
        base, capture, polls_df, Store(base.sparkSession, feed.run.output)
    )


def make_stream_runner(job, *job_args):
    return lambda base, capture, feed: job(
        base, capture, feed.stream, feed.run, *job_args
    )


def months_read(monkeypatch) -> set[str]:
    """Spy on Parquet reads and return a set that accumulates the 2023 month partitions read after this call."""
    months = set()
    original_read = Version._read_parquet

    def read_spy(version, folders, schema):
        months.update(re.findall(r"_(2023-\d\d)-01\b", " ".join(folders)))
        return original_read(version, folders, schema)

    monkeypatch.setattr(Version, "_read_parquet", read_spy)
    return months


@pytest.mark.parametrize(
    ("job", "dataset", "n_rows"),
    [
        (upsert, "incidents", 14),
        (make_stream_runner(archive.open_counts), "followed", 2),
        (make_stream_runner(archive.daily_summary), "followed", 2),
        (make_stream_runner(archive.conflict_timeline, at(0)), "followed", 2),
        (make_stream_runner(sightings.new_conflict_alerts), "alerts", 1),
    ],
)
def test_year_old_open_incident_does_not_trigger_full_history_scan(
    spark, tmp_path, monkeypatch, job, dataset, n_rows
):
    write_parquet(tmp_path / "base.parquet", "incident_archive", HISTORY)
    base_df = read_table(spark, str(tmp_path / "base.parquet"), "incident_archive")
    feed = FileStreamHarness(spark, tmp_path, "feed_records")
    feed.land(make_conflict_record(1, at(2), YEAR_OLD))
    job(base_df, FEED_RECORDS, feed)

    (tmp_path / "base.parquet").write_text(
        "spoilt, so that any further read of it fails"
    )
    months = months_read(monkeypatch)
    feed.land(
        make_conflict_record(2, at(4), YEAR_OLD),
        make_conflict_record(3, at(4), RETURNING),
        make_conflict_record(4, at(4), at(3)),
    )
    version = job(base_df, FEED_RECORDS, feed)
    assert months == {"2023-06"}
    assert version.read(dataset).count() == n_rows


def test_latest_state_prunes_partitions_for_reappearing_key(
    spark, tmp_path, monkeypatch
):
    feed = FileStreamHarness(spark, tmp_path, "feed_records")
    stale_records = [
        make_conflict_record(month, at(0), datetime(2023, month, 1))
        for month in range(2, 13)
    ]
    feed.land(*stale_records, make_conflict_record(0, at(100), YEAR_OLD))
    sightings.latest_incident_state(FEED_RECORDS, feed.stream, feed.run)

    months = months_read(monkeypatch)
    feed.land(
        make_conflict_record(20, at(102), YEAR_OLD),
        make_conflict_record(21, at(102), RETURNING),
    )
    version = sightings.latest_incident_state(FEED_RECORDS, feed.stream, feed.run)
    assert months == {"2023-01", "2023-06"}
    assert (
        sorted(row.n_sightings for row in version.read("state").collect())
        == [1] * 10 + [2] * 2
    )
