"""Tests for opening and closing incidents: individual cases, and bulk replay versus sequential processing."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.operators import lifetimes
from roadledger.operators.layout import ColumnLayout
from roadledger.plans.archive import earliest_snapshot
from roadledger.schema import INCIDENT
from roadledger.session import checkpoint
from roadledger.sources.feed import FEED_RECORDS
from tests.compare import assert_same_rows
from tests.rows import (
    CONFLICT,
    SLOW,
    at,
    create_df,
    make_incident,
    make_record,
    make_status,
)

POLL = at(100)
GENERIC_LAYOUT = ColumnLayout(key=("name",), seen="seen", start="seen", end="gone")
GENERIC_SCHEMA = "name string, seen timestamp_ntz, gone timestamp_ntz, colour int"


def run_reconcile(spark, archive_rows, records):
    snapshot_df, poll_ts = earliest_snapshot(
        FEED_RECORDS, create_df(spark, "feed_records", records)
    )
    result_df = lifetimes.reconcile(
        create_df(spark, "incident_archive", archive_rows),
        snapshot_df,
        INCIDENT,
        poll_ts,
    )
    return result_df.select(
        "row_id", "fecha_reporte", "outcome", "closed_now", "fecha_fin", "estado"
    )


def test_reconcile_handles_each_match_type(spark):
    archive_rows = [
        make_incident(1, at(1)),
        make_incident(2, at(2)),
        make_incident(3, at(3), at(50)),
        make_incident(4, at(4), at(50)),
        make_incident(5, at(5), latitud=None),
        make_incident(6, at(6)),
        make_incident(7, at(7)),
        make_incident(8, at(8)),
        make_incident(9, at(8)),
    ]
    records = [
        make_record(1, POLL, at(1), estado=make_status(CONFLICT)),
        make_record(4, POLL, at(4)),
        make_record(5, POLL, at(5), " "),
        make_record(6, POLL, at(6), " -17.500004 "),
        make_record(7, POLL, at(7), "-17.50001"),
        make_record(11, POLL, at(9)),
        make_record(10, POLL, at(9), estado=make_status(CONFLICT)),
    ]
    assert_same_rows(
        run_reconcile(spark, archive_rows, records),
        [
            (
                1,
                at(1),
                "persisting",
                False,
                None,
                SLOW,
            ),  # Attribute changes are ignored
            (2, at(2), "expired", True, POLL, SLOW),
            (
                3,
                at(3),
                "expired",
                False,
                at(50),
                SLOW,
            ),  # An existing end time is never overwritten
            (4, at(4), "persisting", False, at(50), SLOW),  # A closed row never reopens
            (
                5,
                at(5),
                "persisting",
                False,
                None,
                SLOW,
            ),  # Join keys use null-safe equality
            (
                6,
                at(6),
                "persisting",
                False,
                None,
                SLOW,
            ),  # Coordinate jitter rounds to the same key
            (
                7,
                at(7),
                "expired",
                True,
                POLL,
                SLOW,
            ),  # A location change closes one row and opens another
            (None, at(7), "new", False, None, SLOW),
            (
                8,
                at(8),
                "expired",
                True,
                POLL,
                SLOW,
            ),  # All duplicates in the archive are closed
            (9, at(8), "expired", True, POLL, SLOW),
            (
                None,
                at(9),
                "new",
                False,
                None,
                CONFLICT,
            ),  # Deduplication within a poll keeps the first record
        ],
    )


def test_poll_with_invalid_record_closes_no_incidents(spark):
    result_df = run_reconcile(
        spark,
        [make_incident(1, at(1))],
        [make_record(1, POLL, at(2)), make_record(2, POLL, at(3), "abc")],
    )
    assert result_df.collect() == [(1, at(1), "persisting", False, None, SLOW)]


def test_all_rows_persist_when_no_poll_is_accepted(spark):
    archive_df = create_df(
        spark,
        "incident_archive",
        [make_incident(1, at(1)), make_incident(2, at(2), at(3))],
    )
    snapshot_df, poll_ts = earliest_snapshot(
        FEED_RECORDS, create_df(spark, "feed_records", [make_record(1, POLL, "ayer")])
    )
    assert_same_rows(
        lifetimes.match_persisting(archive_df, snapshot_df, INCIDENT, poll_ts),
        archive_df,
    )
    assert lifetimes.match_expired(archive_df, snapshot_df, INCIDENT, poll_ts).isEmpty()


def apply_polls_sequentially(
    archive_rows: list[tuple], polls: list[list]
) -> list[tuple]:
    for poll_index, poll_names in enumerate(polls):
        archive_rows = [
            (
                name,
                seen_ts,
                end_ts or (None if name in poll_names else at(poll_index)),
                colour,
            )
            for name, seen_ts, end_ts, colour in archive_rows
        ]
        for position, name in enumerate(poll_names):
            if name not in [row[0] for row in archive_rows]:
                archive_rows.append((name, at(poll_index), None, position))
    return archive_rows


names = st.sampled_from([*"abcdefg", None])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            names, st.just(at(-9)), st.sampled_from([None, None, at(-1)]), st.just(-1)
        ),
        max_size=6,
    ),
    st.lists(st.lists(names, min_size=6, max_size=14), max_size=6),
)
def test_bulk_replay_matches_sequential_processing(spark, archive_rows, polls):
    accepted_rows = [
        (name, at(poll_index), None, position, position)
        for poll_index, poll in enumerate(polls)
        for position, name in enumerate(poll)
    ]
    rejected_rows = [("z", at(0.5), None, 0, 0)]
    sightings_df = create_df(
        spark, f"{GENERIC_SCHEMA}, place int", accepted_rows[::-1] + rejected_rows
    )
    accepted_polls = lifetimes.Polls.of(
        create_df(
            spark,
            "t timestamp_ntz",
            [(at(poll_index),) for poll_index in range(len(polls))],
        )
    )
    replayed_df = checkpoint(
        lifetimes.replay(sightings_df, accepted_polls, GENERIC_LAYOUT, ["place"])
    )
    result_df = lifetimes.apply_replayed(
        create_df(spark, GENERIC_SCHEMA, archive_rows),
        replayed_df,
        accepted_polls,
        GENERIC_LAYOUT,
    )
    assert_same_rows(result_df, apply_polls_sequentially(archive_rows, polls))
    assert_same_rows(
        lifetimes.as_of(result_df, GENERIC_LAYOUT, at(2)),
        apply_polls_sequentially(archive_rows, polls[:3]),
    )


def test_reconcile_is_idempotent(spark):
    snapshot_df = create_df(
        spark, GENERIC_SCHEMA, [("b", POLL, None, 1), (None, POLL, None, 1)]
    )
    archive_df = create_df(
        spark, GENERIC_SCHEMA, [("a", at(0), None, 0), ("b", at(0), None, 0)]
    )
    reconciled_df = lifetimes.reconcile(
        archive_df, snapshot_df, GENERIC_LAYOUT, POLL
    ).select(archive_df.columns)
    assert reconciled_df.count() == 3
    assert_same_rows(
        lifetimes.reconcile(reconciled_df, snapshot_df, GENERIC_LAYOUT, POLL).select(
            archive_df.columns
        ),
        reconciled_df,
    )
