"""Tests for the analysis queries on small synthetic inputs, with hand-computed expected values.

Hours are offsets from 2024-03-01 00:00, and reports are computed as of hour 12.
"""

from __future__ import annotations

from datetime import date

import pytest

from roadledger.queries.catalog import discover_queries
from tests.awkward import write_tables
from tests.compare import assert_same_rows
from tests.rows import (
    CONFLICT,
    DAMAGE,
    DETOUR,
    SLOW,
    at,
    make_incident,
    make_payload,
    make_popup,
    make_record,
    make_status,
)

FEB_28 = date(2024, 2, 28)
FEB_29 = date(2024, 2, 29)


@pytest.fixture
def query(spark, tmp_path_factory):
    def run_query(name: str, **tables):
        return discover_queries()[name].run(
            spark, write_tables(tmp_path_factory.mktemp(name), tables)
        )

    return run_query


def make_incidents(*intervals: tuple) -> list[dict]:
    """Build archive rows from ``(section, start hour, end hour, status)`` tuples, with row IDs starting at 1."""
    return [
        make_incident(
            row_id,
            *(None if hour is None else at(hour) for hour in (start, end)),
            seccion=section,
            estado=status,
        )
        for row_id, (section, start, end, status) in enumerate(intervals, 1)
    ]


CLOSURES = make_incidents(
    ("a - b", -10, -6, DAMAGE),
    ("a - b", -10, -6, DAMAGE),  # Duplicates are counted
    ("a - b", -6, 2, CONFLICT),  # Adjacent intervals are merged
    ("a - b", 2, 5, SLOW),  # Passable, so it does not link the adjacent closures
    ("a - b", 5, None, DAMAGE),
    ("a - b", 3, 3, DAMAGE),  # Zero-length interval
    ("a - b", None, 4, DAMAGE),
    ("b - a", -3, 0, DAMAGE),  # Ends exactly on the month boundary
    ("c - d", 11, 50, DAMAGE),  # Clipped to the report's as-of time
    (None, 0, 1, DAMAGE),
)


def test_closure_episodes(query):
    assert_same_rows(
        query("section_closure_episodes", incident_archive=CLOSURES),
        [
            ("a - b", at(-10), at(2), 3, False),
            ("a - b", at(5), at(12), 1, True),
            ("b - a", at(-3), at(0), 1, False),
            ("c - d", at(11), at(12), 1, False),
        ],
    )


def test_monthly_downtime(query):
    assert_same_rows(
        query("monthly_section_downtime", incident_archive=CLOSURES),
        [
            ("a - b", date(2024, 2, 1), 36_000, 1, 10 / 696),
            ("a - b", date(2024, 3, 1), 32_400, 2, 9 / 744),
            ("b - a", date(2024, 2, 1), 10_800, 1, 3 / 696),
            ("c - d", date(2024, 3, 1), 3_600, 1, 1 / 744),
        ],
    )


def test_peak_concurrency(query):
    archive = make_incidents(
        *(("touching", start, start + 1, SLOW) for start in (0, 1, 2)),
        *(
            ("twice", start, end, SLOW)
            for start, end in (
                (0, None),
                (1, 2),
                (1, 2),
                (4, 6),
                (5, 6),
                (5, 5),
                (None, 9),
            )
        ),
        (None, 7, 8, SLOW),
        ("backwards", 5, 4, SLOW),
    )
    expected = [("touching", 3, 1, at(0)), ("twice", 5, 3, at(1)), (None, 1, 1, at(7))]
    assert_same_rows(
        query("peak_concurrency_by_section", incident_archive=archive), expected
    )


def test_incidents_during_conflicts(query):
    archive = make_incidents(
        ("a - b", 2, 6, CONFLICT),
        ("a - b", 5, None, CONFLICT),
        ("c - d", 2, 6, CONFLICT),
        (None, 2, 6, CONFLICT),
        ("a - b", 0, 2, SLOW),  # Adjacent to the first conflict, with no overlap
        ("a - b", 1, 3, None),
        ("a - b", 2, None, DETOUR),  # Starts when the first conflict starts
        ("a - b", 6, 7, SLOW),  # Starts when the first conflict ends
        ("a - b", 4, 4, SLOW),
    )
    expected = [(1, "a - b", 2, 1), (2, "a - b", 2, 1), (3, "c - d", 0, 0)]
    assert_same_rows(
        query("incidents_during_conflicts", incident_archive=archive), expected
    )


def test_blocked_corridors(query):
    archive = make_incidents(
        ("a - b", -40, None, DAMAGE),
        ("c - b", -40, -12, CONFLICT),  # Reopens exactly at noon on Feb 29
        ("c - d", -40, None, DAMAGE),
        ("d - e", -40, None, SLOW),
        ("none - x", -36, None, DAMAGE),  # Closes exactly at noon on Feb 28
        ("none - y", -13, None, DAMAGE),
        ("a", -13, None, DAMAGE),
        (None, -40, None, DAMAGE),
    )
    connected_rows = [
        (FEB_28, section, "a - b", 3) for section in ("a - b", "c - b", "c - d")
    ]
    singleton_rows = [
        (FEB_29, section, section, 1)
        for section in ("a - b", "c - d", "none - x", "none - y", "a")
    ]
    assert_same_rows(
        query("blocked_corridors", incident_archive=archive),
        connected_rows + singleton_rows,
    )


def test_isolated_road_regions(query):
    archive = make_incidents(
        ("b - a", 0, 1, DAMAGE),
        ("b - c", None, None, DAMAGE),
        ("b - c", 0, None, SLOW),
        ("c - d", 0, None, CONFLICT),
        ("d - c", 0, None, None),  # The reverse direction is a separate section
        ("e - none", 0, 1, SLOW),
        ("nowhere", 0, 1, SLOW),
    )
    expected = [
        ("a", "a", 2),
        ("b", "a", 2),
        ("c", "c", 2),
        ("d", "c", 2),
        ("e", "e", 1),
    ]
    assert_same_rows(query("isolated_road_regions", incident_archive=archive), expected)


def test_identity_chains(query):
    archive = [
        make_incident(3, at(0), at(2)),
        make_incident(
            2, at(0), at(4), fecha_consulta=at(2), latitud=-18.0
        ),  # Corrects the coordinates
        make_incident(
            1, at(-1), at(6), fecha_consulta=at(4), latitud=-18.0
        ),  # Then corrects the start time
        make_incident(4, at(0), None, fecha_consulta=at(2), seccion="c - d"),
        make_incident(5, None, at(8), fecha_consulta=at(6), latitud=None),
        make_incident(
            6, None, None, fecha_consulta=at(8), latitud=None
        ),  # Null keys never match in this query
    ]
    chained_rows = [(row_id, 1, 3, at(-1), at(6)) for row_id in (1, 2, 3)]
    singleton_rows = [
        (4, 4, 1, at(0), None),
        (5, 5, 1, None, at(8)),
        (6, 6, 1, None, None),
    ]
    assert_same_rows(
        query("incident_identity_chains", incident_archive=archive),
        chained_rows + singleton_rows,
    )


def test_survival_curve(query):
    intervals = [
        (0, 0.5),
        (0, 1),
        (11, None),
        (9, None),
        (0, 4),
        (5, 4),
        (None, 4),
        (13, None),
    ]
    conflicts = [("a - b", 3, 3, CONFLICT), ("a - b", 10, None, CONFLICT)]
    archive = make_incidents(
        *(("a - b", *interval, None) for interval in intervals), *conflicts
    )
    assert_same_rows(
        query("resolution_survival_curve", incident_archive=archive),
        [
            ("no_conflicto", 1, 5, 2, 1, 0.6),
            ("no_conflicto", 3, 2, 0, 1, 0.6),
            ("no_conflicto", 4, 1, 1, 0, 0.0),
            ("conflicto", 0, 2, 1, 0, 0.5),
            ("conflicto", 2, 1, 0, 1, 0.5),
        ],
    )


def test_daily_series_revisions(query):
    archive = [
        make_incident(
            1, at(-40), None, fecha_consulta=at(-36)
        ),  # First seen exactly at noon on Feb 28
        make_incident(
            2, at(-40), at(-12), fecha_consulta=at(-30)
        ),  # Ends exactly at noon on Feb 29
        make_incident(
            3, at(-36), None, fecha_consulta=at(5), estado=CONFLICT
        ),  # Starts exactly at noon on Feb 28
        make_incident(4, None, None, fecha_consulta=at(5)),
    ]
    expected = [
        (FEB_28, "no_conflicto", 1, 2, 1, at(-30)),
        (FEB_29, "conflicto", 0, 1, 1, at(5)),
    ]
    assert_same_rows(
        query("daily_series_revisions", incident_archive=archive), expected
    )


# Incident 1 is missing from the hour 8 poll. The hour 6 poll is rejected, and the other incident has a null start time.
FEED_RECORDS = [
    make_record(1, at(2), at(1)),
    make_record(2, at(4), at(1), estado=make_status(CONFLICT)),
    make_record(
        3, at(4), at(1), estado=make_status(DAMAGE)
    ),  # Duplicate within a poll; the first record is kept
    make_record(4, at(4), None),
    make_record(5, at(6), "ayer"),
    make_record(6, at(8), None, inicio_seccion="a"),  # Differs only in letter case
    make_record(7, at(10), at(1), estado=make_status(CONFLICT)),
    make_record(8, at(12), at(1)),
]


def test_poll_change_log(query):
    assert_same_rows(
        query("poll_change_log", feed_records=FEED_RECORDS).select(
            "poll_ts", "fecha_reporte", "change", "estado"
        ),
        [
            (at(2), at(1), "appeared", SLOW),
            (at(4), None, "appeared", SLOW),
            (at(8), at(1), "vanished", CONFLICT),
            (at(10), at(1), "returned", CONFLICT),
            (at(10), None, "vanished", SLOW),
        ],
    )


def test_attribute_history(query):
    versions_df = query("attribute_history", feed_records=FEED_RECORDS)
    assert_same_rows(
        versions_df.select(
            "fecha_reporte", "version_no", "valid_from", "valid_to", "n_polls", "estado"
        ),
        [
            (at(1), 1, at(2), at(4), 1, SLOW),
            (at(1), 2, at(4), at(12), 2, CONFLICT),
            (at(1), 3, at(12), None, 1, SLOW),
            (None, 1, at(4), None, 2, SLOW),
        ],
    )


def test_premature_closures(query):
    expected = [(at(1), -17.5, -65.5, at(8), at(12), 1, 2, True)]
    assert_same_rows(query("premature_closures", feed_records=FEED_RECORDS), expected)


def test_status_transitions(query):
    extra_records = [
        make_record(9, at(2), at(0)),
        make_record(10, at(8), at(0), estado=make_status(CONFLICT)),
    ]
    expected = [(SLOW, CONFLICT, 2, 4.0), (CONFLICT, SLOW, 1, 8.0)]
    assert_same_rows(
        query("status_transitions", feed_records=FEED_RECORDS + extra_records), expected
    )


def test_compare_map_with_feed(query):
    def make_incident_popup(start, status=SLOW, weather=(("Clima:", "Dato"),)):
        return make_popup([("Fecha Reporte:", start), ("Estado:", status), *weather])

    popups = [
        make_incident_popup(at(1)),
        make_incident_popup(at(1), DAMAGE),
        make_incident_popup(at(2), CONFLICT),
        make_incident_popup("", weather=()),
    ]
    popups += [make_incident_popup(at(8)), make_incident_popup(at(9))]
    pages = [
        (1, at(10), "u", "\n".join(popups)),
        (2, at(12), "u", make_incident_popup(at(1))),
        (3, at(14), "u", "<p>no popups</p>"),
    ]
    records = [make_record(0, at(10), start) for start in (at(1), at(2), None, at(3))]
    payloads = [
        make_payload(1, at(10), records),
        make_payload(2, at(12), "<html>"),
        make_payload(3, at(14), records),
    ]
    assert_same_rows(
        query("compare_map_with_feed", map_pages=pages, feed_payloads=payloads),
        [(at(10), 3, 1, 2, 1, 1)],
    )


def test_misplaced_points(query):
    points = [
        (-17.0, -65.0),
        (-23.0, -57.0),
        (17.5, 65.5),
        (-65.5, -17.5),
        (0.0, 0.0),
        (None, -65.5),
    ]
    archive = [
        make_incident(row_id, at(0), latitud=lat, longitud=lon)
        for row_id, (lat, lon) in enumerate(points, 1)
    ]
    archive += [
        make_incident(7, at(0), seccion=None),
        make_incident(8, at(0), latitud=0.0, seccion=None),
    ]
    assert_same_rows(
        query("repair_misplaced_points", incident_archive=archive),
        [
            (3, "unsigned", -17.5, -65.5),
            (4, "swapped", -17.5, -65.5),
            (5, "section", -20.0, -61.0),
            (6, "section", -20.0, -61.0),
            (8, "unknown", None, None),
        ],
    )
