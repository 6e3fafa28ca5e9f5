"""Tests for batch job outputs, failure recovery and idempotency."""

from __future__ import annotations

import json
from functools import partial

import pytest
from pyspark.sql.functions import col, unix_micros

from roadledger.functions.times import timestamp_ntz_lit
from roadledger.jobs import (
    archive_table,
    compaction,
    csv_archive,
    intake,
    snapshots,
    summaries,
)
from roadledger.jobs.polls import find_first_late_poll
from roadledger.plans.archive import with_row_ids
from roadledger.queries import feed as feed_queries
from roadledger.queries import jobs as job_queries
from roadledger.queries.common import load_csv_records, load_archive_table, table
from roadledger.sources import archive_csv
from roadledger.sources.feed import FEED_PAYLOADS, FEED_RECORDS
from roadledger.sources.history import OPEN_PARTITION
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.rows import (
    CONFLICT,
    DETOUR,
    at,
    to_csv_line,
    create_df,
    make_incident,
    make_payload,
    make_popup,
    read_part_files,
    make_record,
    make_status,
)


def parse_archive_lines(spark, *lines: str):
    return archive_csv.split_lines(
        create_df(spark, "archive_lines", list(enumerate(lines, 1)))
    )


def filter_up_to_poll(landed_df, poll_ts):
    return landed_df.filter(col("poll_ts") <= timestamp_ntz_lit(poll_ts))


def fail(*_):
    raise OSError("the cluster went away")


def test_incremental_catch_up_after_failure_matches_single_run(
    spark, awkward_tables, store, monkeypatch
):
    seed_df = load_csv_records(spark, awkward_tables)
    payloads_df = table(spark, awkward_tables, "feed_payloads")
    first_version = csv_archive.update_archive(
        seed_df, FEED_PAYLOADS, payloads_df, store
    )
    assert first_version.noted_time("last_poll") == awkward.POLLS[1]

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(archive_csv, "write_archive", fail)
        csv_archive.catch_up_archive(seed_df, FEED_PAYLOADS, payloads_df, store)
    assert store.current().notes == first_version.notes

    last_version = csv_archive.catch_up_archive(
        seed_df, FEED_PAYLOADS, payloads_df, store, polls_per_version=5
    )
    assert_matches_sql(
        csv_archive.read_archive(last_version),
        awkward_tables,
        job_queries.JOB_CATCH_UP_ARCHIVE_SQL,
    )
    assert (
        csv_archive.catch_up_archive(seed_df, FEED_PAYLOADS, payloads_df, store).number
        == last_version.number
        == 3
    )

    rejected_sql = f"""
        SELECT payload_id, verdict FROM feed_payloads JOIN ({feed_queries.GUARD_SNAPSHOT_SQL}) USING (poll_ts)
        WHERE verdict <> 'accepted'"""
    assert_matches_sql(
        last_version.read("rejected_feed_payloads").select("payload_id", "verdict"),
        awkward_tables,
        rejected_sql,
    )
    assert {row.problem for row in last_version.read("bad_lines").collect()} == {
        "bad_shape",
        "bad_time",
        "bad_coordinate",
    }


def test_refresh_publishes_five_outputs_from_one_archive_version(
    spark, store, monkeypatch
):
    seed_df = parse_archive_lines(
        spark,
        to_csv_line(make_incident(0, at(5), estado=CONFLICT, latitud=-17.25)),
        "not,a,record",
        to_csv_line(make_incident(0, at(3), at(30), latitud=None)),
    )
    backdated_record = make_record(0, at(13), at(1), estado=make_status(DETOUR))
    payloads_df = create_df(
        spark, "feed_payloads", [make_payload(1, at(13), [backdated_record])]
    )

    def refresh(now):
        return summaries.refresh_outputs(
            seed_df, FEED_PAYLOADS, payloads_df, store, now
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("roadledger.sources.summaries.write_timeline_json", fail)
        refresh(at(18))
    assert store.numbers() == []

    version = refresh(at(18))
    outputs = {
        name: "".join(read_part_files(version.folder(name)))
        for name in ("daily", "now", "timeline", "coordinates")
    }
    assert outputs["daily"] == "fecha,conflicto,no_conflicto\n2024-03-01,1,2\n"
    assert json.loads(outputs["now"]) == {"no_conflicto": 1}
    assert (
        outputs["coordinates"] == "id,latitud,longitud\n1,-17.5,-65.5\n2,-17.25,-65.5\n"
    )
    assert [json.loads(line) for line in outputs["timeline"].splitlines()] == [
        {"time": "2024-03-01T00:00:00-04:00", "open": []},
        {"time": "2024-03-01T06:00:00-04:00", "open": [1, 2]},
        {"time": "2024-03-01T12:00:00-04:00", "open": [1, 2]},
        {"time": "2024-03-01T18:00:00-04:00", "open": [1]},
    ]
    assert version.read("bad_lines").collect() == [(2, "not,a,record", "bad_shape")]

    assert refresh(at(18)).number == 1
    later_version = refresh(at(40))
    assert later_version.folder("archive") == version.folder("archive")
    assert read_part_files(later_version.folder("daily"))[0].endswith(
        "2024-03-02,0,1\n"
    )


def test_summary_rerun_overwrites_outputs(spark, store):
    summaries.publish_daily_summary(
        parse_archive_lines(spark, to_csv_line(make_incident(0, at(1))), "junk"),
        store,
        at(13),
    )
    version = summaries.publish_daily_summary(
        parse_archive_lines(spark, to_csv_line(make_incident(0, at(1), at(2)))),
        store,
        at(13),
    )
    assert read_part_files(version.folder("daily")) == [
        "fecha,conflicto,no_conflicto\n2024-03-01,0,0\n"
    ]
    assert read_part_files(version.folder("now")) == ["{}\n"]
    assert version.read("bad_lines").isEmpty()


def test_incremental_upserts_preserve_closed_partitions_and_match_single_upsert(
    spark, awkward_tables, store
):
    seed_df = load_archive_table(spark, awkward_tables)
    records_df = table(spark, awkward_tables, "feed_records")
    first_version = archive_table.upsert_polls(
        seed_df, FEED_RECORDS, filter_up_to_poll(records_df, awkward.POLLS[3]), store
    )
    second_version = archive_table.upsert_polls(
        seed_df, FEED_RECORDS, records_df, store
    )

    closed_folders = first_version.folders(
        "incidents", lambda partition: partition != OPEN_PARTITION
    )
    assert set(closed_folders) < set(second_version.folders("incidents"))
    expected_sql = f"SELECT * EXCLUDE (action) FROM ({job_queries.UPSERTED_ARCHIVE})"
    assert_matches_sql(second_version.read("incidents"), awkward_tables, expected_sql)
    assert (
        archive_table.upsert_polls(seed_df, FEED_RECORDS, records_df, store).number
        == second_version.number
    )

    compacted_version = compaction.compact(store, max_folders=1)
    assert (
        max(second_version.folder_counts("incidents").values())
        > max(compacted_version.folder_counts("incidents").values())
        == 1
    )
    assert_matches_sql(
        compacted_version.read("incidents"), awkward_tables, expected_sql
    )


# The seeded incident starting at hour -5 is open. Each batch maps poll hours to incident start hours.
LANDING_BATCHES = [
    {2: [-5], 4: [-5, 1]},
    {8: [1, 7], 10: [7, 9], 12: ["ayer"]},
    {
        6: [-5, 5],
        12: [7],
    },  # An entire poll arrives late, and a rejected poll gains a row
    {
        8: [-5],
        10: ["ayer"],
        14: [7],
    },  # One late row extends incident -5; another invalidates its poll
    {2: [0]},  # A late row for the earliest poll
]
# (start, first seen, end) for each incident when all batches are processed in a single run.
EXPECTED_LIFETIMES = [
    (at(-5), at(-5), at(14)),
    (at(0), at(2), at(4)),
    (at(1), at(4), at(6)),
    (at(5), at(6), at(8)),
    (at(7), at(8), None),
]
LIFETIME_COLUMNS = ("fecha_reporte", "fecha_consulta", "fecha_fin")


def cumulative_batches(spark, source):
    """Yield a DataFrame of all rows landed so far after each batch."""
    rows = []
    for batch in LANDING_BATCHES:
        for hour, starts in batch.items():
            for start in starts:
                record = make_record(
                    len(rows), at(hour), start if isinstance(start, str) else at(start)
                )
                rows.append(
                    record
                    if source is FEED_RECORDS
                    else make_payload(len(rows), at(hour), [record])
                )
        yield create_df(spark, source.table, rows)


def assert_polls_fully_quarantined(version, source):
    quarantined_df = version.read(f"rejected_{source.table}").select(
        "poll_ts", "verdict"
    )
    assert_same_rows(
        quarantined_df, [(at(10), "invalid")] * 3 + [(at(12), "invalid")] * 2
    )


@pytest.mark.parametrize(
    "job",
    [csv_archive.catch_up_archive, partial(summaries.refresh_outputs, now=at(20))],
)
def test_csv_archive_ingests_late_polls_and_rows(spark, store, job):
    for landed_df in cumulative_batches(spark, FEED_PAYLOADS):
        version = job(
            parse_archive_lines(spark, to_csv_line(make_incident(1, at(-5)))),
            FEED_PAYLOADS,
            landed_df,
            store,
        )
    assert_same_rows(
        csv_archive.read_archive(version).select(*LIFETIME_COLUMNS), EXPECTED_LIFETIMES
    )
    assert_polls_fully_quarantined(version, FEED_PAYLOADS)
    if "daily" in version:
        assert read_part_files(version.folder("daily"))[0].endswith("2024-03-01,0,2\n")


def test_upsert_ingests_late_data_and_preserves_history_and_imports(spark, store):
    seed_df = create_df(
        spark,
        "incident_archive",
        [make_incident(1, at(-5)), make_incident(2, at(-9), at(10))],
    )
    imported_df = parse_archive_lines(
        spark,
        to_csv_line(make_incident(0, at(3), at(9))),
        to_csv_line(make_incident(0, at(11))),
    )
    for batch_index, landed_df in enumerate(cumulative_batches(spark, FEED_RECORDS)):
        version = archive_table.upsert_polls(seed_df, FEED_RECORDS, landed_df, store)
        if batch_index == 1:
            archive_table.import_csv(seed_df, imported_df, store)
    other_lifetimes = [
        (at(-9), at(-9), at(10)),
        (at(3), at(3), at(9)),
        (at(11), at(11), at(2)),
    ]
    assert_same_rows(
        version.read("incidents").select(*LIFETIME_COLUMNS),
        [*EXPECTED_LIFETIMES, *other_lifetimes],
    )
    assert_polls_fully_quarantined(version, FEED_RECORDS)
    assert store.version(1).folders("incidents")[0] in version.folders("incidents")
    assert (
        archive_table.upsert_polls(seed_df, FEED_RECORDS, landed_df, store).number
        == version.number
    )


def test_update_prioritizes_late_poll_and_raises_if_later_polls_are_missing(
    spark, store
):
    def update(*hours):
        landed_df = create_df(
            spark,
            "feed_records",
            [make_record(hour, at(hour), at(hour - 1)) for hour in hours],
        )
        return csv_archive.update_archive(
            parse_archive_lines(spark), FEED_RECORDS, landed_df, store
        )

    update(4)
    with pytest.raises(ValueError, match="no longer all there"):
        update(2, 6)
    archive_df = csv_archive.read_archive(update(2, 4, 6)).select(*LIFETIME_COLUMNS)
    assert_same_rows(archive_df, [(at(1), at(2), at(4)), (at(3), at(4), None)])


def test_update_with_long_backlog_quarantines_only_up_to_processed_poll(spark, store):
    start_by_poll_hour = {2: "ayer", 4: "ayer", 6: at(1), 8: "ayer", 9000: at(1)}
    landed_df = create_df(
        spark,
        "feed_records",
        [
            make_record(hour, at(hour), start)
            for hour, start in start_by_poll_hour.items()
        ],
    )
    version = csv_archive.update_archive(
        parse_archive_lines(spark), FEED_RECORDS, landed_df, store
    )
    assert_same_rows(
        version.read("rejected_feed_records").select("record_id"), [(2,), (4,)]
    )


def test_upserting_sample_polls_in_arrival_order_matches_single_run(
    spark, data_dir, store
):
    tables_dir = str(data_dir / "sf0.01")
    records_df = table(spark, tables_dir, "feed_records")
    last_late_arrival_sql = """
        SELECT max(epoch_us(landed_at)) FROM (
            FROM feed_records QUALIFY landed_at > min(landed_at) OVER (PARTITION BY poll_ts) + INTERVAL 2 HOUR)"""
    _, ((cutoff_micros,),) = run_sql(tables_dir, last_late_arrival_sql)
    for landed_df in (
        records_df.filter(unix_micros("landed_at") < cutoff_micros),
        records_df,
    ):
        version = archive_table.upsert_polls(
            load_archive_table(spark, tables_dir), FEED_RECORDS, landed_df, store
        )
    assert find_first_late_poll(store.version(1), records_df)
    expected_sql = f"SELECT * EXCLUDE (action) FROM ({job_queries.UPSERTED_ARCHIVE})"
    assert_matches_sql(version.read("incidents"), tables_dir, expected_sql)


def test_assigns_row_ids_to_inserted_rows(spark):
    rows = [
        make_incident(None, at(3)),
        make_incident(7, at(5)),
        make_incident(None, at(1)),
        make_incident(2, at(9)),
    ]
    numbered_df = with_row_ids(create_df(spark, "incident_archive", rows))
    assert_same_rows(
        numbered_df.select("row_id", "fecha_reporte"),
        [(2, at(9)), (7, at(5)), (8, at(1)), (9, at(3))],
    )


def test_csv_import_is_idempotent(spark, awkward_tables, store):
    seed_df = load_archive_table(spark, awkward_tables)
    records_df = load_csv_records(spark, awkward_tables)
    first_df, second_df = (
        archive_table.import_csv(seed_df, records_df, store) for _ in range(2)
    )
    assert {row.action for row in first_df.collect()} == {"kept", "closed", "inserted"}
    assert {row.action for row in second_df.collect()} == {"kept"}
    assert_same_rows(store.current().read("incidents"), first_df.drop("action"))


def test_snapshots_overwrite_only_input_polls(spark, store):
    def build(*records):
        version = snapshots.build_snapshots(
            FEED_RECORDS, create_df(spark, "feed_records", records), store
        )
        stored_ids = sorted(
            row.record_id for row in version.read("snapshots").collect()
        )
        return stored_ids, version.read("rejected_polls").collect()

    first_run = [
        make_record(1, at(2), at(0)),
        make_record(2, at(4), at(0)),
        make_record(3, at(6), "ayer"),
        make_record(4, at(30), at(0)),
    ]
    assert build(*first_run) == ([1, 2, 4], [(at(6), "invalid", ["bad_time"])])
    second_run = [
        make_record(2, at(4), at(0)),
        make_record(3, at(6), at(0)),
        make_record(4, at(30), at(0), estado=None),
    ]
    assert build(*second_run) == ([1, 2, 3], [(at(30), "invalid", ["null_status"])])


def test_popup_snapshots_are_partitioned_by_poll_in_published_order(spark, store):
    def make_page(*incidents) -> str:
        return "\n".join(
            make_popup([("Fecha Reporte:", start), ("Sección:", section)])
            for start, section in incidents
        )

    pages = [
        (1, at(8), "u", make_page(("", "a"), (at(2), "b"))),
        (2, at(8), "u", make_page((at(2), "a"), (at(1), "z"))),
        (3, at(10), "u", make_page(("ayer", "a"))),
        (4, at(12), "u", "<html></html>"),
    ]
    version = snapshots.build_popup_snapshots(
        create_df(spark, "map_pages", pages), store
    )
    assert list(version.folder_counts("snapshots")) == ["20240301T080000"]
    stored_df = version.read("snapshots").select("fecha_reporte", "seccion")
    assert stored_df.collect() == [
        (at(1), "z"),
        (at(2), "a"),
        (at(2), "b"),
        (None, "a"),
    ]
    assert_same_rows(
        version.read("rejected_polls"),
        [(at(10), "invalid", ["bad_time"]), (at(12), "empty", [])],
    )


def test_invalid_payloads_are_quarantined_with_their_bodies(spark, store):
    valid_records = [make_record(0, at(2), at(1))]
    rows = [
        make_payload(1, at(2), valid_records),
        make_payload(2, at(4), valid_records),
        make_payload(3, at(4), "<html>"),
        make_payload(3, at(4), "<html>"),
    ]
    payloads_df = create_df(spark, "feed_payloads", rows)
    assert intake.validate_payloads(payloads_df, store).count() == 2
    intake.validate_polls(payloads_df, store)
    assert store.current().read("unreadable_payloads").select(
        "payload_id", "body"
    ).collect() == [(3, "<html>")]
    rejected_df = (
        store.current()
        .read("rejected_payloads")
        .select("payload_id", "body", "verdict")
    )
    assert_same_rows(
        rejected_df, [(2, rows[1]["body"], "unreadable"), (3, "<html>", "unreadable")]
    )


def test_invalid_records_and_lines_are_quarantined_unchanged(spark, store):
    records_df = create_df(
        spark,
        "feed_records",
        [make_record(1, at(2), " AYER ", clima=None), make_record(2, at(2), at(1))],
    )
    quarantined_df = intake.validate_records(records_df, store)
    assert quarantined_df.collect() == [
        (*records_df.first(), ["bad_time", "null_description"])
    ]
    intake.validate_archive_text(parse_archive_lines(spark, ' a,"b'), store)
    assert store.current().read("bad_lines").collect() == [(1, ' a,"b', "bad_shape")]
