"""Tests that streaming results match batch results despite out-of-order input and restarts."""

from __future__ import annotations

import json
import random
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from roadledger.jobs.compaction import compact
from roadledger.queries import streams as definitions
from roadledger.queries.common import load_csv_records, load_archive_table
from roadledger.sources import files
from roadledger.sources.feed import FEED_PAYLOADS, FEED_RECORDS
from roadledger.sources.store import Store
from roadledger.sources.tables import stream_table
from roadledger.streaming import archive, sightings
from roadledger.streaming.batches import StreamRun
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    CONFLICT,
    at,
    create_df,
    make_incident,
    landing_time,
    make_payload,
    read_part_files,
    make_record,
    make_status,
    write_parquet,
)

STREAMS = {
    "reconcile": "feed_payloads",
    "ingest_payloads": "feed_payloads",
    "open_counts": "feed_records",
    "daily_summary": "feed_records",
    "conflict_timeline": "feed_records",
    "new_conflict_alerts": "feed_records",
    "section_activity": "feed_records",
    "latest_incident_state": "feed_records",
}


class FileStreamHarness:
    """Set up a landing directory and a stream that reads one file from it per micro-batch."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.folder = base_dir / "landed"
        self.table = table
        self.files = 0
        self.folder.mkdir()
        self.stream = stream_table(spark, str(self.folder), table, files_per_batch=1)
        self.run = StreamRun(str(base_dir / "output"), str(base_dir / "progress"))

    def land(self, *rows) -> None:
        self.files += 1
        write_parquet(self.folder / f"{self.files}.parquet", self.table, rows)


def run_stream(spark, name: str, tables_dir: str, harness: FileStreamHarness):
    base_df = load_archive_table(spark, tables_dir)
    stream_args = (harness.stream, harness.run)
    match name:
        case "reconcile":
            return archive.read_reconciled(
                archive.reconcile(
                    load_csv_records(spark, tables_dir), FEED_PAYLOADS, *stream_args
                )
            )
        case "ingest_payloads":
            return sightings.ingest_payloads(*stream_args).read("sightings")
        case "open_counts":
            return archive.open_counts(base_df, FEED_RECORDS, *stream_args).read(
                "open_counts"
            )
        case "daily_summary":
            return archive.daily_summary(
                base_df, FEED_RECORDS, *stream_args, definitions.AFTER_RECORDS
            ).read("daily")
        case "conflict_timeline":
            tick_range = definitions.FIRST_NEW_TICK, definitions.LAST_NEW_TICK
            return archive.conflict_timeline(
                base_df, FEED_RECORDS, *stream_args, *tick_range
            ).read("timeline")
        case "new_conflict_alerts":
            return sightings.new_conflict_alerts(
                base_df, FEED_RECORDS, *stream_args
            ).read("alerts")
        case "section_activity":
            return sightings.section_activity(FEED_RECORDS, *stream_args).read(
                "activity"
            )
        case "latest_incident_state":
            return (
                sightings.latest_incident_state(FEED_RECORDS, *stream_args)
                .read("state")
                .drop("precedence")
            )


def pieces(table: str) -> list[list[dict]]:
    """Split a table into three batches: early polls, later polls, and late or invalid records from both."""
    rng, batches = random.Random(1), [[], [], []]
    for row in awkward.TABLES[table]:
        is_late = row["poll_ts"] > awkward.POLLS[1] and (
            rng.random() < 0.25 or row.get("record_id", 0) < 0
        )
        batches[2 if is_late else row["poll_ts"] > awkward.POLLS[5]].append(row)
    return batches


@pytest.fixture(scope="module")
def interrupted_runs(spark, awkward_tables, tmp_path_factory):
    """Run all streams concurrently, crash each between its second commit and Spark's checkpoint, then resume it."""
    create_text = files.create_text

    def crash_after_second_commit(session, file: str, text: str) -> None:
        create_text(session, file, text)
        if file.endswith("2.json"):
            raise OSError("stopped before Spark recorded the batch")

    def crash_and_resume(name: str, harness: FileStreamHarness):
        for batch in pieces(harness.table):
            harness.land(*batch)
        with pytest.raises(Exception, match="stopped before Spark recorded the batch"):
            run_stream(spark, name, awkward_tables, harness)
        return run_stream(spark, name, awkward_tables, harness)

    # Start the callback server up front because PySpark's lazy initialization is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    with (
        pytest.MonkeyPatch.context() as patch,
        ThreadPoolExecutor(len(STREAMS)) as pool,
    ):
        patch.setattr(files, "create_text", crash_after_second_commit)
        harnesses = {
            name: FileStreamHarness(spark, tmp_path_factory.mktemp(name), table)
            for name, table in STREAMS.items()
        }
        return {
            name: pool.submit(crash_and_resume, name, harness)
            for name, harness in harnesses.items()
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_sql_after_late_data_and_restart(
    interrupted_runs, awkward_tables, name
):
    reference_sql = getattr(definitions, f"STREAM_{name.upper()}_SQL")
    assert_matches_sql(interrupted_runs[name].result(), awkward_tables, reference_sql)


def make_conflict_record(record_id: int, poll_ts, start_ts):
    return make_record(record_id, poll_ts, start_ts, estado=make_status(CONFLICT))


def test_open_counts_are_published_per_poll_and_retracted_on_rejection(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "feed_records")
    base_df = create_df(spark, "incident_archive", [make_incident(1, at(-5))])

    def get_latest_counts() -> dict:
        version = archive.open_counts(
            base_df, FEED_RECORDS, harness.stream, harness.run
        )
        return json.loads(read_part_files(version.folder("now"))[0])

    harness.land(make_record(1, at(2), at(-5)), make_conflict_record(2, at(4), at(3)))
    assert get_latest_counts() == {"conflicto": 1}
    harness.land(make_record(3, at(4), "ayer"))
    assert get_latest_counts() == {"no_conflicto": 1}


def test_timeline_extends_with_new_polls_and_rewrites_only_changed_days(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, "feed_records")
    base_df = create_df(spark, "incident_archive", [])

    def extend_timeline():
        return archive.conflict_timeline(
            base_df, FEED_RECORDS, harness.stream, harness.run, first_tick=at(12)
        )

    harness.land(make_conflict_record(1, at(50), at(1)))
    first_version = extend_timeline()
    harness.land(
        make_conflict_record(2, at(80), at(1)), make_conflict_record(3, at(80), at(40))
    )
    second_version = extend_timeline()
    assert first_version.folders("timeline")[0] in second_version.folders("timeline")
    expected = [
        (at(tick), at(start))
        for start, first_tick in ((1, 12), (40, 42))
        for tick in range(first_tick, 80, 6)
    ]
    assert_same_rows(
        second_version.read("timeline").select("tick", "fecha_reporte"), expected
    )


def test_section_activity_aggregates_by_day_and_skips_merge_for_new_days(
    spark, tmp_path, plans
):
    harness = FileStreamHarness(spark, tmp_path, "feed_records")
    harness.land(make_record(1, at(2), at(1)), make_record(2, at(8), at(1)))
    harness.land(make_record(3, at(26), at(1)))
    sightings.section_activity(FEED_RECORDS, harness.stream, harness.run)
    assert [plan.count("- Exchange ") for plan in plans] == [1, 2, 1, 2]
    assert re.findall(r"hashpartitioning\((\w+)#", "".join(plans)) == ["day", "day"]


def test_section_activity_counts_edge_case_and_late_records_in_correct_windows(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, "feed_records")
    past_offset_hours = -24 * 30_000
    incomplete_record = make_record(
        1, at(0), None, None, longitud_inicio_seccion=None, inicio_seccion=None
    )
    harness.land(
        incomplete_record,
        incomplete_record,
        make_record(2, at(5.999), at(1)),
        make_record(3, at(6), at(1)),
        make_conflict_record(4, at(23.999), at(1)),
    )
    harness.land(make_record(5, at(12), "ayer"))
    harness.land(
        make_record(6, at(0), at(1), poll_ts=None),
        make_record(7, at(24), at(1)),
        make_record(8, at(past_offset_hours + 13), at(1)),
    )
    harness.land(
        make_conflict_record(3, at(8), at(1)),
        make_record(9, at(8), at(2)),
        make_record(6, at(0), at(1), poll_ts=None),
        incomplete_record,
    )
    assert_same_rows(
        sightings.section_activity(FEED_RECORDS, harness.stream, harness.run).read(
            "activity"
        ),
        [
            (at(0), "none - b", 3, 1, 0),
            (at(0), "a - b", 1, 1, 0),
            (at(6), "a - b", 3, 2, 1),
            (at(18), "a - b", 1, 1, 1),
            (at(24), "a - b", 1, 1, 0),
            (at(past_offset_hours + 12), "a - b", 1, 1, 0),
            (None, "a - b", 2, 1, 0),
        ],
    )


def test_late_and_rejected_polls_are_skipped_with_reason(
    spark, awkward_tables, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, "feed_payloads")
    valid_records = [make_record(0, at(0), at(1))]
    harness.land(
        make_payload(1, at(2), valid_records, landed_at=landing_time(at(5))),
        make_payload(2, at(4), valid_records),
        make_payload(3, at(6), "[]"),
    )
    version = archive.reconcile(
        load_csv_records(spark, awkward_tables),
        FEED_PAYLOADS,
        harness.stream,
        harness.run,
    )
    assert_same_rows(
        version.read("polls_set_aside").drop("reasons"),
        [(at(2), "late"), (at(6), "empty")],
    )
    assert not version.read("bad_lines").isEmpty()


def test_redelivered_invalid_input_is_quarantined_once(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "feed_payloads")
    for _ in range(2):
        harness.land(
            make_payload(1, at(2), "<html>"),
            make_payload(
                2, at(2), [make_record(0, at(2), at(1)), make_record(0, at(2), "ayer")]
            ),
        )
    version = sightings.ingest_payloads(harness.stream, harness.run)
    unreadable, invalid = version.read("quarantine").orderBy("payload_id").collect()
    assert unreadable == (1, None, at(2), ["unreadable"], "<html>")
    assert (
        invalid[:4] == (2, 1, at(2), ["bad_time"])
        and json.loads(invalid.body)["fecha_registro_hora"] == "ayer"
    )
    assert version.read("sightings").count() == 1


def test_stream_resumes_after_output_compaction(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "feed_records")
    base_df = create_df(spark, "incident_archive", [])
    harness.land(make_conflict_record(1, at(2), at(1)))
    harness.land(make_conflict_record(2, at(4), at(3)))
    sightings.new_conflict_alerts(base_df, FEED_RECORDS, harness.stream, harness.run)
    assert (
        len(compact(Store(spark, harness.run.output), max_folders=1).folders("alerts"))
        == 1
    )
    harness.land(
        make_conflict_record(3, at(6), at(1)), make_conflict_record(4, at(6), at(5))
    )
    alerts_df = sightings.new_conflict_alerts(
        base_df, FEED_RECORDS, harness.stream, harness.run
    ).read("alerts")
    assert_same_rows(alerts_df.select("fecha_reporte"), [(at(1),), (at(3),), (at(5),)])


def test_stream_initializes_empty_tables_and_rejects_mismatched_checkpoint(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, "feed_records")
    assert (
        sightings.latest_incident_state(FEED_RECORDS, harness.stream, harness.run)
        .read("state")
        .isEmpty()
    )
    harness.land(make_record(1, at(2), at(1)))
    assert (
        sightings.latest_incident_state(FEED_RECORDS, harness.stream, harness.run)
        .read("state")
        .count()
        == 1
    )
    with pytest.raises(Exception, match="is not the progress of the stream"):
        sightings.latest_incident_state(
            FEED_RECORDS,
            harness.stream,
            StreamRun(harness.run.output, str(tmp_path / "other")),
        )
