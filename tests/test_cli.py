"""End-to-end CLI tests, from CSV and JSON input files to published outputs."""

from __future__ import annotations

import json

import pytest

from roadledger import cli
from roadledger.sources.store import Store
from tests.rows import (
    CONFLICT,
    at,
    make_payload_body,
    to_csv_line,
    make_incident,
    make_popup,
    read_part_files,
    make_record,
    make_status,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path):
    """Write an archive and two polls, and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    (tmp_path / "archive.csv").write_text(to_csv_line(make_incident(0, at(-5))) + "\n")
    (tmp_path / "polls").mkdir()
    (tmp_path / "polls" / "20240301T020000.json").write_text(
        make_payload_body([make_record(0, at(2), at(-5))])
    )
    (tmp_path / "polls" / "20240301T040000.json").write_text(
        make_payload_body([make_record(0, at(4), at(3), estado=make_status(CONFLICT))])
    )
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def read_published(spark, store_path, dataset: str) -> str:
    return "".join(
        read_part_files(Store(spark, str(store_path)).current().folder(dataset))
    )


def test_job_output_can_be_used_as_downstream_input(spark, run, tmp_path, capsys):
    run("catch-up-archive --archive @archive.csv --polls @polls --output @archive")
    run("daily-summary --archive @archive --output @summary --now 2024-03-01T17:00:00Z")
    assert read_published(spark, tmp_path / "summary", "daily").splitlines()[1:] == [
        "2024-02-29,0,0",
        "2024-03-01,1,0",
    ]
    run("show-output --output @summary")
    assert [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()] == [
        "bad_lines",
        "daily",
        "now",
    ]


def test_rebuilt_table_supports_export_and_streaming(spark, run, tmp_path):
    run("rebuild-table --polls @polls --output @table")
    run("export-csv --table @table --output @export")
    _, closed_line, open_line = read_published(
        spark, tmp_path / "export", "archive"
    ).splitlines()
    assert closed_line.startswith(
        "2024-03-01 02:00:00,2024-02-29 19:00:00,2024-03-01 04:00:00,-17.50000,"
    )
    assert open_line.startswith("2024-03-01 04:00:00,2024-03-01 03:00:00,,")

    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "20240301T060000.json").write_text(
        make_payload_body([make_record(0, at(6), start) for start in (at(3), at(5))])
    )
    run(
        "stream-open-counts --table @table --polls @later --output @counts --progress @progress"
    )
    assert json.loads(read_published(spark, tmp_path / "counts", "now")) == {
        "conflicto": 1,
        "no_conflicto": 1,
    }


def test_full_streaming_archive_can_be_exported_and_summarised(spark, run, tmp_path):
    closed_incident = make_incident(0, at(-40), at(-10), estado=CONFLICT)
    (tmp_path / "longer.csv").write_text(
        f"{to_csv_line(closed_incident)}\n{to_csv_line(make_incident(0, at(-5)))}\n"
    )
    run(
        "stream-reconcile --archive @longer.csv --polls @polls --output @kept --progress @p --files-per-batch 1"
    )
    assert Store(spark, str(tmp_path / "kept")).numbers() == [1, 2]

    run("export-csv --table @kept --output @export")
    run("catch-up-archive --archive @longer.csv --polls @polls --output @batch")
    exported = read_published(spark, tmp_path / "export", "archive")
    assert (
        exported == read_published(spark, tmp_path / "batch", "archive")
        and len(exported.splitlines()) == 4
    )
    run("daily-summary --archive @kept --output @summary --now 2024-03-01T13:00")
    _, *days = read_published(spark, tmp_path / "summary", "daily").split()
    assert days == ["2024-02-28,1,0", "2024-02-29,1,0", "2024-03-01,1,0"]
    with pytest.raises(ValueError, match="holds no whole archive"):
        run("export-csv --table @summary --output @refused")


@pytest.mark.parametrize(
    ("line", "dataset"),
    [
        ("catch-up-archive --archive @archive.csv", "rejected_feed_payloads"),
        (
            "stream-reconcile --archive @archive.csv --progress @progress",
            "polls_set_aside",
        ),
        ("stream-ingest --progress @progress", "quarantine"),
    ],
)
def test_zero_byte_response_is_rejected_as_unreadable(
    spark, run, tmp_path, line, dataset
):
    (tmp_path / "polls" / "20240301T040000-1.json").touch()
    run(f"{line} --polls @polls --output @output")
    rejected_df = Store(spark, str(tmp_path / "output")).current().read(dataset)
    assert rejected_df.select("poll_ts", "reasons").distinct().collect() == [
        (at(4), ["unreadable"])
    ]


def test_feed_start_times_support_custom_format(spark, run, tmp_path):
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "20240301T020000.json").write_text(
        make_payload_body([make_record(0, at(2), "29/02/2024-19h00")])
    )
    run(
        "catch-up-archive --archive @archive.csv --polls @other --output @kept --time-format dd/MM/yyyy-HH'h'mm"
    )
    latest = json.loads((tmp_path / "kept" / "latest.json").read_text())["folders"]
    assert "rejected_feed_payloads" not in latest
    assert read_part_files(tmp_path / "kept" / latest["archive"][0])[0].splitlines()[
        1:
    ] == [to_csv_line(make_incident(0, at(-5)))]


def test_daily_summary_counts_repaired_incidents(spark, run, tmp_path):
    valid = make_incident(0, at(-100), at(-80))
    faulty = [make_incident(row_id, at(1), at(1)) for row_id in range(1, 6)]
    write_parquet(tmp_path / "table.parquet", "incident_archive", [valid, *faulty])
    run("repair-ends --table @table.parquet --output @repaired")
    run("daily-summary --archive @repaired --output @summary --now 2024-03-02T13:00")
    assert read_published(spark, tmp_path / "summary", "daily").split()[-2:] == [
        "2024-03-01,0,5",
        "2024-03-02,0,0",
    ]


def test_queries_can_be_listed_and_run(spark, run, awkward_tables, tmp_path, capsys):
    run("list-queries")
    assert "daily_active_counts: The conflicts" in capsys.readouterr().out
    run(f"query --name count_active_at --tables {awkward_tables} --output @result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


@pytest.mark.parametrize(
    ("line", "dataset", "n_rows"),
    [
        ("build-snapshots --polls @polls", "snapshots", 2),
        ("stream-ingest --polls @polls --progress @progress", "sightings", 2),
        (
            "stream-reconcile --archive @archive.csv --polls @pages.parquet --capture pages --progress @p",
            "followed",
            2,
        ),
    ],
)
def test_jobs_accept_any_capture_format(spark, run, tmp_path, line, dataset, n_rows):
    write_parquet(
        tmp_path / "pages.parquet",
        "map_pages",
        [(1, at(2), "u", make_popup([("Fecha Reporte:", at(1))]))],
    )
    run(f"{line} --output @output")
    assert (
        Store(spark, str(tmp_path / "output")).current().read(dataset).count() == n_rows
    )
