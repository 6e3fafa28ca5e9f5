"""Tests for versioned storage, the shared directory, and file readers and writers."""

from __future__ import annotations

import csv
import io
import json
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, when

from roadledger.schema import ARCHIVE_COLUMNS
from roadledger.session import shared_folder
from roadledger.sources import archive_csv, files
from roadledger.sources.feed import read_payload_files
from roadledger.sources.store import partitions_in, no_partition
from tests import awkward
from tests.rows import at, to_csv_line, create_df, make_incident, read_part_files

HEADER = (
    "fecha_consulta,fecha_reporte,fecha_fin,latitud,longitud,estado,sección,evento,clima,horario_de_corte,"
    "tipo_de_carretera,alternativa_de_circulación_o_desvios,restricción_vehicular,sector,"
    "trabajos_de_conservación_vial"
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_commit_preserves_previous_version(spark, store):
    with store.commit() as draft:
        draft.write("t", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.commit() as draft:
        draft.write("t", spark.range(9))
        draft.notes["progress"] = 1 / 0
    assert (store.current().number, ids(store.current().read("t"))) == (1, [0, 1])

    assert store.superseded_folders() == []
    with store.commit() as retry:
        retry.write("t", spark.range(3))
    assert store.superseded_folders(keep=2) == draft.folders("t")


def test_latest_pointer_tracks_commits_and_recovers_from_corruption(spark, store):
    pointer = Path(store.root, "latest.json")
    for n_rows in (2, 3):
        with store.commit() as draft:
            draft.write("t", spark.range(n_rows))
    with store.commit():
        files.overwrite_text(spark, str(pointer), "")
    latest = json.loads(pointer.read_text())
    assert latest["version"] == 2 and ids(
        spark.read.parquet(f"{store.root}/{latest['folders']['t'][0]}")
    ) == [0, 1, 2]


def test_empty_commit_creates_no_version(store):
    with store.commit() as draft:
        pass
    assert (draft.number, store.numbers()) == (0, [])


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.commit() as slow_writer:
        slow_writer.notes["by"] = "slow"
        with store.commit() as fast_writer:
            fast_writer.notes["by"] = "fast"
    assert store.current().notes == {"by": "fast"}


def test_partitions_are_overwritten_appended_and_shared_across_versions(spark, store):
    parity = when(col("id") % 2 == 1, "odd: 1/2")
    with store.commit() as draft:
        draft.write("t", spark.range(4), parity)
    with store.commit() as draft:
        draft.write("t", spark.range(5, 6), parity, partitions_in({"odd: 1/2"}))
        draft.write("t", spark.range(8, 9), parity, no_partition)
    assert ids(store.current().read("t")) == [0, 2, 5, 8]
    assert ids(store.current().read("t", partitions_in({"none"}))) == [0, 2, 8]
    assert ids(store.current().read("t", no_partition)) == []
    assert ids(store.version(1).read("t")) == [0, 1, 2, 3]
    assert store.superseded_folders() == store.version(1).folders(
        "t", partitions_in({"odd: 1/2"})
    )
    assert store.superseded_folders(keep=2) == []


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=Mock(master="yarn", **{"getCheckpointDir.return_value": None}),
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))


def test_csv_export_is_sorted_has_headers_and_round_trips(spark, tmp_path, uncoalesced):
    rows = awkward.TABLES["incident_archive"]
    export_dir = str(tmp_path / "export")
    archive_csv.write_archive(create_df(spark, "incident_archive", rows), export_dir)

    parts = read_part_files(export_dir)
    assert len(parts) > 1 and all(part.startswith(f"{HEADER}\n") for part in parts)

    def sort_key(row: dict) -> list[tuple]:
        values = [
            row[name]
            for name in ("fecha_reporte", "seccion", "latitud", "longitud", "row_id")
        ]
        return [
            (2, 0) if value is None else (1, 0) if value != value else (0, value)
            for value in values
        ]

    lines = [to_csv_line(row) for row in sorted(rows, key=sort_key)]
    assert "".join(part.removeprefix(f"{HEADER}\n") for part in parts) == "".join(
        f"{line}\n" for line in lines
    )

    for read in (archive_csv.read_files, archive_csv.read_written):
        actual_rows = (
            read(spark, export_dir)
            .orderBy("line_no")
            .select(*ARCHIVE_COLUMNS)
            .collect()
        )
        assert [list(row) for row in actual_rows] == [
            next(csv.reader(io.StringIO(line, newline=""))) for line in lines
        ]


def test_invalid_csv_lines_are_reported_with_raw_text(spark, tmp_path):
    valid_line = to_csv_line(make_incident(1, at(1), sector='dos\nlíneas, "así"'))
    errors_by_line = {
        "a,b": "bad_shape",
        f"{valid_line},x": "bad_shape",
        valid_line.replace("01:00", "ayer"): "bad_time",
    }
    csv_path = tmp_path / "my archive.csv"
    csv_path.write_text(
        "\n".join([HEADER, valid_line, *errors_by_line, HEADER, valid_line]),
        encoding="utf-8",
    )
    parsed_df = archive_csv.parse_records(archive_csv.read_files(spark, str(csv_path)))
    assert {
        row.line: row.problem for row in archive_csv.bad_lines(parsed_df).collect()
    } == errors_by_line
    assert sorted(
        archive_csv.filter_valid_rows(parsed_df).select("line_no", "evento").collect()
    ) == [(2, None), (10, None)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_lines_parse_identically_from_file_splits_and_table(
    spark, tmp_path, configure, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    template = to_csv_line(make_incident(1, at(1), sector="@"))
    # Synthetic malformed fields: unclosed quotes, quotes inside a field, and quotes closed too early.
    malformed_lines = [
        template.replace("@", field)
        for field in ('"open', 'a"b', '"a"b', '"open again', '"last')
    ]
    sectors = [
        "km 1",
        "km 2",
        'a, "b"',
        "x\n",
        "\n\n",
        f"quoting\r\n{template}\nwhole",
        '"\n,',
        "km 3\r",
    ]
    valid_lines = [
        to_csv_line(make_incident(1, at(1), sector=sector)) for sector in sectors
    ]
    records = [record for line in malformed_lines for record in (line, *valid_lines)]
    csv_path = tmp_path / "archive.csv"
    csv_path.write_bytes("".join(record + line_end for record in records).encode())

    file_rows = (
        archive_csv.read_files(spark, str(csv_path))
        .orderBy("line_no")
        .drop("line_no")
        .collect()
    )
    table_df = archive_csv.split_lines(
        create_df(spark, "archive_lines", list(enumerate(records)))
    ).drop("line_no")
    assert file_rows == table_df.collect()
    assert [row.line for row in file_rows if not row.well_formed] == malformed_lines


def test_payload_poll_time_and_order_are_parsed_from_filenames(spark, tmp_path):
    for name in (
        "20240301T040000.json",
        "20240301T020000-10.json",
        "20240301T020000-9.json",
        "notes.txt",
    ):
        Path(tmp_path, name).write_text(f"[\n{name}")
    payloads_df = read_payload_files(spark, str(tmp_path)).orderBy("payload_id")
    assert payloads_df.select("poll_ts", "body").collect() == [
        (at(2), "[\n20240301T020000-9.json"),
        (at(2), "[\n20240301T020000-10.json"),
        (at(4), "[\n20240301T040000.json"),
    ]


def test_payload_filename_without_poll_time_raises(spark, tmp_path):
    Path(tmp_path, "latest.json").write_text("[]")
    with pytest.raises(Exception, match="no poll time in the file name latest.json"):
        read_payload_files(spark, str(tmp_path)).collect()
