"""Read inputs by detecting the format from their location, so that one job's output can be another's input."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadledger.operators.ordering import number_rows
from roadledger.schema import ARCHIVE_COLUMNS
from roadledger.sources import archive_csv
from roadledger.sources.feed import (
    FEED_PAYLOADS,
    empty_payload_files,
    read_payload_files,
    stream_payload_files,
)
from roadledger.sources.sightings import Capture
from roadledger.sources.store import Store, Version
from roadledger.sources.tables import read_table, stream_table
from roadledger.streaming.ledger import read_current_archive


def open_csv_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV records from job or stream output, a ``.parquet`` table of lines, or a CSV file or folder."""
    version = Store(spark, location).current()
    if "archive" in version:
        return archive_csv.read_written(spark, version.folder("archive"))
    if version.datasets:
        numbered = number_rows(
            _read_full_archive(version),
            archive_csv.published_order(["row_id"]),
            "line_no",
        )
        return archive_csv.split_lines(
            numbered.select("line_no", archive_csv.csv_line().alias("line"))
        )
    if _is_parquet(location):
        return archive_csv.split_lines(read_table(spark, location, "archive_lines"))
    return archive_csv.read_files(spark, location)


def open_archive_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the archive table from job or stream output, or from a Parquet file or folder."""
    version = Store(spark, location).current()
    return (
        _read_full_archive(version)
        if version.datasets
        else read_table(spark, location, "incident_archive")
    )


@dataclass
class LandedPolls:
    """Location and format of raw polls. Payloads are read as JSON files unless the location ends in ``.parquet``."""

    polls: str
    capture: Capture = FEED_PAYLOADS
    time_format: str | None = None

    def __post_init__(self) -> None:
        self.capture = replace(
            self.capture, time_format=self.time_format or self.capture.time_format
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available poll data as a batch."""
        if self._are_json_files():
            return read_payload_files(spark, self.polls)
        return read_table(spark, self.polls, self.capture.table)

    def _are_json_files(self) -> bool:
        return self.capture.table == FEED_PAYLOADS.table and not _is_parquet(self.polls)


@dataclass
class ArrivingPolls(LandedPolls):
    """Streaming source of raw polls. ``files_per_batch`` splits a backlog to limit the work lost on interruption."""

    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self._are_json_files():
            self.capture = replace(
                self.capture,
                unstreamed=lambda spark: empty_payload_files(spark, self.polls),
            )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and newly arriving poll data."""
        if self._are_json_files():
            return stream_payload_files(spark, self.polls, self.files_per_batch)
        return stream_table(spark, self.polls, self.capture.table, self.files_per_batch)


def _read_full_archive(version: Version) -> DataFrame:
    if "incidents" in version:
        return version.read("incidents")
    if "base" in version:
        return read_current_archive(version)
    if "archive" in version:
        parsed = archive_csv.parse_records(
            archive_csv.read_written(version.spark, version.folder("archive"))
        )
        return archive_csv.filter_valid_rows(parsed).select(
            col("line_no").alias("row_id"), *ARCHIVE_COLUMNS
        )
    raise ValueError(
        f"{version.root} holds no whole archive, only {', '.join(version.datasets)}"
    )


def _is_parquet(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")
