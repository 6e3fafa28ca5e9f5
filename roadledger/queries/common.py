"""Shared table loaders, scratch storage and reference timestamps for the named queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from roadledger.session import scratch_folder
from roadledger.sources import archive_csv
from roadledger.sources.store import Store
from roadledger.sources.tables import read_table, get_table_path

# Reports never read the system clock. Their reference time is the first noon after the archive's last poll.
NOW = datetime(2024, 3, 1, 12)
LAST_FULL_DAY = date(2024, 2, 29)
PAST_INSTANT = datetime(2023, 8, 12, 12)
SEED = 42


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the named table from the ``tables`` directory."""
    return read_table(spark, get_table_path(tables, name), name)


def load_archive_table(spark: SparkSession, tables: str) -> DataFrame:
    """Load the ``incident_archive`` table."""
    return table(spark, tables, "incident_archive")


def load_csv_records(spark: SparkSession, tables: str) -> DataFrame:
    """Load the CSV archive lines and split them into fields."""
    return archive_csv.split_lines(table(spark, tables, "archive_lines"))


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty versioned store in the shared scratch directory."""
    return Store(spark, scratch_folder(spark, label))
