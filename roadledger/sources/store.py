"""Versioned output locations with atomic commits.

A job writes to new folders, then commits by creating a numbered JSON manifest that lists the folders of the
new version. Data is never overwritten or deleted, so a job can read the data it replaces, a failed run leaves
the previous version intact, and unchanged folders are shared between versions. Each location supports only
one writer at a time.

For readers without this library, ``latest.json`` lists the folders of the current version. It is rewritten
after each commit, and jobs never rely on it.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Container, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from roadledger.operators import dealing
from roadledger.sources import files

PartitionFilter = Callable[[str], bool]

POINTER_FILE = "latest.json"

_PARTITION_COLUMN = "part"


def every_partition(_: str) -> bool:
    """Partition filter that matches all partitions."""
    return True


def no_partition(_: str) -> bool:
    """Partition filter that matches no partitions."""
    return False


def partitions_in(names: Container[str]) -> PartitionFilter:
    """Return a filter that matches the named partitions."""
    return lambda partition: partition in names


def partitions_since(start_date: date) -> PartitionFilter:
    """Return a filter for dates on or after ``start_date``. Partitions named by a word sort last and also match."""
    return lambda partition: partition >= start_date.isoformat()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(
            *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
    )


def get_partition_names(df: DataFrame, partition_col: Column) -> set[str]:
    """Collect the distinct partition names in ``df``. ``partition_col`` must have low cardinality, e.g. dates."""
    return {
        value
        for (value,) in df.select(_partition_name(partition_col)).distinct().collect()
    }


@dataclass
class Version:
    """A committed snapshot of a store: named datasets, plus job metadata (``notes``) for the next run."""

    spark: SparkSession
    root: str
    number: int = 0
    notes: dict[str, Any] = field(default_factory=dict)
    datasets: dict[str, dict[str, Any]] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.datasets

    def noted_time(self, name: str) -> datetime | None:
        """Return the timestamp stored in ``notes`` under ``name``, or None if it is not set."""
        return datetime.fromisoformat(self.notes[name]) if name in self.notes else None

    def folders(
        self, name: str, partition_filter: PartitionFilter = every_partition
    ) -> list[str]:
        """Return the folders of a dataset's matching partitions."""
        return [
            f"{self.root}/{path}"
            for partition, path in self.datasets[name]["folders"]
            if partition_filter(partition)
        ]

    def folder_counts(self, name: str) -> Counter[str]:
        """Return the number of folders in each partition of a table."""
        return Counter(partition for partition, _ in self.datasets[name]["folders"])

    def is_intact(self) -> bool:
        """Return whether every folder of this version still has files. A retention policy may have deleted some."""
        return all(
            files.list_names(self.spark, folder)
            for name in self.datasets
            for folder in self.folders(name)
        )

    def folder(self, name: str) -> str:
        """Return the single folder of an exported dataset."""
        (export_folder,) = self.folders(name)
        return export_folder

    def read(
        self, name: str, partition_filter: PartitionFilter = every_partition
    ) -> DataFrame:
        """Read the matching partitions of a table (all by default)."""
        return self._read_parquet(
            self.folders(name, partition_filter),
            StructType.fromJson(self.datasets[name]["schema"]),
        )

    def read_with(
        self,
        name: str,
        df: DataFrame,
        partition_filter: PartitionFilter = every_partition,
    ) -> DataFrame:
        """Union ``df`` with the matching partitions of a table, if the table exists."""
        return df.unionByName(self.read(name, partition_filter)) if name in self else df

    def _read_parquet(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )


class PendingVersion(Version):
    """The next version of a store. Its changes are not visible to readers until it is committed."""

    def restore(self, version: Version) -> None:
        """Reset the metadata and datasets to those of an earlier version."""
        self.notes, self.datasets = copy.deepcopy(version.notes), copy.deepcopy(
            version.datasets
        )

    def note_time(self, name: str, timestamp: datetime | None) -> None:
        """Store a timestamp in ``notes`` for the next run. None keeps the existing value."""
        if timestamp is not None:
            self.notes[name] = timestamp.isoformat(" ")

    def export(self, name: str) -> str:
        """Replace the dataset with a new folder, and return its path for the caller to write to."""
        path = self._new_path(name)
        self.datasets[name] = {"folders": [["", path]]}
        return f"{self.root}/{path}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column | None = None,
        replacing: PartitionFilter = every_partition,
        sort_cols: Sequence[Column | str] = (),
        clustered: bool = False,
    ) -> DataFrame:
        """Write ``df`` to a Parquet table, replacing the selected partitions, and return the rows as written.

        Each partition is shuffled into well-sized files, and sorted across them by ``sort_cols`` if given.
        Without ``sort_cols``, the shuffle is skipped if ``df`` is already ``clustered`` by partition or was
        repartitioned by ``deal``.
        """
        path = self._new_path(name)
        folder = f"{self.root}/{path}"
        if partition_col is None:
            df.write.parquet(folder)
            new_folders = [["", path]]
        else:
            if dealing.is_partitioned_for_write(df):
                partition_col = col(dealing.PARTITION)
                clustered = True
            output_df = df.withColumn(
                _PARTITION_COLUMN, _partition_name(partition_col)
            ).drop(dealing.PARTITION, dealing.TASK)
            df = output_df.drop(_PARTITION_COLUMN)
            if sort_cols:
                output_df = output_df.orderBy(_PARTITION_COLUMN, *sort_cols)
            elif not clustered:
                output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder)
            entries = [
                entry
                for entry in files.list_names(self.spark, folder)
                if entry.startswith(f"{_PARTITION_COLUMN}=")
            ]
            new_folders = [
                [
                    unquote(entry.removeprefix(f"{_PARTITION_COLUMN}=")),
                    f"{path}/{entry}",
                ]
                for entry in entries
            ]
        existing_folders = self.datasets[name]["folders"] if name in self else []
        retained_folders = [
            [value, location]
            for value, location in existing_folders
            if not replacing(value)
        ]
        self.datasets[name] = {
            "schema": df.schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }
        return self._read_parquet(
            [f"{self.root}/{location}" for _, location in new_folders], df.schema
        )

    def set_aside(
        self,
        name: str,
        rejected_df: DataFrame,
        replacing: PartitionFilter = no_partition,
    ) -> DataFrame:
        """Add rejected rows to a quarantine table, rebalancing them to avoid small files."""
        return self.write(name, rejected_df.hint("rebalance"), replacing=replacing)

    def _new_path(self, name: str) -> str:
        return f"{name}/{self.number:06d}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Store:
    """An output location and its version history."""

    spark: SparkSession
    root: str

    def numbers(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        names = files.list_names(self.spark, f"{self.root}/_versions")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def version(self, number: int) -> Version:
        """Load a committed version from its manifest."""
        return Version(
            self.spark,
            self.root,
            number,
            **json.loads(files.read_text(self.spark, self._listing(number))),
        )

    def current(self) -> Version:
        """Return the latest version, or the empty version 0 if nothing has been committed."""
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else Version(self.spark, self.root)

    @contextmanager
    def commit(self) -> Iterator[PendingVersion]:
        """Yield a pending version, and commit it if the block changes it and exits without error."""
        base = self.current()
        pending = PendingVersion(self.spark, self.root, base.number + 1)
        pending.restore(base)
        yield pending
        if (pending.notes, pending.datasets) == (base.notes, base.datasets):
            pending.number = base.number
        else:
            manifest = json.dumps(
                {"notes": pending.notes, "datasets": pending.datasets}, indent=1
            )
            files.create_text(self.spark, self._listing(pending.number), manifest)
        if pending.number:
            # Update the pointer even after a no-op run, in case the previous run stopped just before this step.
            self._point_to(pending)

    def superseded_folders(self, keep: int = 1) -> list[str]:
        """Return the folders not referenced by the latest ``keep`` versions, for a retention policy to delete.

        They belong to older versions, or were orphaned by failed runs that a later commit has superseded.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        versions = [self.version(number) for number in self.numbers()]
        referenced = [
            {folder for name in version.datasets for folder in version.folders(name)}
            for version in versions
        ]
        committed = {
            re.sub(f"/{_PARTITION_COLUMN}=[^/]*$", "", folder)
            for folders in referenced
            for folder in folders
        }
        attempted = {
            f"{self.root}/{name}/{entry}"
            for name in (versions[-1].datasets if versions else ())
            for entry in files.list_names(self.spark, f"{self.root}/{name}")
            if (match := re.fullmatch(r"(\d+)-[0-9a-f]{12}", entry))
            and int(match[1]) <= versions[-1].number
        }
        return sorted(
            set().union(*referenced[:-keep]).difference(*referenced[-keep:])
            | (attempted - committed)
        )

    def _point_to(self, version: Version) -> None:
        folders = {
            name: [path for _, path in dataset["folders"]]
            for name, dataset in version.datasets.items()
        }
        pointer = json.dumps({"version": version.number, "folders": folders}, indent=1)
        files.overwrite_text(self.spark, f"{self.root}/{POINTER_FILE}", pointer)

    def _listing(self, number: int) -> str:
        return f"{self.root}/_versions/{number:06d}.json"


def _partition_name(partition_col: Column) -> Column:
    return coalesce(partition_col.cast("string"), lit(dealing.UNNAMED))
