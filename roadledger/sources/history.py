"""Partitioning scheme for stored incidents, which limits how much history each batch reads and rewrites.

Partitions are named ``<date>_<month>``. The month comes from the start time, which is part of the key, so a key
can only appear in partitions for that month. The date is when the row last changed, which lets
``partitions_since`` select recent rows. It is ``0`` for finalized rows, which no poll can update.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from roadledger.functions.times import format_date, month_start
from roadledger.operators import lifetimes
from roadledger.schema import END, INCIDENT, START
from roadledger.session import checkpoint
from roadledger.sources.store import PartitionFilter, get_partition_names

# Partition for rows with no end time. It sorts after all dates.
OPEN_PARTITION = "open"


def dated_partition(updated_at: Column) -> Column:
    """Return the partition for a row last changed at ``updated_at``, or ``OPEN_PARTITION`` if that is null."""
    return coalesce(
        concat(format_date(updated_at), lit("_"), _start_month()), lit(OPEN_PARTITION)
    )


def finalized_partition() -> Column:
    """Return the partition for a row that polls can no longer update."""
    return concat(lit("0_"), _start_month())


def imported_partition() -> Column:
    """Return the partition for a row whose end time, if any, was imported rather than derived from a poll."""
    return when(col(END).isNull(), OPEN_PARTITION).otherwise(finalized_partition())


def partition_filter_for_keys(keys: DataFrame) -> PartitionFilter:
    """Return a filter that selects the partitions for the start months of ``keys``."""
    months = get_partition_names(keys, _start_month())
    return lambda partition: partition.rpartition("_")[2] in months


def find_new_rows(
    polled: DataFrame,
    n_keys: int,
    recent: DataFrame,
    read_older: Callable[[PartitionFilter], DataFrame],
) -> DataFrame:
    """Filter the ``n_keys`` polled rows to those whose key is in neither the recent nor the older rows.

    Most polled keys match a recent row, regardless of their start time. Only the unmatched keys are looked
    up in the older rows, with partitions pruned to their start months.
    """
    unmatched = checkpoint(lifetimes.match_new(recent, polled, INCIDENT, n_keys))
    return lifetimes.match_new(
        read_older(partition_filter_for_keys(unmatched)), unmatched, INCIDENT, n_keys
    )


def _start_month() -> Column:
    return coalesce(month_start(col(START)).cast("string"), lit("none"))
