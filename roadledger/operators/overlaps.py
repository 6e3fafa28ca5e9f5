"""Interval overlaps within a group, computed with a sweep line over endpoints instead of a self-join.

Intervals are half-open: [start, end). Endpoints with the same timestamp are pre-aggregated, and large
groups are split into weekly blocks to distribute them across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    inline,
    lag,
    lead,
    lit,
    min_by,
    struct,
    unix_date,
    when,
    xxhash64,
)

from roadledger.functions.times import timestamp_ntz_lit
from roadledger.operators.hints import broadcast_if_small
from roadledger.operators.keys import join_on_key
from roadledger.operators.layout import ColumnLayout
from roadledger.operators.ordering import BLOCK, running_totals
from roadledger.session import checkpoint

MAX_ENDS_SWEPT_WHOLE = 10_000
_DAYS_PER_BLOCK = 7


def peak_concurrency(
    df: DataFrame, layout: ColumnLayout, group: Sequence[str]
) -> DataFrame:
    """Return each group's ``n_intervals``, peak concurrency ``peak_active`` and earliest peak time ``peak_at``."""
    is_start = col("opens")
    cumulative = _cumulative_endpoint_counts(
        _explode_endpoints(df, layout), group, started=is_start, ended=~is_start
    )
    n_active = col("started") - col("ended")
    return cumulative.groupBy(*group).agg(
        F.max("started").alias("n_intervals"),
        F.max(n_active).alias("peak_active"),
        min_by("at", struct(-n_active, "at")).alias("peak_at"),
    )


def merge_overlaps(
    df: DataFrame, layout: ColumnLayout, group: Sequence[str], **counts: Column
) -> DataFrame:
    """Merge each group's overlapping or adjacent intervals into ``episode_start`` and ``episode_end``.

    ``counts`` maps output column names to conditions. Each column counts the episode's matching rows.
    """
    is_start = col("opens")
    start_conditions = {
        name: is_start & condition for name, condition in counts.items()
    }
    cumulative = _cumulative_endpoint_counts(
        _explode_endpoints(df, layout),
        group,
        _started=is_start,
        _ended=~is_start,
        **start_conditions,
    )
    idle_before = _exclusive_count("_started") == _exclusive_count("_ended")
    idle_after = col("_started") == col("_ended")
    boundaries = cumulative.filter(idle_before | idle_after).select(
        *group,
        BLOCK,
        "at",
        idle_before.alias("begins"),
        *(_exclusive_count(name).alias(name) for name in counts),
    )

    # Episode starts and ends alternate. Most are paired within their block; the rest, at most two
    # per block, are paired in a group-level window.
    block_window = Window.partitionBy(BLOCK).orderBy("at")
    matching_boundary = when(col("begins"), lead("at").over(block_window)).otherwise(
        lag("at").over(block_window)
    )
    scoped = boundaries.withColumn(
        "_scope", when(matching_boundary.isNotNull(), col(BLOCK))
    )
    scope_window = Window.partitionBy(*group, "_scope").orderBy("at")
    paired = scoped.select(
        *group,
        "begins",
        col("at").alias("episode_start"),
        lead("at").over(scope_window).alias("episode_end"),
        *((lead(name).over(scope_window) - col(name)).alias(name) for name in counts),
    )
    return paired.filter("begins").drop("begins")


def count_overlaps(
    df: DataFrame,
    layout: ColumnLayout,
    group: Sequence[str],
    id_col: str,
    is_target: Column,
) -> DataFrame:
    """For each row matching ``is_target``, count the overlapping non-target rows in its group.

    ``n_overlapping`` counts all of them; ``n_started_during`` counts those starting at or after the target's start.
    """
    endpoints = _explode_endpoints(df, layout)
    is_start = col("opens")
    cumulative = _cumulative_endpoint_counts(
        endpoints, group, started=is_start & ~is_target, ended=~is_start & ~is_target
    )
    non_target_counts = cumulative.select(
        *group, "at", _exclusive_count("started").alias("earlier"), "ended"
    )
    target_endpoints = join_on_key(
        endpoints.filter(is_target).select(id_col, *group, "at", "opens"),
        non_target_counts,
        [*group, "at"],
    )
    return target_endpoints.groupBy(id_col, *group).agg(
        F.sum(when(is_start, -col("ended")).otherwise(col("earlier"))).alias(
            "n_overlapping"
        ),
        F.sum(when(is_start, -col("earlier")).otherwise(col("earlier"))).alias(
            "n_started_during"
        ),
    )


def _explode_endpoints(df: DataFrame, layout: ColumnLayout) -> DataFrame:
    """Explode each positive-length interval into a start and an end row. A null end becomes ``datetime.max``."""
    start = col(layout.start)
    end = coalesce(col(layout.end), timestamp_ntz_lit(datetime.max))
    endpoints = array(
        struct(start.alias("at"), lit(True).alias("opens")),
        struct(end.alias("at"), lit(False).alias("opens")),
    )
    return df.filter(start < end).select("*", inline(endpoints))


def _cumulative_endpoint_counts(
    endpoints: DataFrame, group: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return the inclusive running count of endpoints matching each condition, per group and timestamp."""
    group_hash = xxhash64(*group).alias("_group")
    large_groups = checkpoint(
        endpoints.groupBy(group_hash)
        .count()
        .filter(col("count") > MAX_ENDS_SWEPT_WHOLE)
    )
    timestamp_counts = (
        endpoints.groupBy(*group, "at")
        .agg(
            group_hash,
            *(
                count_if(condition).alias(f"{name}_here")
                for name, condition in conditions.items()
            ),
        )
        .join(broadcast_if_small(large_groups), "_group", "left")
    )
    week = when(
        col("count").isNotNull(),
        floor(unix_date(col("at").cast("date")) / _DAYS_PER_BLOCK),
    )
    return running_totals(
        timestamp_counts,
        group,
        ["at"],
        week,
        **{name: col(f"{name}_here") for name in conditions},
    )


def _exclusive_count(name: str) -> Column:
    """Return a running count from ``_cumulative_endpoint_counts``, excluding the current timestamp."""
    return col(name) - col(f"{name}_here")
