"""Detect periods in which a fault recorded invalid end times, and impute the true end times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    unix_date,
)

from roadledger.functions.times import (
    SECONDS_PER_HOUR,
    add_seconds,
    whole_seconds_between,
)
from roadledger.operators.hints import broadcast_if_small
from roadledger.operators.keys import join_on_key
from roadledger.operators.quantiles import discrete_quantile, cumulative_distribution
from roadledger.schema import END, SEEN, START
from roadledger.session import checkpoint

# Peer groups whose valid incidents are used to impute a duration, from most to least specific.
_PEER_GROUPS = {
    "cause_and_road": ("evento", "tipo_de_carretera"),
    "cause": ("evento",),
}
_GLOBAL_PEER_GROUP = "all"
_MIN_PEERS = 20


def has_invalid_end() -> Column:
    """Return a predicate for rows whose end time is at or before their first-seen time.

    The end time is the first poll that missed an incident, so it must follow the poll that first saw it.
    """
    return col(END) <= col(SEEN)


def find_fault_periods(archive: DataFrame, min_rows: int = 5) -> DataFrame:
    """Return the runs of days on which most end times are invalid, with their ``n_faulty`` row counts.

    Days without closed rows do not break a run. Runs with fewer than ``min_rows`` invalid rows are
    dropped as isolated errors.
    """
    daily_counts = (
        archive.filter(col(END).isNotNull())
        .groupBy(col(SEEN).cast("date").alias("day"))
        .agg(count_if(has_invalid_end()).alias("n_faulty"), count("*").alias("n"))
    )
    is_valid_day = col("n_faulty") * 2 <= col("n")
    return (
        daily_counts.withColumn(
            "run", count_if(is_valid_day).over(Window.orderBy("day"))
        )
        .filter(~is_valid_day)
        .groupBy("run")
        .agg(
            F.min("day").alias("fault_first_day"),
            F.max("day").alias("fault_last_day"),
            F.sum("n_faulty").alias("n_faulty"),
        )
        .filter(col("n_faulty") >= min_rows)
        .drop("run")
    )


def estimate_ends(archive: DataFrame) -> DataFrame:
    """Return one row per invalid end time within a fault period, with its ``estimated_end``.

    Each incident is assumed to have stayed in the feed for the median duration of its valid peers.
    ``basis`` names the peer group used.
    """
    fault_days = checkpoint(
        find_fault_periods(archive).withColumn(
            "day",
            explode(
                sequence(unix_date("fault_first_day"), unix_date("fault_last_day"))
            ),
        )
    )
    faulty = (
        archive.filter(has_invalid_end())
        .withColumn("day", unix_date(col(SEEN).cast("date")))
        .join(broadcast_if_small(fault_days), "day")
    )

    peer_group_keys = array(
        *(_peer_group_key(basis) for basis in (*_PEER_GROUPS, _GLOBAL_PEER_GROUP))
    )
    is_global_group = col("peers.basis") == _GLOBAL_PEER_GROUP
    valid = archive.filter(~has_invalid_end()).withColumn(
        "peers", explode(peer_group_keys)
    )
    medians = checkpoint(
        cumulative_distribution(
            valid,
            ["peers"],
            whole_seconds_between(col(SEEN), col(END)),
            SECONDS_PER_HOUR,
        )
        .filter(is_global_group | (col("rank_total") >= _MIN_PEERS))
        .groupBy("peers")
        .agg(
            struct("peers.basis", discrete_quantile(0.5).alias("seconds")).alias(
                "typical"
            )
        )
    )
    for basis in _PEER_GROUPS:
        keyed = faulty.withColumn("peers", _peer_group_key(basis))
        faulty = join_on_key(
            keyed, medians.withColumnRenamed("typical", basis), ["peers"], "left"
        )

    peer_median = coalesce(
        *_PEER_GROUPS, medians.filter(is_global_group).select("typical").scalar()
    )
    return faulty.select(
        "row_id",
        "fault_first_day",
        "fault_last_day",
        SEEN,
        START,
        col(END).alias("recorded_end"),
        add_seconds(greatest(SEEN, START), peer_median["seconds"]).alias(
            "estimated_end"
        ),
        peer_median["basis"].alias("basis"),
    )


def apply_estimates(archive: DataFrame, estimates: DataFrame) -> DataFrame:
    """Replace invalid end times with those from ``estimate_ends``, so those incidents are no longer excluded."""
    repaired = archive.join(
        estimates.select("row_id", "estimated_end"), "row_id", "left"
    )
    return repaired.withColumn(END, coalesce("estimated_end", END)).select(
        archive.columns
    )


def _peer_group_key(basis: str) -> Column:
    group_values = array(*_PEER_GROUPS.get(basis, ())).cast("array<string>")
    return struct(lit(basis).alias("basis"), group_values.alias("shared"))
