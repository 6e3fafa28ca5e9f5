"""Tests for query plan properties that determine scalability on large and skewed input."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, count, floor, lit, spark_partition_id, when

from roadledger.functions.times import add_seconds, timestamp_ntz_lit
from roadledger.operators import hints, keys, lifetimes, ordering, overlaps
from roadledger.queries.catalog import discover_queries
from roadledger.queries.common import table
from roadledger.schema import INCIDENT, KEY
from roadledger.session import checkpoint
from roadledger.sources import feed
from roadledger.sources.feed import FEED_PAYLOADS, FEED_RECORDS
from roadledger.sources.sightings import rejected_polls, join_with_polls
from tests.compare import assert_matches_sql, get_physical_plan
from tests.rows import at, create_df, make_payload, write_parquet

N_ROWS = 60_000


@pytest.fixture
def large_cluster(configure, monkeypatch):
    """Disable broadcast joins and lower the skew thresholds so that even small groups are split."""
    monkeypatch.setattr(hints, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(overlaps, "MAX_ENDS_SWEPT_WHOLE", 12)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.fixture
def skewed_archive(spark):
    """Return a skewed archive in which half of the rows share an all-null key."""
    has_key = col("id") % 2 == 0
    return spark.range(0, N_ROWS, 1, 16).select(
        "id",
        when(has_key, add_seconds(timestamp_ntz_lit(at(0)), col("id"))).alias(
            "fecha_reporte"
        ),
        when(has_key, -17.5).alias("latitud"),
        when(has_key, -65.5).alias("longitud"),
        timestamp_ntz_lit(None).alias("fecha_fin"),
    )


def get_max_partition_size(df) -> int:
    return max(
        checkpoint(df).groupBy(spark_partition_id()).count().collect(),
        key=lambda row: row[1],
    )[1]


def get_query_plan(spark, data_dir, query_name: str) -> str:
    return get_physical_plan(
        discover_queries()[query_name].run(spark, str(data_dir / "sf0.001"))
    )


def test_reconcile_splits_hot_key(large_cluster, skewed_archive):
    snapshot_df = checkpoint(skewed_archive.dropDuplicates(list(KEY)))
    assert (
        get_max_partition_size(
            lifetimes.reconcile(skewed_archive, snapshot_df, INCIDENT, at(1))
        )
        < N_ROWS / 5
    )


def test_totals_and_row_numbering_split_hot_key(large_cluster, skewed_archive):
    assert (
        get_max_partition_size(
            keys.with_group_totals(skewed_archive, KEY, n=count("*"))
        )
        < N_ROWS / 5
    )
    assert (
        get_max_partition_size(
            ordering.number_rows_per_group(skewed_archive, KEY, ["id"], "n")
        )
        < N_ROWS / 5
    )
    block = floor(col("id") / 100)
    assert (
        get_max_partition_size(
            ordering.running_totals(skewed_archive, KEY, ["id"], block, n=lit(1))
        )
        < N_ROWS / 5
    )


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_snapshot",
        "presence_runs",
        "mark_all_but_last",
        "section_closure_episodes",
        "peak_concurrency_by_section",
        "incidents_during_conflicts",
    ],
)
def test_large_input_code_paths_match_sql_definition(
    spark, awkward_tables, large_cluster, name
):
    query = discover_queries()[name]
    result_df = query.run(spark, awkward_tables)
    assert_matches_sql(result_df, awkward_tables, query.sql)
    assert "Broadcast" not in get_physical_plan(result_df)


def test_daily_counts_scan_three_columns_once_without_join(spark, data_dir):
    plan = get_query_plan(spark, data_dir, "daily_active_counts")
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "fecha_reporte:timestamp_ntz,fecha_fin:timestamp_ntz,estado:string"
    ]
    assert "Join" not in plan and "partial_sum" in plan


def test_flattening_needs_no_shuffle(spark, data_dir):
    assert "Exchange" not in get_query_plan(spark, data_dir, "flatten_event")


def test_top_ten_limit_is_applied_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(spark, data_dir, "slowest_incidents"),
    )


def test_filters_on_decoded_values_do_not_reparse_json(spark, data_dir, configure):
    configure({"spark.sql.debug.maxToStringFields": "100"})
    plan = get_physical_plan(
        FEED_PAYLOADS.sightings(
            table(spark, str(data_dir / "sf0.001"), "feed_payloads")
        )
    )
    assert plan.count("from_json(StructField(value") == 1


def test_poll_filters_are_pushed_down_to_scan(spark, awkward_tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    records_df = table(spark, awkward_tables, "feed_records")
    earliest_polls = FEED_RECORDS.assess_earliest(records_df, n_polls=2)
    expected_filters = "GreaterThanOrEqual(poll_ts,2024-03-01T04:00), LessThanOrEqual(poll_ts,2024-03-01T06:00)"
    assert expected_filters in get_physical_plan(earliest_polls.replay())
    rejected_df = rejected_polls(FEED_RECORDS.assess(records_df).verdicts)
    assert "In(poll_ts, [2024-03-01T02:00" in get_physical_plan(
        join_with_polls(records_df, rejected_df)
    )


@pytest.mark.parametrize("max_listed", [0, 1000])
def test_deduplication_shuffles_only_duplicate_payload_bodies(
    spark, tmp_path, monkeypatch, max_listed
):
    monkeypatch.setattr(feed, "_MAX_LISTED_COPIES", max_listed)
    write_parquet(
        tmp_path / "landed.parquet",
        "feed_payloads",
        [make_payload(n, at(2), "[]") for n in (1, 2, 2, 3)],
    )
    deduplicated_df = feed.deduplicate_payloads(
        spark.read.parquet(str(tmp_path / "landed.parquet"))
    )
    unique_payloads_plan, _ = get_physical_plan(deduplicated_df).split("Aggregate", 1)
    assert (
        "Scan parquet" in unique_payloads_plan
        and "hashpartitioning" not in unique_payloads_plan
    )
    assert sorted(row.payload_id for row in deduplicated_df.collect()) == [1, 2, 3]


def test_poll_filter_falls_back_to_join_for_many_polls(spark):
    landed_df = create_df(
        spark, "poll_ts timestamp_ntz", [(at(hour),) for hour in range(500)]
    )
    assert (
        join_with_polls(
            landed_df, landed_df.filter(col("poll_ts") >= timestamp_ntz_lit(at(100)))
        ).count()
        == 400
    )
