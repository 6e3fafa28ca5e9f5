"""Test that skew-aware repartitioning shuffles once, balances tasks and preserves results. All data is synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from roadledger.functions.times import format_date
from roadledger.jobs.snapshots import build_snapshots
from roadledger.operators import dealing, lifetimes
from roadledger.operators.keys import first_per_key
from roadledger.queries.history import attribute_history
from roadledger.schema import ARCHIVE_COLUMNS, INCIDENT, KEY, SEEN, TEXT_COLUMNS
from roadledger.sources import sightings
from roadledger.sources.feed import FEED_PAYLOADS, FEED_RECORDS
from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import (
    CONFLICT,
    DAMAGE,
    at,
    create_df,
    make_payload,
    make_record,
    make_status,
)

EDGE_CASE_RECORDS = [
    make_record(2, at(2), at(1), estado=make_status(CONFLICT)),
    make_record(1, at(2), at(1), " -17.500001 "),  # same key, lower id
    make_record(3, at(2), None, None, longitud_inicio_seccion=None),
    make_record(
        4, at(2), "", "NaN", longitud_inicio_seccion="", inicio_seccion=None
    ),  # null key fields compare equal
    make_record(5, at(4), at(1)),
    make_record(5, at(4), at(1)),  # exact duplicate
    make_record(6, at(6), at(1)),
    make_record(
        6, at(6), at(1), estado=make_status(DAMAGE)
    ),  # same id, different record
    make_record(7, at(26), at(1)),
    make_record(None, at(26), at(1), descr_sector=""),
    make_record(8, at(26), at(1), "-0.0"),
    make_record(9, at(26), at(1), "0.0"),
    make_record(10, at(2), at(1), poll_ts=None),
    make_record(11, at(50), at(1)),
    make_record(
        12, at(50), "ayer"
    ),  # invalid timestamp, so the only poll on this date is rejected
]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "MIN_ROWS_PER_TASK", 4)


def find_shuffles_and_sorts(plan: str) -> list[str]:
    return re.findall(r"- (Exchange|Sort) ", plan)


def count_rows_per_task(df: DataFrame) -> list[int]:
    return [n_rows for _, n_rows in df.groupBy(dealing.TASK).count().collect()]


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(1000, 1), (4000, 4), (20_000, 8)])
def test_tasks_scale_with_input_and_stay_balanced_under_skew(
    spark, monkeypatch, n_rows, n_tasks
):
    monkeypatch.setattr(dealing, "MIN_ROWS_PER_TASK", 1000)
    df = spark.range(n_rows)
    partition = when(col("id") % 2 == 0, col("id") % 20)
    sizes, _ = dealing.profile_key_skew(df, ["id"], partition)
    repartitioned_df = dealing.deal(df, ["id"], partition, sizes)
    assert count_rows_per_task(repartitioned_df) == pytest.approx(
        [n_rows / n_tasks] * n_tasks, rel=0.1
    )
    assert (
        repartitioned_df.select(dealing.PARTITION, dealing.TASK).distinct().count()
        < len(sizes) + n_tasks
    )


def test_snapshots_shuffle_once_and_write_one_file_per_small_partition(
    spark, store, plans
):
    version = build_snapshots(
        FEED_RECORDS, create_df(spark, "feed_records", EDGE_CASE_RECORDS), store
    )
    assert find_shuffles_and_sorts(plans[0]) == ["Sort", "Exchange", "Sort"]
    assert sorted(version.folder_counts("snapshots")) == ["2024-03-01", "2024-03-02"]
    assert len(version.read("snapshots").inputFiles()) == 2
    assert spark.read.parquet(version.folders("snapshots")[0]).columns == [
        "record_id",
        *ARCHIVE_COLUMNS,
    ]


@pytest.mark.parametrize("max_rows_per_key", [1, 3, 100])
def test_repartitioning_preserves_edge_case_snapshots(
    spark, store, small_tasks, monkeypatch, max_rows_per_key
):
    monkeypatch.setattr(dealing, "MAX_ROWS_PER_KEY", max_rows_per_key)
    records_df = create_df(spark, "feed_records", EDGE_CASE_RECORDS).coalesce(1)
    snapshots_df = build_snapshots(FEED_RECORDS, records_df, store).read("snapshots")
    assert_same_rows(
        snapshots_df.select("record_id"), [(1,), (3,), (5,), (6,), (None,), (8,)]
    )
    assert_same_rows(
        snapshots_df,
        first_per_key(
            FEED_RECORDS.assess(records_df).sightings(), [*KEY, SEEN], ["record_id"]
        ),
    )


@pytest.mark.parametrize("by_date", [False, True])
def test_hot_key_is_deduplicated_before_repartitioning(
    spark, small_tasks, monkeypatch, by_date
):
    repartitioned_dfs = []

    def repartition_spy(*args) -> DataFrame:
        repartitioned_dfs.append(dealing.deal(*args))
        return repartitioned_dfs[-1]

    monkeypatch.setattr(dealing, "MAX_ROWS_PER_KEY", 10)
    monkeypatch.setattr(sightings, "deal", repartition_spy)
    records = [make_record(n, at(2), at(-n) if n % 2 else None) for n in range(800)]
    validated = FEED_RECORDS.assess(
        create_df(spark, "feed_records", [*records, make_record(800, at(4), None)])
    )
    assert (
        validated.snapshots(
            partition=format_date(col(SEEN)) if by_date else None
        ).count()
        == 402
    )
    assert max(count_rows_per_task(repartitioned_dfs[0])) < 100


def test_single_poll_and_empty_runs_do_not_accumulate_small_files(spark, store):
    for hours in ([], [2], [4], [6], [4], []):
        payloads = [
            make_payload(hour, at(hour), [make_record(0, at(hour), at(1))] * 2)
            for hour in hours
        ]
        version = build_snapshots(
            FEED_PAYLOADS, create_df(spark, "feed_payloads", payloads), store
        )
    assert_same_rows(
        version.read("snapshots").select(SEEN, "pos"),
        [(at(2), 0), (at(4), 0), (at(6), 0)],
    )
    assert len(version.read("snapshots").inputFiles()) <= 2


def test_attribute_history_shuffles_once(spark, awkward_tables):
    assert find_shuffles_and_sorts(
        get_physical_plan(attribute_history(spark, awkward_tables))
    ) == ["Sort", "Exchange", "Sort"]


@pytest.mark.parametrize("max_rows_per_key", [3, 100])
def test_repartitioning_preserves_edge_case_history(
    spark, small_tasks, monkeypatch, max_rows_per_key
):
    monkeypatch.setattr(dealing, "MAX_ROWS_PER_KEY", max_rows_per_key)
    validated = FEED_RECORDS.assess(
        create_df(spark, "feed_records", EDGE_CASE_RECORDS).coalesce(1)
    )
    snapshot_dfs = validated.snapshots(), first_per_key(
        validated.sightings(), [*KEY, SEEN], ["record_id"]
    )
    assert_same_rows(
        *(lifetimes.versions(df, INCIDENT, TEXT_COLUMNS) for df in snapshot_dfs)
    )


def test_rows_partitioned_by_different_key_are_reshuffled(spark, small_tasks):
    validated = FEED_RECORDS.assess(
        create_df(
            spark,
            "feed_records",
            [make_record(n, at(6 * n), at(n % 2)) for n in range(12)],
        )
    )
    by_date_df = validated.snapshots(partition=format_date(col(SEEN)))
    assert_same_rows(
        lifetimes.versions(by_date_df, INCIDENT, ["estado"]).select("n_polls"),
        [(6,), (6,)],
    )
    assert_same_rows(
        first_per_key(validated.snapshots(), ["seccion"], ["record_id"]).select(
            "record_id"
        ),
        [(0,)],
    )
