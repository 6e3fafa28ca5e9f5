"""Test the generic operators against brute-force implementations on small random inputs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, greatest, lit

from roadledger.functions.times import timestamp_ntz_lit
from roadledger.operators import ordering, quantiles, timeline
from roadledger.operators.components import connected_components
from roadledger.operators.grid import TimeGrid
from roadledger.operators.layout import ColumnLayout
from roadledger.operators.nearest import nearest_within
from roadledger.plans import activity
from tests.compare import assert_same_rows
from tests.rows import CONFLICT, DETOUR, at, create_df, make_incident

SPAN_LAYOUT = ColumnLayout(key=("id",), seen="began", start="began", end="ended")
SPAN_SCHEMA = "id bigint, began timestamp_ntz, ended timestamp_ntz"


def test_rows_are_numbered_across_partitions(spark, uncoalesced):
    df = spark.range(5_000).withColumn("hot", greatest(col("id") % 7, lit(4)))
    numbered_df = ordering.number_rows(df, [desc("hot"), "id"], "n")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [
        row.n
        for row in sorted(numbered_df.collect(), key=lambda row: (-row.hot, row.id))
    ] == list(range(1, 5_001))


def test_running_totals_accumulate_across_blocks_and_keep_null_groups(
    spark, uncoalesced
):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), position, rng.randint(-5, 5))
        for position in range(-300, 300)
    ]
    df = create_df(spark, "g string, place int, amount int", rows)
    totals_df = ordering.running_totals(
        df, ["g"], ["place"], floor(col("place") / 16), upto=col("amount")
    )
    expected = [
        (
            position,
            sum(a for g, p, a in rows if g == group and p <= position),
            sum(a for g, _, a in rows if g == group),
        )
        for group, position, _ in rows
    ]
    assert_same_rows(totals_df.select("place", "upto", "upto_total"), expected)


def test_shuffle_rows_is_deterministic_permutation_uncorrelated_with_ids(spark):
    def get_shuffled_positions(num_partitions: int, seed: int) -> list[int]:
        return [
            position
            for _, position in sorted(
                ordering.shuffle_rows(
                    spark.range(0, 2_500, 1, num_partitions), ["id"], seed, "n"
                ).collect()
            )
        ]

    positions = get_shuffled_positions(num_partitions=1, seed=42)
    assert sorted(positions) == list(range(1, 2_501))
    assert abs(np.corrcoef(positions, range(2_500))[0, 1]) < 5 / math.sqrt(2_500)
    assert (
        positions
        == get_shuffled_positions(num_partitions=7, seed=42)
        != get_shuffled_positions(num_partitions=1, seed=43)
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(0, 60) for _ in range(size)]
        for size in (1, 2, 10, 11, 30, 500)
    }
    df = create_df(
        spark,
        "g int, v int",
        [(size, value) for size, values in groups.items() for value in [*values, None]],
    )
    result_df = (
        quantiles.cumulative_distribution(df, ["g"], col("v"), block_width=7)
        .groupBy("g")
        .agg(
            quantiles.interpolated_quantile(0.5),
            quantiles.interpolated_quantile(0.9),
            quantiles.discrete_quantile(0.9),
        )
    )
    expected = [
        (
            n,
            *np.quantile(values, [0.5, 0.9]).tolist(),
            sorted(values)[(9 * n + 9) // 10 - 1],
        )
        for n, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("inclusive", [False, True])
@pytest.mark.parametrize("origin", [datetime(2024, 3, 9), datetime(1969, 12, 31)])
def test_timelines_match_brute_force(spark, inclusive, origin):
    rng = random.Random(3)
    step = timedelta(minutes=90)

    def random_timestamp() -> datetime | None:
        jitter = timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        return rng.choice(
            [origin + timedelta(minutes=30 * rng.randint(5, 120)) + jitter] * 6 + [None]
        )

    spans = [
        (span_id, random_timestamp(), random_timestamp()) for span_id in range(150)
    ]
    grid = TimeGrid(
        step,
        now=origin + timedelta(hours=48, minutes=30),
        inclusive=inclusive,
        phase=timedelta(minutes=30),
    )

    def precedes(a: datetime, b: datetime) -> bool:
        return a < b or (inclusive and a == b)

    ticks = [
        tick
        for n in range(40)
        if precedes(tick := origin + grid.phase + n * step, grid.now)
    ]
    active_ids_by_tick = {
        t: [
            span_id
            for span_id, start, end in spans
            if start and precedes(start, t) and (not end or precedes(t, end))
        ]
        for t in ticks
    }
    spans_df = create_df(spark, SPAN_SCHEMA, spans)
    assert_same_rows(
        timeline.active_sets(spans_df, SPAN_LAYOUT, grid, "id"),
        active_ids_by_tick.items(),
    )
    assert_same_rows(
        timeline.active_counts(spans_df, SPAN_LAYOUT, grid, {"n": lit(True)}),
        [(t, len(ids)) for t, ids in active_ids_by_tick.items()],
    )


def test_timeline_has_one_row_per_tick_with_large_id_arrays(spark):
    n_ids = 4_100_000
    grid = activity.six_hour_grid(at(6))
    spans_df = spark.range(n_ids).withColumns(
        {
            SPAN_LAYOUT.start: timestamp_ntz_lit(at(5)),
            SPAN_LAYOUT.end: timestamp_ntz_lit(at(7)),
        }
    )
    active_sets_df = timeline.active_sets(spans_df, SPAN_LAYOUT, grid, "id")
    assert_same_rows(
        active_sets_df.select("tick", F.size("ids")), [(at(0), 0), (at(6), n_ids)]
    )
    changes_df = timeline.set_changes(spans_df, SPAN_LAYOUT, grid, "id")
    assert_same_rows(
        changes_df.select("tick", "n_open", F.size("entered")),
        [(at(0), 0, 0), (at(6), n_ids, n_ids)],
    )


def test_time_grid_step_must_divide_day_evenly():
    with pytest.raises(ValueError, match="divide a day"):
        TimeGrid(timedelta(hours=7), now=at(0), inclusive=True)


def test_daily_counts_and_conflict_timeline_handle_boundaries_differently(spark):
    archive_df = create_df(
        spark,
        "incident_archive",
        [
            make_incident(1, at(6), at(18), estado=CONFLICT),
            make_incident(2, at(12), at(36), estado=CONFLICT),
            make_incident(3, at(13), at(14), estado=CONFLICT),
            make_incident(4, at(25), estado=DETOUR),
            make_incident(5, at(31)),
        ],
    )
    now = at(60)
    assert sorted(activity.daily_counts(archive_df, now).collect()) == [
        (at(0).date(), 1, 0),
        (at(24).date(), 0, 2),
    ]
    assert activity.open_counts(archive_df).collect() == [("no_conflicto", 2)]
    ticks = sorted(
        activity.conflict_timeline(
            activity.number_conflicts(archive_df, ["row_id"]), now
        ).collect()
    )
    assert ticks[1].time == "2024-03-01T06:00:00-04:00"
    assert [tick.open for tick in ticks] == [
        [],
        [1],
        [1, 2],
        [1, 2],
        [2],
        [2, 4],
        [2, 4],
        [4],
        [4],
        [4],
        [4],
    ]


def make_graph_edges(shape: str) -> list[tuple]:
    rng = random.Random(4)
    node_ids = rng.sample(range(10**6), 3_000)
    if shape == "path":
        return list(zip(node_ids, node_ids[1:]))
    if shape == "hub":
        return [(node_id, node_ids[0]) for node_id in node_ids[:1_500]] + list(
            zip(node_ids[1_500::2], node_ids[1_501::2])
        ) * 2
    return [
        (f"ñ{rng.choice(node_ids)}", f"ñ{rng.choice(node_ids)}") for _ in range(2_000)
    ]


@pytest.mark.parametrize(
    ("shape", "edges_per_task"),
    [("path", 300), ("hub", 300), ("sparse", 300), ("sparse", 10**6)],
)
def test_connected_components_match_breadth_first_search(spark, shape, edges_per_task):
    edges = make_graph_edges(shape)
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    expected, unvisited = set(), set(neighbours)
    while unvisited:
        members, frontier = set(), {unvisited.pop()}
        while frontier:
            members |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - members
        expected.add(frozenset(members))
        unvisited -= members

    node_type = "string" if shape == "sparse" else "bigint"
    labels = connected_components(
        create_df(spark, f"a {node_type}, b {node_type}", edges), edges_per_task
    ).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == len(neighbours)
    assert set(map(frozenset, nodes_by_component.values())) == expected
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


@pytest.mark.parametrize("sites_per_cell", [2, 1_000])
def test_nearest_within_matches_brute_force(spark, sites_per_cell):
    rng = np.random.default_rng(5)

    def random_coordinates(count: int) -> np.ndarray:
        spread = rng.choice([0.00003, 0.002, 0.3, 3.0], (count, 1))
        return np.round(
            np.array([-17.5, -65.0]) + rng.normal(size=(count, 2)) * spread, 5
        )

    points = random_coordinates(400)
    targets = random_coordinates(300)
    (lat, lon), (target_lat, target_lon) = (
        np.radians(points).T[:, :, None],
        np.radians(targets).T,
    )
    haversine = (
        np.sin((lat - target_lat) / 2) ** 2
        + np.cos(lat) * np.cos(target_lat) * np.sin((lon - target_lon) / 2) ** 2
    )
    distances_m = np.floor(2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) + 0.5).astype(
        int
    )
    expected = [
        (
            (n, int(row.argmin()), int(row.min()))
            if row.min() <= 50_000
            else (n, None, None)
        )
        for n, row in enumerate(distances_m)
    ]

    def create_points_df(positions: list):
        return create_df(
            spark,
            "id bigint, lat double, lon double",
            [(n, *position) for n, position in enumerate(positions)],
        )

    points_df = create_points_df([*points.tolist(), (None, None)])
    targets_df = create_points_df([*targets.tolist(), (None, None)])
    result_df = nearest_within(
        points_df, targets_df, ("lat", "lon"), "id", 50_000, sites_per_cell
    )
    assert 0 < Counter(row[1] for row in expected)[None] < 200
    assert_same_rows(
        result_df.select("id", "nearest_id", "distance_m"),
        [*expected, (400, None, None)],
    )
