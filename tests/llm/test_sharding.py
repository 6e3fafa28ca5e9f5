"""Tests for shard balance, slot assignment and determinism."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from roadledger.llm.sharding import assign_shards, write_shards
from roadledger.session import checkpoint
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_text,
    with_clashing_columns,
)

# A third of the rows share the same text.
SKEWED_DOCS = [
    (i, generate_text(20, 0) if i % 3 == 0 else generate_text(1 + i % 40, i))
    for i in range(3000)
]


def group_by_shard(df):
    shards = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.slot):
        assert (
            row.slot == len(shards[row.shard])
            and row.size == len((row.text or "").encode()) + 1
        )
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize(
    ("n_shards", "doc_id"), [(1, "doc_id"), (7, "doc_id"), (16, "doc_id"), (16, "NULL")]
)
def test_shard_boundaries_are_within_tolerance_despite_skew(spark, n_shards, doc_id):
    shards = group_by_shard(
        assign_shards(
            create_docs_df(spark, SKEWED_DOCS).withColumn(
                "doc_id", expr(doc_id).cast("long")
            ),
            n_shards,
        )
    )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(n_shards)]
    target_size = sum(sizes) / n_shards
    max_doc_size = max(len(text.encode()) + 1 for _, text in SKEWED_DOCS)
    assert sum(map(len, shards.values())) == len(SKEWED_DOCS)
    assert all(
        abs(sum(sizes[:n]) - n * target_size)
        <= max(0.001 * target_size, max_doc_size / 2)
        for n in range(n_shards)
    )


def test_small_duplicate_groups_stay_in_one_shard(spark):
    docs = [(0, "x" * 2000), *((i, generate_text(10, i % 300)) for i in range(1, 1500))]
    sharded_df = assign_shards(create_docs_df(spark, docs), 16, tolerance=0)
    assert sharded_df.select("text", "shard").distinct().count() == 301


def test_shuffles_once_and_splits_shards_across_tasks(spark, uncoalesced):
    sharded_df = assign_shards(create_docs_df(spark, SKEWED_DOCS), 2)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    assert (
        max(
            n
            for _, n in checkpoint(sharded_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 1000
    )


def test_result_is_independent_of_input_order(spark):
    reordered_df = create_docs_df(spark, SKEWED_DOCS[::-1]).repartition(3)
    assert_same_rows(
        assign_shards(create_docs_df(spark, SKEWED_DOCS), 5),
        assign_shards(reordered_df, 5),
    )


def test_edge_case_docs_get_slots_and_round_trip(spark, tmp_path):
    sharded_df = assign_shards(
        with_clashing_columns(create_docs_df(spark, EDGE_CASE_DOCS)), 16
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "shards")))
    assert set(shards) <= set(range(16))
    written_rows = [(*row[:2], row.key) for rows in shards.values() for row in rows]
    assert_same_rows(written_rows, [(*doc, "theirs") for doc in EDGE_CASE_DOCS])


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_docs_df(spark, []), 4).collect() == []
