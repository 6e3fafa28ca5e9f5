"""Tests that work is balanced across tasks regardless of file layout or key skew."""

from __future__ import annotations

from pyspark.sql.functions import col, count, count_if, lit, spark_partition_id

from roadledger.llm.spreading import assign_buckets, repartition_for_parallelism


def count_nonempty_partitions(df) -> int:
    return len(set(df.select(spark_partition_id()).collect()))


def test_single_row_group_is_repartitioned_despite_many_file_splits(
    spark, configure, tmp_path
):
    spark.range(5000, numPartitions=1).write.parquet(str(tmp_path / "table"))
    configure({"spark.sql.files.maxPartitionBytes": "1024"})
    df = spark.read.parquet(str(tmp_path / "table"))
    assert count_nonempty_partitions(df) == 1
    assert (
        count_nonempty_partitions(repartition_for_parallelism(df))
        == spark.sparkContext.defaultParallelism
    )


def test_table_with_many_files_is_not_shuffled(spark, tmp_path):
    spark.range(100, numPartitions=spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "table")
    )
    df = spark.read.parquet(str(tmp_path / "table"))
    assert repartition_for_parallelism(df) is df


def test_hot_key_is_split_across_adjacent_buckets(spark):
    df = spark.range(30_000).selectExpr(
        "0 AS kind", "IF(id % 3 = 0, 7, xxhash64(id)) AS draw", "id AS serial"
    )
    bucketed_df, has_split_keys = assign_buckets(df, "kind", lit(30_000), lit(60))
    buckets = (
        bucketed_df.groupBy("bucket")
        .agg(count("*"), count_if(col("draw") == 7))
        .orderBy("bucket")
        .collect()
    )
    hot_key_buckets = [i for i, (_, _, n_hot_rows) in enumerate(buckets) if n_hot_rows]
    assert (
        has_split_keys
        and len(buckets) == 80
        and max(size for _, size, _ in buckets) < 600
    )
    assert hot_key_buckets == list(range(hot_key_buckets[0], hot_key_buckets[0] + 20))
    assert not assign_buckets(df.filter("draw != 7"), "kind", lit(20_000), lit(60))[1]
