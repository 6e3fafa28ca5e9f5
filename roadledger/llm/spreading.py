"""Distribute rows evenly across tasks using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from roadledger.llm.columns import ceil_div
from roadledger.operators.hints import broadcast_if_small
from roadledger.session import checkpoint

# A ``draw`` key is only worth salting if it has more than this many rows.
MIN_BUCKET_ROWS = 256


def repartition_for_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition a stored table if its non-empty partitions would use at most half the cores.

    Only non-empty splits count, since a Parquet row group is read by one task however its file is split.
    A table with at least one file per core is returned unchanged without being scanned.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= cores:
        return docs
    n_nonempty_partitions = docs.select(spark_partition_id()).distinct().count()
    return docs.repartition(cores) if 2 * n_nonempty_partitions <= cores else docs


def assign_buckets(
    df: DataFrame, group_col: str, n_rows: Column, n_buckets: Column
) -> tuple[DataFrame, bool]:
    """Add a sortable ``bucket`` that evenly distributes each group's ``n_rows``, and report if any key was salted.

    ``df`` must have a ``draw`` column (the content hash) and a persisted ``serial`` number. A hot key, meaning a
    ``draw`` with more rows than one of ``n_buckets`` should hold, is salted into its own adjacent buckets, so a
    group has at most ``3 * n_buckets`` buckets. ``serial`` only distinguishes identical rows, so the ordering by
    ``bucket`` and ``draw`` does not depend on the input partitioning.
    """
    capacity = greatest(ceil_div(n_rows, n_buckets), lit(MIN_BUCKET_ROWS)).alias(
        "capacity"
    )
    hot_counts = (
        df.groupBy(group_col, "draw", capacity).count().filter("count > capacity")
    )
    hot_keys = checkpoint(
        hot_counts.select(
            group_col, "draw", ceil_div(col("count"), col("capacity")).alias("n_parts")
        )
    )
    n_hot_keys = hot_keys.count()
    bucket_id = pmod("draw", n_buckets)
    if not n_hot_keys:
        return df.withColumn("bucket", bucket_id), False

    salt = pmod(xxhash64("serial"), "n_parts")
    bucket = struct(
        bucket_id.alias("number"),
        when(salt.isNotNull(), col("draw")).alias("draw"),
        salt.alias("part"),
    )
    joined = df.join(
        broadcast_if_small(hot_keys, n_hot_keys), [group_col, "draw"], "left"
    )
    return joined.withColumn("bucket", bucket).drop("n_parts"), True
