"""Repartition once for both the per-key operations and the partitioned write that follow.

``deal`` adds a ``TASK`` column, plus ``PARTITION`` if given a partition expression, which lets Spark
skip further shuffles. Tasks are sized by row count. Adaptive query execution (AQE) sizes them by
compressed bytes, so it would overfill them when rows are highly repetitive.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    create_map,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

PARTITION = "_partition"
TASK = "_task"
_DEALT_BY = "dealt_by"

# Partition label for rows whose partition expression is null.
UNNAMED = "none"

# Smaller tasks would only produce smaller output files.
MIN_ROWS_PER_TASK = 100_000

# A key is hot if it would fill more than a tenth of the smallest task.
MAX_ROWS_PER_KEY = MIN_ROWS_PER_TASK // 10

# Hot keys are tracked by hash bucket, which bounds the list regardless of how many there are.
_HOT_BUCKETS = 1024


def count_rows_per_partition(df: DataFrame, partition: Column) -> dict[str, int]:
    """Return the row count per partition, which is all that ``deal`` needs when no key can be hot."""
    return dict(df.groupBy(_partition_label(partition)).count().collect())


def profile_key_skew(
    df: DataFrame, key: Sequence[str], partition: Column | None
) -> tuple[dict[str, int], Column]:
    """Return the row count per partition and a predicate that matches every row of a hot key.

    The predicate also matches other keys in the same hash buckets. The caller must pre-aggregate matching
    rows before calling ``deal``, so a hot key is counted as ``MAX_ROWS_PER_KEY`` rows.
    """
    key_hash = xxhash64(*key)
    n_rows = col("count")
    key_counts = df.groupBy(
        _partition_label(partition), key_hash.alias("digest")
    ).count()
    partition_stats = key_counts.groupBy(PARTITION).agg(
        F.sum(least(n_rows, lit(MAX_ROWS_PER_KEY))),
        collect_set(when(n_rows > MAX_ROWS_PER_KEY, pmod("digest", _HOT_BUCKETS))),
    )
    stats_rows = partition_stats.collect()
    hot_buckets = sorted({bucket for _, _, buckets in stats_rows for bucket in buckets})
    return {name: size for name, size, _ in stats_rows}, pmod(
        key_hash, _HOT_BUCKETS
    ).isin(hot_buckets)


def deal(
    df: DataFrame,
    key: Sequence[str],
    partition: Column | None,
    sizes: Mapping[str, int],
) -> DataFrame:
    """Repartition into balanced tasks, colocating rows that share both ``partition`` and ``key``.

    Partitions are assigned consecutive row ranges that are then divided into tasks, so small partitions
    share a task and large ones are split by key. The task count scales with the row count, up to
    ``spark.sql.shuffle.partitions``. ``sizes`` affects only load balancing. ``partition``, if given, must
    have low cardinality, such as a date.
    """
    range_entries, n_rows = [], 0
    for name, size in sorted(sizes.items()) or [(UNNAMED, 1)]:
        range_entries += [lit(name), lit([n_rows, size])]
        n_rows += size
    max_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(math.ceil(n_rows / MIN_ROWS_PER_TASK), max_tasks)
    if partition is None:
        return df.select(
            "*", F.hash(*key).alias(TASK, metadata={_DEALT_BY: [*key]})
        ).repartition(n_tasks, TASK)

    row_range = create_map(*range_entries)[col(PARTITION)]
    start, size = row_range[0], row_range[1]
    offset = start + pmod(xxhash64(*key), size)
    task_id = (
        (offset * n_tasks / n_rows)
        .cast("int")
        .alias(TASK, metadata={_DEALT_BY: [*key, PARTITION]})
    )
    return (
        df.select("*", _partition_label(partition))
        .select("*", task_id)
        .repartitionById(n_tasks, TASK)
    )


def is_partitioned_for_write(df: DataFrame) -> bool:
    """Return whether ``deal`` repartitioned ``df`` with a partition expression, so it is ready to write."""
    return PARTITION in df.columns


def is_colocated(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether ``deal`` assigned all rows that share ``key`` to the same task."""
    return TASK in df.columns and set(df.schema[TASK].metadata[_DEALT_BY]) <= set(key)


def window_per_key(df: DataFrame, key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``key`` that avoids a shuffle if the rows are already colocated."""
    shuffle_cols = (
        [name for name in (PARTITION, TASK) if name in df.columns]
        if is_colocated(df, key)
        else []
    )
    return Window.partitionBy(*shuffle_cols, *key)


def _partition_label(partition: Column | None) -> Column:
    return coalesce(lit(partition).cast("string"), lit(UNNAMED)).alias(PARTITION)
