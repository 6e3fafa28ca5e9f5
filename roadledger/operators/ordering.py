"""Row numbering and running totals that never move a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from roadledger.operators.keys import with_group_totals
from roadledger.session import checkpoint

BLOCK = "_block"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign global row numbers 1..N. ``order`` must have no ties, so Spark can split partitions anywhere.

    The sorted rows are checkpointed to make their partitioning stable. Each row number is the row's
    position within its partition plus the total size of the preceding partitions.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {
                "_partition": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    # Only one count per partition is collected to the driver.
    sizes = dict(sorted_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_partition")
    ]
    numbered = sorted_df.withColumn(
        output_col, partition_offset + col("_place").bitwiseAND(_ROW_INDEX_MASK)
    )
    return numbered.drop("_partition", "_place")


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    **measures: Column,
) -> DataFrame:
    """Compute the inclusive running total and the overall total of each measure within each group.

    The totals are added as ``<name>`` and ``<name>_total``. ``block`` splits a group into blocks that are
    summed independently, and must be non-decreasing along ``order``. The group-level window sees only one
    row per block. The result is partitioned by ``BLOCK`` and keeps that column for downstream windows.
    """
    with_blocks = df.withColumn(BLOCK, struct(*group, block.alias("_piece")))
    group_window = Window.partitionBy(*(col(BLOCK)[name] for name in group)).orderBy(
        BLOCK
    )
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        with_blocks.groupBy(BLOCK)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            BLOCK,
            *(
                coalesce(F.sum(name).over(preceding_blocks), lit(0)).alias(name)
                for name in measures
            ),
            *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in measures),
        )
    )
    running_window = (
        Window.partitionBy(BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return with_blocks.join(block_offsets, BLOCK).withColumns(
        {
            name: col(name) + F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }
    )


def number_rows_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign row numbers 1..n per group and add n as ``<output_col>_total``. ``order`` must have no ties."""
    numbered = number_rows(df, [*group, *order], output_col)
    with_totals = with_group_totals(
        numbered,
        group,
        _earlier=F.min(output_col) - 1,
        **{f"{output_col}_total": count("*")},
    )
    return with_totals.withColumn(output_col, col(output_col) - col("_earlier")).drop(
        "_earlier"
    )


def mark_all_but_last(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return all but the last row of each key, with the row number within the key as ``occurrence``."""
    numbered = number_rows_per_group(df, key, order, "occurrence")
    return numbered.filter(col("occurrence") < col("occurrence_total")).drop(
        "occurrence_total"
    )


def shuffle_rows(
    df: DataFrame, id_cols: Sequence[str], seed: int, output_col: str
) -> DataFrame:
    """Number all rows in a pseudorandom order determined only by ``seed`` and the unique key ``id_cols``."""
    return number_rows(df, [_seeded_hash(id_cols, seed), *id_cols], output_col)


def shuffle_rows_per_group(
    df: DataFrame,
    group: Sequence[str],
    id_cols: Sequence[str],
    seed: int,
    output_col: str,
) -> DataFrame:
    """Like ``shuffle_rows``, but order each group independently and number its rows 1..n."""
    return number_rows_per_group(
        df, group, [_seeded_hash([*group, *id_cols], seed), *id_cols], output_col
    )


def _seeded_hash(id_cols: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed), *id_cols)
