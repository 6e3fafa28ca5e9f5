"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. These aggregates derive
quantiles from cumulative counts instead, which are computed in blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from roadledger.operators.ordering import BLOCK, running_totals


def cumulative_distribution(
    df: DataFrame, group: Sequence[str], value: Column, block_width: float
) -> DataFrame:
    """Return each distinct non-null ``value`` per group, with its frequency ``n``, ``rank`` and ``rank_total``.

    ``rank`` counts the group's rows up to and including the value. Values are binned into blocks of
    width ``block_width``, and each block is processed by a single task.
    """
    counts = (
        df.groupBy(*group, value.alias("value"))
        .agg(count("*").alias("n"))
        .filter("value IS NOT NULL")
    )
    block = floor(col("value") / block_width)
    return running_totals(counts, group, ["value"], block, rank=col("n")).drop(BLOCK)


def interpolated_quantile(quantile: float) -> Column:
    """Aggregate ``cumulative_distribution`` to the linearly interpolated value at position ``quantile * (n - 1)``."""
    position = quantile * (col("rank_total") - 1)
    lower = _min_value_where(col("rank") > floor(position))
    upper = _min_value_where(col("rank") > ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def discrete_quantile(quantile: float) -> Column:
    """Aggregate ``cumulative_distribution`` to the smallest value with a cumulative fraction >= ``quantile``."""
    fraction = Fraction(str(quantile))
    return _min_value_where(
        col("rank") * fraction.denominator >= col("rank_total") * fraction.numerator
    )


def _min_value_where(condition: Column) -> Column:
    return F.min(when(condition, col("value")))
