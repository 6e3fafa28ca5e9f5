"""Merge and pivot tables of counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def merge_partial_counts(
    partial_counts: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Sum tables of counts by ``key``. A key or column missing from a table counts as zero."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_counts
    )
    count_cols = [name for name in unioned.columns if name not in key]
    return unioned.groupBy(*key).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
    )


def pivot_zero_fill(
    counts: DataFrame, index: DataFrame, label: str, labels: Sequence[str], value: str
) -> DataFrame:
    """Pivot ``counts`` to one row per row of ``index`` and one column per label, filling missing values with 0."""
    pivoted = counts.groupBy(*index.columns).pivot(label, list(labels)).sum(value)
    return index.join(pivoted, index.columns, "left").fillna(
        0, subset=[f"`{name}`" for name in labels]
    )
