"""Null-safe joins, deduplication and aggregation on keys that may be skewed.

Groups are reduced with aggregates rather than windows, to get partial aggregation before the shuffle. Joins
put the potentially skewed side on the left, where adaptive query execution can split an oversized partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, col, count, desc, lead, lit, min_by, struct

from roadledger.operators.dealing import is_colocated, window_per_key


def join_on_key(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key in ``order_by`` order, plus any ``aggregates`` over all of the key's rows."""
    if is_colocated(df, key) and not aggregates:
        # With no shuffle needed, a window sorts once and the aggregate twice. As in min_by, ties keep the later row.
        desc_window = window_per_key(df, key).orderBy(*map(desc, order_by))
        is_duplicate = lead(lit(True), default=False).over(desc_window)
        return (
            df.withColumn("_outranked", is_duplicate)
            .filter(~col("_outranked"))
            .drop("_outranked")
        )
    value_cols = [name for name in df.columns if name not in key]
    first_row = min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    deduplicated = df.groupBy(*key).agg(
        first_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return deduplicated.select(
        *(name if name in key else f"_first.{name}" for name in df.columns), *aggregates
    )


def filter_unique_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once."""
    groups = df.groupBy(*key).agg(
        count("*").alias("n"), any_value(struct("*")).alias("row")
    )
    return groups.filter(col("n") == 1).select("row.*")


def with_group_totals(
    df: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join each group's aggregates back to its rows, without moving the whole group into one task."""
    return join_on_key(
        df,
        df.groupBy(*key).agg(*(expr.alias(name) for name, expr in aggregates.items())),
        key,
    )


def union_all(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates. ``source`` and ``source_no`` hold each input's name and position."""
    tagged = [
        df.withColumns({"source": lit(name), "source_no": lit(source_no)})
        for source_no, (name, df) in enumerate(sources.items())
    ]
    return reduce(DataFrame.unionByName, tagged)


def union_distinct(
    sources: Mapping[str, DataFrame], key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Union the sources and deduplicate on ``key``, keeping the first row by source position, then ``order_by``."""
    return first_per_key(union_all(sources), key, ["source_no", *order_by])
