"""Query planning helpers. They affect a query's performance, never its result."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, inline, struct

# This many rows of a few fixed-width columns make a hash table of about 64 MB.
MAX_BROADCAST_ROWS = 500_000

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per SparkContext, since each operator in an expression costs a JVM call."""
    build_for_context = cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return build_for_context(SparkContext.getOrCreate(), *args)

    return wrapper


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown so later filters do not recompute them.

    Spark pushes a filter through a projection by inlining the projected expressions into it, but it
    cannot push one through a generator.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(*other_cols, inline(array(struct(*columns))))


def broadcast_if_small(narrow_df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small DataFrame of fixed-width rows; leave a larger one to a shuffle join.

    The rows are counted unless ``at_most`` gives an upper bound, so they should be cheap to read. Adaptive
    query execution would also detect a small input, but only after shuffling the large side of the join.
    """
    n_rows = narrow_df.count() if at_most is None else at_most
    return broadcast(narrow_df) if n_rows <= MAX_BROADCAST_ROWS else narrow_df


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition input with fewer partitions than cores to parallelize expensive parsing. Large input is unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df
