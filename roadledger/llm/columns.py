"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words() -> Column:
    """Split a document's text into words on ASCII whitespace."""
    return regexp_extract_all(text_or_empty(), lit(WORD), 0)


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of a document's text."""
    return unhex(sha2(text_or_empty(), 256))


def composite_digest(*values: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest of several values, any of which may be null."""
    fields = (col(value) if isinstance(value, str) else value for value in values)
    return unhex(
        sha2(
            to_json(
                struct(*(field.alias(str(index)) for index, field in enumerate(fields)))
            ),
            256,
        )
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<long>`` literal in a single JVM call."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative longs using exact integer arithmetic, rounding down."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative longs using exact integer arithmetic, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add ``columns`` alongside it, avoiding column name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the struct created by ``wrap_rows``, adding ``columns`` or replacing those with the same name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")
