"""Read external CSV files, which may be very large or malformed, into a DataFrame with one record per row.

A quote-aware reader processes each file in a single task, and one unbalanced quote makes it consume the rest
of the file. This reader splits files at any line feed instead. Only a line with an odd number of quotes can start
or end a multiline record, so only the spans between such lines are checked, each independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    explode,
    lag,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from roadledger.functions.formats import count_csv_fields
from roadledger.operators.ordering import running_totals

# The range join between lines and spans uses bins (pages) of 2 ** _PAGE_BITS lines.
_PAGE_BITS = 6


def read_csv_lines(spark: SparkSession, path: str, n_columns: int) -> DataFrame:
    """Read each record as a ``line`` with its starting ``line_no``, numbered across files in file name order.

    Lines are merged if they form a record of ``n_columns`` fields, or if they form well-formed fields and none
    of them is such a record by itself. All other lines remain separate, and blank lines are dropped.
    """
    raw_lines = spark.read.text(path, lineSep="\n").select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    numbered = running_totals(
        raw_lines, [], ["place"], struct("file", "split"), line_no=lit(1)
    )
    lines = numbered.select("line_no", "file", "line")

    lines_with_spans = _join_lines_to_spans(
        lines,
        _filter_valid_spans(
            _join_lines_to_spans(lines, _find_multiline_spans(lines)), n_columns
        ),
        "left",
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    merged = (
        lines_with_spans.dropna(subset="first")
        .groupBy("first")
        .agg(array_join(sorted_lines["line"], "\n"))
    )
    records = (
        lines_with_spans.filter(col("first").isNull())
        .select("line_no", "line")
        .union(merged)
    )
    return records.withColumn("line", _strip_carriage_return(col("line"))).filter(
        col("line") != ""
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Pair each line that ends inside a quoted field (``first``) with the next that could close it (``last``)."""
    unbalanced_lines = lines.filter(regexp_count("line", lit('"')) % 2 == 1)
    return unbalanced_lines.select(
        col("line_no").alias("first"),
        lead("line_no")
        .over(Window.partitionBy("file").orderBy("line_no"))
        .alias("last"),
        count_csv_fields(concat("line", lit('"'))).alias("n_fields"),
    ).dropna()


def _join_lines_to_spans(
    lines: DataFrame, spans: DataFrame, how: str = "inner"
) -> DataFrame:
    """Range-join each line to the ``first`` and ``last`` line numbers of every span that contains it."""
    pages = sequence(shiftright("first", _PAGE_BITS), shiftright("last", _PAGE_BITS))
    spans_by_page = spans.select("first", "last", explode(pages).alias("page"))
    same_page = shiftright("line_no", _PAGE_BITS) == col("page")
    return lines.join(
        spans_by_page,
        same_page & col("line_no").between(col("first"), col("last")),
        how,
    )


def _filter_valid_spans(span_lines: DataFrame, n_columns: int) -> DataFrame:
    """Return the spans that form a single record. Each line is validated separately after balancing its quotes."""
    line, quote = col("line"), lit('"')
    closed = when(col("line_no") < col("last"), concat(line, quote)).otherwise(
        _strip_carriage_return(line)
    )
    balanced = when(col("line_no") > col("first"), concat(quote, closed)).otherwise(
        closed
    )
    n_delimiters = count_csv_fields(balanced) - 1
    spans = span_lines.groupBy("file", "first", "last").agg(
        (count(n_delimiters) == count("*")).alias("well_quoted"),
        (F.sum(n_delimiters) == n_columns - 1).alias("has_width"),
        bool_or(
            count_csv_fields(_strip_carriage_return(line)).eqNullSafe(n_columns)
        ).alias("swallows"),
    )

    # Adjacent spans can share a boundary line. Prefer the one with the expected field count, then the earlier one.
    window = Window.partitionBy("file").orderBy("first")
    overlaps_previous = col("first").eqNullSafe(lag("last").over(window))
    overlaps_next = col("last").eqNullSafe(lead("first").over(window))
    return (
        spans.filter("well_quoted AND (has_width OR NOT swallows)")
        .withColumn("contested", overlaps_previous | overlaps_next)
        .filter("has_width OR NOT contested")
        .withColumns(
            {"number": row_number().over(window), "follows": overlaps_previous}
        )
        .withColumn(
            "chain_start", F.max(when(~col("follows"), col("number"))).over(window)
        )
        .filter("(number - chain_start) % 2 = 0")
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
