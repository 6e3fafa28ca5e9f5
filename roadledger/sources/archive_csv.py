"""Read and write the archive in its published CSV format.

All readers return *records* with ``line_no`` in file order, the ``line`` text for quarantining, ``well_formed``,
and the archive columns as strings. Header lines are skipped wherever they appear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    to_csv,
    when,
)

from roadledger.functions.formats import split_csv_record, unquote_csv_field
from roadledger.functions.parsing import format_coordinate
from roadledger.functions.times import format_timestamp
from roadledger.operators.hints import (
    broadcast_if_small,
    built_once,
    with_columns_no_pushdown,
)
from roadledger.schema import (
    ARCHIVE_COLUMNS,
    POSITION,
    SEEN,
    START,
    TEXT_COLUMNS,
    TIME_COLUMNS,
    columns_ddl,
    published_name,
)
from roadledger.sources.csv_files import read_csv_lines
from roadledger.sources.sightings import coerce_schema

_WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    "escape": '"',
    "multiLine": "true",
    "columnNameOfCorruptRecord": "malformed",
}

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_LINES_PER_FILE = 1 << 33


def split_lines(lines: DataFrame) -> DataFrame:
    """Split a DataFrame with one CSV ``line`` per row into records."""
    data_lines = lines.filter(~col("line").startswith(f"{SEEN},"))
    split_df = with_columns_no_pushdown(
        data_lines, fields=split_csv_record(col("line"), len(ARCHIVE_COLUMNS))
    )
    return split_df.select(
        "line_no",
        "line",
        col("fields").isNotNull().alias("well_formed"),
        *_unquoted_fields(),
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a CSV file of any size, or from a folder of CSV files in file name order.

    Records are validated by ``split_lines``. A malformed line does not affect other records.
    """
    return split_lines(read_csv_lines(spark, path, len(ARCHIVE_COLUMNS)))


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a folder written by ``write_archive``. Its quoting is valid, so no shuffle is needed."""
    file_path = col("_metadata.file_path").alias("file")
    files_df = spark.read.format("binaryFile").load(path)
    file_numbers = (
        files_df.select(file_path)
        .distinct()
        .withColumn("file_no", row_number().over(Window.orderBy("file")) - 1)
    )

    schema = columns_ddl((*ARCHIVE_COLUMNS, "malformed"), "string")
    row_index = (monotonically_increasing_id() % _LINES_PER_FILE).alias("place")
    parsed = (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .csv(path)
        .select("*", file_path, row_index)
    )
    # Spark eliminates an outer join on distinct keys, so the join is skipped when line_no is not used.
    return (
        parsed.filter(~col(SEEN).eqNullSafe(SEEN))
        .join(
            broadcast_if_small(file_numbers, len(files_df.inputFiles())), "file", "left"
        )
        .select(
            (col("file_no") * _LINES_PER_FILE + col("place") + 1).alias("line_no"),
            coalesce(
                "malformed", to_csv(struct(*ARCHIVE_COLUMNS), _WRITE_OPTIONS)
            ).alias("line"),
            col("malformed").isNull().alias("well_formed"),
            *(coalesce(name, lit("")).alias(name) for name in ARCHIVE_COLUMNS),
        )
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into typed columns. Empty strings become null, as do all fields of a row with a ``problem``."""
    problem = (
        when(~col("well_formed"), "bad_shape")
        .when(col("bad_time"), "bad_time")
        .when(col("bad_coordinate"), "bad_coordinate")
    )
    validated = coerce_schema(records, TIME_COLUMNS).withColumn("problem", problem)
    return validated.select("line_no", "problem", *_validated_fields())


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows from ``parse_records`` that passed validation."""
    return parsed.filter(col("problem").isNull()).drop("problem", "line")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``line`` text and ``problem``."""
    return parsed.filter(col("problem").isNotNull()).select(
        "line_no", "line", "problem"
    )


def published_order(tie_breakers: Sequence[str] = ()) -> list[Column]:
    """Return the sort order: start, then section, nulls last. Position and ``tie_breakers`` make it deterministic."""
    return [
        col(name).asc_nulls_last()
        for name in (START, "seccion", *POSITION, *tie_breakers)
    ]


def csv_line() -> Column:
    """Serialize a row to CSV as ``write_archive`` does, without the line terminator."""
    return to_csv(struct(*_published_fields()), _WRITE_OPTIONS)


def write_archive(df: DataFrame, folder: str) -> None:
    """Write sorted CSV files, each with a header. Extra columns, such as an id, are only used to break ties."""
    sort_order = published_order(
        [name for name in df.columns if name not in ARCHIVE_COLUMNS]
    )
    df.orderBy(*sort_order).select(*_published_fields()).write.options(
        **_WRITE_OPTIONS
    ).csv(folder, header=True)


@built_once
def _unquoted_fields() -> tuple[Column, ...]:
    return tuple(
        unquote_csv_field(col("fields")[index]).alias(name)
        for index, name in enumerate(ARCHIVE_COLUMNS)
    )


@built_once
def _validated_fields() -> tuple[Column, ...]:
    is_valid = col("problem").isNull()
    return (
        when(~is_valid, col("line")).alias("line"),
        *(when(is_valid, col(name)).alias(name) for name in (*TIME_COLUMNS, *POSITION)),
        *(
            when(is_valid & (col(name) != ""), col(name)).alias(name)
            for name in TEXT_COLUMNS
        ),
    )


@built_once
def _published_fields() -> tuple[Column, ...]:
    fields = [
        *(format_timestamp(col(name)) for name in TIME_COLUMNS),
        *(format_coordinate(col(name)) for name in POSITION),
        *map(col, TEXT_COLUMNS),
    ]
    return tuple(
        field.alias(published_name(name))
        for field, name in zip(fields, ARCHIVE_COLUMNS)
    )
