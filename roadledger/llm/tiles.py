"""Tiled joins that distribute the pairwise comparisons of a large group across many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from roadledger.llm.columns import ceil_div

TILE_COLUMNS = ("tile_row", "tile_column")


def assign_join_tiles(
    left: DataFrame,
    n_left: Column,
    right: DataFrame,
    n_right: Column,
    id_column: str,
    rows_per_tile: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` so that each pair of left and right rows in a group shares exactly one tile.

    ``n_left`` and ``n_right`` are the group's row counts, which must be positive and available on both sides.
    A tile has about ``rows_per_tile`` rows per side, so a small group is a single tile and is not replicated.
    """
    n_rows = ceil_div(n_left, rows_per_tile)
    n_columns = ceil_div(n_right, rows_per_tile)

    def salt_and_replicate(
        df: DataFrame,
        salt_column: str,
        n_salts: Column,
        replica_column: str,
        n_replicas: Column,
    ) -> DataFrame:
        replica_index = explode(sequence(lit(0).cast("long"), n_replicas - 1))
        return df.withColumn(
            salt_column, pmod(xxhash64(id_column), n_salts)
        ).withColumn(replica_column, replica_index)

    row, column = TILE_COLUMNS
    return salt_and_replicate(left, row, n_rows, column, n_columns), salt_and_replicate(
        right, column, n_columns, row, n_rows
    )


def assign_self_join_tiles(
    df: DataFrame, n_rows: Column, id_column: str, rows_per_tile: int
) -> DataFrame:
    """Add ``TILE_COLUMNS`` for a self-join, so that each pair of rows in a group is assigned to exactly one tile.

    A row's ``tile_side`` equals the tile's row or column index. On the diagonal it equals both.
    """
    n_salts = ceil_div(n_rows, rows_per_tile)
    salted = df.withColumn("tile_side", pmod(xxhash64(id_column), n_salts))
    replicated = salted.withColumn(
        "facing", explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    row, column = TILE_COLUMNS
    tiled = replicated.withColumns(
        {row: least("tile_side", "facing"), column: greatest("tile_side", "facing")}
    )
    return tiled.drop("facing")
