"""Batch and streaming readers for the Parquet input tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.hints import ensure_min_partitions
from roadledger.schema import TABLE_SCHEMAS
from roadledger.sources import files

# Tables of raw documents. They compress so well that even a small file is expensive to parse.
_DOCUMENT_TABLES = {
    "archive_lines",
    "feed_payloads",
    "map_pages",
    "pages",
    "proxy_exports",
    "proxy_listings",
}


def get_table_path(folder: str, table: str) -> str:
    """Return the Parquet path of ``table`` under ``folder``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema of ``table``."""
    return repartition_for_parsing(
        spark.read.schema(TABLE_SCHEMAS[table]).parquet(path), table
    )


def repartition_for_parsing(df: DataFrame, table: str) -> DataFrame:
    """Repartition a document table so that parsing uses all cores. Other tables are returned unchanged."""
    return ensure_min_partitions(df) if table in _DOCUMENT_TABLES else df


def stream_table(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream, with the schema of ``table``."""
    if files.is_file(spark, path):
        # The file stream source requires a folder or a glob, so express a single file as a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)
