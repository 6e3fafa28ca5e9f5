"""Merge raw proxy lists into one deduplicated address list per collection run."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower

from roadledger.operators.keys import join_on_key, union_all, union_distinct
from roadledger.operators.ordering import number_rows_per_group, shuffle_rows_per_group
from roadledger.session import checkpoint
from roadledger.sources.address_lists import (
    address,
    extract_table_rows,
    read_paged_export,
)


class CollectedAddresses(NamedTuple):
    """Each run's distinct addresses with their first occurrence, and the sources that failed."""

    addresses: DataFrame
    failed_sources: DataFrame


def decode_types(entries: DataFrame, type_lookup: DataFrame) -> DataFrame:
    """Derive ``scheme`` and ``address`` for export entries, dropping those with an unknown type code."""
    schemes = type_lookup.select(
        col("code").alias("type_code"), col("label").alias("scheme")
    )
    return entries.join(schemes, "type_code").select(
        "run_id", "page", "pos", "scheme", address(col("scheme"))
    )


def collect_addresses(
    exports: DataFrame, listings: DataFrame, type_lookup: DataFrame
) -> CollectedAddresses:
    """Merge each run's export and wide-layout listings, in that order, skipping sources that failed in that run."""
    export = read_paged_export(exports)
    listing_rows = checkpoint(
        extract_table_rows(listings.filter(col("layout") == "wide"))
    )
    is_incomplete = (
        col("ip").isNull() | col("port").isNull() | col("proxy_type").isNull()
    )
    failed_listings = (
        listing_rows.filter(is_incomplete)
        .groupBy("run_id")
        .agg(F.min("page_id").alias("page"))
    )
    sources = {
        "export": decode_types(export.entries, type_lookup).drop("scheme"),
        "listing": join_on_key(
            listing_rows, failed_listings, ["run_id"], "left_anti"
        ).select(
            "run_id", col("page_id").alias("page"), "pos", address(lower("proxy_type"))
        ),
    }
    failures = union_all(
        {
            "export": export.failed_runs.withColumn("reason", lit("unreadable_page")),
            "listing": failed_listings.withColumn("reason", lit("incomplete_row")),
        }
    )
    return CollectedAddresses(
        union_distinct(sources, ["run_id", "address"], ["page", "pos"]),
        failures.drop("source_no"),
    )


def rank_addresses(addresses: DataFrame, seed: int) -> DataFrame:
    """Number each run's addresses in source order (``first_seen``) and seeded random order (``shuffled_pos``)."""
    numbered = number_rows_per_group(
        addresses, ["run_id"], ["source_no", "page", "pos"], "first_seen"
    )
    shuffled = shuffle_rows_per_group(
        numbered, ["run_id"], ["address"], seed, "shuffled_pos"
    )
    return shuffled.select(
        "run_id",
        "address",
        "source",
        col("first_seen").cast("int"),
        col("shuffled_pos").cast("int"),
    )
