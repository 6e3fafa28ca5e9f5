"""Split documents into shards of near-equal byte size using histogram sort.

Each pass computes the exact byte count below a set of probe keys, and the next pass refines the histogram
around splitters that are still out of tolerance. These passes read only a table of keys and sizes. The
documents are shuffled once, after all splitters are known.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from roadledger.llm.columns import wrap_rows, long_array, unwrap_rows, text_or_empty
from roadledger.session import checkpoint

# The sort key is the text hash followed by the id hash, so duplicates are adjacent but can still be split.
_TEXT_BITS, _ID_BITS = 42, 21
_KEY_BITS = _TEXT_BITS + _ID_BITS
# Each pass splits every bin that is still too coarse into 2 ** _PROBE_BITS bins.
_PROBE_BITS = 7


class _HistogramBin(NamedTuple):
    """Statistics for the rows between two adjacent probe keys."""

    low_key: int
    high_key: int
    size: int
    n_rows: int
    largest_row: int


class _ShardRange(NamedTuple):
    """A contiguous key range within a shard, sorted by a single task."""

    low_key: int
    shard: int
    first_slot: int


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one), ``shard`` and ``slot`` (the zero-based position within the shard).

    Each splitter deviates from its ideal position by at most ``tolerance`` times the shard size, or half the
    largest document. Duplicate texts get adjacent slots and are split only if needed to meet that bound.
    Each shard is sorted as several ranges, so a small shard count still uses all shuffle partitions.

    A null text is treated as empty. Every row gets a slot, including duplicates and rows with a null id. Input
    order matters only if rows with the same id and text must be split. With too few rows, some shards are empty.
    Existing ``size``, ``shard`` and ``slot`` columns are overwritten; others are preserved.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError("n_shards must be positive and tolerance must not be negative")
    df = wrap_rows(
        docs, key=_sort_key(seed), size=octet_length(text_or_empty()).cast("long") + 1
    )
    ranges_per_shard = math.ceil(
        4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) / n_shards
    )
    ranges, hot_keys = _find_ranges(df, n_shards, ranges_per_shard, tolerance)
    if hot_keys:
        # These rows differ only by position, so salt their keys with it. Positions are stable only once checkpointed.
        salted_key = col("key").bitwiseXOR(
            _hash_bits(seed, monotonically_increasing_id(), _ID_BITS)
        )
        df = checkpoint(
            df.withColumn(
                "key", when(col("key").isin(hot_keys), salted_key).otherwise(col("key"))
            )
        )
        ranges, _ = _find_ranges(df, n_shards, ranges_per_shard, tolerance)
    low_keys, shards, first_slots = (long_array(column) for column in zip(*ranges))
    offset = (
        row_number().over(Window.partitionBy("range").orderBy("key", "row.doc_id")) - 1
    )
    ranked = df.withColumn(
        "range", _binary_search_floor(low_keys, len(ranges), col("key"))
    ).withColumn("place", offset)
    return unwrap_rows(
        ranked,
        size=col("size"),
        shard=shards[col("range")].cast("int"),
        slot=first_slots[col("range")] + col("place"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` as Parquet partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _sort_key(seed: int) -> Column:
    text_hash = _hash_bits(seed, text_or_empty(), _TEXT_BITS)
    return shiftleft(text_hash, _ID_BITS) + _hash_bits(seed, col("doc_id"), _ID_BITS)


def _hash_bits(seed: int, value: Column, n_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), value), 64 - n_bits)


def _find_ranges(
    df: DataFrame, n_shards: int, ranges_per_shard: int, tolerance: float
) -> tuple[list[_ShardRange], set[int]]:
    """Return the shard ranges and any hot keys that keep a splitter out of tolerance.

    The histogram is refined until every splitter is within tolerance or cannot be improved. Its size scales
    with the number of splitters, not the number of rows.
    """
    keys = checkpoint(df.select("key", "size"))
    shift = _KEY_BITS - _PROBE_BITS
    bins = _build_histogram(keys, shift)
    if not bins:
        return [_ShardRange(0, 0, 0)], set()
    shard_size = sum(bin_.size for bin_ in bins) / n_shards
    range_size = shard_size / ranges_per_shard
    max_row_size = max(bin_.largest_row for bin_ in bins)

    def is_small_duplicate_group(bin_: _HistogramBin) -> bool:
        return (
            bin_.low_key >> _ID_BITS == bin_.high_key >> _ID_BITS
            and bin_.size <= max_row_size
        )

    while True:
        byte_offsets = list(accumulate((bin_.size for bin_ in bins), initial=0))
        splitters, oversized_bins = [], set()
        for range_index in range(n_shards * ranges_per_shard):
            target = range_index * range_size
            i = bisect_right(byte_offsets, target) - 1
            error, splitter = min(
                (target - byte_offsets[i], i), (byte_offsets[i + 1] - target, i + 1)
            )
            splitters.append(splitter)
            max_error = (
                range_size / 2
                if range_index % ranges_per_shard
                else tolerance * shard_size
            )
            if error > max_error and not is_small_duplicate_group(bins[i]):
                oversized_bins.add(bins[i])
        if not (
            coarse_bins := {
                bin_ for bin_ in oversized_bins if bin_.low_key < bin_.high_key
            }
        ):
            break
        prefixes = ", ".join(f"{bin_.low_key >> shift}L" for bin_ in coarse_bins)
        refined_bins = _build_histogram(
            keys.filter(f"shiftright(key, {shift}) IN ({prefixes})"),
            shift - _PROBE_BITS,
        )
        bins = sorted(
            [*refined_bins, *(bin_ for bin_ in bins if bin_ not in coarse_bins)]
        )
        shift -= _PROBE_BITS

    row_offsets = list(accumulate((bin_.n_rows for bin_ in bins), initial=0))
    ranges = []
    for range_index, (start, end) in enumerate(
        zip(splitters, [*splitters[1:], len(bins)])
    ):
        if start < end:
            shard = range_index // ranges_per_shard
            first_slot = (
                row_offsets[start] - row_offsets[splitters[shard * ranges_per_shard]]
            )
            ranges.append(_ShardRange(bins[start].low_key, shard, first_slot))
    return ranges, {bin_.low_key for bin_ in oversized_bins}


def _build_histogram(keys: DataFrame, shift: int) -> list[_HistogramBin]:
    """Return the non-empty histogram bins of width 2 ** shift, sorted by key."""
    bins = keys.groupBy(shiftright("key", shift)).agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*"), F.max("size")
    )
    return sorted(_HistogramBin(*row[1:]) for row in bins.collect())


def _binary_search_floor(sorted_array: Column, length: int, value: Column) -> Column:
    """Return the index of the last element that does not exceed ``value``, using binary search."""
    steps = long_array(1 << bit for bit in reversed(range(length.bit_length()))).cast(
        "array<int>"
    )
    return aggregate(
        steps,
        lit(0),
        lambda i, step: when(get(sorted_array, i + step) <= value, i + step).otherwise(
            i
        ),
    )
