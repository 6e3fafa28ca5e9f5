"""Exact substring deduplication of a corpus using suffix sorting.

A window is the first ``min_length`` bytes of a suffix. Sorting makes equal windows adjacent, and sorting within
buckets is sufficient as long as equal windows share a bucket. The bucket key is the window's anchor (minimizer):
the minimum hash of any half-window inside it. Consecutive windows usually share an anchor, so they are shuffled
as one text segment, and an anchor that occurs only once in the corpus needs no sorting at all.

Hashes are used only to partition the windows. Equality is always determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from roadledger.llm.batches import (
    sizes_to_offsets,
    sliding_8byte_view,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    find_run_starts,
    splitmix64,
)
from roadledger.llm.census import BLOCK_BYTES, TextBlock, process_with_global_counts
from roadledger.llm.columns import wrap_rows, ceil_div, let, text_digest, unwrap_rows
from roadledger.llm.suffix_sort import rank_suffixes
from roadledger.operators.hints import broadcast_if_small
from roadledger.session import checkpoint, checkpoint_and_release

MIN_LENGTH = 200
BUCKET_WINDOWS = 50_000

_SEGMENT_WINDOWS = 256
# Compute anchors for this many windows at a time so that the arrays fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_BITS = 24


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    bucket_windows: int = BUCKET_WINDOWS,
) -> DataFrame:
    """Add ``removed``, the maximal ``(start, end)`` spans of repeated bytes, and ``kept``, the remaining bytes.

    A byte of the UTF-8 text is repeated if it lies in a ``min_length``-byte window that also occurs elsewhere,
    in the same text or another. All occurrences are removed, and a span may end inside a multi-byte character.
    ``block_bytes`` and ``bucket_windows`` affect only performance.

    Null texts are treated as empty, and texts shorter than ``min_length`` are kept in full. Duplicate rows count
    as repeats, and ids are ignored. Long texts are distributed across buckets like any other, and empty input
    returns no rows. Other columns are preserved, but existing ``removed`` and ``kept`` columns are overwritten.
    """
    if not 8 <= min_length <= 1 << (_POSITION_BITS - 1):
        raise ValueError(
            f"min_length must lie between 8 and {1 << (_POSITION_BITS - 1)}"
        )
    eligible_docs = docs.select("text").filter(octet_length("text") >= min_length)
    text_counts = checkpoint(
        eligible_docs.groupBy(
            text_digest().alias("digest"),
            octet_length("text").cast("long").alias("size"),
        ).count()
    )
    n_bytes = text_counts.agg(F.sum("size")).first()[0] or 0
    segments = process_with_global_counts(
        eligible_docs, n_bytes, SegmentProcessor(min_length), block_bytes
    )
    removed_spans = checkpoint_and_release(
        _merge_removed_spans(
            text_counts, _find_repeated_passages(segments, min_length, bucket_windows)
        )
    )

    joined = wrap_rows(docs, digest=text_digest()).join(removed_spans, "digest", "left")
    spans = coalesce("removed", array())
    remaining_bytes = let(
        coalesce("row.text", lit("")).cast("binary"), partial(_remove_spans, spans)
    )
    return unwrap_rows(joined, removed=spans, kept=remaining_bytes)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows in a block that share an anchor position."""

    texts: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


class SegmentProcessor:
    """Extracts the segments of a block whose anchor occurs more than once in the corpus."""

    schema = "digest binary, start long, anchor long, content binary"

    def __init__(self, min_length: int) -> None:
        self.min_length = min_length

    def features(self, block: TextBlock) -> tuple[np.ndarray, _AnchorRuns]:
        """Return one hash per anchor position, and the corresponding runs of windows."""
        n_windows = len(block.content) - self.min_length + 1
        anchor_batches = (
            self._anchors(block.content, start)
            for start in range(0, n_windows, _WINDOWS_PER_BATCH)
        )
        starts, positions, hashes = map(np.concatenate, zip(*anchor_batches))
        anchor_changes = find_run_starts(positions)
        starts = starts[anchor_changes]
        hashes = hashes[anchor_changes]

        # Split runs at each text's start and after its last window, dropping windows that cross text boundaries.
        window_ends = block.bounds[1:] - self.min_length + 1
        splits = np.sort(np.concatenate([starts, block.bounds[:-1], window_ends]))
        text_indices = np.searchsorted(block.bounds, splits[:-1], side="right") - 1
        is_valid = (splits[:-1] < window_ends[text_indices]) & (
            splits[:-1] < splits[1:]
        )
        runs = _AnchorRuns(
            text_indices[is_valid], splits[:-1][is_valid], splits[1:][is_valid]
        )
        return (
            splitmix64(hashes[np.searchsorted(starts, runs.firsts, side="right") - 1]),
            runs,
        )

    def describe(
        self,
        block: TextBlock,
        hashes: np.ndarray,
        runs: _AnchorRuns,
        levels: np.ndarray,
    ) -> pa.Table:
        """Return one row per segment, merging adjacent runs with the same anchor hash, as found in periodic text."""
        hashes, text_indices, starts, ends = (
            column[levels > 0] for column in (hashes, *runs)
        )
        n_skipped = starts - sizes_to_offsets(ends - starts)[:-1]
        group_starts = find_run_starts(hashes, n_skipped)
        offsets_in_group = starts - np.repeat(
            starts[group_starts], np.diff(group_starts, append=len(starts))
        )
        first_runs = find_run_starts(
            hashes, n_skipped, offsets_in_group // _SEGMENT_WINDOWS
        )
        content = block.content.tobytes()
        bounds = zip(
            starts[first_runs].tolist(),
            (np.maximum.reduceat(ends, first_runs) + self.min_length - 1).tolist(),
        )
        return pa.table(
            {
                "digest": block.digests.take(text_indices[first_runs]),
                "start": starts[first_runs] - block.bounds[text_indices[first_runs]],
                "anchor": hashes[first_runs].view(np.int64),
                "content": pa.array(
                    [content[start:end] for start, end in bounds], pa.binary()
                ),
            }
        )

    def _anchors(
        self, content: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window, position and hash of each anchor change from ``start``. Ties use the leftmost position."""
        anchor_length = max(self.min_length // 2, 8)
        hashes = sliding_8byte_view(
            content[start : start + _WINDOWS_PER_BATCH + self.min_length - 1]
        )[:-7]
        for step in _doubling_steps(8, anchor_length):
            hashes = splitmix64(hashes[:-step]) + hashes[step:]
        hashes = splitmix64(hashes)
        minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, self.min_length - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        anchor_changes = find_run_starts(minimizers)
        positions = (minimizers[anchor_changes] & (1 << _POSITION_BITS) - 1).astype(
            np.int64
        )
        return start + anchor_changes, start + positions, hashes[positions]


def _doubling_steps(length: int, target_length: int) -> Iterator[int]:
    """Yield the shifts that extend a span from ``length`` to ``target_length``, at most doubling it each time."""
    while length < target_length:
        yield min(length, target_length - length)
        length *= 2


def _find_repeated_passages(
    segments: DataFrame, min_length: int, bucket_windows: int
) -> DataFrame:
    """Return ``(digest, start, end)`` for each run of repeated windows. Segments are deduplicated before sorting."""
    segment_key = unhex(sha2("content", 256)).alias("segment")
    distinct_segments = checkpoint_and_release(
        segments.groupBy("anchor", "content").agg((count("*") > 1).alias("recurs"))
    )
    # Spark applies skew join optimization to the join below only if no aggregate shares its shuffle.
    repeats = checkpoint_and_release(
        _bucket_segments(distinct_segments, min_length, bucket_windows)
        .select("anchor", "part", segment_key, "content", "recurs", "windows")
        .mapInArrow(
            partial(_find_repeats, min_length, bucket_windows),
            "segment binary, first long, last long",
        )
        .groupBy("segment")
        .agg(collect_set(struct("first", "last")).alias("repeats"))
    )
    occurrences = (
        segments.select("digest", "start", segment_key)
        .join(repeats, "segment")
        .select("*", inline("repeats"))
    )
    start = col("start")
    return occurrences.select(
        "digest",
        (start + col("first")).alias("start"),
        (start + col("last") + min_length).alias("end"),
    )


def _bucket_segments(
    segments: DataFrame, min_length: int, bucket_windows: int
) -> DataFrame:
    """Partition and sort segments by bucket, ``(anchor, part)``, and add the ``windows`` that fall in that bucket.

    A skewed anchor, such as one inside a common line, is salted with a hash of the whole window.
    """
    n_windows = octet_length("content") - min_length + 1
    skewed_anchors = segments.groupBy("anchor").agg(
        ceil_div(F.sum(n_windows), bucket_windows).alias("n_parts")
    )
    skewed_anchors = broadcast_if_small(
        checkpoint(skewed_anchors.filter("n_parts > 1"))
    )

    def compute_salt(window: Column) -> Column:
        return pmod(
            xxhash64(substr("content", window + 1, lit(min_length))), col("n_parts")
        )

    all_windows = sequence(lit(0), n_windows - 1)
    is_unsalted = col("n_parts").isNull()
    salts = when(is_unsalted, array(lit(0))).otherwise(
        array_distinct(transform(all_windows, compute_salt))
    )
    windows = when(is_unsalted, all_windows).otherwise(
        F.filter(all_windows, lambda window: compute_salt(window) == col("part"))
    )
    salted = segments.join(skewed_anchors, "anchor", "left").withColumn(
        "part", explode(salts)
    )
    return (
        salted.repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .withColumn("windows", windows)
    )


def _find_repeats(
    min_length: int, bucket_windows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the first and last window of each run of repeated windows in each segment."""
    for segments in _rebatch_by_bucket(batches, bucket_windows):
        content, bounds = flatten_bytes(segments["content"])
        segment_indices = pc.list_parent_indices(segments["windows"]).to_numpy()
        window_starts = (
            bounds[segment_indices] + segments["windows"].flatten().to_numpy()
        )
        buckets = parent_indices(
            np.diff(_bucket_starts(segments), append=len(segments))
        )
        ranks = rank_suffixes(
            content, window_starts, buckets[segment_indices], min_length
        )

        is_repeated = np.zeros(len(content), bool)
        is_repeated[window_starts] = np.bincount(ranks)[ranks] > 1
        has_duplicate = segments["recurs"].to_numpy(zero_copy_only=False)
        is_repeated[
            concat_ranges(
                bounds[:-1][has_duplicate],
                np.diff(bounds)[has_duplicate] - min_length + 1,
            )
        ] = True
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        segment_indices = np.searchsorted(bounds, run_starts, side="right") - 1
        yield pa.record_batch(
            {
                "segment": segments["segment"].take(segment_indices),
                "first": run_starts - bounds[segment_indices],
                "last": run_ends - 1 - bounds[segment_indices],
            }
        )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], n_windows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``n_windows`` windows without splitting a bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bucket_starts = _bucket_starts(batch)
        window_offsets = sizes_to_offsets(
            pc.list_value_length(batch["windows"]).to_numpy()
        )[bucket_starts]
        splits = bucket_starts[find_run_starts(window_offsets // n_windows)].tolist()
        for start, end in pairwise(splits):
            yield batch.slice(start, end - start)
        pending = [batch.slice(splits[-1])]
    yield from pending


def _bucket_starts(segments: pa.RecordBatch) -> np.ndarray:
    return find_run_starts(segments["anchor"].to_numpy(), segments["part"].to_numpy())


def _merge_removed_spans(text_counts: DataFrame, passages: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent passages. A text with an exact duplicate is removed entirely."""
    duplicate_texts = text_counts.filter("count > 1").select(
        "digest", col("size").alias("copied_size")
    )
    passages_by_text = passages.groupBy("digest").agg(
        sort_array(collect_list(struct("start", "end"))).alias("passages")
    )
    # The passages are disjoint runs of windows, so sorting by start also sorts them by end.
    sorted_spans = col("passages")
    starts = F.filter(
        sorted_spans,
        lambda span, i: coalesce(span.start > get(sorted_spans, i - 1).end, lit(True)),
    ).start
    ends = F.filter(
        sorted_spans,
        lambda span, i: coalesce(span.end < get(sorted_spans, i + 1).start, lit(True)),
    ).end

    def make_span(start: Column, end: Column) -> Column:
        return struct(start.cast("long").alias("start"), end.alias("end"))

    full_span = when(
        col("copied_size").isNotNull(), array(make_span(lit(0), col("copied_size")))
    )
    removed_spans = coalesce(full_span, zip_with(starts, ends, make_span))
    return passages_by_text.join(duplicate_texts, "digest", "full").select(
        "digest", removed_spans.alias("removed")
    )


def _remove_spans(runs: Column, content: Column) -> Column:
    def extract_gap_before(index: Column) -> Column:
        start = coalesce(get(runs, index - 1).end, lit(0))
        end = coalesce(get(runs, index).start, octet_length(content))
        # Only strings can be concatenated in one pass, and neither the cast nor array_join validates the encoding.
        return substr(content, (start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    return array_join(
        transform(sequence(lit(0), size(runs)), extract_gap_before), ""
    ).cast("binary")
