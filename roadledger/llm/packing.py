"""Pack documents into fixed-length sequences using shortest-pack-first histogram packing.

Packing is planned on a length histogram, whose size is bounded by the sequence length regardless of corpus size.
The plan is a list of patterns with counts. Each piece is then ranked among pieces of the same length, and its rank
determines its pattern and position (Krell et al., "Efficient Sequence Packing", 2021).
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
    row_number,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from roadledger.llm.batches import (
    binaries,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches,
)
from roadledger.llm.columns import wrap_rows, floor_div, long_array, unwrap_rows
from roadledger.llm.spreading import MIN_BUCKET_ROWS, assign_buckets
from roadledger.llm.tokens import SharedTokenizer
from roadledger.session import checkpoint

SEQUENCE_LENGTH = 2048

# Maximum number of buckets used to rank the pieces of a frequent length.
_MAX_BUCKETS = 1 << 16


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences. ``content`` holds ``(length, copies)`` pairs totaling ``used`` tokens."""

    used: int
    content: tuple[tuple[int, int], ...]
    count: int


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    dtype: str = "<u4",
) -> DataFrame:
    """Tokenize each text and split it into full-length pieces and a remainder, without a shuffle.

    A piece has ``doc_id``, its ``start`` in the document, ``length``, ``doc_tokens``, and its ``ids`` as bytes of
    ``dtype``. A null or empty text produces one piece containing only the end token. Every row is tokenized,
    including duplicates and rows with null ids. Empty input produces no pieces.
    """
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        partial(_tokenize_and_split, tokenizer, sequence_length, dtype),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id``, consecutive from 0, and its ``offset`` in that sequence.

    Each ``length`` must be between 1 and ``sequence_length``; any other value, including null, raises ``ValueError``.
    Pieces of equal length are ranked by a hash of their columns, so the result is independent of partitioning.
    Duplicate pieces get separate positions. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    others are preserved. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_hash = xxhash64(
        *(
            col("row")[name]
            for name, data_type in pieces.dtypes
            if "map<" not in data_type
        )
    )
    numbered = wrap_rows(
        pieces, length=col("length").cast("long"), serial=monotonically_increasing_id()
    )
    rows = checkpoint(numbered.withColumn("draw", row_hash))
    valid_length = when(col("length").between(1, sequence_length), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every length must lie between 1 and {sequence_length}")

    # Safe to broadcast: for sequence length L, there are at most 2 L patterns with at most sqrt(2 L) lengths each.
    placements = broadcast(
        pieces.sparkSession.createDataFrame(
            _build_placement_table(plan_patterns(histogram, sequence_length))
        )
    )
    assigned = (
        _rank_within_length(rows, histogram)
        .join(placements, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    relative_rank = col("rank") - col("first_rank")
    return unwrap_rows(
        assigned,
        sequence_id=col("first_sequence") + floor_div(relative_rank, col("copies")),
        offset=col("first_offset") + relative_rank % col("copies") * col("length"),
    )


def assemble_sequences(
    packed: DataFrame,
    pad_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    dtype: str = "<u4",
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, its ordered ``pieces``, and its ``ids`` padded to full length."""
    piece_columns = ("doc_id", "start", "length", "offset")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(
            collect_list(struct("offset", struct(*piece_columns).alias("piece"), "ids"))
        ).alias("parts"),
    )
    pad_hex = lit(np.array(pad_id, dtype).tobytes().hex())
    padding = repeat(pad_hex, (sequence_length - col("n_tokens")).cast("int"))
    ids = concat(
        aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)), unhex(padding)
    )
    return sequences.select(
        "sequence_id", "n_tokens", col("parts.piece").alias("pieces"), ids.alias("ids")
    )


def plan_patterns(
    histogram: Mapping[int, int], sequence_length: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs, opening new packs only when none has room.

    Identical packs are extended together. A new pack takes as many pieces of the current length as fit, since
    no other pack has room for them.
    """
    packs: list[PackingPattern] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and packs and packs[0].used + length <= sequence_length:
            shortest = heapq.heappop(packs)
            n_extended = min(shortest.count, remaining)
            remaining -= n_extended
            *prefix, (last_length, copies) = shortest.content
            content = (
                (*prefix, (last_length, copies + 1))
                if last_length == length
                else (*shortest.content, (length, 1))
            )
            heapq.heappush(
                packs, PackingPattern(shortest.used + length, content, n_extended)
            )
            if n_extended < shortest.count:
                heapq.heappush(
                    packs, shortest._replace(count=shortest.count - n_extended)
                )
        max_copies = sequence_length // length
        for copies, count in (
            (max_copies, remaining // max_copies),
            (remaining % max_copies, 1),
        ):
            if copies and count:
                heapq.heappush(
                    packs, PackingPattern(copies * length, ((length, copies),), count)
                )
    return sorted(packs, reverse=True)


def _tokenize_and_split(
    tokenizer: SharedTokenizer,
    sequence_length: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        ids, token_counts = tokenizer.encode(batch["text"])
        n_pieces = -(-token_counts // sequence_length)
        doc_indices = parent_indices(n_pieces)
        starts = concat_ranges(0, n_pieces) * sequence_length
        lengths = np.minimum(token_counts[doc_indices] - starts, sequence_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": binaries(ids.astype(dtype), sizes_to_offsets(lengths)),
            }
        )


def _build_placement_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table with the rank range, first sequence and first offset for each length in each pattern."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.content:
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.count
            rows.append(
                (length, first_rank, next_rank[length], copies, first_sequence, offset)
            )
            offset += copies * length
        first_sequence += pattern.count
    names = [
        "length",
        "first_rank",
        "end_rank",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names)


def _rank_within_length(rows: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length. For a frequent length, only bucket counts go to a single task."""
    counts = long_array(
        histogram.get(length, 0) for length in range(max(histogram, default=0) + 1)
    )
    n_pieces = counts[col("length").cast("int")]
    n_buckets = least(floor_div(n_pieces, MIN_BUCKET_ROWS) + 1, lit(_MAX_BUCKETS))
    bucketed, _ = assign_buckets(rows, "length", n_pieces, n_buckets)
    running_window = (
        Window.partitionBy("length")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_sizes = bucketed.groupBy("length", "bucket").count()
    bucket_offsets = bucket_sizes.select(
        "length",
        "bucket",
        (F.sum("count").over(running_window) - col("count")).alias("earlier"),
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "bucket").orderBy("draw")) - 1
    )
    ranked = bucketed.withColumn("place", rank_in_bucket).join(
        bucket_offsets, ["length", "bucket"]
    )
    return ranked.select("row", "length", (col("earlier") + col("place")).alias("rank"))
