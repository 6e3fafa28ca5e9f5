"""Approximate frequency counts of text features, such as shingles, across the distinct texts of a corpus.

One row per feature would be many times larger than the corpus. Instead, distinct texts are hash-partitioned into
blocks of a few megabytes. Each block pre-aggregates its features, sends four bytes of each hash to the reducer
(``counter``) that owns it, and gets back a one-byte frequency level. A hot feature therefore costs its reducer
only one entry per block.

Features whose truncated hashes collide are counted together. Counts are therefore never underestimated, and a
feature reported as unique is guaranteed to be unique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from roadledger.llm.batches import (
    TEXT_BYTES_PER_BATCH,
    binaries,
    flatten_bytes,
    find_run_starts,
)
from roadledger.llm.columns import text_digest, text_or_empty
from roadledger.session import checkpoint_and_release

BLOCK_BYTES = TEXT_BYTES_PER_BATCH

_BLOCKS_PER_REDUCER = 3
_DIGEST_CACHE_SIZE = 200_000


class TextBlock(NamedTuple):
    """A block of n distinct texts, stored as concatenated UTF-8 bytes with n + 1 offsets."""

    number: int
    digests: pa.ChunkedArray
    content: np.ndarray
    bounds: np.ndarray


class BlockProcessor(Protocol):
    """Per-block callbacks that an operator runs before and after the global count."""

    schema: str

    def features(self, block: TextBlock) -> tuple[np.ndarray, Any]:
        """Return the block's 64-bit feature hashes and any position data that ``describe`` needs."""

    def describe(
        self, block: TextBlock, hashes: np.ndarray, positions: Any, levels: np.ndarray
    ) -> pa.Table:
        """Return rows matching ``schema``. A feature's level is ``ceil(2 * log2(count))``, so 0 means unique."""


def process_with_global_counts(
    docs: DataFrame,
    n_bytes: int,
    processor: BlockProcessor,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``processor`` to the distinct texts of ``docs`` (about ``n_bytes`` in total) and checkpoint the result."""
    n_blocks = max(math.ceil(n_bytes / block_bytes), 1)
    n_reducers = math.ceil(n_blocks / _BLOCKS_PER_REDUCER)
    blocks = (
        docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))
        .mapInArrow(_drop_recent_duplicates, "digest binary, text string")
        .withColumn("block", pmod(xxhash64("digest"), lit(n_blocks)))
        .groupBy("block")
    )
    count_requests = blocks.applyInArrow(
        lambda texts: _build_count_requests(processor, n_reducers, texts),
        "counter long, block long, keys binary, counts binary",
    )
    count_responses = count_requests.groupBy("counter").applyInArrow(
        _aggregate_counts, "counter long, block long, levels binary"
    )
    processed = blocks.cogroup(count_responses.groupBy("block")).applyInArrow(
        lambda texts, responses: _process_block(
            processor, n_reducers, texts, responses
        ),
        processor.schema,
    )
    return checkpoint_and_release(processed)


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop recently seen texts before the shuffle. ``_build_block`` removes any remaining duplicates."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _DIGEST_CACHE_SIZE:
            seen.clear()
        unseen = {
            digest: index
            for index, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(unseen)
        yield batch.take(pa.array(unseen.values(), pa.int64()))


def _build_block(texts: pa.Table) -> TextBlock:
    """Deduplicate and sort texts by digest so that the block does not depend on input row order."""
    index_by_digest = {
        digest: index for index, digest in enumerate(texts["digest"].to_pylist())
    }
    texts = texts.take([index_by_digest[digest] for digest in sorted(index_by_digest)])
    return TextBlock(
        texts["block"][0].as_py(), texts["digest"], *flatten_bytes(texts["text"])
    )


def _to_routing_keys(hashes: np.ndarray, n_reducers: int) -> np.ndarray:
    """Pack each hash's reducer id into the upper 32 bits and its key within that reducer into the lower 32."""
    return ((hashes >> 32) % n_reducers << 32) | (hashes & 0xFFFFFFFF)


def _build_count_requests(
    processor: BlockProcessor, n_reducers: int, texts: pa.Table
) -> pa.Table:
    block = _build_block(texts)
    hashes, _ = processor.features(block)
    keys, counts = np.unique(_to_routing_keys(hashes, n_reducers), return_counts=True)
    reducer_ids = (keys >> 32).astype(np.int64)
    run_starts = find_run_starts(reducer_ids)
    split_by_reducer = partial(binaries, bounds=np.append(run_starts, len(keys)))
    return pa.table(
        {
            "counter": reducer_ids[run_starts],
            "block": np.full(len(run_starts), block.number),
            "keys": split_by_reducer(keys.astype(np.uint32)),
            "counts": split_by_reducer(counts.astype(np.uint32)),
        }
    )


def _aggregate_counts(questions: pa.Table) -> pa.Table:
    (keys, offsets), (counts, _) = flatten_bytes(questions["keys"]), flatten_bytes(
        questions["counts"]
    )
    key_indices = pa.array(keys.view(np.uint32)).dictionary_encode().indices.to_numpy()
    levels = np.ceil(
        2 * np.log2(np.bincount(key_indices, counts.view(np.uint32)))
    ).astype(np.uint8)
    return questions.select(["counter", "block"]).append_column(
        "levels", binaries(levels[key_indices], offsets // 4)
    )


def _process_block(
    processor: BlockProcessor, n_reducers: int, texts: pa.Table, responses: pa.Table
) -> pa.Table:
    block = _build_block(texts)
    hashes, positions = processor.features(block)
    _, key_indices = np.unique(
        _to_routing_keys(hashes, n_reducers), return_inverse=True
    )
    levels, _ = flatten_bytes(responses.sort_by("counter")["levels"])
    return processor.describe(block, hashes, positions, levels[key_indices])
