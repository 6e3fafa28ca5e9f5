"""Build word shingle sets for a block of texts, ordered globally by ascending frequency and then by hash."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from roadledger.llm.batches import (
    sizes_to_offsets,
    sliding_8byte_view,
    to_list_array,
    parent_indices,
    concat_ranges,
    find_run_starts,
    splitmix64,
)
from roadledger.llm.census import TextBlock

# A shingle's global rank packs its frequency level into the high bits, above this many bits of its hash.
HASH_BITS = 56
BITMAP_WORDS = 8

_LOWER_CASE = bytes(range(256)).lower()
# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)


class ShingleProcessor:
    """Represents each distinct text as a graph ``node`` with the ``size`` of its shingle set.

    ``shared`` holds the sorted ranks of shingles that also occur in other texts, since only those can overlap.
    It is empty if there are too few to reach the similarity threshold. Each rank flips one bit of ``bitmap``.
    """

    schema = (
        "digest binary, node long, size long, shared array<long>, bitmap array<long>"
    )

    def __init__(self, shingle_words: int, threshold: Fraction) -> None:
        self.shingle_words = shingle_words
        self.threshold = threshold

    def features(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text, and the text index of each hash."""
        word_hashes, n_words = _hash_words(block)
        word_offsets = sizes_to_offsets(n_words)
        n_shingles = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = concat_ranges(word_offsets[:-1], n_shingles)
        text_indices = parent_indices(n_shingles)
        words_left = word_offsets[1:][text_indices] - starts
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            hashes = hashes * _STRIDE + word_hashes.take(
                starts + offset, mode="clip"
            ) * (offset < words_left)
        hashes = _sort_within_groups(splitmix64(hashes), n_shingles)
        distinct = find_run_starts(text_indices, hashes)
        return hashes[distinct], text_indices[distinct]

    def describe(
        self,
        block: TextBlock,
        hashes: np.ndarray,
        text_indices: np.ndarray,
        levels: np.ndarray,
    ) -> pa.Table:
        """Build a table matching ``schema``, with one row per text in the block."""
        n_texts = len(block.digests)
        sizes = np.bincount(text_indices, minlength=n_texts)
        n_shared = np.bincount(text_indices[levels > 0], minlength=n_texts)
        n_shared[
            n_shared * self.threshold.denominator < sizes * self.threshold.numerator
        ] = 0
        shared_mask = (levels > 0) & (n_shared > 0)[text_indices]
        hashes = hashes[shared_mask]
        text_indices = text_indices[shared_mask]
        ranks = (
            levels[shared_mask].astype(np.uint64) << HASH_BITS
            | hashes >> (64 - HASH_BITS)
        ).astype(np.int64)
        bitmaps = np.zeros(n_texts * BITMAP_WORDS, np.int64)
        np.bitwise_xor.at(
            bitmaps,
            text_indices * BITMAP_WORDS + (ranks >> 6) % BITMAP_WORDS,
            1 << (ranks & 63),
        )
        return pa.table(
            {
                "digest": block.digests,
                "node": (block.number << 32) + np.arange(n_texts),
                "size": sizes,
                "shared": to_list_array(_sort_within_groups(ranks, n_shared), n_shared),
                "bitmap": to_list_array(bitmaps, np.full(n_texts, BITMAP_WORDS)),
            }
        )


def _hash_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ASCII-lowercased word in 8-byte chunks, and return the hashes and the word count per text."""
    content = np.frombuffer(block.content.tobytes().translate(_LOWER_CASE), np.uint8)
    in_word = np.concatenate(
        [[False], (content != 0x20) & (content - 0x09 > 0x0D - 0x09), [False]]
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[block.bounds] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])

    n_chunks = (ends - starts + 7) >> 3
    word_indices = parent_indices(n_chunks)
    chunk_starts = starts[word_indices] + 8 * concat_ranges(0, n_chunks)
    bytes_left = (ends[word_indices] - chunk_starts).astype(np.uint64)
    chunks = sliding_8byte_view(content)[chunk_starts] << (
        64 - 8 * np.minimum(bytes_left, 8)
    )
    hashes = np.add.reduceat(
        splitmix64(chunks + bytes_left * _STRIDE), sizes_to_offsets(n_chunks)[:-1]
    )
    return splitmix64(hashes), np.diff(np.searchsorted(starts, block.bounds))


def _sort_within_groups(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    for start, end in pairwise(sizes_to_offsets(sizes[sizes > 0]).tolist()):
        values[start:end].sort()
    return values
