"""Tests for sequence packing: the plan against piece-by-piece bin packing, and a token round trip."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import packing
from roadledger.llm.tokens import SharedTokenizer, default_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_text,
    with_clashing_columns,
)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_plan_matches_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 32:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)

    patterns = packing.plan_patterns(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.used == sum(
            length * copies for length, copies in pattern.content
        )
        packed_counts.update(
            {length: copies * pattern.count for length, copies in pattern.content}
        )
    assert packed_counts == Counter(histogram) and len(patterns) <= 2 * len(histogram)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_lengths)


def test_plan_size_does_not_grow_with_corpus_size():
    patterns = packing.plan_patterns(
        {length: 10**12 // length for length in range(1, 2049)}, 2048
    )
    assert len(patterns) <= 2 * 2048
    assert sum(
        pattern.used * pattern.count for pattern in patterns
    ) > 0.99 * 2048 * sum(p.count for p in patterns)


def test_sequences_contain_every_token_exactly_once(spark):
    docs = [
        *((seed, generate_text(seed % 90, seed)) for seed in range(300)),
        *EDGE_CASE_DOCS,
    ]
    tokenizer = SharedTokenizer(spark, default_tokenizer_path(), end_id=1)
    pieces_df = packing.tokenize_into_pieces(
        with_clashing_columns(create_docs_df(spark, docs)), tokenizer, 128, "<u2"
    )
    sequences = packing.assemble_sequences(
        packing.pack_pieces(pieces_df, 128), 777, 128, "<u2"
    ).collect()

    actual = []
    for sequence in sequences:
        token_ids, offset = np.frombuffer(sequence.ids, "<u2").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            actual.append(
                (piece.doc_id, piece.start, token_ids[offset : offset + piece.length])
            )
            offset += piece.length
        assert offset == sequence.n_tokens and token_ids[offset:] == [777] * (
            128 - offset
        )
    encoded = [(doc_id, brute.encode_text(text, 1)) for doc_id, text in docs]
    expected = [
        (doc_id, start, token_ids[start : start + 128])
        for doc_id, token_ids in encoded
        for start in range(0, len(token_ids), 128)
    ]
    assert_same_rows(actual, expected)
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(sequence.n_tokens for sequence in sequences) > 0.99 * 128 * len(
        sequences
    )


@pytest.mark.parametrize(
    "identity", ["id", "IF(id % 3 = 0, NULL, id) AS id"], ids=["different", "all equal"]
)
def test_skewed_lengths_pack_densely_regardless_of_partitioning(spark, identity):
    length_expr = "IF(id % 3 = 0, 10, 1 + id % 50) AS length"
    pieces_df = spark.range(6000).selectExpr(
        identity, length_expr, "'theirs' AS rank", "0 AS offset"
    )
    packed = packing.pack_pieces(pieces_df, 100).collect()
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.rank == "theirs"
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        len(packed) == 6000
        and max(sequence_lengths.values()) == 100
        and sum(sequence_lengths.values()) > 99 * len(sequence_lengths)
    )
    assert_same_rows(packing.pack_pieces(pieces_df.repartition(5), 100), packed)


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 100"):
        packing.pack_pieces(create_docs_df(spark, [(length,)], "length long"), 100)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = packing.tokenize_into_pieces(
        create_docs_df(spark, []),
        SharedTokenizer(spark, default_tokenizer_path(), end_id=1),
    )
    assert packing.assemble_sequences(packing.pack_pieces(pieces_df), 0).collect() == []
