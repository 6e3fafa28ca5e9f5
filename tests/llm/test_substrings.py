"""Tests for suffix ranking against a naive sort and substring deduplication against brute-force window counts."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import substrings
from roadledger.llm.suffix_sort import rank_suffixes
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    replace_words,
    create_docs_df,
    generate_text,
    with_clashing_columns,
)

BYTE_FRAGMENTS = [
    b"\x00",
    b"\xff",
    b"\x80",
    b"a",
    b"b",
    b"a" * 40,
    b"ab" * 25,
    b"the same long stretch, time and time again",
]


def collect_dedup_results(spark, docs, *args, **kwargs):
    rows = substrings.remove_repeats(
        with_clashing_columns(create_docs_df(spark, docs)), *args, **kwargs
    ).collect()
    assert all(row.digest == "theirs" for row in rows)
    return [(row.doc_id, list(map(tuple, row.removed)), row.kept) for row in rows]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=5, max_size=40).map(b"".join),
    st.integers(8, 120),
    st.integers(1, 3),
)
def test_suffix_ranks_match_naive_sort(content, length, n_buckets):
    starts = np.arange(max(len(content) - length + 1, 0))
    keys = [(start % n_buckets, content[start : start + length]) for start in starts]
    sorted_keys = sorted(keys)
    ranks = rank_suffixes(
        np.frombuffer(content, np.uint8), starts, starts % n_buckets, length
    )
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


@pytest.mark.parametrize(
    ("min_length", "bucket_windows"), [(200, 100_000), (200, 500), (9, 300)]
)
def test_substring_dedup_matches_brute_force(
    spark, configure, min_length, bucket_windows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    passage = generate_text(80, seed=1)
    line = generate_text(16, seed=2)
    docs = [
        *(
            (
                seed,
                f"{generate_text(seed, seed)} {passage[seed:]} {generate_text(30, -seed)}",
            )
            for seed in range(10, 30)
        ),
        *(
            (seed, f"{generate_text(20, seed)}{line}{generate_text(20, seed + 500)}")
            for seed in range(100, 160)
        ),
        *(
            (seed, replace_words(generate_text(300, seed=3), 6, seed))
            for seed in range(200, 206)
        ),
        *((300 + i, generate_text(60, seed=4)) for i in range(3)),
        (310, generate_text(60, seed=4)[50:400]),
        (311, f"before {'ha ' * 3000}after"),
        (312, f"{generate_text(30, seed=5)} between {generate_text(30, seed=5)}"),
        (313, EDGE_CASE_DOCS[-1][1][-5000:-4000]),
        *EDGE_CASE_DOCS,
    ]
    actual = collect_dedup_results(
        spark, docs, min_length, block_bytes=40_000, bucket_windows=bucket_windows
    )
    assert_same_rows(actual, brute.remove_duplicate_substrings(docs, min_length))


def test_matches_require_min_length_within_one_doc_and_may_split_multibyte_chars(spark):
    docs = [
        (1, "<0123456789>"),
        (2, "(0123456789)"),
        (3, "012345678"),
        (4, "9"),
        (5, "abcdefghié"),
        (6, "abcdefghiè"),
    ]
    docs += [(7, "z" * 10), (8, "y" * 11), (9, "0123456789abcdefghié")]
    assert_same_rows(
        collect_dedup_results(spark, docs, 10),
        [
            (1, [(1, 11)], b"<>"),
            (2, [(1, 11)], b"()"),
            (3, [], b"012345678"),
            (4, [], b"9"),
            (5, [(0, 11)], b""),
            (6, [(0, 10)], b"\xa8"),
            (7, [], b"z" * 10),
            (8, [(0, 11)], b""),
            (9, [(0, 21)], b""),
        ],
    )


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, generate_text(100, seed=1))]])
def test_removes_nothing_without_duplicate_substrings(spark, docs):
    assert collect_dedup_results(spark, docs) == [
        (doc_id, [], (text or "").encode()) for doc_id, text in docs
    ]
