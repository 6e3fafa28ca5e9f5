"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import chain

import pytest

from roadledger.llm import jaccard
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    replace_words,
    create_docs_df,
    generate_text,
    with_clashing_columns,
)


def make_near_duplicate_docs() -> list[tuple[int, str]]:
    """Build near-duplicates above and below each threshold, a chain of cumulative edits, and texts with very few words."""
    texts = [
        replace_words(generate_text(60 + 40 * cluster, cluster), variant % 6, variant)
        for cluster in range(6)
        for variant in range(25)
    ]
    edited_text = generate_text(200, seed=99)
    for step in range(30):
        texts.append(edited_text := replace_words(edited_text, 2, step))
    texts += [generate_text(40, seed, vocabulary=3) for seed in range(40)]
    texts += ["Two Words", "two\twords", "two words more", "ÉA", "éa", "Éa"]
    return [(1000 + 7 * i % len(texts), text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("shingle_words", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")]
)
def test_groups_match_brute_force(spark, shingle_words, threshold):
    docs = [
        *make_near_duplicate_docs(),
        *EDGE_CASE_DOCS,
        (905, replace_words(EDGE_CASE_DOCS[-1][1], 300, seed=1)),
    ]
    groups_df = jaccard.find_near_duplicate_groups(
        with_clashing_columns(create_docs_df(spark, docs)),
        shingle_words,
        float(threshold),
        block_bytes=50_000,
        tile_rows=8,
    )
    assert_same_rows(
        groups_df, brute.cluster_by_jaccard(docs, shingle_words, threshold)
    )


@pytest.mark.parametrize(("shingle_words", "threshold"), [(5, "0.8"), (1, "0.5")])
def test_join_emits_each_pair_once_and_counts_exact_duplicates_without_pairing(
    spark, shingle_words, threshold
):
    docs = [
        *make_near_duplicate_docs(),
        *EDGE_CASE_DOCS,
        (None, f"{make_near_duplicate_docs()[0][1]} more"),
    ]
    input_df = with_clashing_columns(create_docs_df(spark, docs))
    join = jaccard.jaccard_join(
        input_df, shingle_words, float(threshold), block_bytes=50_000, tile_rows=8
    )

    docs_by_digest = {}
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        digest = hashlib.sha256((text or "").encode()).digest()
        docs_by_digest.setdefault(
            digest, (doc_id, digest, brute.build_shingles(text, shingle_words))
        )
    ids, digests, shingle_sets = zip(*docs_by_digest.values())
    expected = [
        (
            ids[a],
            ids[b],
            digests[a],
            digests[b],
            overlap,
            overlap / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in brute.find_jaccard_pairs(shingle_sets, threshold)
        for overlap in [len(shingle_sets[a] & shingle_sets[b])]
    ]
    assert len(expected) > 300
    assert_same_rows(join.pairs, expected)

    edges = brute.find_jaccard_pairs(
        [brute.build_shingles(text, shingle_words) for _, text in docs], threshold
    )
    n_links = Counter(chain.from_iterable(edges))
    assert_same_rows(
        jaccard.count_links(join),
        [(doc_id, n_links[i]) for i, (doc_id, _) in enumerate(docs)],
    )


def test_threshold_is_an_inclusive_lower_bound(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    docs = [
        (1, make_text("a", 12)),
        (2, make_text("a", 11)),
        (3, make_text("b", 11)),
        (4, make_text("b", 10)),
    ]
    groups_df = jaccard.find_near_duplicate_groups(
        create_docs_df(spark, docs), 3, 0.9, n_fragments=3
    )
    assert_same_rows(groups_df, [(1, 10, 1), (2, 9, 1), (3, 9, 3), (4, 8, 4)])


@pytest.fixture
def counted(monkeypatch) -> list[int]:
    """Record the number of candidate pairs whose overlap is computed at each step."""
    pair_counts, original_linked = [], jaccard._linked
    monkeypatch.setattr(
        jaccard,
        "_linked",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_linked(pairs_df, *args),
    )
    return pair_counts


def test_large_cluster_around_threshold_matches_brute_force_with_few_comparisons_per_doc(
    spark, counted
):
    base = generate_text(200, seed=6)
    # The fixed prefix and suffix make every edit change three shingles, so no leader matches all other documents.
    texts = (
        replace_words(base, 1 + i % 5, i).replace("edit", f"{i}edit")
        for i in range(900)
    )
    docs = [(i, f"it begins {text} it ends") for i, text in enumerate(texts)]
    groups_df = jaccard.find_near_duplicate_groups(
        create_docs_df(spark, docs), 3, 0.9, tile_rows=128
    )
    assert_same_rows(groups_df, brute.cluster_by_jaccard(docs, 3, "0.9"))
    assert len(counted) > 2 and sum(counted) < 3 * len(docs)


def test_large_near_duplicate_group_needs_one_comparison_per_distinct_text(
    spark, counted
):
    base = generate_text(150, seed=5)
    docs = [(i, f"{base} tail{i % 1000}") for i in range(3000)]
    assert {
        row.component_id
        for row in jaccard.find_near_duplicate_groups(
            create_docs_df(spark, docs)
        ).collect()
    } == {0}
    assert sum(counted) == 999


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    base = generate_text(200, seed=1)
    other = generate_text(200, seed=2)
    docs = [
        (None, base),
        (5, base),
        (3, replace_words(base, 1, 0)),
        (8, other),
        (8, other),
        (9, ""),
        (10, ""),
        (11, None),
    ]
    input_df = with_clashing_columns(create_docs_df(spark, docs))
    deduplicated_df = jaccard.drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "key"),
        [(*docs[i], "theirs") for i in (2, 3, 5, 6, 7)],
    )


def test_dedup_with_few_duplicates_does_not_shuffle_text(spark):
    base = generate_text(200, seed=1)
    docs = [
        (3, base),
        (9, None),
        (9, generate_text(200, seed=2)),
        (5, base),
        (5, base),
        (None, replace_words(base, 1, 0)),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(create_docs_df(spark, docs))
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert_same_rows(deduplicated_df, docs[:3])


@pytest.mark.parametrize("docs", [[], [(1, None), (2, " ")]])
def test_handles_input_without_words(spark, docs):
    assert_same_rows(
        jaccard.find_near_duplicate_groups(create_docs_df(spark, docs)),
        [(doc_id, 0, doc_id) for doc_id, _ in docs],
    )
    join = jaccard.jaccard_join(create_docs_df(spark, docs))
    assert join.pairs.collect() == []
    assert_same_rows(jaccard.count_links(join), [(doc_id, 0) for doc_id, _ in docs])
