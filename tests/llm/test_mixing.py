"""Tests for data mixing: hand-computed token targets and invariants of blocks, shards and epochs."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import pvariance

import pytest
from pyspark.sql.functions import col, lit

from roadledger.llm import mixing
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, with_clashing_columns

SCHEMA = "doc_id long, text string, source string"
# Sorted by code point with nulls last, these sources get weights 5, 2, 1 and 5.
N_DOCS = {"Z": 4, "a": 100, "é": 60, None: 36}
TARGETS = {"Z": 600.0, "a": 2666 + 2 / 3, "é": 1333 + 1 / 3, None: 5400.0}
SOURCES = list(Counter(N_DOCS).elements())
# Documents average 50 words, and each word encodes its document ID and position.
DOCS = [
    (
        doc_id,
        " ".join(f"{doc_id}:{position}" for position in range(17 + 66 * (doc_id % 2))),
        source,
    )
    for doc_id, source in enumerate(SOURCES)
]


def build_mix_plan(docs_df, **options):
    return mixing.plan_mix(
        docs_df,
        mixing.repeating_weights((5, 2, 1)),
        block_tokens=7,
        shard_blocks=20,
        **options,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(create_docs_df(spark, DOCS, SCHEMA))


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(mix):
    rows = mixing.count_sampled_tokens(mix).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(DOCS)))
    assert {row.source: row.target for row in rows} == pytest.approx(TARGETS)
    assert all(
        row.source_size == 50 * N_DOCS[row.source] and row.taken <= 3 * row.size
        for row in rows
    )
    for source, target in TARGETS.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target)
            < 1.5 * 7
        )


def test_slots_are_contiguous_and_blocks_do_not_repeat_within_an_epoch(mix):
    spans_by_slot = defaultdict(list)
    for span in mix.spans.orderBy("offset").collect():
        assert (
            span.offset
            == sum(
                previous.n_tokens for previous in spans_by_slot[span.shard, span.slot]
            )
            <= 7 - span.n_tokens
        )
        spans_by_slot[span.shard, span.slot].append(span)
    assert sorted(spans_by_slot) == [
        divmod(position, 20) for position in range(len(spans_by_slot))
    ]
    for source, n_docs in N_DOCS.items():
        blocks = [
            spans[0].block
            for _, spans in sorted(spans_by_slot.items())
            if spans[0].source == source
        ]
        n_blocks = -(-50 * n_docs // 7)
        epochs = [blocks[i : i + n_blocks] for i in range(0, len(blocks), n_blocks)]
        assert all(
            len(set(epoch)) == len(epoch) and epoch != sorted(epoch) for epoch in epochs
        )
        assert len(set(map(tuple, epochs))) == len(epochs)


def test_source_counts_per_shard_have_multinomial_variance(mix):
    slots = mix.spans.select("shard", "slot", "source").distinct().collect()
    counts = Counter(slot.shard for slot in slots if slot.source is None)
    assert pvariance(
        [counts[shard] for shard in range(len(slots) // 20)]
    ) == pytest.approx(20 * 0.54 * 0.46, rel=0.5)


def test_plan_depends_only_on_seed_and_documents(spark, mix):
    assert_same_rows(
        build_mix_plan(create_docs_df(spark, DOCS[::-1], SCHEMA).repartition(3)).spans,
        mix.spans,
    )
    assert set(
        build_mix_plan(create_docs_df(spark, DOCS, SCHEMA), seed=1).spans.collect()
    ) != set(mix.spans.collect())


def test_mixed_documents_contain_exactly_the_sampled_words(spark, mix):
    input_df = with_clashing_columns(create_docs_df(spark, DOCS, SCHEMA))
    mixed_df = mixing.build_mixed_documents(input_df, mix)
    rows = mixed_df.collect()
    spans = mix.spans.collect()
    expected = Counter(
        f"{span.doc_id}:{span.first_token + i}"
        for span in spans
        for i in range(span.n_tokens)
    )
    assert mixed_df.dtypes == input_df.dtypes
    assert Counter(word for row in rows for word in row.text.split()) == expected
    assert all(
        row.text in DOCS[row.doc_id][1] and row.epoch == "theirs" for row in rows
    )
    assert [row.text for row in rows if row.doc_id == 1] == [DOCS[1][1]] * 3


def test_mixed_blocks_contain_sampled_words_in_order(spark, mix):
    expected = defaultdict(list)
    for span in mix.spans.orderBy("offset").collect():
        positions = range(span.first_token, span.first_token + span.n_tokens)
        expected[span.shard, span.slot, span.source] += [
            f"{span.doc_id}:{position}" for position in positions
        ]
    blocks_df = mixing.build_mixed_blocks(
        with_clashing_columns(create_docs_df(spark, DOCS, SCHEMA)), mix
    )
    assert_same_rows(blocks_df, [(*slot, tokens) for slot, tokens in expected.items()])


def test_edge_case_rows_are_counted_and_unweighted_sources_are_not_sampled(spark):
    rows = [
        *((*doc, None) for doc in EDGE_CASE_DOCS),
        (1, "left out", "other"),
        (2, "", "void"),
    ]
    docs_df = with_clashing_columns(create_docs_df(spark, rows, SCHEMA))
    mix = mixing.plan_mix(
        docs_df, mixing.named_weights({None: 1, "void": 9}), share=10, max_epochs=2
    )
    expected = [
        (doc_id, len(brute.split_words(text)), 2 * len(brute.split_words(text)))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(
        mixing.count_sampled_tokens(mix).select("doc_id", "size", "taken"),
        [*expected, (1, 2, 0), (2, 0, 0)],
    )
    non_blank_docs = [doc for doc in EDGE_CASE_DOCS if brute.split_words(doc[1])]
    assert_same_rows(
        mixing.build_mixed_documents(docs_df, mix).select("doc_id", "text"),
        non_blank_docs * 2,
    )


def test_skewed_duplicates_are_split_and_plan_is_independent_of_partitioning(spark):
    docs_df = create_docs_df(
        spark, [*DOCS, *[(None, "always the same row", "a")] * 1500], SCHEMA
    )
    mix = build_mix_plan(docs_df)
    assert mix.crowded
    assert_same_rows(build_mix_plan(docs_df.repartition(5)).spans, mix.spans)
    ordered_docs = mix.documents.filter("source = 'a'").orderBy("start").collect()
    assert [row.start for row in ordered_docs] == [
        0,
        *(row.start + row.size for row in ordered_docs[:-1]),
    ]
    n_words = sum(
        len(row.text.split())
        for row in mixing.build_mixed_documents(docs_df, mix).collect()
    )
    assert n_words == sum(
        row.taken for row in mixing.count_sampled_tokens(mix).collect()
    )


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_handles_input_without_words(spark, docs):
    assert_same_rows(
        mixing.count_sampled_tokens(
            build_mix_plan(create_docs_df(spark, docs, SCHEMA))
        ),
        [(1, 0, 0, 0.0, 0, None)] * len(docs),
    )


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permute_index_is_a_bijection(spark, size):
    permuted_df = spark.range(size).select(
        mixing.permute_index(col("id"), lit(size), lit(3))
    )
    assert sorted(index for (index,) in permuted_df.collect()) == list(range(size))
