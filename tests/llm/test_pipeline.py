"""Tests for every stage of the corpus pipeline, using synthetic documents with known defects."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    replace_words,
    create_docs_df,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCS = [(doc_id, generate_text(300, doc_id)) for doc_id in range(60)]
# The spam text and email address are synthetic.
DIRTY_DOCS = [
    (100, CLEAN_DOCS[0][1]),
    (101, replace_words(CLEAN_DOCS[1][1], 2, seed=0)),
    (102, "buy now " * 100),
    (103, generate_text(100, 103).replace(" ", " | ")),
    (104, f"{generate_text(100, 104)} someone@example.org"),
    (None, generate_text(100, 105)),
]


def documents(spark, docs):
    rows = [
        (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in docs
    ]
    return create_docs_df(spark, rows, SCHEMA)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs_df = input_df = with_clashing_columns(
        documents(spark, [*CLEAN_DOCS, *DIRTY_DOCS, *EDGE_CASE_DOCS])
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, packed = results

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(60), 100, 101, 104, None, 904]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(60), 104, None, 904]
    )
    texts = {row.doc_id: row.text for row in redacted}
    assert texts == {
        row.doc_id: row.text.replace("someone@example.org", "[EMAIL]")
        for row in deduplicated
    }
    assert all(
        row.text in texts[row.doc_id] and row.n_chars == len(row.text)
        for row in [*redacted, *mixed]
    )

    n_words = sum(len(text.split()) for text in texts.values())
    for source, weight in {"a": 5, "b": 2, None: 1}.items():
        assert (
            abs(
                sum(len(row.text.split()) for row in mixed if row.source == source)
                - n_words * weight / 8
            )
            < 192
        )

    token_ids = np.concatenate(
        [np.frombuffer(row.ids, "<u2")[: row.n_tokens] for row in packed]
    )
    assert Counter(token_ids.tolist()) == Counter(
        token_id for row in mixed for token_id in brute.encode_text(row.text, 1)
    )
    assert {len(row.ids) for row in packed} == {2 * 2048}


@pytest.fixture
def on_odd_rows(spark, tmp_path, unbroadcast):
    """Run one stage directly on the edge-case rows, since the quality filter would drop most of them upstream."""

    def run_stage(stage):
        input_df = with_clashing_columns(
            documents(spark, EDGE_CASE_DOCS).withColumn(
                "n_chars", lit(None).cast("long")
            )
        )
        stage(spark, input_df, str(tmp_path)).write.parquet(str(tmp_path / "result"))
        result_df = spark.read.parquet(str(tmp_path / "result"))
        assert (
            stage is corpus_pipeline.pack_sequences
            or result_df.dtypes == input_df.dtypes
        )
        return result_df

    return run_stage


def test_quality_filter_keeps_only_long_edge_case_doc(on_odd_rows):
    assert_same_rows(
        on_odd_rows(corpus_pipeline.filter_by_quality).select("doc_id", "text"),
        EDGE_CASE_DOCS[-1:],
    )


def test_dedup_drops_only_repeated_edge_case_doc(on_odd_rows):
    assert_same_rows(
        on_odd_rows(corpus_pipeline.drop_near_duplicates).select("doc_id", "text"),
        set(EDGE_CASE_DOCS),
    )


def test_redaction_preserves_edge_case_docs_and_recomputes_n_chars(on_odd_rows):
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(
        on_odd_rows(corpus_pipeline.redact_personal_data).select(
            "doc_id", "text", "n_chars"
        ),
        expected,
    )


def test_mixing_drops_docs_without_words_and_upsamples_small_sources(on_odd_rows):
    rows = on_odd_rows(corpus_pipeline.mix_sources).collect()
    assert all(brute.split_words(row.text) for row in rows)
    n_words = sum(len(brute.split_words(text)) for _, text in EDGE_CASE_DOCS)
    assert abs(sum(len(brute.split_words(row.text)) for row in rows) - n_words) < 192
    assert Counter(row.text for row in rows if row.doc_id == 903) == {
        "one": 6,
        "another text, same id": 3,
    }


def test_packing_edge_case_docs_preserves_all_tokens(on_odd_rows):
    token_counts = Counter()
    for row in on_odd_rows(corpus_pipeline.pack_sequences).collect():
        token_ids = np.frombuffer(row.ids, "<u2").tolist()
        token_counts.update(
            (piece.doc_id, token_id)
            for piece in row.pieces
            for token_id in token_ids[piece.offset :][: piece.length]
        )
    assert token_counts == Counter(
        (doc_id, token_id)
        for doc_id, text in EDGE_CASE_DOCS
        for token_id in brute.encode_text(text, 1)
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
