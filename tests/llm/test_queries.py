"""Tests for the full-table queries on the sample data."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from roadledger.llm import queries, sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import brute
from tests.llm.test_embeddings import brute_force_dedup


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def docs(tables):
    return sorted(
        zip(
            *pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def test_near_duplicate_texts(spark, tables, docs):
    clusters_df = queries.near_duplicate_texts(spark, tables)
    assert_same_rows(clusters_df, brute.cluster_by_jaccard(docs, 3, "0.9"))
    assert_matches_sql(clusters_df, tables, sql.NEAR_DUPLICATE_TEXTS_SQL)


def test_quality_verdicts_match_labels(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, str(data_dir / "sf0.01"))
    rows = verdicts_df.join(
        spark.read.parquet(str(data_dir / "sf0.01" / "labels.parquet")), "doc_id"
    ).collect()
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    label_matches = [
        row.kept == bool(row.quality) for row in rows if not row.base_failed
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)
    assert_matches_sql(verdicts_df, data_dir / "sf0.01", sql.QUALITY_VERDICTS_SQL)


def test_token_file_round_trip(spark, tables, docs):
    encoded = [brute.encode_text(text, 2) for _, text in docs]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc[0], start, len(ids), brute.checksum(ids))
        for doc, start, ids in zip(docs, starts, encoded)
    ]
    assert_same_rows(queries.token_file_round_trip(spark, tables), expected)


def test_near_duplicate_embeddings(spark, tables):
    rows = (
        spark.read.parquet(f"{tables}/embeddings.parquet")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    clusters_df = queries.near_duplicate_embeddings(spark, tables)
    assert_same_rows(clusters_df, brute_force_dedup(rows, 0.93))
    assert_matches_sql(clusters_df, tables, sql.NEAR_DUPLICATE_EMBEDDINGS_SQL)


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (queries.personal_data_report, brute.PII_RULES),
        (queries.secret_report, brute.SECRET_RULES),
    ],
)
def test_span_reports(spark, tables, docs, query, kinds):
    report_df = query(spark, tables)
    assert report_df.columns == [
        "doc_id",
        *(f"n_{kind}" for kind in kinds),
        "base_sha256",
        "spans",
    ]
    assert_same_rows(
        report_df.drop("spans"), [brute.build_span_report(doc, kinds) for doc in docs]
    )


def test_repeated_passages(spark, tables, docs):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, removed_spans, kept_bytes) in zip(
            docs, brute.remove_duplicate_substrings(docs, 200)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, tables), expected)


def test_balanced_shards(spark, tables, docs):
    rows = queries.balanced_shards(spark, tables).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(16))


def test_packed_pieces(spark, tables, docs):
    encoded = {doc_id: brute.encode_text(text, 1) for doc_id, text in docs}
    packed_lengths = Counter()
    for piece in queries.packed_pieces(spark, tables).collect():
        ids = encoded[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            brute.checksum(ids[piece.start :][: piece.length]),
            len(ids),
        )
        packed_lengths[piece.doc_id] += piece.length
    assert packed_lengths == {doc_id: len(ids) for doc_id, ids in encoded.items()}


def test_source_mix(spark, tables, docs):
    rows = queries.source_mix(spark, tables).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, len(brute.split_words(text))) for doc_id, text in docs],
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target) < 192
        )
