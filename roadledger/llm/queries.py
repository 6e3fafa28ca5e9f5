"""Queries that run each operator on a full table and summarise its output as counts and digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from roadledger.llm import (
    embeddings,
    jaccard,
    mixing,
    packing,
    pii,
    quality,
    secret_scan,
    sharding,
    substrings,
    token_files,
)
from roadledger.llm.columns import text_or_empty
from roadledger.llm.spreading import repartition_for_parallelism
from roadledger.llm.tokens import SharedTokenizer, default_tokenizer_path
from roadledger.session import checkpoint, scratch_folder
from roadledger.sources.store import Store
from roadledger.sources.tables import get_table_path


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """Read the documents table from the ``tables`` directory, repartitioning it if needed."""
    return repartition_for_parallelism(
        spark.read.parquet(get_table_path(tables, "documents"))
    )


def near_duplicate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their three-word shingles (threshold 0.9)."""
    return jaccard.find_near_duplicate_groups(
        documents(spark, tables), shingle_words=3, threshold=0.9
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and results under the base and prose policies."""
    ledger = checkpoint(quality.build_ledger(documents(spark, tables)))
    return quality.apply_policy(ledger, quality.PROSE_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset and token id checksum."""
    output_dir = scratch_folder(spark, "token-files")
    token_files.write_token_files(
        documents(spark, tables), output_dir, default_tokenizer_path(), end_id=2
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's match count and group, matching same-label vectors with cosine similarity >= 0.93."""
    return embeddings.find_near_duplicate_vectors(
        spark.read.parquet(get_table_path(tables, "embeddings")), threshold=0.93
    )


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the PII spans in each document, with counts for the four base kinds."""
    return _build_span_report(
        pii.find_personal_data(documents(spark, tables)), col("spans"), pii.BASE_KINDS
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's bytes in duplicate substrings of at least 200 bytes, and a digest of the remainder."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return substrings.remove_repeats(
        documents(spark, tables).select("doc_id", "text"), min_length=200
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document a slot in one of 16 size-balanced shards. Shards cannot be added incrementally."""
    return sharding.assign_shards(documents(spark, tables), n_shards=16).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scan with an empty ledger and report each document's secret spans, with counts for the three base kinds."""
    ledger = Store(spark, scratch_folder(spark, "secret-ledger"))
    scanned = secret_scan.scan_history(
        documents(spark, tables).select("doc_id", "text"), ledger
    )
    return _build_span_report(
        scanned, col("findings"), [rule.kind for rule in secret_scan.BASE_RULES]
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.tokenize_into_pieces(
        documents(spark, tables),
        SharedTokenizer(spark, default_tokenizer_path(), end_id=1),
    )
    with_checksums = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(with_checksums)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 5, 2 and 1."""
    return mixing.count_sampled_tokens(
        mixing.plan_mix(documents(spark, tables), mixing.repeating_weights((5, 2, 1)))
    )


def _build_span_report(
    df: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(selected: Column) -> Column:
        return array_join(
            transform(
                selected, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
