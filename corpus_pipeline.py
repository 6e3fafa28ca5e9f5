"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages read long
texts without truncation, accept rows with a null id, and return an empty table for empty input. Every stage except
the last preserves all input columns, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roadledger.llm import jaccard, mixing, packing, pii, quality
from roadledger.llm.spreading import repartition_for_parallelism
from roadledger.llm.tokens import SharedTokenizer, default_tokenizer_path
from roadledger.session import build_session, checkpoint, scratch_folder
from roadledger.sources.tables import get_table_path

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 1


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the prose quality policy, including null and empty texts.

    The filter depends only on the text, so duplicate rows are either all kept or all dropped.
    """
    quality_metrics = checkpoint(
        quality.build_ledger(repartition_for_parallelism(docs))
    )
    return quality.filter_by_policy(docs, quality_metrics, quality.PROSE_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null ids sort last, a hash of the text breaks ties, and duplicate rows are kept at most once. Null and empty
    texts never match another document, so they are kept.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its type label. No rows are dropped, and null or empty texts are unchanged."""
    return _refresh_char_counts(
        pii.redact_personal_data(repartition_for_parallelism(docs))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources by weight, using the corpus word count as the total budget.

    A document may appear up to three times, and may appear as excerpts in a source's final, partial epoch.
    Null is treated as its own source, duplicate rows count separately, and texts without words are never sampled.
    """
    return _refresh_char_counts(
        mixing.build_mixed_documents(
            docs, mixing.plan_mix(docs, mixing.repeating_weights(SOURCE_WEIGHTS))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of 2,048 token ids, using the smallest unsigned dtype that fits the vocabulary.

    All rows are packed, including duplicates. A null or empty text produces only the end token id.
    """
    tokenizer = SharedTokenizer(spark, default_tokenizer_path(), END_ID)
    token_chunks = packing.tokenize_into_pieces(
        repartition_for_parallelism(docs), tokenizer, dtype=tokenizer.narrowest_dtype
    )
    return packing.assemble_sequences(
        packing.pack_pieces(token_chunks),
        pad_id=END_ID,
        dtype=tokenizer.narrowest_dtype,
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to the shared scratch folder."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
