"""Read and write token ids as flat binary files that a trainer can memory-map.

Each partition of the sorted corpus writes three little-endian files: ``.tokens``, its ids as unsigned 16- or
32-bit integers; ``.offsets``, the n + 1 unsigned 64-bit document offsets; and ``.doc_ids``, signed
64-bit. ``manifest.json`` lists the parts in order, each with its ``base``: the token count of all earlier parts.

Each task attempt writes under a unique name, and the manifest is written last and lists only the attempts
that Spark accepted. A lost executor or a failed job therefore never leaves readable but incorrect output.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from roadledger.llm.batches import binaries, slice_by_size, split_batches
from roadledger.llm.tokens import SharedTokenizer
from roadledger.sources import files

MANIFEST = "manifest.json"

_PART_SCHEMA = "name string, n_docs long, n_tokens long"
_IDS_PER_BATCH = 2 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> dict:
    """Encode every text, append ``end_id``, write the ids in ascending ``doc_id`` order and return the manifest.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Rows are not deduplicated.
    Rows with the same ``doc_id`` are ordered by a hash of their text, and null ids sort last. Empty input
    produces a manifest with no parts. Raises ``FileExistsError`` if the folder already contains a manifest.
    """
    spark = docs.sparkSession
    if files.is_file(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(folder)
    tokenizer = SharedTokenizer(spark, tokenizer_path, end_id)
    # The last key lets Spark spread heavily duplicated rows across partitions.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), spark_partition_id()]
    sorted_docs = docs.select(col("doc_id").cast("long"), "text").orderBy(*sort_keys)
    # Only one row per partition is collected to the driver.
    parts = sorted(
        sorted_docs.mapInArrow(
            partial(_write_part, tokenizer, files.full_uri(spark, folder)), _PART_SCHEMA
        ).collect()
    )
    base_offsets = accumulate((part.n_tokens for part in parts), initial=0)
    manifest = {
        "dtype": tokenizer.narrowest_dtype,
        "end_id": end_id,
        "parts": [
            {**part.asDict(), "base": base} for part, base in zip(parts, base_offsets)
        ],
    }
    files.create_text(spark, f"{folder}/{MANIFEST}", json.dumps(manifest, indent=1))
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""
    manifest = json.loads(files.read_text(spark, f"{folder}/{MANIFEST}"))
    parts = spark.createDataFrame(manifest["parts"], f"{_PART_SCHEMA}, base long")
    return parts.repartitionByRange(max(len(manifest["parts"]), 1), "name").mapInArrow(
        partial(_read_parts, files.full_uri(spark, folder), manifest["dtype"]),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_part(
    tokenizer: SharedTokenizer, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = split_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
    n_docs = n_tokens = 0
    with (
        fs.open_output_stream(f"{folder}/{name}.tokens") as tokens_file,
        fs.open_output_stream(f"{folder}/{name}.offsets") as offsets_file,
        fs.open_output_stream(f"{folder}/{name}.doc_ids") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            ids, counts = tokenizer.encode(batch["text"])
            tokens_file.write(ids.astype(tokenizer.narrowest_dtype))
            offsets_file.write((n_tokens + np.cumsum(counts)).astype("<u8"))
            # Null ids sort last, so any document past the end of this file has a null id.
            doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(counts), n_tokens + len(ids)
    yield pa.record_batch({"name": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]})


def _read_parts(
    uri: str, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    # Only locally mounted files can be memory-mapped; other filesystems fall back to regular reads.
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    bytes_per_token = np.dtype(dtype).itemsize
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{folder}/{part['name']}"
        with (
            open_file(f"{stem}.tokens") as tokens_file,
            open_file(f"{stem}.offsets") as offsets_file,
            open_file(f"{stem}.doc_ids") as doc_ids_file,
        ):
            offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
            if (
                len(offsets) != part["n_docs"] + 1
                or tokens_file.size() != part["n_tokens"] * bytes_per_token
            ):
                raise ValueError(
                    f"{stem} does not have the size that the manifest states"
                )
            counts = np.diff(offsets)
            for start, end in slice_by_size(counts, _IDS_PER_BATCH):
                ids = np.frombuffer(
                    tokens_file.read_buffer(
                        (offsets[end] - offsets[start]) * bytes_per_token
                    ),
                    dtype,
                )
                non_null_doc_ids = pa.array(
                    np.frombuffer(doc_ids_file.read(8 * (end - start)), "<i8")
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.concat_arrays(
                            [
                                non_null_doc_ids,
                                pa.nulls(
                                    end - start - len(non_null_doc_ids), pa.int64()
                                ),
                            ]
                        ),
                        "start": part["base"] + offsets[start:end],
                        "n_tokens": counts[start:end],
                        "ids": binaries(
                            ids.astype("<u4"), offsets[start : end + 1] - offsets[start]
                        ),
                    }
                )
