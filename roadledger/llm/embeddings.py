"""Near-duplicate detection for embeddings, using binary codes to select candidates for exact cosine similarity.

Each distinct vector is stored as a code with its correction factor. Sampled code bits form its bucket keys in
several locality-sensitive hashing (LSH) tables, so it is compared with one or two thousand others per table
regardless of dataset size. Only codes are shuffled at this stage. Each bucket is processed in bounded-size tiles,
which estimate pairwise similarities and keep the vectors whose confidence bound reaches the threshold. Only those
vectors are joined back to their embeddings to verify the candidate pairs exactly. A tile returns one row per
vector, never one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from roadledger.llm.batches import binaries, flatten_bytes, to_list_array
from roadledger.llm.binary_codes import (
    EncodedVectors,
    Quantizer,
    sample_bit_positions,
    required_table_count,
)
from roadledger.llm.columns import composite_digest
from roadledger.llm.tiles import TILE_COLUMNS, assign_self_join_tiles
from roadledger.operators.components import min_reachable_nodes, with_component
from roadledger.operators.hints import broadcast_if_small
from roadledger.operators.keys import with_group_totals
from roadledger.session import checkpoint, checkpoint_and_release

THRESHOLD = 0.93
MISS_RATE = 0.001
# At six standard deviations, an estimate violates its error bound with probability below 2e-8.
DEVIATIONS = 6.0
BUCKET_ROWS = 2048

_VALUES_PER_BATCH = 1 << 19
_BUCKET_COLUMNS = ("space", "table", "key")
_ENCODED_SCHEMA = "space long, dimension int, key_bits int, node long, code binary, factor float, sketch binary, step float"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Compute ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id``, ``embedding`` and ``label``.

    Two rows are linked if their labels match and their double-precision cosine similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and the row with that id is
    marked ``kept``. Pairs below the threshold are never linked. At any dataset size, a pair exactly at the
    threshold is missed with probability at most ``miss_rate``, and more similar pairs far less often.

    A row has no links if its label is null, or its vector is null, empty, all zeros or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows count as separate
    vectors, null ids are ignored when choosing ``component_id``, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    # groupBy treats -0.0 and 0.0 as equal. Adding zero normalizes -0.0 so that the digest does too.
    canonical_embedding = transform("embedding", lambda x: x + lit(0).cast("float"))
    digest = when(
        _is_valid_vector(), composite_digest("label", canonical_embedding)
    ).alias("digest")
    distinct_vectors = checkpoint_and_release(
        vectors.filter(_is_valid_vector())
        .groupBy("label", "embedding")
        .agg(count("*").alias("copies"))
        .select(
            "*",
            digest,
            monotonically_increasing_id().alias("node"),
            size("embedding").alias("dimension"),
        )
    )
    search = _SimilaritySearch(threshold, miss_rate, seed)
    candidates = _select_candidates(
        _build_index(distinct_vectors, search, bucket_rows), search, bucket_rows
    )
    linked = checkpoint_and_release(
        candidates.join(distinct_vectors.select("node", "copies", "embedding"), "node")
        .groupBy(*_BUCKET_COLUMNS, *TILE_COLUMNS)
        .applyInArrow(
            lambda tile: search.link(tile), "node long, n_links long, leader long"
        )
    )

    link_counts = linked.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = distinct_vectors.select("digest", "node", "copies").join(
        link_counts, "node", "left"
    )
    nodes = with_component(nodes, col("node"), linked.select("node", "leader"))
    vector_nodes = vectors.select(col("vec_id").cast("long"), digest).join(
        nodes, "digest", "left"
    )
    n_links = zeroifnull("n_links") + zeroifnull(col("copies") - 1)
    vector_components = checkpoint(
        vector_nodes.select("vec_id", "component", n_links.alias("n_links"))
    )
    with_min_id = with_group_totals(
        vector_components, ["component"], first_id=F.min("vec_id")
    )
    component_id = when(col("component").isNull(), col("vec_id")).otherwise(
        col("first_id")
    )
    return with_min_id.select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)


def _build_index(
    distinct_vectors: DataFrame, search: _SimilaritySearch, bucket_rows: int
) -> DataFrame:
    """Build and checkpoint the LSH index. A ``space`` groups vectors by label and dimension; larger ones get longer keys."""
    key_bits = greatest(ceil(log2(count("*") / bucket_rows)), lit(0)).cast("int")
    spaces = distinct_vectors.groupBy("label", "dimension").agg(
        F.min("node").alias("space"), key_bits.alias("key_bits")
    )
    with_space = distinct_vectors.join(
        broadcast_if_small(checkpoint(spaces)), ["label", "dimension"]
    )
    unencoded = with_space.select("space", "dimension", "key_bits", "node", "embedding")
    return checkpoint(
        unencoded.mapInArrow(search.encode, f"{_ENCODED_SCHEMA}, keys array<long>")
    )


def _select_candidates(
    encoded: DataFrame, search: _SimilaritySearch, bucket_rows: int
) -> DataFrame:
    """Return each encoded vector once per tile in which it belongs to a candidate pair."""
    entries = encoded.select("*", posexplode("keys").alias("table", "key")).drop("keys")
    tile_rows = 2 * bucket_rows
    oversized_buckets = checkpoint(
        entries.groupBy(*_BUCKET_COLUMNS).count().filter(col("count") > tile_rows)
    )
    with_bucket_size = entries.join(
        broadcast_if_small(oversized_buckets), list(_BUCKET_COLUMNS), "left"
    )
    tiled = assign_self_join_tiles(
        with_bucket_size, coalesce("count", lit(1)), "node", tile_rows
    ).drop("count")
    return checkpoint_and_release(
        tiled.groupBy(*_BUCKET_COLUMNS, *TILE_COLUMNS).applyInArrow(
            lambda tile: search.screen(tile), tiled.schema
        )
    )


class _SimilaritySearch:
    """Executor-side encoding, candidate filtering and exact verification."""

    def __init__(self, threshold: float, miss_rate: float, seed: int) -> None:
        self._threshold = threshold
        self._miss_rate = miss_rate
        self._seed = seed
        self._quantizers: dict[int, Quantizer] = {}

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each embedding with its quantized form and its bucket key in each LSH table."""
        for batch in batches:
            encoding_params = np.stack(
                [batch["dimension"].to_numpy(), batch["key_bits"].to_numpy()], axis=1
            )
            for dimension, key_bits in np.unique(encoding_params, axis=0).tolist():
                group = batch.filter(
                    (encoding_params == (dimension, key_bits)).all(axis=1)
                )
                chunk_size = math.ceil(_VALUES_PER_BATCH / dimension)
                for start in range(0, len(group), chunk_size):
                    yield self._encode_alike(group.slice(start, chunk_size), key_bits)

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that belong to a candidate pair."""
        is_candidate = np.zeros(len(tile), bool)
        for left, right in self._undecided_pairs(tile):
            is_candidate[left] = is_candidate[right] = True
        return tile.filter(is_candidate)

    def link(self, tile: pa.Table) -> pa.Table:
        """Verify a filtered tile's candidate pairs and return each linked vector's link count and local component ``leader``."""
        unit_vectors = _normalize_vectors(tile)
        copy_counts = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        chunk_size = math.ceil(_VALUES_PER_BATCH / unit_vectors.shape[1])
        for pairs in self._undecided_pairs(tile):
            for start in range(0, len(pairs[0]), chunk_size):
                left, right = (side[start : start + chunk_size] for side in pairs)
                is_match = (
                    np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                    >= self._threshold
                )
                left, right = left[is_match], right[is_match]
                np.add.at(n_links, left, copy_counts[right])
                np.add.at(n_links, right, copy_counts[left])
                roots = min_reachable_nodes(len(tile), roots[left], roots[right])[roots]
        result = pa.table(
            {
                "node": tile["node"],
                "n_links": n_links,
                "leader": tile["node"].take(roots),
            }
        )
        return result.filter(n_links > 0)

    def _quantizer(self, batch: pa.Table | pa.RecordBatch) -> Quantizer:
        if (dimension := batch["dimension"][0].as_py()) not in self._quantizers:
            self._quantizers[dimension] = Quantizer(dimension, self._seed)
        return self._quantizers[dimension]

    def _encode_alike(self, batch: pa.RecordBatch, key_bits: int) -> pa.RecordBatch:
        encoded = self._quantizer(batch).encode(_normalize_vectors(batch))
        keys = self._keys(
            encoded,
            key_bits,
            required_table_count(key_bits, self._threshold, self._miss_rate),
        )
        columns = {
            name: batch[name] for name in ("space", "dimension", "key_bits", "node")
        }
        for name, field in encoded._asdict().items():
            columns[name] = (
                field
                if field.ndim == 1
                else binaries(field.ravel(), np.arange(len(batch) + 1) * field.shape[1])
            )
        return pa.record_batch(
            columns
            | {
                "keys": to_list_array(
                    np.stack(keys, axis=1).ravel(), np.full(len(batch), len(keys))
                )
            }
        )

    def _keys(
        self, encoded: EncodedVectors, key_bits: int, n_tables: int
    ) -> list[np.ndarray]:
        bits = np.unpackbits(encoded.code, axis=1)
        samples = (
            sample_bit_positions(bits.shape[1], key_bits, table_index, self._seed)
            for table_index in range(n_tables)
        )
        return [bits[:, sample] @ (1 << np.arange(key_bits)) for sample in samples]

    def _undecided_pairs(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of candidate pairs whose upper bound reaches the threshold and that collide in no earlier table."""
        key_bits, table_index, tile_row, tile_column = (
            tile[name][0].as_py() for name in ("key_bits", "table", *TILE_COLUMNS)
        )
        left_indices, right_indices = (
            np.flatnonzero(tile["tile_side"].to_numpy() == side)
            for side in (tile_row, tile_column)
        )
        if not (len(left_indices) and len(right_indices)):
            return
        codes, sketches = (
            flatten_bytes(tile[name])[0].reshape(len(tile), -1)
            for name in ("code", "sketch")
        )
        encoded = EncodedVectors(
            codes, tile["factor"].to_numpy(), sketches, tile["step"].to_numpy()
        )
        nodes = tile["node"].to_numpy()
        quantizer = self._quantizer(tile)
        earlier_keys = self._keys(encoded, key_bits, table_index)
        queries = quantizer.from_sketches(encoded.take(right_indices)).T

        def compute_cutoff(factors: np.ndarray, steps: np.ndarray) -> np.ndarray:
            return self._threshold - quantizer.error_bounds(
                factors, steps, self._threshold, DEVIATIONS
            )

        for left_chunk in np.array_split(
            left_indices,
            math.ceil(len(left_indices) * len(right_indices) / _VALUES_PER_BATCH),
        ):
            estimates = quantizer.from_codes(encoded.take(left_chunk)) @ queries
            # Prefilter with each row's loosest bound, which prunes nearly all of its pairs in one comparison.
            pair_indices = np.flatnonzero(
                estimates
                >= compute_cutoff(encoded.factor[left_chunk, None], encoded.step.max())
            )
            left = left_chunk[pair_indices // len(right_indices)]
            right = right_indices[pair_indices % len(right_indices)]
            is_candidate = estimates.ravel()[pair_indices] >= compute_cutoff(
                encoded.factor[left], encoded.step[right]
            )
            is_candidate &= (tile_row != tile_column) | (nodes[left] < nodes[right])
            for keys in earlier_keys:
                left = left[is_candidate]
                right = right[is_candidate]
                is_candidate = keys[left] != keys[right]
            yield left[is_candidate], right[is_candidate]


def _normalize_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """L2-normalize embeddings of equal dimension into a float64 matrix, rescaling first so that squaring cannot overflow."""
    vectors = (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
