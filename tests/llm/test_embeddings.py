"""Tests for binary quantization, and for near-duplicate vector search against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from roadledger.llm.binary_codes import Quantizer, required_table_count
from roadledger.llm.embeddings import DEVIATIONS, find_near_duplicate_vectors
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import create_docs_df, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>, label int"
EDGE_CASE_VECTORS = [
    *(
        (5000 + i, vector, 1)
        for i, vector in enumerate(
            [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan]] * 2
        )
    ),
    *((5100 + i, [1.0, -math.inf], 1) for i in range(2)),
    *((5200 + i, [1.0, 2.0], None) for i in range(2)),
    (5301, [1.0, 2.0], 1),
    (5301, [1.0, 2.0], 1),
    (None, [2.0, 4.0], 1),
    (5300, [1e300, 2e300], 1),
    (5302, [1.0, 2.0, 0.0], 1),
    (5303, [1.0, 2.0], 2),
    (None, [1.0, -2.0], 1),
    (5400, [-0.0, 1.0], 3),
    (5401, [0.0, 1.0], 3),
]


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_pairs_with_cosine(
    cosine: float, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    vectors, noise = normalize(
        np.random.default_rng(2).standard_normal((2, n_pairs, 64))
    )
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return vectors, cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def estimate_similarities(
    quantizer: Quantizer, vectors: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return (
        quantizer.from_codes(quantizer.encode(vectors))
        @ quantizer.from_sketches(quantizer.encode(queries)).T
    )


def brute_force_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    unit_vectors = {
        i: np.array(vector) / math.hypot(*vector)
        for i, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and 0 < math.hypot(*vector) < math.inf
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if rows[a][2] == rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    ids = [row[0] for row in rows]
    n_links = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return [
        (vec_id, n, min_id, vec_id == min_id)
        for vec_id, n, min_id in zip(
            ids, n_links, brute.get_component_min_ids(ids, edges)
        )
    ]


@pytest.mark.parametrize("dimension", [5, 64, 100])
def test_near_duplicates_match_brute_force_across_hash_tables_and_tiles(
    spark, dimension
):
    rng = np.random.default_rng(dimension)
    centroids = normalize(rng.standard_normal((60, dimension)))[
        np.maximum(rng.integers(-30, 60, 700), 0)
    ]
    vectors = centroids + rng.uniform(0.1, 0.4, (700, 1)) * normalize(
        rng.standard_normal((700, dimension))
    )
    rows = [
        *((i, vector.tolist(), i % 5 // 3) for i, vector in enumerate(vectors)),
        *EDGE_CASE_VECTORS,
    ]
    result_df = find_near_duplicate_vectors(
        with_clashing_columns(create_docs_df(spark, rows, SCHEMA)),
        miss_rate=1e-9,
        bucket_rows=16,
    )
    expected = brute_force_dedup(rows, 0.93)
    assert sum(row[1] for row in expected) > 5000
    assert_same_rows(result_df, expected)


def test_false_negatives_at_threshold_stay_within_miss_rate(spark):
    vectors, neighbors = make_pairs_with_cosine(0.9301, 5000)
    rows = [(i, vector.tolist(), 1) for i, vector in enumerate([*vectors, *neighbors])]
    result_rows = find_near_duplicate_vectors(
        create_docs_df(spark, rows, SCHEMA), miss_rate=0.02, bucket_rows=64
    ).collect()
    assert all(
        row.component_id == (row.vec_id % 5000 if row.n_links else row.vec_id)
        for row in result_rows
    )
    assert 0.98 <= sum(row.n_links for row in result_rows) / len(rows) <= 1


def test_hash_table_count_grows_sublinearly_with_vector_count():
    assert required_table_count(0, 0.93, 0.001) == 1
    assert (
        required_table_count(20, 0.93, 0.001)
        < 6 * required_table_count(10, 0.93, 0.001)
        < 180
    )


def test_threshold_is_applied_in_double_precision(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    rows = [
        (1, [1.0, 0.0], 1),
        (2, make_unit_vector(0.93 + 1e-12), 1),
        (3, [1.0, 0.0], 2),
        (4, make_unit_vector(0.93 - 1e-12), 2),
    ]
    result_df = find_near_duplicate_vectors(create_docs_df(spark, rows, SCHEMA))
    assert_same_rows(
        result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_docs_df(spark, [], SCHEMA)).isEmpty()


def test_estimates_are_unbiased_over_seeds():
    vector, query = normalize(np.random.default_rng(1).standard_normal((2, 1, 41)) + 1)
    estimates = [
        estimate_similarities(Quantizer(41, seed), vector, query).item()
        for seed in range(400)
    ]
    assert np.mean(estimates) == pytest.approx((vector @ query.T).item(), abs=0.004)


def test_error_bounds_keep_pairs_at_threshold_and_prune_dissimilar_pairs():
    vectors, neighbors = make_pairs_with_cosine(0.93, 2000)
    quantizer = Quantizer(64, seed=0)
    factors = quantizer.encode(vectors).factor[:, None]
    steps = quantizer.encode(neighbors).step
    bounds = quantizer.error_bounds(factors, steps, 0.93, DEVIATIONS)
    candidate_mask = (
        estimate_similarities(quantizer, vectors, neighbors) + bounds >= 0.93
    )
    assert candidate_mask.diagonal().all()
    assert candidate_mask.sum() < 2010
