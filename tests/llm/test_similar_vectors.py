"""Test near-duplicate embedding detection against all-pairs cosine similarity."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from starmill.llm import jobs
from starmill.llm.similar_vectors import ProductCode, find_similar_vectors
from starmill.session import create_local_df
from tests.comparing import sort_rows, collect_rows
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    candidate_groups, edges = defaultdict(list), []
    for i, (_, vector, label) in enumerate(rows):
        is_finite = vector and all(
            value is not None and math.isfinite(value) for value in vector
        )
        if label is not None and is_finite and any(vector):
            candidate_groups[label, len(vector)].append(i)
    for members in candidate_groups.values():
        vectors = l2_normalize(np.array([rows[i][1] for i in members]))
        similar_pairs = np.argwhere(np.triu(vectors @ vectors.T >= 0.98, 1))
        edges += [(members[left], members[right]) for left, right in similar_pairs]
    degrees = Counter(i for edge in edges for i in edge)
    components = corpus.find_connected_components(len(rows), edges)
    min_ids = [
        corpus.smallest(rows[i][0] for i in component) for component in components
    ]
    return sort_rows(
        (row[0], degrees[i], min_ids[i], min_ids[i] == row[0])
        for i, row in enumerate(rows)
    )


def test_decode_returns_exactly_the_matching_filters():
    code = ProductCode(64, 32, 0.98)
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(40, 64)))
    a, b, c = code.block_scores(vectors)
    scores = (a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]).reshape(
        40, -1
    )
    for filter_ids, row in zip(code.decode(vectors), scores, strict=True):
        assert (
            sorted(filter_ids) == np.flatnonzero(row >= code.needed(row.max())).tolist()
        )


@pytest.mark.parametrize(
    ("dimension", "size"), [(3, 32), (64, 32), (64, 300), (384, 100)]
)
def test_pairs_at_the_threshold_share_a_filter(dimension, size):
    rng = np.random.default_rng(1)
    code = ProductCode(dimension, size, 0.98)
    vectors = l2_normalize(rng.normal(size=(3000, dimension)))
    orthogonal = rng.normal(size=(3000, dimension))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    neighbors = 0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal
    shares_filter = [
        bool(set(a) & set(b))
        for a, b in zip(code.decode(vectors), code.decode(neighbors))
    ]
    assert np.mean(shares_filter) >= 0.999


@pytest.mark.parametrize("block_members", [512, 32])
def test_degrees_and_components_match_brute_force(spark, block_members):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 64))
    # A cluster with a dense core and sparse boundary, then near-duplicate pairs, then a chain.
    cluster = centres[0] + np.linspace(0.01, 0.2, 200)[:, None] * rng.normal(
        size=(200, 64)
    )
    near_duplicates = centres + 0.2 * rng.normal(size=(60, 64))
    chain = [[math.cos(step / 6), math.sin(step / 6)] for step in range(20)]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    vectors = [
        *np.vstack([cluster, centres, 5 * near_duplicates]).tolist(),
        *chain,
        *invalid,
    ]
    vectors += [vectors[0]] * 40 + [[1.0, 0.0, 0.0]] * 2
    rows = [(n * 37 % 401, vector, 1) for n, vector in enumerate(vectors)]
    rows += [
        (500, vectors[0], 2),
        *[(501, vectors[0], None)] * 2,
        (None, vectors[1], 1),
        rows[5],
    ]
    embeddings = corpus.with_clashing_columns(create_local_df(spark, rows, SCHEMA))
    result = find_similar_vectors(embeddings, block_members=block_members)
    assert collect_rows(result) == brute_force_deduplicate(rows)


def test_vector_duplicates_matches_brute_force_on_stored_embeddings(spark, source_dir):
    rows = corpus.read_rows(source_dir, "embeddings", "vec_id", "embedding", "label")
    assert collect_rows(
        jobs.vector_duplicates(spark, source_dir)
    ) == brute_force_deduplicate(rows)


def test_empty_input_returns_empty_result(spark):
    assert find_similar_vectors(create_local_df(spark, [], SCHEMA)).isEmpty()
