"""Test near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest

from starmill.llm import jobs
from starmill.llm.arrays import RaggedArray, mix64
from starmill.llm.banding import LshBands
from starmill.llm.near_duplicates import (
    EMPTY_BIN,
    drop_near_duplicates,
    fast_sketches,
    find_near_duplicates,
)
from tests.comparing import sort_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_prose,
    shingle_set,
)


def brute_force_deduplicate(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    sets = [shingle_set(text) for _, text in rows]
    groups = corpus.find_connected_components(
        len(rows), corpus.find_similar_pairs(sets, threshold_pct)
    )
    canonical_ids = [
        corpus.smallest(rows[member][0] for member in group) for group in groups
    ]
    return sort_rows(
        (doc_id, len(shingles), canonical_id, canonical_id == doc_id)
        for (doc_id, _), shingles, canonical_id in zip(rows, sets, canonical_ids)
    )


@pytest.mark.parametrize("elements", [4, 40, 2000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(elements):
    n_pairs, sketch_size = 300, 128
    universe = mix64(np.arange(n_pairs * elements * 5 // 4)).reshape(n_pairs, -1)
    left, right = (
        fast_sketches(
            RaggedArray(subset.ravel(), np.full(n_pairs, elements)), sketch_size
        )
        for subset in (universe[:, :elements], universe[:, -elements:])
    )
    estimates = (left == right).mean(axis=1)
    assert (left != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(0.6, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(0.6 * 0.4 / sketch_size)


def test_union_sketch_is_elementwise_min_of_singleton_sketches():
    elements = mix64(np.arange(500))
    singleton_sketches = fast_sketches(RaggedArray(elements, np.ones(500, int)), 64)
    assert (
        fast_sketches(RaggedArray(elements, np.array([500])), 64)
        == singleton_sketches.min(axis=0)
    ).all()


def test_band_tuning_maximizes_selectivity_within_miss_rate():
    assert LshBands.tuned(0.85, 192, 1e-6) == LshBands(count=30, rows=6)
    with pytest.raises(ValueError, match="too few"):
        LshBands.tuned(0.1, 16, 1e-6)


def test_components_match_brute_force(spark):
    base_text = generate_prose("base", 150)
    long_text = generate_prose("long", 40_000)
    words = generate_prose("chain", 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "Ä b",
        "ä b",
        # Sets of 20, 17 and 14 shingles: the first two are exactly at the similarity threshold.
        *(generate_prose("edge", count) for count in (24, 21, 18)),
        *(" ".join(words[start : start + 200]) for start in range(0, 200, 12)),
        long_text,
        replace_words(long_text, 100, 0),
        long_text[:100_000] + generate_prose("other end", 25_000),
        # Many documents in the same LSH buckets, with only some pairs meeting the threshold.
        *(replace_words(base_text, 1 + seed % 4, seed) for seed in range(900)),
        *[generate_prose("copy", 30)] * 300,
    ]
    rows = [(n * 37 % 1301 - 50, text) for n, text in enumerate(texts)]
    rows += [
        rows[-1],
        (None, base_text),
        (None, generate_prose("no id", 9)),
        (5, generate_prose("same id", 9)),
    ]
    result_df = find_near_duplicates(
        corpus.with_clashing_columns(documents(spark, rows)), 0.85
    )
    assert collect_rows(result_df) == brute_force_deduplicate(rows, 85)


def test_near_duplicates_job_matches_brute_force(spark, source_dir):
    rows = corpus.read_rows(source_dir, "documents", "doc_id", "text")
    assert collect_rows(
        jobs.near_duplicates(spark, source_dir)
    ) == brute_force_deduplicate(rows, 85)


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    a, b, c = (generate_prose(seed, 200) for seed in "abc")
    rows = [
        (3, a),
        (2, replace_words(a, 1, 0)),
        (None, a),
        (7, b),
        (7, b),
        (None, c),
        (None, f" {c}"),
    ]
    docs = corpus.with_clashing_columns(
        documents(spark, [*rows, (8, None), (8, None), (9, "")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (2,),
        (7,),
        (8,),
        (9,),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
