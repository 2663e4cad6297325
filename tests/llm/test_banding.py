"""Test that large LSH buckets yield the brute-force components with far fewer comparisons."""

from __future__ import annotations

import random

import pytest

from starmill.llm import banding
from starmill.llm.tiles import plan_blocks
from starmill.session import create_local_df
from tests.comparing import collect_rows
from tests.llm import corpus

BLOCK_MEMBERS = 16


def make_variant(variant_id: int, n_dropped: int, n_unique: int) -> frozenset[int]:
    """Drop `n_dropped` values from a 100-value template and add `n_unique` variant-specific ones."""
    retained = random.Random(variant_id).sample(range(100), 100 - n_dropped)
    return frozenset(
        [*retained, *range(1000 * (variant_id + 1), 1000 * (variant_id + 1) + n_unique)]
    )


def find_linked_groups(spark, sets: list[frozenset[int]]) -> set[frozenset[int]]:
    """Return the connected components found when all sets fall into one bucket."""
    rows = [
        (node, b"%d" % node, [0], sorted(values)) for node, values in enumerate(sets)
    ]
    nodes_df = create_local_df(
        spark, rows, "node long, digest binary, bands array<long>, set array<long>"
    )
    components_df = banding.find_similar_components(
        nodes_df, lambda df: df.selectExpr("node", "set AS values"), 0.8, BLOCK_MEMBERS
    )
    return set(corpus.find_connected_components(len(sets), collect_rows(components_df)))


def brute_force_groups(sets: list[frozenset[int]]) -> set[frozenset[int]]:
    return set(
        corpus.find_connected_components(len(sets), corpus.find_similar_pairs(sets, 80))
    )


@pytest.fixture
def tile_counts(monkeypatch) -> list[int]:
    """Record the number of tiles in each comparison pass."""
    counts = []
    original_compare = banding.compare_in_tiles

    def count_and_compare(members_df, *args):
        layouts = collect_rows(
            plan_blocks(members_df, BLOCK_MEMBERS).select("n_apart", "n_mixed")
        )
        counts.append(
            sum(
                n_apart * n_mixed + n_mixed * (n_mixed + 1) // 2
                for n_apart, n_mixed in layouts
            )
        )
        return original_compare(members_df, *args)

    monkeypatch.setattr(banding, "compare_in_tiles", count_and_compare)
    return counts


def test_finds_rare_matches_among_loosely_similar_sets(spark, tile_counts):
    rng = random.Random(0)
    sets = [make_variant(n, rng.randint(5, 25), rng.randint(0, 25)) for n in range(400)]
    # Add pairs that are similar only because of values outside the template.
    sets += [
        make_variant(n, 30, 60) | {-copy_id}
        for n in range(400, 420)
        for copy_id in (1, 2)
    ]
    assert find_linked_groups(spark, sets) == brute_force_groups(sets)
    assert len(tile_counts) == 2


def test_sets_below_threshold_need_few_tiles_per_block(spark, tile_counts):
    # A set with 25 unique values is exactly at the threshold with the template (the last set).
    sets = [
        *(make_variant(n, 0, 25 + n % 3) for n in range(1600)),
        make_variant(1600, 0, 0),
    ]
    groups = find_linked_groups(spark, sets)
    assert [group for group in groups if len(group) > 1] == [{*range(0, 1600, 3), 1600}]
    assert sum(tile_counts) < 3 * len(sets) / BLOCK_MEMBERS
