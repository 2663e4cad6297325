"""Test connected components and tiled pairwise comparison within buckets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from starmill.llm.components import LINKS_PER_TASK, connected_components
from starmill.llm.tiles import compare_in_tiles
from starmill.session import create_local_df
from tests.comparing import collect_rows
from tests.llm.corpus import find_connected_components


@pytest.mark.parametrize("links_per_task", [LINKS_PER_TASK, 150])
def test_finds_components_of_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)] + [
        (600, node) for node in range(400, 600)
    ]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(120)]
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long"), links_per_task
    )
    labels = dict(collect_rows(components_df))
    expected = find_connected_components(900, edges)
    assert (
        components_df.count()
        == len(labels)
        == len({node for edge in edges for node in edge})
    )
    assert all(label in expected[node] for node, label in labels.items())
    assert all(labels[src] == labels[dst] for src, dst in edges)


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(create_local_df(spark, [], "a long, b long")).isEmpty()


def test_cross_group_pairs_are_compared_once_in_bounded_tiles(spark):
    def list_pairs(tile):
        nodes = tile.members["node"].to_numpy()
        left, right = tile.pairs(nodes[tile.left, None] != nodes[tile.right])
        return pa.table(
            {"a": nodes[left], "b": nodes[right], "size": left * 0 + len(nodes)}
        )

    groups = {node: 0 if node < 150 else node // 2 for node in range(190)}
    rows = [(7, node, 1, group) for node, group in groups.items()] + [
        (8, 0, 1, 0),
        (8, 1, 1, 0),
    ]
    members_df = create_local_df(
        spark, rows, "bucket long, node long, size int, group long"
    )
    details_df = spark.range(190).toDF("node")
    schema = "a long, b long, size long"
    compared_pairs = collect_rows(
        compare_in_tiles(members_df, details_df, list_pairs, schema, block_members=16)
    )
    pair_counts = Counter((min(a, b), max(a, b)) for a, b, _ in compared_pairs)
    assert all(
        pair_counts[a, b] == 1
        for a, b in combinations(groups, 2)
        if groups[a] != groups[b]
    )
    assert not any(b < 150 for _, b in pair_counts)
    assert max(size for *_, size in compared_pairs) < 4 * 16
