"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from starmill.llm.arrays import mix64
from starmill.llm.frames import stored
from starmill.operators.joins import aggregate_for_skew_join

LINKS_PER_TASK = 500_000


def find_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and their roots (each component's lowest-hash node)."""
    endpoints = np.concatenate((left, right))
    _, first_indices, node_indices = np.unique(
        mix64(endpoints).view(np.int64), True, True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    edges = node_indices.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    return nodes, nodes[parent]


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        nodes, roots = find_roots(
            *(column.to_numpy() for column in pa.Table.from_batches(edge_batches))
        )
        ranks = mix64(roots).view(np.int64)
        yield pa.record_batch({"node": nodes, "root": roots, "rank": ranks})


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `node` in `edges` (two long columns) with its `component`, a member node's id.

    Edges are partitioned evenly regardless of node degree, and each task contracts its partition
    into star graphs. Stars that share a node form the next, smaller graph. Roots are chosen in
    hash order, so even a long chain converges in a logarithmic number of passes.
    """
    edges = stored(edges.toDF("left", "right"))
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    partitioned_edges = edges.repartition(num_partitions)
    stars = stored(
        partitioned_edges.mapInArrow(_contract, "node long, root long, rank long")
    )
    if num_partitions == 1:
        return stars.select("node", col("root").alias("component"))
    parents = stored(
        aggregate_for_skew_join(stars, ["node"], min_by("root", "rank").alias("parent"))
    )
    root_edges = (
        stars.join(parents, "node").where("root != parent").select("root", "parent")
    )
    parent_components = connected_components(
        root_edges.distinct(), edges_per_task
    ).toDF("parent", "component")
    component = coalesce("component", "parent").alias("component")
    return stored(
        parents.join(parent_components, "parent", "left").select("node", component)
    )
