"""Tiled all-pairs comparison within buckets of any size.

Each bucket is split into blocks of bounded size, and each pair of blocks (a tile) is compared in a
task as one matrix product. Pairs are never materialized as rows, and skewed buckets are
distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starmill.llm.arrays import RaggedArray
from starmill.operators.joins import aggregate_for_skew_join

# Target members and total values per block; whichever is reached first limits the block size.
BLOCK_MEMBERS = 512
BLOCK_VALUES = 1 << 19

# A bucket is skewed if its members outside the largest group fill more than this many blocks.
SKEW_THRESHOLD_BLOCKS = 4

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Tile:
    """Two blocks to compare (possibly the same block), as row indices into `members`."""

    members: pa.Table
    left: np.ndarray
    right: np.ndarray

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the unique pairs selected by a left-by-right mask."""
        rows, columns = np.nonzero(
            np.triu(mask, 1) if self.left[0] == self.right[0] else mask
        )
        return self.left[rows], self.right[columns]

    def shared_values(self, sets: RaggedArray) -> np.ndarray:
        """Return the set intersection size for each pair of left and right members."""
        _, frequencies = np.unique(sets.values, return_counts=True)
        rows = sets.owners[np.argsort(sets.values)][
            np.repeat(frequencies > 1, frequencies)
        ]
        postings = RaggedArray(rows, frequencies[frequencies > 1])
        columns = postings.owners
        counts = np.zeros((len(self.left), len(self.right)), np.int64)
        for start in range(0, len(postings), _COLUMN_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE])
            )
            incidence = np.zeros(
                (len(sets), min(_COLUMN_BATCH_SIZE, len(postings) - start)), np.float32
            )
            incidence[rows[batch], columns[batch] - start] = 1
            counts += (incidence[self.left] @ incidence[self.right].T).astype(np.int64)
        return counts


def plan_blocks(members: DataFrame, block_members: int) -> DataFrame:
    """Return the `largest_group` and block counts for each `bucket` with multiple groups."""
    # Clamp the load so a bucket has fewer blocks than members, however large the members are.
    min_load = lit(BLOCK_VALUES // block_members)
    max_load = lit(BLOCK_VALUES // 2)
    load = greatest(min_load, least("size", max_load))
    group_loads = members.groupBy("bucket", "group").agg(F.sum(load).alias("load"))
    largest_group = F.max(struct("load", "group")).alias("top")
    buckets = aggregate_for_skew_join(
        group_loads, ["bucket"], F.sum("load").alias("load"), largest_group
    )
    # If the largest group exceeds one block, isolate it in blocks never compared with each other.
    isolated_load = when(col("top.load") > BLOCK_VALUES, col("top.load")).otherwise(0)
    return buckets.where("load > top.load").select(
        "bucket",
        col("top.group").alias("largest_group"),
        ceil(isolated_load / BLOCK_VALUES).alias("n_apart"),
        ceil((col("load") - isolated_load) / BLOCK_VALUES).alias("n_mixed"),
    )


def find_skewed_buckets(members: DataFrame, block_members: int) -> DataFrame:
    """Return each `bucket` whose tile count would far exceed its block count, `n_blocks`."""
    skewed = plan_blocks(members, block_members).where(
        col("n_mixed") > SKEW_THRESHOLD_BLOCKS
    )
    return skewed.selectExpr("bucket", "n_apart + n_mixed AS n_blocks")


def _replicate_to_tiles(members: DataFrame, block_members: int) -> DataFrame:
    """Hash each member to a `block` and replicate it to that block's (`low`, `high`) tiles."""
    buckets = plan_blocks(members, block_members)
    is_isolated = expr("n_apart > 0 AND group = largest_group")
    n_mixed = col("n_mixed")
    member_hash = xxhash64("node", "bucket")
    block = when(is_isolated, n_mixed + pmod(member_hash, "n_apart")).otherwise(
        pmod(member_hash, n_mixed)
    )
    n_partners = when(is_isolated, n_mixed).otherwise(n_mixed + col("n_apart"))
    partner = explode(sequence(lit(0), n_partners - 1)).alias("partner")
    replicated = members.join(buckets, "bucket").select(
        "*", block.alias("block"), partner
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    return replicated.select(
        *members.columns, low.alias("low"), high.alias("high"), "block"
    )


def compare_in_tiles(
    members: DataFrame,
    details: DataFrame,
    compare: Callable[[Tile], pa.Table],
    schema: str,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Apply `compare` to tiles that cover each cross-group pair in a bucket exactly once.

    `members` has `bucket`, `node`, the `size` of the node's details, and a `group` of nodes that
    need not be compared with each other. `details` has one row per `node` with the columns that
    `compare` reads. Cost scales with bucket size times the member count outside the largest group.
    """

    def compare_blocks(rows: pa.Table) -> pa.Table:
        block, low, high = (rows[name].to_numpy() for name in ("block", "low", "high"))
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        return (
            compare(Tile(rows, left, right))
            if len(left) and len(right)
            else pa.table({})
        )

    tiles = (
        _replicate_to_tiles(members, block_members)
        .join(details, "node")
        .groupBy("bucket", "low", "high")
    )
    return tiles.applyInArrow(compare_blocks, schema)
