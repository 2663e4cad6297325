"""Grouping sets by Jaccard similarity: banded sketches propose, the full sets decide."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from starmill.llm.arrays import RaggedArray, mix64
from starmill.llm.components import connected_components, find_roots
from starmill.llm.frames import stored
from starmill.llm.tiles import (
    BLOCK_MEMBERS,
    Tile,
    compare_in_tiles,
    find_skewed_buckets,
    plan_blocks,
)
from starmill.operators.joins import aggregate_for_skew_join

SUMMARY_SCHEMA = "size long, digest binary, bands array<long>"


@dataclass(frozen=True)
class LshBands:
    """`count` bands of `rows` sketch coordinates. Two sets collide if a whole band agrees."""

    count: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, max_coordinates: int, miss_rate: float
    ) -> LshBands:
        """The most selective bands that miss a pair at `threshold` with `miss_rate` at most."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        for rows in range(max_coordinates, 0, -1):
            for count in range(1, max_coordinates // rows + 1):
                if (bands := cls(count, rows)).miss_rate(threshold) <= miss_rate:
                    return bands
        raise ValueError(
            f"{max_coordinates} coordinates are too few for threshold {threshold}"
        )

    @property
    def coordinates(self) -> int:
        return self.count * self.rows

    def miss_rate(self, similarity: float) -> float:
        return math.pow(1 - similarity**self.rows, self.count)

    def summarize(self, sets: RaggedArray, sketches: np.ndarray) -> dict[str, pa.Array]:
        """The columns of `SUMMARY_SCHEMA`: each set's size, 128-bit digest and band keys."""
        keys = np.tile(mix64(np.arange(self.count)), (len(sets), 1))
        for row in range(self.rows):
            keys = mix64(keys + sketches[:, row :: self.rows])
        return {
            "size": pa.array(sets.lengths),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(values) for values in sets], pa.binary()
            ),
            "bands": RaggedArray(
                keys.ravel(), np.full(len(sets), self.count)
            ).to_arrow(),
        }


def _is_similar(shared, size, other_size, threshold: Fraction):
    """The Jaccard test in whole numbers, for columns or arrays."""
    return threshold.denominator * shared >= threshold.numerator * (
        size + other_size - shared
    )


def _link_components(tile: Tile, threshold: Fraction) -> pa.Table:
    """As few links as connect all components that have similar members in the tile."""
    sets = RaggedArray.from_arrow(tile.members["values"])
    known = tile.members["component"].to_numpy()
    sizes = sets.lengths[tile.left, None], sets.lengths[tile.right]
    left, right = tile.pairs(_is_similar(tile.shared_values(sets), *sizes, threshold))
    nodes, roots = find_roots(known[left], known[right])
    return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)


def _filter_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not theirs alone, each with the key's smallest node as `leader`."""
    keys = aggregate_for_skew_join(
        rows, [key], F.min("node").alias("leader"), F.count("*").alias("n")
    )
    return stored(rows.join(keys.where("n > 1").drop("n"), key))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    both = pairs.join(sets, "node").join(sets.toDF("leader", "others"), "leader")
    lists = array_intersect("values", "others"), "values", "others"
    sizes = (F.size(values).cast("long") for values in lists)
    return both.where(_is_similar(*sizes, threshold)).select("node", "leader")


def _with_components(
    members: DataFrame, sets: DataFrame, settled: DataFrame
) -> DataFrame:
    """Each `bucket` and `node` with its `size` and its `component` so far, which is its `group`."""
    nodes = sets.select("node", F.size("values").cast("long").alias("size"))
    component = coalesce("component", "node")
    nodes = nodes.join(settled, "node", "left").withColumn("component", component)
    grouped = stored(members.select("bucket", "node").join(nodes, "node"))
    return grouped.withColumn("group", col("component"))


def _count_shared_values(members: DataFrame, sets: DataFrame) -> DataFrame:
    """For each `component`, the number of its values that are `shared` with any other."""
    nodes = members.select("node", "component").distinct().join(sets, "node")
    held = stored(
        nodes.select("component", explode("values").alias("value")).distinct()
    )
    holders = held.groupBy("value").agg(
        F.min("component").alias("owner"), F.count("*").alias("n")
    )
    own = holders.where("n = 1").select("owner", lit(-1))
    counted = held.select("component", lit(1).alias("n")).union(own)
    return aggregate_for_skew_join(counted, ["component"], F.sum("n").alias("shared"))


def _refine_buckets(
    members: DataFrame, sets: DataFrame, threshold: Fraction, block_members: int
) -> DataFrame:
    """Smaller buckets in which all similar members of different components still meet.

    A set has no more in common with another component's than the values that its own shares at all.
    That limits the size of its partners, to its `reach`. The smaller set of a similar pair reaches
    its own size; those that do not, the loners, thus need only meet the small sets that do.
    """
    layouts = stored(
        plan_blocks(members, block_members).select("bucket", "largest_group")
    )
    members = members.join(layouts, "bucket")
    size = col("size")
    shared = least("size", "shared")
    reach = floor(shared * threshold.denominator / threshold.numerator) + shared - size
    members = members.join(_count_shared_values(members, sets), "component").withColumn(
        "reach", reach
    )
    members = stored(members.where(_is_similar(shared, size, shared, threshold)))

    is_loner = expr("reach < size AND component != largest_group")
    smallest = F.min(when(col("reach") >= size, size)).alias("smallest")
    farthest = F.max(when(is_loner, col("reach"))).alias("farthest")
    limited = members.join(
        aggregate_for_skew_join(members, ["bucket"], smallest, farthest), "bucket"
    )
    is_small = expr("size <= reach AND size <= farthest")
    across = limited.where(
        when(is_loner, expr("reach >= smallest")).otherwise(is_small)
    )
    across = across.withColumns({"part": lit(1), "group": is_loner.cast("long")})
    others = members.where(~is_loner).withColumn("part", lit(0))
    return stored(_split_buckets_by_part(others).union(_split_buckets_by_part(across)))


def _split_buckets_by_part(members: DataFrame) -> DataFrame:
    """Makes each `part` of a bucket a bucket of its own."""
    bucket = xxhash64("bucket", "part").alias("bucket")
    return members.select(bucket, "node", "size", "component", "group")


def find_similar_components(
    summaries: DataFrame,
    fetch_sets: Callable[[DataFrame], DataFrame],
    threshold: float,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """The `component` of each `node` whose set is similar to another, directly or through others.

    `summaries` has a unique `node` and `SUMMARY_SCHEMA`. `fetch_sets` is given those of its rows
    that collide with another, and returns their `node` and the set as `values`.

    The components are those of verifying every colliding pair, with far less work. Equal sets are
    banded once. Each member of a bucket is then verified against the bucket's leader, which settles
    most groups of copies in linear time. What is still apart after that is compared in tiles.

    A bucket that is still crowded, as with pages from one template, is first compared only within
    random blocks, which connects the members that have many links. Then those are set aside that
    have too many values of their own to be similar to any other, and only the rest meet in tiles.
    """
    exact = Fraction(threshold).limit_denominator(10**6)
    copies = _filter_shared_keys(summaries.select("digest", "node"), "digest").where(
        "node != leader"
    )
    originals = summaries.join(copies, "node", "left_anti")
    members = _filter_shared_keys(
        originals.select("node", explode("bands").alias("bucket")), "bucket"
    )
    sets = stored(fetch_sets(summaries.join(members.select("node").distinct(), "node")))

    followers = members.where("node != leader")
    stars = _verify_candidate_pairs(
        followers.select("node", "leader").distinct(), sets, exact
    )
    settled = connected_components(stars)

    def extended(known: DataFrame, candidates: DataFrame) -> DataFrame:
        link = partial(_link_components, threshold=exact)
        found = compare_in_tiles(
            candidates, sets, link, "node long, other long", block_members
        )
        return connected_components(found.union(known))

    followers = _with_components(followers, sets, settled)
    crowds = stored(find_skewed_buckets(followers, block_members))
    block = pmod(xxhash64("node", "bucket"), "n_blocks")
    blocks = _split_buckets_by_part(
        followers.join(crowds, "bucket", "left").withColumn("part", block)
    )
    settled = extended(settled.union(copies.select("node", "leader")), blocks)
    if crowds.isEmpty():
        return settled
    crowded = _with_components(followers.join(crowds, "bucket"), sets, settled)
    return extended(settled, _refine_buckets(crowded, sets, exact, block_members))
