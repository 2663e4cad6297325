"""Near-duplicate embedding detection using spherical-cap locality-sensitive filters.

A filter is a direction; a vector passes it if their inner product exceeds a threshold. Similar
vectors share a filter, while unrelated ones almost never do. There are too many filters to test
individually, so they are the codewords of a random product code: each combines one of a few random
directions per coordinate block. The filters a vector passes can then be enumerated in time
proportional to their number. (Becker, Ducas, Gama and Laarhoven, "New directions in nearest
neighbor searching", 2016.) Candidates are found by joining on filters, and their cosine similarity
is verified in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    zip_with,
)

from starmill.llm.arrays import RaggedArray, concat_ranges
from starmill.llm.components import connected_components, find_roots
from starmill.llm.frames import stored
from starmill.llm.tiles import BLOCK_MEMBERS, Tile, compare_in_tiles
from starmill.operators.joins import aggregate_for_skew_join

BLOCKS = 3
MIN_DIMENSION = 48

# The product code scales with the row count to keep random collisions per vector constant.
FILTERS_PER_VECTOR = 200
EXPECTED_PASSES = 10

# Minimum gap between a vector's best filter score and its cutoff, in standard deviations of a
# similar vector's noise. This preserves recall for vectors far from every filter: fewer than one
# in ten thousand pairs exactly at a threshold of 0.98 share no filter.
MARGIN = 1.4

# Upper bound on the floating-point error of a cosine similarity.
ROUNDING_TOLERANCE = 1e-9

_ROW_BATCH_SIZE = 256


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class ProductCode:
    """A deterministic set of `size ** BLOCKS` filters for unit vectors of a given dimension."""

    def __init__(self, dimension: int, size: int, threshold: float):
        rng = np.random.default_rng([dimension, size])
        block_width = math.ceil(max(dimension, MIN_DIMENSION) / BLOCKS)
        padded_dim = BLOCKS * block_width
        # A random rotation spreads every vector evenly over the blocks.
        self._rotation = np.linalg.qr(rng.standard_normal((padded_dim, dimension)))[0].T
        codewords = rng.standard_normal((BLOCKS, block_width, size))
        self._words = (
            codewords
            / np.linalg.norm(codewords, axis=1, keepdims=True)
            / math.sqrt(BLOCKS)
        )
        z_score = -NormalDist().inv_cdf(EXPECTED_PASSES / size**BLOCKS)
        self._cap = math.sqrt(-math.expm1(-(z_score**2) / padded_dim))
        self._margin = (
            MARGIN * math.sqrt(2 * (1 - threshold) / padded_dim) + ROUNDING_TOLERANCE
        )

    def block_scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return inner products by (block, vector, direction). Filter scores sum over blocks."""
        blocks = (vectors @ self._rotation).reshape(len(vectors), BLOCKS, -1)
        return blocks.transpose(1, 0, 2) @ self._words

    def needed(self, best_scores: np.ndarray) -> np.ndarray:
        """Return the minimum score to pass a filter, given each vector's best filter score."""
        return np.minimum(self._cap, best_scores - self._margin)

    def decode(self, vectors: np.ndarray) -> RaggedArray:
        """Return the IDs of all filters that each vector passes.

        Codewords are built block by block. A prefix is only extended with directions that can
        still pass given the best scores of the remaining blocks, so every prefix yields a result.
        """
        scores = self.block_scores(vectors)
        size = scores.shape[2]
        row_indices = np.arange(len(vectors))
        best_scores = scores.max(axis=2).sum(axis=0)
        filters = np.zeros(len(vectors), np.int64)
        slack = best_scores - self.needed(best_scores)
        for block in scores:
            order = np.argsort(-block, axis=1)
            score_gaps = block.max(axis=1, keepdims=True) - np.take_along_axis(
                block, order, axis=1
            )
            # Gaps and slack are below 4, so offsetting rows by 4 lets one search cover all rows.
            offset_gaps = (score_gaps + 4 * np.arange(len(vectors))[:, None]).ravel()
            counts = (
                np.searchsorted(offset_gaps, slack + 4 * row_indices, "right")
                - row_indices * size
            )
            row_indices = np.repeat(row_indices, counts)
            ranks = concat_ranges(0, counts)
            filters = np.repeat(filters, counts) * size + order[row_indices, ranks]
            slack = np.repeat(slack, counts) - score_gaps[row_indices, ranks]
        return RaggedArray(filters, np.bincount(row_indices, minlength=len(vectors)))


def _with_filters(vectors: DataFrame, row_count: int, threshold: float) -> DataFrame:
    size = max(32, math.ceil((FILTERS_PER_VECTOR * row_count) ** (1 / BLOCKS)))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_product_code = lru_cache(4)(
            lambda dimension: ProductCode(dimension, size, threshold)
        )
        for batch in batches:
            dimensions = pc.list_value_length(batch["embedding"])
            for dimension in dimensions.unique().to_pylist():
                same_dim_rows = batch.filter(pc.equal(dimensions, dimension))
                for start in range(0, len(same_dim_rows), _ROW_BATCH_SIZE):
                    rows = same_dim_rows.slice(start, _ROW_BATCH_SIZE)
                    filters = get_product_code(dimension).decode(
                        _l2_normalize(rows["embedding"])
                    )
                    yield rows.append_column("filters", filters.to_arrow())

    schema = vectors.withColumn("filters", lit(None).cast("array<long>")).schema
    return vectors.mapInArrow(decode_batches, schema)


def _find_filter_collisions(nodes: DataFrame) -> DataFrame:
    """Return colliding nodes with only their shared `filters`, largest bucket first.

    A pair is counted at its first shared filter. With this ordering, most near-duplicates in a
    group have the same first filter (`home`) and need not be compared again in other buckets.
    """
    bucket_keys = ["label", "size", "filter"]
    size = F.size("embedding").alias("size")
    node_filters = nodes.select(
        "node", "label", size, explode("filters").alias("filter")
    )
    bucket_sizes = aggregate_for_skew_join(
        node_filters, bucket_keys, count("*").alias("crowd")
    ).where("crowd > 1")
    ranked = sort_array(collect_list(struct("crowd", "filter")), asc=False).alias(
        "ranked"
    )
    collisions = nodes.join(
        node_filters.join(bucket_sizes, bucket_keys).groupBy("node").agg(ranked), "node"
    )
    home_bucket = struct("label", size, expr("ranked[0].filter AS filter")).alias(
        "home"
    )
    ranked_columns = expr("ranked.filter AS filters"), expr("ranked[0].crowd AS crowd")
    return stored(
        collisions.select("node", "embedding", "copies", home_bucket, *ranked_columns)
    )


def _link_cores(skewed_nodes: DataFrame, threshold: float) -> DataFrame:
    """Link nodes within half the threshold angle of their `home` bucket's centroid.

    By the triangle inequality all such pairs match, so links are counted without comparing them.
    """

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    by_position = skewed_nodes.select("home", posexplode("embedding")).groupBy(
        "home", "pos"
    )
    centroid = sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre")
    centroids = aggregate_for_skew_join(
        by_position.agg(avg("col").alias("mean")), ["home"], centroid
    )
    norm_product = sqrt(dot("embedding", "embedding")) * sqrt(dot("centre", "centre"))
    cosine = try_divide(dot("embedding", "centre"), norm_product)
    is_core = cosine.between(
        math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE, 1 + ROUNDING_TOLERANCE
    )
    core_nodes = stored(
        skewed_nodes.join(centroids, "home")
        .where(is_core)
        .select("node", "home", "copies")
    )
    agg_exprs = F.min("node").alias("root"), F.sum("copies").alias("total")
    with_totals = core_nodes.join(
        aggregate_for_skew_join(core_nodes, ["home"], *agg_exprs), "home"
    )
    return with_totals.selectExpr("node", "root", "total - copies AS links")


def _link_tile(tile: Tile, threshold: float) -> pa.Table:
    members = tile.members
    vectors = _l2_normalize(members["embedding"])
    groups = members["group"].to_numpy()
    is_match = vectors[tile.left] @ vectors[tile.right].T >= threshold
    is_match &= groups[tile.left, None] != groups[tile.right]
    if is_match.any():
        filters = RaggedArray.from_arrow(members["filters"])
        current_filter = members["bucket"][0]["filter"]
        is_earlier = (
            np.cumsum(filters.values == current_filter.as_py()) == filters.owners
        )
        is_match &= tile.shared_values(filters.where(is_earlier)) == 0
    if not is_match.any():
        return pa.table({})
    left, right = tile.pairs(is_match)
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    link_counts = np.bincount(np.r_[left, right], copies[np.r_[right, left]]).astype(
        np.int64
    )
    rows, roots = find_roots(left, right)
    return pa.table(
        {"node": nodes[rows], "root": nodes[roots], "links": link_counts[rows]}
    )


def _find_links(nodes: DataFrame, threshold: float, block_members: int) -> DataFrame:
    """Return edges from `node` to a connected `root`, each with a partial `links` count."""
    collisions = _find_filter_collisions(nodes)
    core_links = _link_cores(collisions.where(col("crowd") > block_members), threshold)
    node_filters = collisions.join(core_links, "node", "left").select(
        "node", "home", "root", posexplode("filters")
    )
    members = node_filters.select(
        col("home").withField("filter", col("col")).alias("bucket"),
        "node",
        "home.size",
        expr("IF(pos > 0, home.filter, -1 - coalesce(root, node)) AS group"),
    )
    details = collisions.select("node", "embedding", "filters", "copies")
    compare = partial(_link_tile, threshold=threshold)
    schema = "node long, root long, links long"
    return stored(
        compare_in_tiles(members, details, compare, schema, block_members).union(
            core_links
        )
    )


def find_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.98, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if they have the same `label`, share a filter, and their `embedding`s have
    a cosine similarity of at least `threshold`. The component ID is the smallest ID in the
    connected component, and that row is kept. The filters suit thresholds of about 0.9 and above;
    lower thresholds are much more expensive.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows are linked
    to each other, and identical vectors are deduplicated before the search. Rows with null IDs are
    linked normally but do not determine the component ID; if a component has only null IDs, its ID
    is null and its rows are kept. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        is_finite & exists("embedding", lambda value: value != 0) & isnotnull("label")
    )
    content_hash = when(is_valid, unhex(md5(to_json(struct("label", "embedding")))))
    hashed = embeddings.select(
        "vec_id", "label", "embedding", content_hash.alias("content")
    )

    deduplicated = hashed.where(isnotnull("content")).groupBy(
        "content", "label", "embedding"
    )
    deduplicated = deduplicated.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = _with_filters(deduplicated, embeddings.count(), threshold)
    nodes = stored(nodes.withColumn("node", monotonically_increasing_id()))

    edges = _find_links(nodes, threshold, block_members)
    components = connected_components(
        edges.select("node", "root").where("node != root")
    )
    linked = nodes.select("node", "content", "copies", "first_id").join(
        components, "node", "left"
    )
    linked = linked.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    linked = linked.where("copies > 1 OR links > 0")
    linked = stored(linked.withColumn("component", coalesce("component", "node")))
    min_ids = aggregate_for_skew_join(
        linked, ["component"], F.min("first_id").alias("component_id")
    )
    component_id = coalesce("component_id", "vec_id").cast("long")
    return hashed.join(linked.join(min_ids, "component"), "content", "left").select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
