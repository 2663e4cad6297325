"""One-dimensional k-means clustering from given initial centroids."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, element_at, expr, lit


@dataclass(frozen=True)
class Clusters:
    """One-dimensional clusters, numbered from 1. `limits` holds the boundaries between them."""

    limits: tuple[float, ...]
    centres: tuple[float, ...]

    def number(self, column: str) -> Column:
        return _assign_cluster(column, self.limits)

    def centre(self, column: str) -> Column:
        return element_at(lit(list(self.centres)), self.number(column))


def _assign_cluster(column: str, boundaries: Sequence[float]) -> Column:
    """Return the cluster number. A value exactly on a boundary belongs to the lower cluster."""
    increments = "".join(f" + int({column} > {boundary!r}D)" for boundary in boundaries)
    return expr(f"1{increments}")


def fit_clusters(
    df: DataFrame,
    column: str,
    initial_centroids: Sequence[float],
    max_iterations: int = 20,
) -> Clusters:
    """Run Lloyd's algorithm. Each iteration aggregates `df`, so it should be cheap to rescan.

    An empty cluster keeps its centroid. In one dimension centroids stay ordered, so clusters are
    intervals, and unchanged sizes mean that no row was reassigned.
    """
    centroids, sizes = tuple(sorted(initial_centroids)), None
    for _ in range(max_iterations):
        boundaries = tuple((lower + upper) / 2 for lower, upper in pairwise(centroids))
        stats_df = df.groupBy(_assign_cluster(column, boundaries)).agg(
            count("*"), avg(column)
        )
        stats = stats_df.collect()
        means = {cluster: mean for cluster, _, mean in stats}
        centroids = tuple(
            means.get(cluster, old) for cluster, old in enumerate(centroids, start=1)
        )
        previous_sizes = sizes
        sizes = {cluster: size for cluster, size, _ in stats}
        if sizes == previous_sizes:
            break
    return Clusters(boundaries, centroids)
