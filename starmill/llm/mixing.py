"""Mix sources to target weights by sampling with a per-source hash threshold.

Every document has a deterministic pseudo-random hash, `draw`. A source contributes as many full
epochs as fit its target, plus one extra copy of the documents whose hash is below the threshold
that meets the target. The threshold comes from a histogram of word counts by hash prefix, refining
only the bucket in which the target is crossed. Documents are never sorted or shuffled, and samples
are nested: the sample for a larger target is a superset of the sample for a smaller one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from starmill.llm.frames import WORD, count_words, pack_row, stored, unpack_row

# Each histogram pass resolves 13 bits of the hash; three passes distinguish 500 billion documents.
HISTOGRAM_BITS = 13
DRAW_BITS = 3 * HISTOGRAM_BITS


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for a corpus, with sizes measured in words.

    `weights` maps sources to weights, defaulting to 0. A sequence is instead assigned round-robin
    to the sources in code point order, nulls last. A total of `budget` times the corpus size is
    allocated by weight. Each target is capped at `max_epochs` times the source size, and the excess
    is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def weight(self, source: Column) -> Column:
        """Return the weight of `source`. Requires a DataFrame with one row per source."""
        if isinstance(self.weights, Mapping):
            cases = [
                when(source.eqNullSafe(name), value)
                for name, value in self.weights.items()
            ]
            return coalesce(*cases, lit(0.0))
        source_idx = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(value) for value in self.weights])[
            source_idx % len(self.weights)
        ]

    def draw(self) -> Column:
        """Hash the seed, `doc_id` and `text` to an integer in [0, 2 ** DRAW_BITS)."""
        hashed = xxhash64(lit(self.seed), "doc_id", "text")
        return shiftrightunsigned(hashed, 64 - DRAW_BITS).alias("draw")


def _compute_document_sizes(documents: DataFrame, config: MixConfig) -> DataFrame:
    size = count_words(col("text")).alias("size")
    return stored(documents.select("doc_id", "source", size, config.draw()))


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its `name`, `source_size` and `target`.

    Uses water-filling: sources saturate in order of cap divided by weight. For each source,
    assuming all earlier ones are capped gives a level (words per unit of weight) for the rest.
    The maximum of these levels is the solution.
    """
    sources = sizes.groupBy(col("source").alias("name")).agg(
        F.sum("size").alias("source_size")
    )
    sources = sources.withColumn("weight", config.weight(col("name")))
    weight = col("weight")
    global_window = Window.partitionBy()
    cap = when(weight > 0, col("source_size") * float(config.max_epochs)).otherwise(0.0)
    cap_window = Window.orderBy(try_divide(cap, weight), "name")
    prior_words = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    prior_weight = (
        F.sum(weight).over(cap_window.rowsBetween(Window.unboundedPreceding, 0))
        - weight
    )
    remaining_budget = (
        config.budget * F.sum("source_size").over(global_window) - prior_words
    )
    level = try_divide(
        remaining_budget, F.sum(weight).over(global_window) - prior_weight
    )
    target = least(cap, weight * F.max("level").over(global_window))
    return sources.withColumn("level", level).select(
        "name", "source_size", target.alias("target")
    )


def _refine_boundary_buckets(
    sizes: DataFrame, plan: DataFrame, shift: int
) -> DataFrame:
    """Narrow each source's boundary `bucket` with one histogram pass.

    `wanted` is the number of words still needed from that bucket.
    """
    in_bucket = shiftright("draw", shift + HISTOGRAM_BITS) == col("bucket")
    boundary = sizes.join(plan, col("source").eqNullSafe(col("name")) & in_bucket)
    bucket = shiftright("draw", shift).alias("bucket")
    histogram = boundary.groupBy("name", "wanted", bucket).agg(
        F.sum("size").alias("bucket_size")
    )
    size = col("bucket_size")
    prior_words = F.sum(size).over(Window.partitionBy("name").orderBy("bucket")) - size
    candidates = histogram.withColumn("wanted", col("wanted") - prior_words)
    return stored(candidates.where("wanted >= 0 AND wanted < bucket_size"))


def _build_sampling_plan(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, full `epochs` and hash `threshold` for the partial epoch."""
    n_words = F.round("target").cast("long")
    targets = _compute_source_targets(sizes, config).withColumn(
        "wanted", try_mod(n_words, "source_size")
    )
    epochs = try_divide(n_words - col("wanted"), "source_size").cast("int")
    targets = stored(targets.withColumn("epochs", epochs))
    boundary = targets.select("name", "wanted", lit(0).alias("bucket"))
    for shift in reversed(range(0, DRAW_BITS, HISTOGRAM_BITS)):
        boundary = _refine_boundary_buckets(sizes, boundary, shift)
    # Include the boundary document if that brings the total closer to the target.
    threshold = expr("bucket + int(2 * wanted > bucket_size) AS threshold")
    thresholds = boundary.select(col("name").alias("bounded"), threshold)
    return stored(
        targets.join(thresholds, col("name").eqNullSafe(col("bounded")), "left")
    )


def _with_copy_counts(rows: DataFrame, plan: DataFrame, has_words: Column) -> DataFrame:
    copies = col("epochs") + (col("draw") < col("threshold")).cast("int")
    joined = rows.join(plan, col("source").eqNullSafe(col("name")))
    return joined.withColumn("copies", when(has_words, copies).otherwise(0))


def mix_report(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Report how many `copies` of each input row are sampled and their total word count, `taken`.

    Also returns `doc_id`, `source`, the document's `size`, `source_size` and the source's `target`.
    Each source is within half a document of its target. A null source is treated like any other.
    Null or empty text has size 0 and is never sampled, and long documents are never truncated. Ids
    may be null. Rows with the same id and text share a hash, so they are sampled together like one
    larger document. Other columns are ignored, and empty input returns an empty result.
    """
    sizes = _compute_document_sizes(documents, config)
    rows = _with_copy_counts(
        sizes, _build_sampling_plan(sizes, config), col("size") > 0
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return rows.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix by repeating each full input row according to its `copies` in `mix_report`."""
    plan = _build_sampling_plan(_compute_document_sizes(documents, config), config)
    rows = pack_row(documents, col("source"), config.draw())
    rows = _with_copy_counts(rows, plan, col("row.text").rlike(WORD))
    return unpack_row(rows.select("row", explode(array_repeat(lit(0), col("copies")))))
