"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, struct

from starmill.llm.arrays import RaggedArray, bounded, mix64
from starmill.llm.banding import SUMMARY_SCHEMA, LshBands, find_similar_components
from starmill.llm.frames import (
    KEY,
    document_key,
    join_by_key,
    pack_row,
    stored,
    unpack_row,
)
from starmill.llm.words import shingle_sets, split_words
from starmill.operators.joins import aggregate_for_skew_join

# False negative rate for a pair exactly at the threshold; it is far lower for more similar pairs.
MISS_RATE = 1e-6
MAX_COORDINATES = 192

EMPTY_BIN = np.iinfo(np.uint64).max


def fast_sketches(sets: RaggedArray, num_bins: int) -> np.ndarray:
    """Compute a similarity sketch with `num_bins` bins for each set.

    The probability that two sketches match in a bin equals the Jaccard similarity of their sets.

    Each of the first `num_bins` rounds hashes every element to a bin and a value. The next
    `num_bins` rounds send all elements to each bin in turn, so no bin stays empty. A bin keeps the
    minimum value from its earliest round, so a sketch is complete once all its bins are filled,
    after O(num_bins * log(num_bins) + elements) steps. The estimate has concentration bounds like
    those of independent MinHashes. (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching",
    2017.)
    """
    sketches = np.full((len(sets), num_bins), EMPTY_BIN)
    elements = sets.values
    set_ids = sets.owners
    n_rounds = 0
    while len(elements):
        # Later rounds never overwrite a filled bin, so they can run in increasingly large batches.
        rounds = np.arange(
            n_rounds, min(n_rounds + 1 + n_rounds // 2, 2 * num_bins), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + mix64(rounds))
        bins = np.where(
            rounds < num_bins, (hashes & 0xFFFFFF) * num_bins >> 24, rounds - num_bins
        )
        flat_indices = set_ids * num_bins + bins.view(np.int64)
        np.minimum.at(
            sketches.ravel(),
            flat_indices.ravel(),
            (rounds << 40 | hashes >> 24).ravel(),
        )
        pending = (sketches == EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[pending]
        set_ids = set_ids[pending]
        n_rounds = n_rounds + len(rounds)
    return sketches


def _find_duplicate_components(
    documents: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each row's `doc_id`, key and `size`, with the `first` row of its component, if any."""
    bands = LshBands.tuned(threshold, MAX_COORDINATES, MISS_RATE)

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sets = shingle_sets(split_words(batch["text"]).hashes, shingle_words)
            summary = bands.summarize(sets, fast_sketches(sets, bands.coordinates))
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *KEY)} | summary
            )

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sets = shingle_sets(split_words(batch["text"]).hashes, shingle_words)
            yield pa.record_batch({"node": batch["node"], "values": sets.to_arrow()})

    def fetch_shingle_sets(candidates: DataFrame) -> DataFrame:
        matched = (
            join_by_key(texts, candidates.select("node", *KEY))
            .select("node", "text")
            .distinct()
        )
        return matched.mapInArrow(extract_shingles, "node long, values array<long>")

    texts = documents.select(col("doc_id").cast("long"), *document_key(), "text")
    schema = f"doc_id long, place long, text_hash long, {SUMMARY_SCHEMA}"
    nodes = texts.mapInArrow(summarize, schema).withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = stored(nodes)
    clustered = find_similar_components(
        nodes.where("size > 0"), fetch_shingle_sets, threshold
    ).join(nodes, "node")
    first_doc = F.min(struct(*KEY, "doc_id")).alias("first")
    representatives = clustered.join(
        aggregate_for_skew_join(clustered, ["component"], first_doc), "component"
    )
    return nodes.join(representatives.select("node", "first"), "node", "left")


def find_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` and `kept`.

    Each document is represented by its set of `shingle_words`-word shingles, ignoring ASCII case; a
    shorter text is a single shingle. Two documents are connected if the exact Jaccard similarity of
    their sets is at least `threshold`. The component id is the smallest id in the component, and
    that document is kept.

    A text that is null or has no words has an empty set and no matches. Documents with null ids are
    matched normally but never supply the component id; a component with only null ids has a null id
    and all its rows are kept. Duplicate rows match each other and get the same result. Other
    columns are ignored, and empty input gives an empty result.
    """
    component_id = coalesce("first.doc_id", "doc_id")
    return _find_duplicate_components(documents, threshold, shingle_words).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `find_near_duplicates` component.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash and then by the
    other columns. Rows with the same id and text are deduplicated even if they have no words.
    """
    components = _find_duplicate_components(documents, threshold, shingle_words)
    duplicate_keys = components.where(
        "first.place != place OR first.text_hash != text_hash"
    ).select(*KEY)
    tiebreakers = [
        col("row")[name].cast("string") for name in documents.columns if name != "text"
    ]
    row_number = F.row_number().over(Window.partitionBy(*KEY).orderBy(*tiebreakers))
    rows = (
        pack_row(documents, *document_key())
        .withColumn("repeat", row_number)
        .where("repeat = 1")
    )
    return unpack_row(join_by_key(rows, stored(duplicate_keys.distinct()), "left_anti"))
