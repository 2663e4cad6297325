"""Cross-document deduplication of paragraphs and passages.

Candidate paragraphs are found with MinHash LSH tuned for high recall, verified by exact Jaccard
similarity and clustered into connected components. A component's paragraphs are kept only in its
earliest document.

Paragraph similarity misses a passage pasted into an otherwise different paragraph, so every sliding
window of `passage_words` words is also checked for exact duplicates. A single MinHash value gives
full recall for exact matches, and adjacent windows usually share that value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    isnotnull,
    monotonically_increasing_id,
    struct,
    when,
)

from starmill.llm.arrays import RaggedArray, bounded, concat_ranges, mix64
from starmill.llm.banding import SUMMARY_SCHEMA, LshBands, find_similar_components
from starmill.llm.frames import (
    KEY,
    document_key,
    join_by_key,
    pack_row,
    unpack_row_with_text,
    stored,
)
from starmill.llm.words import (
    Words,
    hash_word_runs,
    shingle_sets,
    shingles,
    split_words,
)
from starmill.operators.joins import aggregate_for_skew_join

# Paragraphs far outnumber documents, so their signatures are shorter.
MISS_RATE = 1e-3
MAX_COORDINATES = 64

SPAN = [*KEY, "first_word", "n_words"]


@dataclass(frozen=True)
class PassageDedupConfig:
    """Matching criteria for duplicate paragraphs and passages.

    A paragraph is a line of at least `paragraph_words` words. Two paragraphs are duplicates if
    their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`. A
    passage is any span of at least `passage_words` words and must match word for word. Matching
    ignores ASCII case. A whole text that is too short to be a passage is also treated as a
    paragraph, even if it is shorter than `paragraph_words`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    paragraph_words: int = 25
    passage_words: int = 50


def min_hashes(sets: RaggedArray, num_perm: int) -> np.ndarray:
    """Compute the MinHash signature of each non-empty set using `num_perm` permutations."""
    starts = sets.offsets[:-1]
    multipliers = mix64(np.arange(num_perm)) | 1
    return np.stack(
        [np.minimum.reduceat(sets.values * m, starts) for m in multipliers], axis=1
    )


def _sliding_window_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window, computed by repeatedly doubling the window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _scan_words(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch, Words], tuple[np.ndarray, dict]],
    schema: str,
) -> DataFrame:
    """Apply `extract` to each tokenized batch and attach the source document keys.

    `extract` returns the source row index of each output row, and the output columns.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            row_ids, columns = extract(batch, split_words(batch["text"]))
            yield pa.record_batch(
                {name: batch[name].take(row_ids) for name in KEY} | columns
            )

    return texts.mapInArrow(scan_batches, f"place long, text_hash long, {schema}")


def _join_collected_values(
    texts: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Return one text per document key in `candidates`, with its `column` values as a list."""
    collected = aggregate_for_skew_join(
        candidates, KEY, collect_list(column).alias(column)
    )
    return join_by_key(texts, collected).dropDuplicates(KEY)


def _flag_duplicate_spans(spans: DataFrame, *key_cols: str) -> DataFrame:
    """Add an `is_later` flag for spans whose `key_cols` values occur in an earlier document."""
    first_occurrences = aggregate_for_skew_join(
        spans, key_cols, F.min("place").alias("first_place")
    )
    is_duplicate = expr("place > first_place AS is_later")
    return spans.join(first_occurrences, list(key_cols)).select(
        *spans.columns, is_duplicate
    )


def _filter_shared_buckets(spans: DataFrame) -> DataFrame:
    is_shared = (F.min("place") < F.max("place")).alias("is_shared")
    shared_buckets = aggregate_for_skew_join(spans, ["bucket"], is_shared).where(
        "is_shared"
    )
    return stored(spans.join(shared_buckets.select("bucket"), "bucket"))


def _find_duplicate_paragraphs(
    texts: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    bands = LshBands.tuned(config.threshold, MAX_COORDINATES, MISS_RATE)

    def extract_paragraphs(words: Words) -> tuple[np.ndarray, dict, RaggedArray]:
        lines = words.by_line()
        text_starts = words.hashes.offsets
        text_lengths = words.hashes.lengths
        is_long_line = lines.lengths >= config.paragraph_words
        is_short_text = (text_lengths > 0) & (text_lengths < config.passage_words)
        long_lines = np.stack([lines.offsets[:-1], lines.lengths])[:, is_long_line]
        short_texts = np.stack([text_starts[:-1], text_lengths])[:, is_short_text]
        starts, lengths = np.unique(np.hstack([long_lines, short_texts]), axis=1).copy()
        row_ids = np.searchsorted(text_starts, starts, "right") - 1
        paragraphs = RaggedArray(lines.values[concat_ranges(starts, lengths)], lengths)
        spans = {"first_word": starts - text_starts[row_ids], "n_words": lengths}
        return row_ids, spans, shingle_sets(paragraphs, config.shingle_words)

    def summarize(_: pa.RecordBatch, words: Words) -> tuple[np.ndarray, dict]:
        row_ids, spans, sets = extract_paragraphs(words)
        return row_ids, spans | bands.summarize(
            sets, min_hashes(sets, bands.coordinates)
        )

    def extract_shingles(_: pa.RecordBatch, words: Words) -> tuple[np.ndarray, dict]:
        row_ids, spans, sets = extract_paragraphs(words)
        return row_ids, spans | {"values": sets.to_arrow()}

    def fetch_shingle_sets(candidates: DataFrame) -> DataFrame:
        candidate_texts = _join_collected_values(
            texts, candidates, "first_word"
        ).select(*KEY, "text")
        sets = _scan_words(
            candidate_texts,
            extract_shingles,
            "first_word long, n_words long, values array<long>",
        )
        return sets.join(candidates, SPAN).select("node", "values")

    summaries = _scan_words(
        texts, summarize, f"first_word long, n_words long, {SUMMARY_SCHEMA}"
    )
    summaries = stored(summaries.withColumn("node", monotonically_increasing_id()))
    components = find_similar_components(
        summaries, fetch_shingle_sets, config.threshold
    )
    clustered = summaries.select("node", *SPAN).join(components, "node")
    return _flag_duplicate_spans(clustered, "component").where("is_later").select(*SPAN)


def _find_duplicate_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Find spans of at least `window_size` words that also occur in an earlier document.

    Adjacent windows with the same MinHash value are merged and compared as one span. In copied text
    these spans match in full. Individual windows are compared only when different spans share a
    bucket, such as at the boundaries of a pasted passage.
    """
    # Shingles must be long enough to avoid chance matches, yet short enough to fit many per window.
    shingle_words = max(1, window_size // 4)
    schema = "first_word long, n_words long, bucket long, content long"

    def build_windows(words: Words) -> np.ndarray:
        """Return the row index, start offset, word count and MinHash value of every window."""
        shingle_hashes = shingles(words.hashes, shingle_words)
        counts = np.maximum(words.hashes.lengths - window_size + 1, 0)
        window_mins = _sliding_window_min(
            shingle_hashes.values, window_size - shingle_words + 1
        ).view(np.int64)
        row_ids = np.repeat(np.arange(len(counts)), counts)
        buckets = window_mins[concat_ranges(shingle_hashes.offsets[:-1], counts)]
        return np.stack(
            [
                row_ids,
                concat_ranges(0, counts),
                np.full_like(row_ids, window_size),
                buckets,
            ]
        )

    def add_content_hashes(words: Words, spans: np.ndarray) -> tuple[np.ndarray, dict]:
        row_ids, starts, lengths, buckets = map(np.ascontiguousarray, spans)
        hashes = hash_word_runs(
            words.hashes.values, words.hashes.offsets[row_ids] + starts, lengths
        )
        columns = {"first_word": starts, "n_words": lengths, "bucket": buckets}
        return row_ids, columns | {"content": hashes.view(np.int64)}

    def extract_spans(_: pa.RecordBatch, words: Words) -> tuple[np.ndarray, dict]:
        row_ids, _, _, buckets = windows = build_windows(words)
        starts = np.flatnonzero(
            np.diff(row_ids, prepend=-1) | np.diff(buckets, prepend=0)
        )
        spans = windows[:, starts]
        spans[2] += np.diff(starts, append=len(row_ids)) - 1
        return add_content_hashes(words, spans)

    def extract_windows(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, dict]:
        *_, buckets = windows = build_windows(words)
        is_candidate = np.isin(buckets, RaggedArray.from_arrow(batch["bucket"]).values)
        return add_content_hashes(words, windows[:, is_candidate])

    spans = _filter_shared_buckets(stored(_scan_words(texts, extract_spans, schema)))
    spans = stored(_flag_duplicate_spans(spans, "bucket", "content"))
    candidate_texts = _join_collected_values(
        texts, _filter_shared_buckets(spans.where("NOT is_later")), "bucket"
    )
    window_spans = _flag_duplicate_spans(
        stored(_scan_words(candidate_texts, extract_windows, schema)),
        "bucket",
        "content",
    )
    return spans.unionByName(window_spans).where("is_later").select(*SPAN)


def remove_word_spans(
    text: pa.Array, first_words: np.ndarray, n_words: np.ndarray
) -> tuple[bytes, int]:
    """Remove word spans from one text and return the result with the number of words removed.

    Of the whitespace before and after a removed span, the side with more line breaks is kept.
    """
    words = split_words(text)
    word_count = len(words.starts)
    data = words.data[:-1].tobytes()
    start_counts = np.bincount(first_words, minlength=word_count + 1)
    is_removed = (
        np.cumsum(
            start_counts - np.bincount(first_words + n_words, minlength=word_count + 1)
        )
        > 0
    )
    parts, position = [], 0
    for start_word, end_word in (
        np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).tolist()
    ):
        start = words.ends[start_word - 1] if start_word else 0
        end = words.starts[end_word] if end_word < word_count else len(data)
        separators = (
            data[start : words.starts[start_word]],
            data[words.ends[end_word - 1] : end],
        )
        separator = (
            max(separators, key=lambda sep: sep.count(b"\n"))
            if start_word and end_word < word_count
            else b""
        )
        parts += [data[position:start], separator]
        position = end
    return b"".join(parts) + data[position:], int(is_removed.sum())


def _remove_word_spans_batch(
    texts: pa.Array, first_words: pa.Array, n_words: pa.Array
) -> pa.Array:
    spans = zip(RaggedArray.from_arrow(first_words), RaggedArray.from_arrow(n_words))
    deduped = texts.cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for i, (starts, lengths) in enumerate(spans):
        if len(starts):
            deduped[i], n_removed[i] = remove_word_spans(
                texts.slice(i, 1), starts, lengths
            )
    columns = pa.array(deduped, pa.binary()).view(pa.string()), pa.array(n_removed)
    return pa.StructArray.from_arrays(columns, ["text", "removed"])


def remove_repeated_passages(
    documents: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove content seen in an earlier document from each row's `text` and add `n_removed_words`.

    Documents are ordered by `doc_id`, nulls last. Rows with the same id are treated as one
    document, and content repeated only within a document is preserved. Null or empty text is
    unchanged, long text is searched in full, and a fully duplicated text becomes empty. Other
    columns pass through, except that `n_chars` is updated to match the text and an existing
    `n_removed_words` is overwritten. Empty input gives an empty result.
    """
    texts = documents.select(*document_key(), "text")
    spans = _find_duplicate_paragraphs(texts, config).union(
        _find_duplicate_passages(texts, config.passage_words)
    )
    spans_by_doc = spans.groupBy(*KEY).agg(
        collect_set(struct("first_word", "n_words")).alias("cuts")
    )
    rows = join_by_key(
        pack_row(documents, *document_key()), stored(spans_by_doc), "left"
    )
    remove_spans_udf = arrow_udf(_remove_word_spans_batch, "text string, removed long")
    text_to_dedup = when(isnotnull("cuts"), col("row.text"))
    rows = rows.withColumn(
        "cut", remove_spans_udf(text_to_dedup, "cuts.first_word", "cuts.n_words")
    )
    return unpack_row_with_text(
        rows, coalesce("cut.text", "row.text"), n_removed_words=col("cut.removed")
    )
