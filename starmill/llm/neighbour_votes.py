"""A weighted k-nearest-neighbours text classifier.

Texts are embedded with latent semantic analysis: hashed term counts are weighted by inverse
document frequency and projected onto the leading singular vectors of the labelled examples. The
example vectors are broadcast, and each batch of documents is compared with all of them.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, when, xxhash64

from starmill.llm.arrays import RaggedArray, bounded, mix64
from starmill.llm.frames import WORD, stored
from starmill.llm.words import Words, build_byte_classes, split_words

WORD_TERMS, SHAPE_TERMS = 512, 512
TERMS = WORD_TERMS + SHAPE_TERMS

# One class each for uppercase, digits and every punctuation mark; other bytes count as letters.
SHAPE_BYTE_CLASSES = build_byte_classes(
    string.ascii_uppercase, string.digits, *string.punctuation
)

_ROW_BATCH_SIZE = 512


def _word_shapes(words: Words) -> np.ndarray:
    """Encode each word's first two and last byte classes, and if it repeats the previous word."""
    hashes = words.hashes.values
    is_first = np.diff(words.hashes.owners, prepend=-1) > 0
    shapes = ((hashes == np.roll(hashes, 1)) & ~is_first).astype(np.uint64)
    for offsets in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 8 | SHAPE_BYTE_CLASSES[words.data[offsets]]
    return shapes


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the hashed word and word shape counts, one row per text."""
    words = split_words(texts)
    term_ids = (
        words.hashes.values % WORD_TERMS,
        WORD_TERMS + mix64(_word_shapes(words)) % SHAPE_TERMS,
    )
    flat_indices = words.hashes.owners * TERMS + np.stack(term_ids).view(np.int64)
    counts = np.bincount(flat_indices.ravel(), minlength=len(texts) * TERMS)
    return np.sqrt(counts.astype(np.float32)).reshape(len(texts), TERMS)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        yield from pa.Table.from_batches([batch]).to_batches(_ROW_BATCH_SIZE)


@dataclass(frozen=True)
class LabelledExamples:
    """Labelled unit vectors and the `projection` from term weights into their latent space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def from_terms(
        cls, terms: np.ndarray, labels: np.ndarray, dimensions: int
    ) -> LabelledExamples:
        idf = (1 + np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0)))).astype(
            np.float32
        )
        tfidf = _l2_normalize(terms * idf)
        eigvals, eigvecs = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
        eigvecs = eigvecs[:, -dimensions:][:, eigvals[-dimensions:] > 1e-5].astype(
            np.float32
        )
        return cls(idf[:, None] * eigvecs, _l2_normalize(tfidf @ eigvecs), labels)

    def vote(
        self, texts: pa.Array, n_neighbours: int, temperature: float
    ) -> np.ndarray:
        """Average the labels of each text's neighbours, weighted by exp(cosine/temperature)."""
        base_rate = (self.labels.sum() + 1) / (len(self.labels) + 2)
        if not (k := min(n_neighbours, len(self.labels))):
            return np.full(len(texts), base_rate)
        vectors = _l2_normalize(term_weights(texts) @ self.projection)
        similarities = vectors @ self.vectors.T
        top_indices = np.argpartition(similarities, -k, axis=1)[:, -k:]
        top_similarities = np.take_along_axis(similarities, top_indices, axis=1).astype(
            np.float64
        )
        weights = np.exp(
            (top_similarities - top_similarities.max(axis=1, keepdims=True))
            / temperature
        )
        scores = (weights * self.labels[top_indices]).sum(axis=1) / weights.sum(axis=1)
        return np.where(vectors.any(axis=1), scores, base_rate)


def fit_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dimensions: int = 64,
) -> LabelledExamples:
    """Fit the classifier on documents whose `doc_id` has a `label` of 0 or 1 in `labels`.

    At most `max_examples` are sampled by id hash, which bounds the data collected and broadcast.
    Null ids, other labels and texts without words are ignored. Multiple labels for a document are
    averaged. If several texts share an id, the first in code point order is used.
    """
    doc_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    doc_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").join(
        broadcast(stored(sampled_labels)), "doc_id"
    )
    non_blank_text = when(col("text").rlike(WORD), col("text"))
    texts = texts.groupBy("doc_id", "label").agg(F.min(non_blank_text).alias("text"))

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            terms = RaggedArray(
                term_weights(batch["text"]).ravel(), np.full(len(batch), TERMS)
            )
            yield batch.drop_columns("text").append_column("terms", terms.to_arrow())

    texts = texts.where(isnotnull("text")).select(
        col("doc_id").cast("long"), "label", "text"
    )
    features = texts.mapInArrow(
        vectorize, "doc_id long, label double, terms array<float>"
    )
    examples = features.toArrow().sort_by("doc_id")
    terms = RaggedArray.from_arrow(examples["terms"]).values.reshape(-1, TERMS)
    return LabelledExamples.from_terms(terms, examples["label"].to_numpy(), dimensions)


def score_by_neighbours(
    documents: DataFrame,
    examples: LabelledExamples,
    n_neighbours: int = 15,
    temperature: float = 0.03,
) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1] per input row; higher means label 1 is more likely.

    The score depends only on the text, which is never truncated. A text that is null or has no
    words gets the smoothed base rate of the examples; with no examples, every score is 0.5. Ties
    for the k-th neighbour are broken arbitrarily. Null ids and duplicate rows pass through. Other
    columns are ignored, and empty input gives an empty result. No shuffle is required.
    """
    broadcast_examples = documents.sparkSession.sparkContext.broadcast(vars(examples))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LabelledExamples(**broadcast_examples.value)
        for batch in _split_batches(batches):
            scores = model.vote(batch["text"], n_neighbours, temperature)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(score_batches, "doc_id long, score double")
