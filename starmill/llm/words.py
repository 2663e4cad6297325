"""Vectorized tokenization and word shingling of text batches, using 64-bit hashes."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmill.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    text_bytes,
)


def build_byte_classes(*groups: str) -> np.ndarray:
    """Build a lookup table from byte to group index. Unlisted bytes form one extra class."""
    byte_classes = np.full(256, len(groups), np.uint8)
    for class_id, group in enumerate(groups):
        byte_classes[list(group.encode())] = class_id
    return byte_classes


# A word is a run of bytes of the same class. Class 0 holds the delimiters.
WHITESPACE_BYTE_CLASSES = build_byte_classes(string.whitespace)
PUNCTUATION_BYTE_CLASSES = build_byte_classes(string.whitespace, string.punctuation)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    `data` holds the texts' bytes, each text followed by a newline. `starts` and `ends` are the
    words' byte offsets. `hashes` holds ASCII case-insensitive word hashes, grouped by text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray

    def by_line(self) -> RaggedArray:
        """Return the word hashes grouped by line, skipping lines without words."""
        line_ends = np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n")))
        lengths = np.diff(line_ends, prepend=0)
        return RaggedArray(self.hashes.values, lengths[lengths > 0])


def split_words(
    texts: pa.Array, byte_classes: np.ndarray = WHITESPACE_BYTE_CLASSES
) -> Words:
    """Tokenize the texts and hash each word. Null texts yield no words."""
    raw = text_bytes(texts)
    data = np.insert(raw.values, raw.offsets[1:], ord("\n"))
    class_ids = byte_classes.take(data)
    boundaries = np.flatnonzero(np.diff(class_ids, prepend=np.uint8(0)) != 0)
    start_indices = np.flatnonzero(class_ids[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    counts = np.diff(np.searchsorted(starts, lengths_to_offsets(raw.lengths + 1)))
    return Words(
        data, starts, ends, RaggedArray(_hash_spans(data, starts, ends), counts)
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte chunks, mixing in the remaining length to encode chunk position."""
    lowercased = data.tobytes().lower() + bytes(8)
    uint64_windows = np.ndarray(len(data), "<u8", lowercased, strides=(1,))
    chunk_counts = (ends - starts + 7) // 8
    chunk_offsets = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining = (np.repeat(ends, chunk_counts) - chunk_offsets).view(np.uint64)
    chunks = uint64_windows[chunk_offsets] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        mix64(chunks + remaining * GOLDEN_GAMMA), lengths_to_offsets(chunk_counts)[:-1]
    )


def hash_word_runs(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash of each run of words, in constant time per run."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), GOLDEN_GAMMA).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(len(hashes), inverse).cumprod()[starts]
    return mix64((prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers)


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each list's `width`-word shingles in order. Shorter lists yield one, or none if empty."""
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    widths = np.repeat(np.minimum(words.lengths, width), counts)
    return RaggedArray(
        hash_word_runs(words.values, concat_ranges(words.offsets[:-1], counts), widths),
        counts,
    )


def shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return each list's distinct shingle hashes in ascending order."""
    hashes = shingles(words, width)
    for values in hashes:
        values.sort()
    is_first_occurrence = np.ones(len(hashes.values), bool)
    is_first_occurrence[1:] = hashes.values[1:] != hashes.values[:-1]
    is_first_occurrence[hashes.offsets[:-1][hashes.lengths > 0]] = True
    return hashes.where(is_first_occurrence)
