"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table.

Text is pre-tokenized into pieces with a regex, and BPE merges are applied to each piece separately.
"""

from __future__ import annotations

import base64
import sys
from functools import cache
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from starmill.llm.arrays import RaggedArray, slice_by_size, text_bytes
from starmill.llm.frames import pack_row, unpack_row
from starmill.llm.merge_trees import BpeMerger, Ranks

# Pre-tokenization pattern used with the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLITTER = regex.compile(SPLIT_PATTERN)

# Sizes in text bytes (encode) and ids (decode). Each distinct word is encoded once per batch.
ENCODE_BATCH_SIZE = 4 << 20
DECODE_BATCH_SIZE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64 token and its rank, which is also its id."""
    entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some bytes have no rank")
    return ranks


@cache
def newer_characters() -> frozenset[str]:
    """Return the letters and digits recognized by `regex` but not by Arrow's Unicode tables.

    Arrow uses the same tables as tiktoken, which treats these characters as symbols when splitting.
    """
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    return frozenset(
        alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()
    )


def _binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | list[int]) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class BpeCodec:
    """Executor-side BPE encoder and decoder for Arrow columns."""

    def __init__(self, ranks: Ranks):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )
        self._merger = BpeMerger(ranks)
        self._newer = newer_characters()

    def split(self, text: str) -> list[str]:
        """Pre-tokenize `text` with the split pattern, treating `newer_characters` as symbols."""
        if self._newer.isdisjoint(text):
            return _SPLITTER.findall(text)
        masked = "".join(
            "\ufffd" if character in self._newer else character for character in text
        )
        return [
            text[match.start() : match.end()] for match in _SPLITTER.finditer(masked)
        ]

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token ids of each text in size-bounded batches."""
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts), ENCODE_BATCH_SIZE):
                yield self._encode_some(texts[row_slice])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        slices = slice_by_size(pc.list_value_length(token_ids), DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [self._decode_some(token_ids[row_slice]) for row_slice in slices]
        )

    def _encode_some(self, texts: pa.Array) -> pa.Array:
        """Encode a batch, splitting each distinct word and merging each distinct piece only once.

        A space after a visible ASCII character always starts a piece, so it is a safe word boundary.
        """
        raw_bytes = text_bytes(texts)
        data = raw_bytes.values
        is_boundary = np.zeros(len(raw_bytes.values) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
        )
        is_boundary[raw_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _binary_column(data, boundaries).dictionary_encode()

        all_pieces, word_offsets = [], [0]
        for word in words.dictionary.to_numpy(zero_copy_only=False):
            all_pieces += self.split(word.decode("utf-8", "replace"))
            word_offsets.append(len(all_pieces))
        pieces = pa.array(all_pieces, pa.large_string()).dictionary_encode()
        ids_by_word = _concat_lists(
            self._merger.merge(pieces.dictionary).take(pieces.indices), word_offsets
        )
        return _concat_lists(
            ids_by_word.take(words.indices),
            np.searchsorted(boundaries, raw_bytes.offsets),
        )

    def _decode_some(self, token_ids: pa.Array) -> pa.Array:
        ids = RaggedArray.from_arrow(token_ids)
        in_range_ids = ids.values[(ids.values >= 0) & (ids.values < len(self._tokens))]
        tokens = self._tokens.take(in_range_ids.astype(np.int32)).drop_null()
        if len(tokens) < len(ids.values):
            raise ValueError("some ids are not in the table of ranks")
        token_bytes = text_bytes(tokens)
        return _binary_column(token_bytes.values, token_bytes.offsets[ids.offsets])


def encode(documents: DataFrame, ranks: Ranks) -> DataFrame:
    """Add `token_ids`, the BPE encoding of each row's full `text`, without special tokens.

    Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, so null ids, duplicate rows and other columns pass through; an existing
    `token_ids` column is overwritten. Empty input gives an empty result. No shuffle is required.
    """
    encode_udf = arrow_udf(BpeCodec(ranks).encode, "array<int>")
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each downstream reference.
    return documents.withColumn("token_ids", encode_udf.asNondeterministic()("text"))


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Add `decoded`, the bytes decoded from each row's `token_ids`.

    A null or empty list decodes to empty bytes, and an unknown id raises an error. Other columns
    pass through; an existing `decoded` column is overwritten.
    """
    return encoded.withColumn(
        "decoded", arrow_udf(BpeCodec(ranks).decode, "binary")("token_ids")
    )


def round_trip(documents: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode and decode in one pass, handling edge cases as `encode` and `decode` do.

    Token ids are returned as `packed_ids` in the token file format: little-endian uint32.
    """
    codec = BpeCodec(ranks)

    @arrow_udf("packed_ids binary, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in codec.encode(batches):
            ids = RaggedArray.from_arrow(token_ids)
            fields = _binary_column(
                ids.values.astype("<u4"), 4 * ids.offsets
            ), codec.decode(token_ids)
            yield pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

    packed_rows = pack_row(
        documents, encode_and_decode.asNondeterministic()("text").alias("trip")
    )
    return unpack_row(
        packed_rows, packed_ids=col("trip.packed_ids"), decoded=col("trip.decoded")
    )
