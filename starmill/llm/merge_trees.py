"""Byte pair encoding (BPE) merges, using one segment tree per text piece.

Within a piece, the adjacent token pair with the lowest rank is merged, leftmost first, until no
pair has a rank. Each token is identified by its starting byte offset. Its leaf packs the rank of
the pair it forms with the next token, followed by its offset, into one integer, so the minimum at
the root identifies the next merge. Each merge updates three leaves, so a piece of n bytes takes
O(n log n) time in the worst case.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.arrays import RaggedArray, concat_ranges, text_bytes

Ranks = Mapping[bytes, int]

NO_RANK = 1 << 24

# Maximum piece length for the vectorized merge, and the number of pieces per batch.
MAX_VECTORIZED_BYTES = 128
MERGE_BATCH_SIZE = 4096


class BpeMerger:
    """A BPE rank table indexed for batch merging. A token's id is its rank."""

    def __init__(self, ranks: Ranks):
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._ranks = ranks
        self._pairs = pd.Index(pairs)
        self._pair_ranks = np.array([*pairs.values(), NO_RANK])
        self._tokens = pa.array(ranks, pa.large_binary())
        self._ids = np.array([*ranks.values()])
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids. A piece already in the vocabulary maps to a single id."""
        pieces = pieces.cast(pa.large_binary())
        vocab_idx = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        sizes = np.maximum(pc.binary_length(pieces).to_numpy(), 2)
        widths = np.where(
            vocab_idx < 0, 1 << np.ceil(np.log2(sizes)).astype(np.int64), 0
        )
        indices = [np.flatnonzero(widths == 0)]
        ids = [
            RaggedArray(
                self._ids[vocab_idx[indices[0]]], np.ones_like(indices[0])
            ).to_arrow()
        ]
        for width in np.unique(widths[widths > 0]).tolist():
            bucket = np.flatnonzero(widths == width)
            for start in range(0, len(bucket), MERGE_BATCH_SIZE):
                indices.append(bucket[start : start + MERGE_BATCH_SIZE])
                batch = pieces.take(indices[-1])
                if width <= MAX_VECTORIZED_BYTES:
                    ids.append(self._merge_in_step(text_bytes(batch), width).to_arrow())
                else:
                    ids.append(pa.array(map(self._merge_alone, batch.to_pylist())))
        input_order = np.argsort(np.concatenate(indices), kind="stable")
        return pa.concat_arrays(ids).cast(pa.list_(pa.int32())).take(input_order)

    def _merge_in_step(self, pieces: RaggedArray, width: int) -> RaggedArray:
        """Run vectorized merges over a batch, applying one merge per piece in each iteration.

        Each piece has a tree of `width` leaves. The trees are stored contiguously, `2 * width`
        slots each, and the leaf for a position is at `position + width`.
        """
        stride = 2 * width
        slots = np.arange(len(pieces) * stride)
        bases = np.arange(len(pieces)) * stride
        ids = np.full(len(slots), NO_RANK)
        tree = np.full(len(slots), NO_RANK * width)
        next_pos, prev_pos = slots + 1, slots - 1
        prev_pos[bases] = bases

        def set_leaves(positions: np.ndarray) -> None:
            pairs = self._pairs.get_indexer(
                ids[positions] << 32 | ids[next_pos[positions]]
            )
            tree[positions + width] = self._pair_ranks[pairs] * width + (
                positions & width - 1
            )

        positions = concat_ranges(bases, pieces.lengths)
        ids[positions] = self._byte_ids[pieces.values]
        set_leaves(positions)
        trees, level = tree.reshape(-1, stride), width
        while level := level // 2:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(bases := bases[tree[bases + 1] < NO_RANK * width]):
            merged_ids, offsets = np.divmod(tree[bases + 1], width)
            starts = bases + offsets
            right_starts = next_pos[starts]
            ends = next_pos[starts] = next_pos[right_starts]
            prev_pos[ends], ids[starts], ids[right_starts] = starts, merged_ids, NO_RANK
            positions = np.concatenate((prev_pos[starts], starts, right_starts))
            set_leaves(positions)
            nodes = positions + width
            node_bases = np.tile(bases, 3)
            for _ in range(width.bit_length() - 1):
                min_values = np.minimum(tree[nodes], tree[nodes ^ 1])
                nodes = nodes + node_bases >> 1
                tree[nodes] = min_values
        is_token = ids < NO_RANK
        return RaggedArray(ids[is_token], is_token.reshape(-1, stride).sum(axis=1))

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Merge one long piece in pure Python to avoid NumPy overhead on its many iterations."""
        size, get_rank = len(piece), self._ranks.get
        no_pair = NO_RANK * size
        leaves = [
            get_rank(piece[pos : pos + 2], NO_RANK) * size + pos
            for pos in range(size - 1)
        ]
        tree = [no_pair] * size + leaves + [no_pair]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def update(pos: int, value: int) -> None:
            node = size + pos
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node = node // 2

        while tree[1] < no_pair:
            start = tree[1] % size
            right_start = next_pos[start]
            prev_start = prev_pos[start]
            end = next_pos[start] = next_pos[right_start]
            prev_pos[end] = start
            update(right_start, no_pair)
            if prev_start >= 0:
                update(
                    prev_start,
                    get_rank(piece[prev_start:end], NO_RANK) * size + prev_start,
                )
            rank = (
                get_rank(piece[start : next_pos[end]], NO_RANK)
                if end < size
                else NO_RANK
            )
            update(start, rank * size + start)

        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[piece[start : next_pos[start]]])
            start = next_pos[start]
        return ids
