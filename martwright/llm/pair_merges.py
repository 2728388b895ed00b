"""The byte-level BPE merge loop, implemented with a segment tree.

Each leaf represents a byte position and holds the rank of the token pair starting there, with the
position packed into its low bits. Each internal node holds the minimum of its two children, so the
root is the leftmost pair with the lowest rank. A merge updates three leaves: those of the removed
token, the merged token and its live left neighbour. A piece of n bytes therefore takes O(n log n)
steps, whereas rescanning after each merge would take O(n^2).

Words are short and numerous, so their trees are updated with vectorised operations, one merge per
tree per step. Long pieces are too rare to amortise NumPy call overhead, so each is merged in a
scalar loop.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from martwright.llm.arrays import positions_within_runs

MAX_VECTORIZED_LENGTH = 64

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_PAIR = np.iinfo(np.int64).max
_TOMBSTONE = -1


class PairMerges:
    """BPE merge rules from a rank table: two tokens merge if their concatenation has a rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        self._merged = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(self._merged, np.int64))
        self._pair_ranks = np.array([*self._merged.values(), _TOMBSTONE], np.int64)

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge within each piece and return the id of the token starting at each byte, or -1."""
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        for level in range(1, MAX_VECTORIZED_LENGTH.bit_length()):
            width = 1 << level
            piece_indices = np.flatnonzero((lengths > width // 2) & (lengths <= width))
            rows = np.repeat(np.arange(len(piece_indices)), lengths[piece_indices])
            columns = positions_within_runs(lengths[piece_indices])
            positions = offsets[piece_indices][rows] + columns
            padded_ids = np.full((len(piece_indices), width), _TOMBSTONE)
            padded_ids[rows, columns] = ids[positions]
            ids[positions] = self._merge_side_by_side(padded_ids)[rows, columns]
        for piece_idx in np.flatnonzero(lengths > MAX_VECTORIZED_LENGTH):
            piece_slice = slice(offsets[piece_idx], offsets[piece_idx + 1])
            ids[piece_slice] = self._merge_alone(ids[piece_slice].tolist())
        return ids

    def _merge_side_by_side(self, padded_ids: np.ndarray) -> np.ndarray:
        """Apply vectorised merges to a matrix with one piece per row.

        Column ``width`` is a sentinel that stands in for a missing neighbour.
        """
        num_pieces, width = padded_ids.shape
        ids = np.column_stack([padded_ids, np.full(num_pieces, _TOMBSTONE)])
        next_pos = np.tile(np.minimum(np.arange(1, width + 2), width), (num_pieces, 1))
        prev_pos = np.tile(np.roll(np.arange(width + 1), 1), (num_pieces, 1))

        trees = np.full((num_pieces, 2 * width), _NO_PAIR)
        trees[:, width:] = self._leaves(ids[:, :-1], ids[:, 1:], np.arange(width))
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

        def update_trees(rows: np.ndarray, pos: np.ndarray) -> None:
            min_key = self._leaves(ids[rows, pos], ids[rows, next_pos[rows, pos]], pos)
            node = pos + width
            trees[rows, node] = min_key
            for _ in range(width.bit_length() - 1):
                min_key = np.minimum(min_key, trees[rows, node ^ 1])
                node >>= 1
                trees[rows, node] = min_key

        rows = np.arange(num_pieces)
        while len(rows := rows[trees[rows, 1] != _NO_PAIR]):
            root = trees[rows, 1]
            pos = root & _POSITION_MASK
            before = prev_pos[rows, pos]
            right = next_pos[rows, pos]
            after = next_pos[rows, right]
            ids[rows, pos], ids[rows, right] = root >> _POSITION_BITS, _TOMBSTONE
            next_pos[rows, pos], prev_pos[rows, after] = after, pos
            update_trees(rows, right)
            update_trees(rows, pos)
            update_trees(rows[before < width], before[before < width])
        return ids[:, :width]

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        pair_indices = self._pairs.get_indexer((left << 32 | right).ravel())
        ranks = self._pair_ranks[pair_indices].reshape(left.shape)
        return np.where(ranks == _TOMBSTONE, _NO_PAIR, ranks << _POSITION_BITS | pos)

    def _merge_alone(self, piece: list[int]) -> list[int]:
        width, merge_ranks = len(piece), self._merged
        ids = [*piece, _TOMBSTONE]
        next_pos = list(range(1, width + 2))
        prev_pos = [width, *range(width)]

        def encode_leaf(left: int, right: int, pos: int) -> int:
            rank = merge_ranks.get(left << 32 | right)
            return _NO_PAIR if rank is None else rank << _POSITION_BITS | pos

        tree = [_NO_PAIR] * width + [
            encode_leaf(*pair, pos) for pos, pair in enumerate(pairwise(ids))
        ]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update_tree(pos: int) -> None:
            node = pos + width
            min_key = encode_leaf(ids[pos], ids[next_pos[pos]], pos)
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node >>= 1

        while (root := tree[1]) != _NO_PAIR:
            pos = root & _POSITION_MASK
            before, right = prev_pos[pos], next_pos[pos]
            after = next_pos[right]
            ids[pos], ids[right] = root >> _POSITION_BITS, _TOMBSTONE
            next_pos[pos], prev_pos[after] = after, pos
            update_tree(right)
            update_tree(pos)
            if before < width:
                update_tree(before)
        return ids[:width]
