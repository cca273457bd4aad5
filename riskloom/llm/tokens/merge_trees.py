"""Byte-pair merging in O(n log n) for a piece of n bytes, using a segment tree over its byte positions.

Leaf ``p`` stores the rank of the token pair starting at byte ``p``, with ``p`` in its low bits. Each internal node
stores the minimum of its children, so the root is the leftmost lowest-ranked pair. A merge updates three leaves:
those of the pair's two tokens and that of the preceding token. Pieces of similar length are batched as rows of one
matrix, so each merge step is vectorised.
"""

import numpy as np
import pandas as pd

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.texts import Texts
from riskloom.llm.tokens.word_cache import ID_TYPE

_NO_RANK = (1 << 31) - 1
_POSITION_MASK = (1 << 32) - 1
_MATRIX_LEAVES = 1 << 16


def build_merge_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return all mergeable token pairs, packed as ``left << 32 | right``, and the ranks of the merged tokens."""
    merges = {
        ranks[token[:split]] << 32 | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    return np.fromiter(merges, np.int64), np.fromiter(merges.values(), np.int64)


class _MinSegmentTrees:
    """One min segment tree per row of ``leaves``. The row width must be a power of two."""

    def __init__(self, leaves: np.ndarray):
        self._width = leaves.shape[1]
        self._levels = np.arange(self._width.bit_length())[:, None]
        nodes = np.concatenate([np.empty_like(leaves), leaves], axis=1)
        for size in self._width >> self._levels[1:, 0]:
            children = nodes[:, 2 * size : 4 * size]
            nodes[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])
        self._nodes = nodes.ravel()

    def minima(self, rows: np.ndarray) -> np.ndarray:
        """Return the minimum leaf value of each row."""
        return self._nodes[2 * self._width * rows + 1]

    def update(
        self, rows: np.ndarray, positions: np.ndarray, values: np.ndarray | int
    ) -> None:
        """Set one leaf per row, and update its ancestors with the running minimum of the value and path siblings."""
        path = 2 * self._width * rows + ((self._width + positions) >> self._levels)
        candidates = np.empty_like(path)
        candidates[0], candidates[1:] = values, self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(candidates)


class PairMerger:
    """Tokenizes pieces of text by repeatedly merging the leftmost lowest-ranked pair of adjacent tokens."""

    def __init__(
        self, ranks: dict[bytes, int], pairs: np.ndarray, merged_ranks: np.ndarray
    ):
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        self._pairs = pd.Index(pairs)
        self._merged = np.append(merged_ranks, _NO_RANK)

    def encode(self, pieces: Texts, vocab_ids: np.ndarray) -> Texts:
        """Return the packed ids of each piece. A piece with a non-negative ``vocab_ids`` entry encodes to that id."""
        starts = pieces.offsets[:-1]
        lengths = np.diff(pieces.offsets)
        token_ids = np.full(len(pieces.data), _NO_RANK)
        token_ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        # Every row ends in padding, which acts as a sentinel neighbour for its first and last tokens.
        widths = np.where(vocab_ids >= 0, 0, 1 << np.frexp(lengths)[1].astype(np.int64))
        for width in np.unique(widths[widths > 0]).tolist():
            piece_indices = np.flatnonzero(widths == width)
            batch_size = max(_MATRIX_LEAVES // width, 1)
            for rows in np.split(
                piece_indices, np.arange(batch_size, len(piece_indices), batch_size)
            ):
                in_bounds = np.arange(width) < lengths[rows, None]
                byte_positions = (starts[rows, None] + np.arange(width))[in_bounds]
                tokens = np.full(in_bounds.shape, _NO_RANK)
                tokens[in_bounds] = self._byte_ids[pieces.data[byte_positions]]
                token_ids[byte_positions] = self._merge_rows(tokens)[in_bounds]
        is_token_start = token_ids != _NO_RANK
        packed = token_ids[is_token_start].astype(ID_TYPE).view(np.uint8)
        return Texts(
            packed,
            ID_TYPE.itemsize * lengths_to_offsets(is_token_start)[pieces.offsets],
        )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return (
            self._merged[self._pairs.get_indexer(left << 32 | right)] << 32 | positions
        )

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply merges to each row until none remain. Each token is stored at the position of its first byte."""
        n_rows, width = matrix.shape
        tokens = matrix.ravel()
        indices = np.arange(matrix.size)
        next_pos, prev_pos = (
            np.roll(indices.reshape(n_rows, width), shift, axis=1).ravel()
            for shift in (-1, 1)
        )
        trees = _MinSegmentTrees(
            self._leaves(tokens, np.roll(tokens, -1), indices % width).reshape(
                n_rows, width
            )
        )
        rows = np.arange(n_rows)
        while True:
            best = trees.minima(rows)
            can_merge = best < _NO_RANK << 32
            rows, best = rows[can_merge], best[can_merge]
            if not len(rows):
                return tokens.reshape(n_rows, width)
            row_offsets = rows * width
            merge_pos = row_offsets + (best & _POSITION_MASK)
            left = prev_pos[merge_pos]
            removed_pos = next_pos[merge_pos]
            right = next_pos[removed_pos]
            tokens[merge_pos], tokens[removed_pos] = best >> 32, _NO_RANK
            next_pos[merge_pos], prev_pos[right] = right, merge_pos

            changed = np.concatenate([left, merge_pos])
            leaves = self._leaves(
                tokens[changed], tokens[next_pos[changed]], changed & (width - 1)
            )
            trees.update(rows, removed_pos - row_offsets, _NO_RANK << 32)
            trees.update(rows, left - row_offsets, leaves[: len(rows)])
            trees.update(rows, merge_pos - row_offsets, leaves[len(rows) :])
