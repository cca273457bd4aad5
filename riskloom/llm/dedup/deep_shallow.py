"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffixes assigned to one task.

Suffixes are bucketed by their first two bytes, and multikey quicksort sorts each bucket to a shallow depth.
Groups still tied at that depth have long common prefixes. Each is sorted with a blind trie, which reads a suffix
only at branching positions, plus one full comparison. Groups too large for a trie continue with quicksort until
their partitions are small enough. Both steps are vectorized across all groups.
"""

import numpy as np

from riskloom.llm.arrays import sliding_uint64_view, lengths_to_offsets

SHALLOW_DEPTH = 24
TRIE_SUFFIXES = 64


class _Suffixes:
    """Reader for the first ``depth`` bytes of the suffixes of ``data`` at ``starts``, in 8-byte words."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, depth: int):
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])
        self.starts, self.depth = starts, depth
        self._words = sliding_uint64_view(self.data, ">")

    def word(self, suffix_ids: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
        """Return the words at ``offset`` as order-preserving integers. Bytes beyond ``depth`` are zeroed."""
        excess_bits = np.maximum(8 * (offset + 8 - self.depth), 0).astype(np.uint64)
        return (
            self._words[self.starts[suffix_ids] + offset].astype(np.uint64)
            >> excess_bits
            << excess_bits
        )

    def bit(self, suffix_ids: np.ndarray, bit_index: np.ndarray) -> np.ndarray:
        """Return each suffix's bit at ``bit_index``, counting from the most significant bit of its first byte."""
        return (
            self.data[self.starts[suffix_ids] + (bit_index >> 3)]
            >> (7 - (bit_index & 7))
        ) & 1

    def first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each pair's first differing bit beyond ``SHALLOW_DEPTH``, or -1 if there is none."""
        bit_index = np.full(len(left), -1)
        tied_pairs = np.arange(len(left))
        for offset in range(SHALLOW_DEPTH, self.depth, 8):
            diff_bits = self.word(left[tied_pairs], offset) ^ self.word(
                right[tied_pairs], offset
            )
            differs = diff_bits != 0
            bit_length = np.searchsorted(
                1 << np.arange(64, dtype=np.uint64), diff_bits[differs], "right"
            )
            bit_index[tied_pairs[differs]] = 8 * offset + 64 - bit_length
            tied_pairs = tied_pairs[~differs]
        return bit_index


def compute_suffix_ranks(
    data: np.ndarray, starts: np.ndarray, depth: int, sections: np.ndarray
) -> np.ndarray:
    """Return each suffix's rank in the suffix array. Ties on the first ``depth`` bytes share their lowest rank.

    Each start must have ``depth`` bytes available. ``sections`` holds small integers used as the primary sort key.
    """
    suffixes = _Suffixes(data, starts, depth)
    prefixes = (suffixes.word(np.arange(len(starts)), 0) >> 48).astype(np.int64)
    _, buckets, sizes = np.unique(
        sections << 16 | prefixes, return_inverse=True, return_counts=True
    )
    ranks = lengths_to_offsets(sizes)[buckets]
    tied = _multikey_quicksort(suffixes, ranks, buckets, sizes)
    tied = tied[np.argsort(ranks[tied])]
    ranks[tied] += _BlindTries(
        suffixes, tied, np.unique(ranks[tied], return_counts=True)[1]
    ).smaller_counts()
    return ranks


def _multikey_quicksort(
    suffixes: _Suffixes, ranks: np.ndarray, groups: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Refine ``ranks`` by three-way partitioning (Bentley and Sedgewick, 1997). Return the suffixes to sort by trie."""
    members = np.random.default_rng(0).permutation(np.flatnonzero(sizes[groups] > 1))
    groups = groups[members]
    depths = np.zeros(len(sizes), np.int64)
    trie_members = []
    while True:
        unsorted = (sizes > 1) & (depths < suffixes.depth)
        use_trie = unsorted & (depths >= SHALLOW_DEPTH) & (sizes <= TRIE_SUFFIXES)
        trie_members.append(members[use_trie[groups]])
        active = unsorted & ~use_trie
        if not active.any():
            return np.concatenate(trie_members)
        members = members[active[groups]]
        groups = lengths_to_offsets(active)[groups[active[groups]]]
        depths = depths[active]

        words = suffixes.word(members, depths[groups])
        pivots = np.empty(len(depths), np.uint64)
        pivots[groups] = (
            words  # Members are in random order, so the last write per group picks a random pivot.
        )
        groups = 3 * groups + (words >= pivots[groups]) + (words > pivots[groups])
        partition_sizes = np.bincount(groups, minlength=3 * len(depths)).reshape(-1, 3)
        ranks[members] += (partition_sizes.cumsum(axis=1) - partition_sizes).ravel()[
            groups
        ]
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 8, 0]).ravel()


class _BlindTries:
    """One binary blind trie for each consecutive group of ``members``.

    An internal node stores only the index of the bit it tests. Member ``i`` adds node ``i``, with children
    ``links[2 * i]`` and ``links[2 * i + 1]``. Roots are stored last. A negative link ``~i`` is the leaf for ``i``.
    """

    def __init__(self, suffixes: _Suffixes, members: np.ndarray, sizes: np.ndarray):
        self.suffixes, self.members = suffixes, members
        group_starts = lengths_to_offsets(sizes)[:-1]
        self.links = np.concatenate(
            [np.zeros(2 * len(members), np.int64), ~group_starts]
        )
        self.roots = 2 * len(members) + np.repeat(np.arange(len(sizes)), sizes)
        self.bits = np.zeros(len(members), np.int64)
        for offset in range(1, sizes.max(initial=0)):
            self._insert(group_starts[sizes > offset] + offset)

    def smaller_counts(self) -> np.ndarray:
        """Return, for each member, the number of members in its trie that sort strictly before it."""
        counts = np.zeros(len(self.members), np.int64)
        active = np.arange(len(self.members))
        nodes = self.links[self.roots]
        while (is_internal := nodes >= 0).any():
            active = active[is_internal]
            nodes = nodes[is_internal]
            sides = self.suffixes.bit(self.members[active], self.bits[nodes])
            counts[active] += (
                sides * np.bincount(nodes[sides == 0], minlength=len(counts))[nodes]
            )
            nodes = self.links[2 * nodes + sides]
        return counts

    def _insert(self, member_ids: np.ndarray) -> None:
        """Insert one member into each of several tries. A member equal to an existing leaf shares that leaf."""
        leaves = ~self.links[
            self._descend(member_ids, np.full(len(member_ids), 8 * self.suffixes.depth))
        ]
        split_bits = self.suffixes.first_difference(
            self.members[member_ids], self.members[leaves]
        )
        member_ids = member_ids[split_bits >= 0]
        split_bits = split_bits[split_bits >= 0]
        slots = self._descend(member_ids, split_bits)
        sides = self.suffixes.bit(self.members[member_ids], split_bits)
        self.bits[member_ids] = split_bits
        self.links[2 * member_ids + sides] = ~member_ids
        self.links[2 * member_ids + 1 - sides] = self.links[slots]
        self.links[slots] = member_ids

    def _descend(self, member_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Traverse each member's trie until reaching a leaf or its bit limit, and return the final link index."""
        slots = self.roots[member_ids]
        active = np.arange(len(member_ids))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = (nodes >= 0) & (self.bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self.suffixes.bit(
                self.members[member_ids[active]], self.bits[nodes]
            )
        return slots
