"""Shingle sets and MinHash LSH bands, computed by one-permutation hashing with optimal densification.

A single hash function partitions a set's shingles into bins, and each bin keeps its minimum hash (Li, Owen and Zhang,
2012). An empty bin follows its own probe sequence until it finds a non-empty bin (Shrivastava, 2017). The probability
that two sets collide in any given bin then equals their Jaccard similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from riskloom.llm.arrays import to_list_array, splitmix64_mix, lengths_to_offsets
from riskloom.llm.texts import Texts, map_texts


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration. The defaults miss one in eight million pairs with Jaccard similarity 0.8."""

    shingle_words: int = 5
    bands: int = 40
    band_bins: int = 5

    def shingles(self, text: Column) -> Column:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        The text is split into words on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
        ``shingle_words`` words yields one shingle. A text that has no words or is NULL yields none.
        """

        def compute_shingles(batches: Iterator[Texts]) -> Iterator[pa.Array]:
            for texts in batches:
                shingle_sets = [self._shingle_set(text) for text in texts]
                yield pa.ListArray.from_arrays(
                    lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
                    np.concatenate(shingle_sets),
                )

        return map_texts(text, compute_shingles, "array<long>")

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``n_shingles``, the 128-bit ``set_id`` of the shingle set, and its LSH ``buckets``."""

        def compute_sketches(batches: Iterator[Texts]) -> Iterator[pa.Array]:
            for texts in batches:
                shingle_sets = [self._shingle_set(text) for text in texts]
                fields = {
                    "n_shingles": pa.array(
                        [len(hashes) for hashes in shingle_sets], pa.int64()
                    ),
                    "set_id": pa.array(
                        [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]
                    ),
                    "buckets": to_list_array(
                        self._buckets(self.signatures(shingle_sets))
                    ),
                }
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return map_texts(
            text,
            compute_sketches,
            "struct<n_shingles: long, set_id: binary, buckets: array<long>>",
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the MinHash signature matrix, with one row of bin minima per set of shingle hashes."""
        n_bins = self.bands * self.band_bins
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        hashes = np.concatenate(shingle_sets).view(np.uint64)
        bin_indices = np.repeat(np.arange(len(shingle_sets)) * n_bins, sizes) + (
            hashes % n_bins
        ).astype(np.int64)
        minima = np.full(len(shingle_sets) * n_bins, np.iinfo(np.uint64).max)
        np.minimum.at(minima, bin_indices, hashes)
        is_filled = np.zeros(len(minima), bool)
        is_filled[bin_indices] = True

        empty_bins = np.flatnonzero(~is_filled & np.repeat(sizes > 0, n_bins))
        probes = np.arange(n_bins, dtype=np.uint64)
        while len(empty_bins):
            probes += n_bins
            probe_offsets = (splitmix64_mix(probes) % n_bins).astype(
                np.int64
            ) - np.arange(n_bins)
            source_bins = empty_bins + probe_offsets[empty_bins % n_bins]
            found = is_filled[source_bins]
            minima[empty_bins[found]] = minima[source_bins[found]]
            empty_bins = empty_bins[~found]
        return minima.reshape(len(shingle_sets), n_bins)

    def _shingle_set(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = splitmix64_mix(hashes) + word_hashes[offset : offset + len(hashes)]
        hashes = np.sort(hashes.view(np.int64))
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        bucket_keys = np.arange(self.bands, dtype=np.uint64)
        for band_values in np.split(signatures, self.band_bins, axis=1):
            bucket_keys = splitmix64_mix(bucket_keys + band_values)
        return bucket_keys.view(np.int64)
