"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), in one pass over a corpus.

Every word has a fixed, sparse index vector of +1 and -1 derived from its hash. Its context vector is the sum of the
index vectors of all co-occurring words, so words used in similar contexts get similar vectors. Words are hashed into
a fixed number of rows, which bounds the table size regardless of vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import splitmix64_mix
from riskloom.llm.texts import Texts

_BLOCK_ROWS = 32
_MERGE_TASKS = 1024


@dataclass(frozen=True)
class RandomIndexing:
    """Builds a ``2 ** row_bits`` by ``dimensions`` embedding table with a context window of ``reach`` words per side.

    Tokens are case-sensitive, and a run of symbols or line breaks is also a token, since both are quality signals.
    """

    row_bits: int = 16
    dimensions: int = 64
    reach: int = 2
    nonzeros: int = 4

    def fit(self, docs: DataFrame) -> np.ndarray:
        """Return unit-length word vectors fitted on all of ``docs``, with the common component removed."""
        texts_df = docs.select(F.col("text").cast("binary"))
        partial_sums_df = texts_df.mapInArrow(
            self._sum_contexts, "block long, sums binary"
        )
        # Use a two-level tree aggregation to keep the fan-in of each merge small, even with many tasks.
        group_sums_df = _sum_blocks(
            partial_sums_df, (F.spark_partition_id() / _MERGE_TASKS).cast("int")
        )
        blocks = _sum_blocks(group_sums_df, F.lit(0)).toArrow()

        contexts = np.zeros(
            ((1 << self.row_bits) // _BLOCK_ROWS, _BLOCK_ROWS * self.dimensions),
            np.float32,
        )
        sums = Texts.of(blocks["sums"]).data.view(np.int64)
        contexts[blocks["block"].to_numpy()] = sums.reshape(-1, contexts.shape[1])
        contexts = contexts.reshape(-1, self.dimensions)
        common_direction = _l2_normalize(contexts.sum(axis=0))
        return _l2_normalize(
            contexts - np.outer(contexts @ common_direction, common_direction)
        )

    @property
    def pooled_width(self) -> int:
        """The number of features that ``pool`` returns per text."""
        return self.dimensions + 4

    def pool(self, texts: Texts, vectors: np.ndarray) -> np.ndarray:
        """Return one row per text: the mean word vector followed by four lexical diversity features.

        These separate repetitive from varied text: the norm of the mean, the relative frequency of the most common
        vector, the ratio of distinct vectors to words, and the log word count. A text with no words gets all zeros.
        """
        hashes, word_ids, offsets = _hash_words(texts)
        rows = self._rows(hashes)[word_ids]
        pooled = np.zeros((len(texts), self.pooled_width), np.float32)
        for text_index, (start, end) in enumerate(pairwise(offsets)):
            if n_words := end - start:
                unique_rows, counts = np.unique(rows[start:end], return_counts=True)
                mean = np.einsum(
                    "w,wd->d",
                    (counts / n_words).astype(np.float32),
                    vectors[unique_rows],
                )
                diversity = [
                    np.linalg.norm(mean),
                    counts.max() / n_words,
                    len(unique_rows) / n_words,
                    np.log(n_words),
                ]
                pooled[text_index] = np.append(mean, diversity)
        return pooled

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.row_bits)).astype(np.int64)

    def _sum_contexts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros(self.dimensions << self.row_bits, np.int64)
        for batch in batches:
            for _, texts in Texts.of(batch["text"]).slices():
                hashes, word_ids, offsets = _hash_words(texts)
                row_starts = self.dimensions * self._rows(hashes)[word_ids]
                text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
                for entry in range(self.nonzeros):
                    columns = (
                        splitmix64_mix(hashes + np.uint64(entry)) % self.dimensions
                    ).astype(np.int64)[word_ids]
                    for distance in range(1, self.reach + 1):
                        signs = (
                            text_indices[distance:] == text_indices[:-distance]
                        ) * (-1) ** entry
                        np.add.at(
                            table, row_starts[distance:] + columns[:-distance], signs
                        )
                        np.add.at(
                            table, row_starts[:-distance] + columns[distance:], signs
                        )
        blocks = table.reshape(-1, _BLOCK_ROWS * self.dimensions)
        nonzero_block_ids = np.flatnonzero(blocks.any(axis=1))
        for block_ids in np.array_split(nonzero_block_ids, 16):
            yield _to_record_batch(block_ids, blocks[block_ids])


def _hash_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the distinct words, each word's index into them, and each text's word offsets."""
    words, offsets = texts.words()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, Texts.of(words.dictionary)), np.uint64
    )
    return hashes, words.indices.to_numpy(), offsets


def _sum_blocks(blocks_df: DataFrame, merge_group: F.Column) -> DataFrame:
    """Repartition by block and merge group, then aggregate each partition's partial sums in a streaming pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            sums = (
                Texts.of(batch["sums"]).data.view(np.int64).reshape(batch.num_rows, -1)
            )
            for block_id, partial_sum in zip(
                batch["block"].to_pylist(), sums, strict=True
            ):
                totals[block_id] = totals.get(block_id, 0) + partial_sum
        if totals:
            yield _to_record_batch(
                np.array(list(totals)), np.stack(list(totals.values()))
            )

    return (
        blocks_df.withColumn("lane", merge_group)
        .repartition("block", "lane")
        .mapInArrow(sum_partition, blocks_df.schema)
    )


def _to_record_batch(block_ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": block_ids,
            "sums": pa.array([row.tobytes() for row in sums], pa.binary()),
        }
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
