"""Column functions for lossless byte-level BPE encoding and decoding. Neither requires a shuffle."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.texts import Texts, map_texts
from riskloom.llm.tokens.merge_trees import PairMerger, build_merge_table
from riskloom.llm.tokens.word_cache import ID_TYPE, SPLIT_PATTERN, WordCache


class ByteBpe:
    """A byte-level BPE tokenizer over a token-to-rank mapping, as returned by ``read_ranks``. Token ids are ranks.

    Ids are packed into one binary value per text, as little-endian unsigned 32-bit integers; ``unpack_ids``
    converts them to an array.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._vocabulary = spark.sparkContext.broadcast(
            (ranks, *build_merge_table(ranks))
        )

    def encode(self, text: Column) -> Column:
        """Encode text as packed token ids, applying BPE merges to each ``SPLIT_PATTERN`` match independently.

        NULL is treated as empty text and produces no ids. Special token strings are encoded as ordinary text.
        Letter and digit classification depends on the Unicode version of the ``regex`` module.
        """
        vocabulary = self._vocabulary

        def encode_slices(slices: Iterator[Texts]) -> Iterator[pa.Array]:
            ranks = vocabulary.value[0]
            merger = PairMerger(*vocabulary.value)
            cache = WordCache(lambda words: encode_words(words, ranks, merger))
            return (cache.encode(texts).to_arrow() for texts in slices)

        return map_texts(text, encode_slices, "binary")

    def decode(self, ids: Column) -> Column:
        """Decode packed token ids to bytes. NULL decodes to empty bytes; an out-of-vocabulary id raises an error."""
        vocabulary = self._vocabulary

        def decode_slices(slices: Iterator[Texts]) -> Iterator[pa.Array]:
            id_to_token = {rank: token for token, rank in vocabulary.value[0].items()}
            tokens = pa.array(
                [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)],
                pa.large_binary(),
            )
            for packed in slices:
                decoded_tokens = tokens.take(
                    np.minimum(packed.data.view(ID_TYPE), len(tokens) - 1)
                )
                if decoded_tokens.null_count:
                    raise ValueError("A token id is not in the vocabulary")
                decoded = Texts.of(decoded_tokens)
                yield Texts(
                    decoded.data, decoded.offsets[packed.offsets // ID_TYPE.itemsize]
                ).to_arrow()

        return map_texts(ids, decode_slices, "binary")


def encode_words(
    words: list[bytes], ranks: dict[bytes, int], merger: PairMerger
) -> Texts:
    """Return the packed token ids of each word. Invalid UTF-8 bytes are treated as symbols, so they are preserved."""
    split = regex.compile(SPLIT_PATTERN).findall
    matches = [split(word.decode(errors="surrogateescape")) for word in words]
    pieces = [
        piece.encode(errors="surrogateescape") for piece in chain.from_iterable(matches)
    ]
    ids = merger.encode(
        Texts.join(pieces),
        np.array([ranks.get(piece, -1) for piece in pieces], np.int64),
    )
    return Texts(
        ids.data,
        ids.offsets[
            lengths_to_offsets([len(word_matches) for word_matches in matches])
        ],
    )
