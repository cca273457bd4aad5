"""Per-task tokenization cache that avoids re-encoding repeated words.

Token ids are packed into byte strings as little-endian unsigned 32-bit integers.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from riskloom.llm.texts import Texts, map_texts

# Pre-tokenization pattern that GPT-2-style byte-level BPE tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 128 << 20

_ENTRY_OVERHEAD = 130
_IS_ASCII_LETTER = np.array([bytes([c]).isalpha() for c in range(256)])
_IS_OTHER_ASCII = ~_IS_ASCII_LETTER & (np.arange(256) < 128)
# Whitespace is either an ASCII byte up to 0x20 or a multi-byte UTF-8 character with one of these lead bytes.
_STARTS_NO_SPACE = np.array(
    [c > 0x20 and c not in b"\xc2\xe1\xe2\xe3" for c in range(256)]
)


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses.

    Texts are split only where ``SPLIT_PATTERN`` splits regardless of context: after a run of ASCII letters and before
    a word's leading space. The ids therefore match those from encoding the whole text.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], Texts]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def encode(self, texts: Texts) -> Texts:
        """Return the packed token ids of each text."""
        data = texts.data
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-1] = (data[:-1] == 0x20) & _STARTS_NO_SPACE[data[1:]]
        is_word_start[1:] |= _IS_ASCII_LETTER[data[:-1]] & _IS_OTHER_ASCII[data[1:]]
        words, text_boundaries = texts.cut(is_word_start)
        dict_array = words.to_arrow().dictionary_encode()
        ids = Texts.of(
            pa.array(self._look_up(dict_array.dictionary), pa.large_binary()).take(
                dict_array.indices
            )
        )
        return Texts(ids.data, ids.offsets[text_boundaries])

    def _look_up(self, distinct_words: pa.Array) -> list[bytes]:
        if self._size > CACHE_BYTES:
            self._known, self._size = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded_words = list(map(self._known.get, words))
        misses = [index for index, ids in enumerate(encoded_words) if ids is None]
        if misses:
            for index, ids in zip(
                misses,
                self._encode_words([words[index] for index in misses]),
                strict=True,
            ):
                encoded_words[index] = self._known[words[index]] = ids
                self._size += _ENTRY_OVERHEAD + 2 * len(ids)
        return encoded_words


def unpack_ids(packed_ids: Column) -> Column:
    """Unpack token ids into an array of integers. NULL produces an empty array."""

    def to_list_array(ids: Texts) -> pa.Array:
        return pa.ListArray.from_arrays(
            ids.offsets // ID_TYPE.itemsize, ids.data.view(ID_TYPE).astype(np.int32)
        )

    return map_texts(
        packed_ids, lambda batches: map(to_list_array, batches), "array<int>"
    )
