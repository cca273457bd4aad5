"""Batched text processing within a task. Texts share one byte buffer and are processed a few megabytes at a time."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets, concat_ranges

SLICE_BYTES = 2 << 20
SLICE_ROWS = 2048

# Byte class lookup: 0 is a word separator, 1 is alphanumeric or part of a multi-byte character, 2 is a symbol.
_BYTE_CLASSES = np.array(
    [
        0 if c in b" \t\r" else 1 if c > 127 or chr(c).isalnum() else 2
        for c in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Texts:
    """Byte strings in one contiguous buffer. String ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating NULL as the empty string."""
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        array = array.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def join(cls, strings: list[bytes]) -> "Texts":
        """Copy Python byte strings into one buffer."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        return cls(
            np.frombuffer(b"".join(strings), np.uint8), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        content = self.data.tobytes()
        return (content[start:end] for start, end in pairwise(self.offsets.tolist()))

    def slices(self) -> Iterator[tuple[int, "Texts"]]:
        """Yield consecutive slices of bounded size, each with the index of its first text. Texts are never split."""
        start = 0
        while start < len(self):
            max_end = (
                np.searchsorted(
                    self.offsets, self.offsets[start] + SLICE_BYTES, "right"
                )
                - 1
            )
            end = int(np.clip(max_end, start + 1, start + SLICE_ROWS))
            offsets = self.offsets[start : end + 1]
            yield start, Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            start = end

    def cut(self, split_mask: np.ndarray) -> tuple["Texts", np.ndarray]:
        """Split the texts before every flagged byte. Return the parts and each text's offsets into them."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return Texts(self.data, offsets), np.searchsorted(offsets, self.offsets)

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Return copies of the given byte ranges of the buffer."""
        return Texts(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def words(self) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split into words (alphanumeric runs and symbol runs). Return them in order, with each text's word offsets."""
        byte_classes = _BYTE_CLASSES[self.data]
        parts, text_offsets = self.cut(np.diff(byte_classes, prepend=np.uint8(0)) != 0)
        is_word = byte_classes[parts.offsets[:-1]] != 0
        return (
            parts.to_arrow().filter(is_word).dictionary_encode(),
            lengths_to_offsets(is_word)[text_offsets],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as a binary column, without copying them."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def map_texts(
    text: Column,
    process: Callable[[Iterator[Texts]], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    """Apply ``process`` as an Arrow UDF. It receives a task's text slices and yields arrays with one value per text."""

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from process(
            texts for batch in batches for _, texts in Texts.of(batch).slices()
        )

    return F.arrow_udf(process_slices, result_type)(text.cast("binary"))
