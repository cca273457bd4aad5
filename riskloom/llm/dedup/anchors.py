"""Minimizers (Roberts et al., 2004) for partitioning corpus suffixes so that equal suffixes are co-located.

A window is the fixed-length substring at a position, and its anchor is the minimum hash of its byte n-grams.
Equal windows have equal anchors, and adjacent windows usually do, so windows are shuffled in runs: a run of 40
windows of 100 bytes each takes 139 bytes.
"""

from collections.abc import Iterator

import numpy as np

from riskloom.llm.arrays import sliding_uint64_view, splitmix64_mix, concat_ranges
from riskloom.llm.texts import Texts

MIN_WINDOW_BYTES = 8
MAX_RUN = 256

_STEP = 1 << 16
# A minimum hash's high bits are mostly zero. Shorter anchors reduce shuffle size, and collisions only add work.
_ANCHOR_MASK = (1 << 48) - 1


def iter_anchored_runs(
    texts: Texts, window: int, anchor_bytes: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield runs that cover each window exactly once, with their text ``row``, ``start``, ``n_windows`` and ``anchor``.

    ``anchor_bytes`` is the n-gram length, from ``MIN_WINDOW_BYTES`` up to the window size. ``weight`` is 2 if the
    anchor repeats within the run, meaning the run may contain duplicate windows, and 1 otherwise.
    """
    last_starts = np.maximum(texts.offsets[1:] - window, texts.offsets[:-1] - 1)
    boundaries = np.concatenate([texts.offsets, last_starts + 1])
    for base in range(0, len(texts.data) - window + 1, _STEP):
        hashes, minima = _window_minima(
            texts.data[base : base + _STEP + window - 1], window, anchor_bytes
        )
        run_continues = np.append(minima[1:] == minima[:-1], False)
        run_continues[
            boundaries[(boundaries > base) & (boundaries <= base + len(minima))]
            - base
            - 1
        ] = False
        ends = np.flatnonzero(~run_continues) + 1
        starts = np.append(0, ends[:-1])
        has_repeated_anchor = np.logical_or.reduceat(
            run_continues & (hashes == minima), starts
        )

        rows = np.searchsorted(texts.offsets, base + starts, "right") - 1
        n_parts = np.where(
            base + starts <= last_starts[rows], -((starts - ends) // MAX_RUN), 0
        )
        run_ids = np.repeat(np.arange(len(starts)), n_parts)
        starts = starts[run_ids] + MAX_RUN * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        yield {
            "row": rows[run_ids],
            "start": (base + starts - texts.offsets[rows[run_ids]]).astype(np.int32),
            "n_windows": np.minimum(ends[run_ids] - starts, MAX_RUN).astype(np.int32),
            "anchor": (minima[starts] & _ANCHOR_MASK).astype(np.int64),
            "weight": 1 + has_repeated_anchor[run_ids].astype(np.int32),
        }


def _window_minima(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first n-gram hash and the minimum n-gram hash for each window of ``data``."""
    hashes = splitmix64_mix(sliding_uint64_view(data, "<").copy())
    hashed_bytes = 8
    while (step := min(hashed_bytes, anchor_bytes - hashed_bytes)) > 0:
        hashes = splitmix64_mix(hashes[:-step] * np.uint64(3) + hashes[step:])
        hashed_bytes += step
    minima, ngram_count = hashes, 1
    while (step := min(ngram_count, window - hashed_bytes + 1 - ngram_count)) > 0:
        minima = np.minimum(minima[:-step], minima[step:])
        ngram_count += step
    return hashes[: len(minima)], minima
