"""Tests that training stays exact while keeping compute, memory use and driver traffic low."""

import numpy as np
import pytest

from riskloom.model.bin_index import BinIndex, dequantize, pack_terms
from riskloom.model.boosted_trees import NO_SPLIT, Trees


def generate_binned_rows(rng, n_rows):
    """Return binned rows with uniform, sparse, constant and high-cardinality features, plus their bin offsets."""
    columns = [
        rng.integers(0, 34, n_rows),
        1 + (rng.random(n_rows) < 0.01),
        np.zeros(n_rows, int),
    ]
    return np.column_stack([*columns, rng.integers(0, 300, n_rows)]), np.cumsum(
        [0, 34, 4, 2, 300]
    )


@pytest.mark.parametrize("n_rows", [1, 255, 256, 5000])
def test_indexed_histograms_match_naive_sums(n_rows):
    rng = np.random.default_rng(n_rows)
    binned, bin_offsets = generate_binned_rows(rng, n_rows)
    ones = np.ones(n_rows)
    gradients = np.stack([ones, -ones, rng.integers(-1024, 1025, n_rows) / 1024])
    hessians = np.stack([ones, ones, rng.integers(0, 1025, n_rows) / 1024]) / 4
    row_mask = np.stack([ones, ones, rng.random(n_rows)]) > 0.5

    actual = dequantize(
        BinIndex.build(binned, bin_offsets).sums(
            pack_terms(gradients, hessians) * row_mask
        )
    )
    one_hot = np.zeros((n_rows, bin_offsets[-1]))
    np.put_along_axis(one_hot, binned + bin_offsets[:-1], 1, axis=1)
    assert np.array_equal(
        actual,
        np.stack([gradients * row_mask, hessians * row_mask, row_mask], axis=1)
        @ one_hot,
    )


def test_index_scan_skips_most_frequent_bin_of_each_feature():
    indicators = 1 + (np.arange(6400)[:, None] % 100 == np.arange(100))
    assert BinIndex.build(indicators, 4 * np.arange(101)).runs.size == 6400


def test_indexed_tree_traversal_matches_direct_traversal():
    rng = np.random.default_rng(1)
    binned, bin_offsets = generate_binned_rows(rng, 700)
    split_shape = (20, 15)
    splits = (
        rng.integers(NO_SPLIT, 4, split_shape),
        rng.integers(1, 30, split_shape),
        rng.random(split_shape) < 0.5,
    )
    trees = Trees(*splits, rng.random((20, 16)))
    index = BinIndex.build(binned, bin_offsets)
    for depth in range(5):
        assert np.array_equal(
            np.column_stack(list(index.descend(trees, depth))),
            trees.descend(binned, depth),
        )
