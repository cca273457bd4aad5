import math
from importlib.resources import files

import numpy as np
import pytest

from riskloom.llm.queries import approximate_neighbours, exact_top_k
from riskloom.llm.search.hash_forest import (
    ForestSettings,
    HashForest,
    nearest_by_cosine,
)
from riskloom.llm.search.kd_trees import KdTree, top_by_inner_product
from riskloom.llm.search.tiles import SHARD_ROWS
from riskloom.session import create_small_df
from tests.building import get_physical_plan, collect_sorted
from tests.comparing import assert_same_rows, data_folder, connect_duckdb
from tests.llm.samples import read_sample_rows, with_conflicting_columns

INVALID_VECTORS = [
    (90, None),
    (91, []),
    (92, [1.0, None]),
    (93, [math.nan, 1.0]),
    (94, [1.0, -math.inf]),
    (None, [1.0, 0.0]),
]


def make_vectors_df(spark, rows, element_type="double"):
    return with_conflicting_columns(
        create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def l2_normalise(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_top_k(matrix, queries, k):
    rows = []
    for query in queries:
        scores = matrix @ matrix[query]
        neighbours = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query
        ][:k]
        rows += [
            (query, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(neighbours, 1)
        ]
    return rows


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_kd_tree_prunes_most_rows_by_bounding_box_and_score_threshold():
    points = np.random.default_rng(0).integers(-1000, 1000, (8000, 3))
    tree = KdTree(np.arange(8000), points, leaf_rows=16)
    for query in range(40):
        ids, scores = tree.best(points[query], 5, query)
        assert list(zip(ids, scores, strict=True)) == [
            row[2:] for row in brute_force_top_k(points, [query], 5)
        ]
    assert (n_scored := tree.rows_scored) < 0.05 * 40 * 8000
    assert (
        len(tree.best(points[0], 5, 0, bar=10**7)[0]) == 0
        and tree.rows_scored == n_scored
    )


@pytest.mark.parametrize("component", ["long", "double"])
def test_exact_search_handles_ties_across_tiles(spark, component):
    matrix = np.random.default_rng(1).integers(-3, 4, (600, 4))
    matrix[::3] = matrix[0]
    df = make_vectors_df(spark, enumerate(matrix.tolist()), component)
    queries_df = df.filter("vec_id % 7 = 0")
    result_df = top_by_inner_product(
        df, queries_df, 10, leaf_rows=4, shard_rows=100, block_queries=30
    )
    assert collect_sorted(result_df) == brute_force_top_k(matrix, range(0, 600, 7), 10)
    assert not any(
        name in get_physical_plan(result_df) for name in ("Cartesian", "NestedLoop")
    )


def test_exact_search_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 5.0]),
        (2, [9.0, 9.0]),
        (3, [0.0, 0.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    df = make_vectors_df(spark, rows + INVALID_VECTORS)
    assert collect_sorted(top_by_inner_product(df, df, 10, shard_rows=3)) == [
        *[(1, 1, 3, 0.0), (1, 2, 2, -2.0)],
        *[(2, 1, 3, 0.0), (2, 2, 1, -2.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0)],
    ]
    overflow_df = make_vectors_df(
        spark, [(1, [2**62, 1]), (2, [1, 1]), (3, [4, 0]), (4, [-4, 0])], "long"
    )
    scores_df = top_by_inner_product(
        overflow_df, overflow_df.filter("vec_id = 1"), 3
    ).select("rank", "score")
    assert collect_sorted(scores_df) == [(1, 2**63 - 1), (2, 2**62 + 1), (3, -(2**63))]


def test_hash_forest_meets_recall_target_on_full_shard_of_random_vectors():
    unit_vectors = l2_normalise(np.random.default_rng(2).normal(size=(SHARD_ROWS, 64)))
    settings = ForestSettings()
    candidates = list(
        HashForest(unit_vectors, settings).candidates(
            unit_vectors[:200], settings.hits_per_tree
        )
    )
    assert (
        np.mean(
            [
                vec_id in candidates[query]
                for query, _, vec_id, _ in brute_force_top_k(
                    unit_vectors, range(200), 5
                )
            ]
        )
        > 0.93
    )
    assert np.mean([len(rows) for rows in candidates]) < 0.5 * SHARD_ROWS


def test_recall_stays_high_when_one_third_of_rows_are_duplicates(spark):
    matrix = np.random.default_rng(4).normal(size=(SHARD_ROWS, 64))
    matrix[::3] = matrix[0]
    df = make_vectors_df(spark, enumerate(matrix.tolist()))
    actual = collect_sorted(
        nearest_by_cosine(
            df, df.filter("vec_id % 3 = 1 AND vec_id < 1500 OR vec_id = 3"), 5
        )
    )
    assert (
        recall(actual, brute_force_top_k(l2_normalise(matrix), range(1, 1500, 3), 5))
        > 0.97
    )
    assert [vec_id for query, _, vec_id, _ in actual if query == 3] == [0, 6, 9, 12, 15]


def test_small_forest_finds_clustered_neighbours_across_tiles(spark):
    rng = np.random.default_rng(3)
    matrix = np.tile(rng.normal(size=(100, 16)), (30, 1)) + 0.2 * rng.normal(
        size=(3000, 16)
    )
    df = make_vectors_df(spark, enumerate(matrix.tolist()))
    settings = ForestSettings(trees=16, hits_per_tree=8)
    actual = collect_sorted(
        nearest_by_cosine(
            df, df.filter("vec_id < 90"), 5, settings, shard_rows=1000, block_queries=40
        )
    )
    assert recall(actual, brute_force_top_k(l2_normalise(matrix), range(90), 5)) >= 0.9


def test_approximate_search_handles_edge_case_rows(spark):
    rows = [(1, [3.0, 4.0]), (1, [3.0, 4.0]), (2, [0.0, 0.0])]
    rows += [(3, [2.0**600, 0.0]), (4, [2.0**-600, 0.0]), (5, [-3.0, -4.0])]
    df = make_vectors_df(spark, [*rows, (6, [1.0]), *INVALID_VECTORS])
    result_df = nearest_by_cosine(
        df, df.filter("vec_id IS NULL OR vec_id NOT IN (3, 4, 5)"), 5
    )
    assert collect_sorted(result_df) == [
        (1, 1, 3, 0.6),
        (1, 2, 4, 0.6),
        (1, 3, 5, -1.0),
    ]

    duplicates_df = make_vectors_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(900)]
    )
    result_df = nearest_by_cosine(
        duplicates_df, duplicates_df.filter("vec_id = 1"), 3, shard_rows=300
    )
    assert collect_sorted(result_df.select("rank", "vec_id")) == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("search", [nearest_by_cosine, top_by_inner_product])
def test_empty_tables(spark, search):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search(vectors_df, queries_df, 3).collect() == []


def test_sample_embeddings(spark):
    folder = data_folder("sf0.1")
    reference_sql = files("riskloom.llm").joinpath("exact_top_k.sql").read_text()
    assert_same_rows(
        exact_top_k(spark, folder).toArrow(),
        connect_duckdb(folder).sql(reference_sql).to_arrow_table(),
    )

    embeddings = sorted(
        read_sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    )
    unit_vectors = l2_normalise(np.array([vector for _, vector in embeddings]))
    actual = collect_sorted(approximate_neighbours(spark, folder))
    assert (
        recall(
            actual, brute_force_top_k(unit_vectors, range(0, len(unit_vectors), 50), 5)
        )
        >= 0.9
    )
    assert all(
        score == pytest.approx(unit_vectors[query] @ unit_vectors[vec_id], abs=1e-12)
        for query, _, vec_id, score in actual
    )
