from collections import Counter

import pytest

from riskloom.operators.joins import (
    JoinLimits,
    join_features,
    join_group_stats,
    keep_matching,
    build_key_prefilter,
    join_lookup,
    merge_with_suffixes,
)
from riskloom.session import create_small_df
from tests.building import get_physical_plan, collect_sorted

STRATEGIES = {
    "broadcast": JoinLimits(),
    "hot keys": JoinLimits(broadcast_bytes=0, hot_key_rows=10),
    "more hot keys than fit": JoinLimits(broadcast_bytes=0, hot_key_rows=1, hot_keys=1),
    "no hot key": JoinLimits(broadcast_bytes=0),
}
parametrize_strategies = pytest.mark.parametrize(
    "limits", STRATEGIES.values(), ids=STRATEGIES
)

KEYS = [1] * 60 + [99] * 30 + [None] * 20 + list(range(12)) * 2
NAMES = {key: None if key == 2 else f"name {key}" for key in range(8)}


@pytest.fixture
def skewed(spark):
    return create_small_df(spark, [(key,) for key in KEYS], "key int")


@parametrize_strategies
def test_lookup_join_preserves_all_rows(spark, skewed, limits):
    lookup_df = create_small_df(
        spark, [*NAMES.items(), (None, "nobody")], "key int, name string"
    )
    assert Counter(
        collect_sorted(join_lookup(skewed, lookup_df, ["key"], limits))
    ) == Counter((key, NAMES.get(key)) for key in KEYS)


@parametrize_strategies
def test_semi_join_ignores_duplicate_right_side_keys(spark, skewed, limits):
    keys_df = create_small_df(spark, [(1,), (1,), (3,), (None,)], "key int")
    assert (
        collect_sorted(keep_matching(skewed, keys_df, ["key"], limits))
        == [(1,)] * 62 + [(3,)] * 2
    )


@parametrize_strategies
def test_group_stats_are_joined_to_every_row(spark, limits):
    rows = [(key, index % 3 or None) for index, key in enumerate(KEYS)]
    aggs_by_keys = {
        ("key",): {"per_key": "count(1)"},
        ("key", "part"): {"per_part": "count(1)"},
    }
    joined_df = join_group_stats(
        create_small_df(spark, rows, "key int, part int"), aggs_by_keys, limits
    )
    assert Counter(collect_sorted(joined_df)) == Counter(
        (
            *row,
            None if row[0] is None else KEYS.count(row[0]),
            None if None in row else rows.count(row),
        )
        for row in rows
    )


@pytest.mark.parametrize(
    "hot_key", ["7", "NULL", "-1"], ids=["known", "null", "unknown"]
)
def test_hot_key_does_not_skew_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 64_000, numPartitions=64).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = session.range(64_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = join_lookup(
        skewed_df, lookup_df, ["key"], JoinLimits(broadcast_bytes=0, hot_key_rows=1000)
    )
    partition_sizes = Counter(
        row[0]
        for row in joined_df.selectExpr("spark_partition_id()", "value").collect()
    )
    assert partition_sizes.total() == 64_000
    assert max(partition_sizes.values()) < 64_000 / 4


def test_join_features_returns_nulls_for_unmatched_keys_without_broadcast(spark):
    entities_df = create_small_df(
        spark, [("a", 1), ("b", 1), ("a", 2)], "origin string, id int"
    )
    joined_df = join_features(
        entities_df, [create_small_df(spark, [(1, 5), (9, 6)], "id int, n int")], "id"
    )
    assert joined_df.columns == ["origin", "id", "n"]
    assert collect_sorted(joined_df) == [("a", 1, 5), ("a", 2, None), ("b", 1, 5)]
    assert "Broadcast" not in get_physical_plan(joined_df)


@pytest.mark.parametrize(("broadcast_bytes", "rows_left"), [(1000, 2), (10, 50)])
def test_prefilter_applies_only_within_broadcast_limit(
    spark, broadcast_bytes, rows_left
):
    prefilter = build_key_prefilter(
        spark.range(-1, 2), ["id"], JoinLimits(broadcast_bytes)
    )
    assert prefilter(spark.range(50)).count() == rows_left


def test_join_features_rejects_duplicate_column_names(spark):
    feature_dfs = [
        create_small_df(spark, [], f"id int, {name} int") for name in ("total", "TOTAL")
    ]
    with pytest.raises(ValueError, match="more than once: total"):
        join_features(create_small_df(spark, [], "id int"), feature_dfs, "id")


def test_merge_applies_suffixes_per_join(spark):
    left_df, *right_dfs = [
        create_small_df(spark, [(1, amount)], "id int, amount int")
        for amount in (10, 20, 30)
    ]
    merged_df = merge_with_suffixes(left_df, right_dfs, "id")
    assert merged_df.first().asDict() == {
        "id": 1,
        "amount_x": 10,
        "amount_y": 20,
        "amount": 30,
    }
