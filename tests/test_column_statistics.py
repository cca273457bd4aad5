import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from riskloom.operators.integrity import check_referential_integrity
from riskloom.operators.profiling import (
    estimate_distinct_counts,
    estimate_quantiles,
    find_constant_columns,
    profile_columns,
)
from riskloom.plans.preparation.encodings import approx_median_encode
from riskloom.plans.quality.profiles import (
    approx_amount_quantiles,
    approx_distinct_counts,
)
from riskloom.session import coalesce_by_bytes, create_small_df
from tests.building import collect_sorted
from tests.comparing import data_folder


def make_edge_case_columns() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    base = rng.normal(size=400)
    is_present = np.arange(400) % 2 == 1
    return pd.DataFrame(
        {
            "base": base,
            "far_from_zero": 1e9 + base + rng.normal(size=400),
            "gappy": np.where(is_present, -base + rng.normal(size=400), np.nan),
            "constant_where_gappy_is": np.where(is_present, 0.1, base),
            "tiny_where_gappy_is": np.where(is_present, 3 + base * 1e-6, 1e7),
            "never_with_gappy": np.where(is_present, np.nan, base),
            "constant": np.full(400, 0.3),
            "empty": np.full(400, np.nan),
        }
    )


def test_reports_statistics_for_empty_table(spark):
    empty_df = create_small_df(spark, [], "id bigint, name string")
    assert collect_sorted(profile_columns(empty_df)) == [
        (name, 0, 0, 0, None, None, None) for name in ("id", "name")
    ]
    assert collect_sorted(find_constant_columns(empty_df)) == [
        ("id", True, 0, None),
        ("name", True, 0, None),
    ]
    assert collect_sorted(estimate_distinct_counts(empty_df)) == [
        ("id", 0, 0),
        ("name", 0, 0),
    ]
    assert collect_sorted(estimate_quantiles(empty_df, ["id"], [50])) == [
        ("id", 50, 0, None)
    ]
    assert collect_sorted(
        check_referential_integrity(empty_df, {"child": empty_df}, "id", "name")
    ) == [("child", "id", 0, 0, 0, 0, 0, 0)]


def test_coalesced_partition_count_scales_with_table_size(spark):
    def count_partitions(n_rows):
        return coalesce_by_bytes(
            spark.range(n_rows, numPartitions=100_000), task_bytes=8_000_000
        ).rdd.getNumPartitions()

    assert count_partitions(100_000) == count_partitions(1_000_000) < 10_000
    assert count_partitions(10**10) == pytest.approx(10_000, abs=1)


def test_distinct_values_are_compared_exactly(spark):
    df = create_small_df(
        spark,
        [(2**60, 0.0, ""), (2**60 + 1, -0.0, " ")],
        "id bigint, zero double, text string",
    )
    expected = [("id", 2), ("text", 2), ("zero", 1)]
    assert (
        collect_sorted(profile_columns(df).select("column_name", "n_distinct"))
        == expected
    )
    assert collect_sorted(estimate_distinct_counts(df).drop("n_present")) == expected
    assert collect_sorted(
        find_constant_columns(df).where("is_constant").select("column_name")
    ) == [("zero",)]


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_folder(request.param)


@pytest.fixture
def read(folder):
    return lambda name: pd.read_parquet(f"{folder}/{name}.parquet")


def assert_near_rank(estimate, values, quantile, tolerance):
    sorted_values, n = np.sort(values), len(values)
    low = math.floor((quantile - tolerance) * n)
    high = math.ceil((quantile + tolerance) * n) + 1
    assert sorted_values[max(low, 1) - 1] <= estimate <= sorted_values[min(high, n) - 1]


def test_distinct_estimates_are_within_five_percent(spark, folder, read):
    estimates = approx_distinct_counts(spark, folder).toPandas()
    assert estimates.table_name.nunique() == 8
    for name, actual in estimates.groupby("table_name"):
        table = read(name)
        actual = actual.set_index("column_name")
        assert actual.n_present.to_dict() == table.count().to_dict()
        assert actual.n_distinct.to_dict() == approx(
            table.nunique().to_dict(), rel=0.05, abs=2
        )


def test_amount_quantiles_are_within_rank_tolerance(spark, folder, read):
    estimates = approx_amount_quantiles(spark, folder).toPandas()
    assert len(estimates) == 19 * 7
    for (name, column), actual in estimates.sort_values("pct").groupby(
        ["table_name", "column_name"]
    ):
        values = read(name)[column].dropna()
        assert actual.estimate.is_monotonic_increasing and set(actual.n_values) == {
            len(values)
        }
        for percentile, estimate in zip(actual.pct, actual.estimate):
            assert_near_rank(estimate, values, percentile / 100, 0.002)


def test_approximate_medians_are_within_rank_tolerance(spark, folder, read):
    applications = pd.concat(
        [
            read(f"application_{origin}").assign(origin=origin)
            for origin in ("train", "test")
        ]
    )
    valid = applications[applications.code_gender != "XNA"]
    encoded = approx_median_encode(spark, folder).toPandas().merge(valid, how="outer")
    assert len(encoded) == len(valid)
    assert (
        encoded[encoded.organization_type.isna()][["n_values", "inc_by_org"]]
        .isna()
        .all(axis=None)
    )
    for _, group in encoded.groupby("organization_type"):
        (estimate,), incomes = (
            group.inc_by_org.unique(),
            group.amt_income_total.dropna(),
        )
        assert set(group.n_values) == {len(incomes)}
        assert_near_rank(estimate, incomes, 0.5, 0.005)
