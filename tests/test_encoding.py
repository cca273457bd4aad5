import random
import statistics

import pandas as pd
import pytest

from riskloom.operators import encoding
from riskloom.operators.medians import compute_group_medians
from riskloom.plans.preparation.encodings import apply_vocabulary, factorize
from riskloom.session import create_small_df
from riskloom.sources.outputs import Outputs
from tests.awkward_tables import make_edge_case_tables
from tests.building import collect_sorted, write_tables


@pytest.fixture
def train(spark):
    return create_small_df(
        spark, [(4, "M"), (3, None), (2, "F"), (1, "M")], "id int, g string"
    )


def test_one_hot_has_sorted_columns_and_optional_null_indicator(spark, train):
    categories = encoding.fit_categories(train, ["g"])
    encoded_df = encoding.one_hot_encode(train, categories, with_null=True)
    assert encoded_df.columns == ["id", "g_f", "g_m", "g_nan"]
    assert collect_sorted(encoded_df) == [
        (1, 0, 1, 0),
        (2, 1, 0, 0),
        (3, 0, 0, 1),
        (4, 0, 1, 0),
    ]

    test_df = create_small_df(spark, [(5, "X"), (6, None)], "id int, g string")
    prefixed_df = encoding.one_hot_encode(
        test_df, categories, with_null=False, prefixes={"g": "sex_"}
    )
    assert prefixed_df.columns == ["id", "sex__f", "sex__m"]
    assert collect_sorted(prefixed_df) == [(5, 0, 0), (6, 0, 0)]


def test_too_many_categories_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5000 categories"):
        encoding.fit_categories(spark.range(encoding.MAX_CATEGORIES + 1), ["id"])


@pytest.mark.parametrize("max_inline_codes", [500, 1], ids=["inline", "joined"])
def test_ordinal_codes_follow_first_appearance(spark, train, max_inline_codes):
    vocabulary = encoding.fit_ordinal_codes(train, ["g"], ["id"])
    test_df = create_small_df(
        spark, [(5, "F"), (6, "X"), (7, None), (8, "M")], "id int, g string"
    )
    encoded_df = encoding.apply_ordinal_codes(
        test_df,
        vocabulary,
        ["g"],
        count_unseen_as="n",
        max_inline_codes=max_inline_codes,
    )
    assert collect_sorted(encoded_df) == [(5, 1, 0), (6, -1, 1), (7, -1, 0), (8, 0, 0)]


def test_ordinal_codes_follow_leading_sort_key(spark):
    df = create_small_df(
        spark,
        [(1, 1, "late"), (0, 9, "early"), (1, 2, "early")],
        "section int, id int, g string",
    )
    assert collect_sorted(encoding.fit_ordinal_codes(df, ["g"], ["section", "id"])) == [
        ("g", "early", 0),
        ("g", "late", 1),
    ]


@pytest.mark.parametrize(
    "max_rows_in_memory", [100_000, 4, 0], ids=["in memory", "mixed", "ranked"]
)
def test_medians_are_exact_for_groups_of_any_size(spark, max_rows_in_memory):
    rng = random.Random(1)
    groups = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "tied": [5.0, 5.0, 5.0, 7.0, 7.0, 7.0],
        "zeros": [0.0, -0.0, -1.0, 1.0, None],
        "single": [4.0],
        "empty": [None] * 6,
        "hot": [
            rng.choice([None, 3.0, rng.random() * 100, rng.random() * 100])
            for _ in range(4001)
        ],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (None, 1.0)
    ]
    df = create_small_df(spark, rows, "key string, x double")
    medians_df = compute_group_medians(
        df, ["key"], {"up": "x", "down": "-x"}, max_rows_in_memory
    )

    def build_expected_row(key):
        non_null = [value for value in groups[key] if value is not None]
        expected_medians = (
            (statistics.median(non_null), -statistics.median(non_null))
            if non_null
            else (None, None)
        )
        return (key, len(groups[key]), *expected_medians)

    assert collect_sorted(medians_df) == [
        build_expected_row(key) for key in sorted(groups)
    ]


def test_stored_codes_follow_first_appearance(spark, awkward_dir, tmp_path):
    factorize(spark, awkward_dir, tmp_path)
    previous_applications = pd.read_parquet(
        f"{awkward_dir}/previous_application.parquet"
    ).sort_values("sk_id_prev")
    assert collect_sorted(
        Outputs(spark, tmp_path).table("previous_codes").read()
    ) == sorted(
        (name, value, code)
        for name, values in previous_applications.select_dtypes(object).items()
        for code, value in enumerate(values.dropna().unique())
    )


def test_stored_codes_apply_without_training_data(spark, awkward_dir, tmp_path):
    expected = collect_sorted(apply_vocabulary(spark, awkward_dir, tmp_path / "out"))
    unlabelled_dir = write_tables(
        tmp_path / "in",
        {"application_test": make_edge_case_tables()["application_test"]},
    )
    assert (
        collect_sorted(apply_vocabulary(spark, unlabelled_dir, tmp_path / "out"))
        == expected
    )
