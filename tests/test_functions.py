import math
import re

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from riskloom.functions import aggregates, arithmetic, rowwise
from riskloom.functions.categories import (
    category_label,
    ordinal_encode,
    build_indicator_conditions,
    map_values,
)
from riskloom.functions.sql import literal, quote
from riskloom.operators.rollup import aggregate
from riskloom.operators.row_moments import with_row_moments
from riskloom.session import create_small_df
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.building import collect_sorted


def test_literals_round_trip_through_sql(spark):
    values = [
        *EDGE_CASE_STRINGS,
        "two\nlines",
        "--",
        True,
        -3,
        2**40,
        1e-7,
        -1e300,
        math.inf,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quoted_identifiers_support_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.`b`").selectExpr(quote("a.`b`")).first()[0] == 0


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (arithmetic.ratio, [3.5, -3.5, None, None, None, None, -4.0]),
        (
            arithmetic.unbounded_ratio,
            [3.5, -3.5, math.inf, -math.inf, None, None, -4.0],
        ),
        (arithmetic.percent_ratio, [350.0, -350.0, None, None, None, None, -400.0]),
        (arithmetic.truncated_ratio, [3, -3, None, None, None, None, -4]),
        (arithmetic.smoothed_ratio, [7 / 3, -7 / 3, 1.0, -1.0, 0.0, None, None]),
    ],
)
def test_ratios_handle_nulls_and_division_by_zero(spark, function, expected):
    operands = [
        (7.0, 2.0),
        (-7.0, 2.0),
        (1.0, -0.0),
        (-1.0, 0.0),
        (0.0, 0.0),
        (None, 0.0),
        (4.0, -1.0),
    ]
    results = (
        create_small_df(spark, operands, "a double, b double")
        .selectExpr(function("a", "b"))
        .collect()
    )
    assert [row[0] for row in results] == expected


def test_positive_part_maps_null_to_zero(spark):
    df = create_small_df(spark, [(2.0,), (-2.0,), (None,)], "x double")
    assert [
        row[0] for row in df.selectExpr(arithmetic.positive_part("x")).collect()
    ] == [2, 0, 0]


def test_row_statistics_match_pandas(spark):
    columns = list("abcde")
    rows = [
        (1, 0, 0, 0, 0),
        (0.1, 0.1, 0.1, 0.1, 0.1),
        (1, 2, 3, 4, None),
        (1, 5, 6, None, None),
        (2, None, None, None, None),
        (None,) * 5,
    ]
    df = create_small_df(spark, rows, ", ".join(f"{name} double" for name in columns))
    functions = [
        rowwise.row_count,
        rowwise.row_sum,
        rowwise.strict_sum,
        rowwise.row_product,
        rowwise.row_mean,
    ]
    moments_df = with_row_moments(df, columns, std_as="std", kurtosis_as="kurt")
    actual = moments_df.selectExpr(
        *(function(columns) for function in functions), "std", "kurt"
    ).toPandas()

    pdf = pd.DataFrame(rows, dtype=float).T
    strict_stats = [pdf.sum(skipna=False), pdf.prod(skipna=False)]
    expected = pd.concat(
        [pdf.count(), pdf.sum(), *strict_stats, pdf.mean(), pdf.std(), pdf.kurt()],
        axis=1,
    )
    assert actual.to_numpy(float) == approx(expected.to_numpy(), nan_ok=True)


def test_empty_sums_are_zero_but_empty_segments_are_null(spark):
    credits = create_small_df(
        spark,
        [
            (1, "Active", 100.0),
            (1, "Active", 300.0),
            (1, "Closed", None),
            (2, "Closed", 50.0),
            (2, None, 10.0),
        ],
        "id int, state string, debt double",
    )
    spec = {"debt": ["sum", "mean", "size", "nunique", "std"]}
    segments = [
        aggregates.statistic_exprs(spec, state, f"state = '{state}'")
        for state in ("Active", "Closed")
    ]
    assert collect_sorted(
        aggregate(
            credits,
            ["id"],
            *segments,
            {"closed": aggregates.fraction_where("state = 'Closed'")},
        )
    ) == [
        (1, 400, 200, 2, 2, approx(141.421356), 0, None, 1, 0, None, approx(1 / 3)),
        (2, None, None, None, None, None, 50, 50, 1, 1, None, 0.5),
    ]


def test_nulls_count_as_nonzero_but_not_as_below_threshold(spark):
    df = create_small_df(
        spark, [(0, 5), (None, 5), (-1, None), (9, 5)], "paid int, due int"
    )
    agg_exprs = {
        "nonzero": aggregates.count_nonzero("paid"),
        "below": aggregates.percent_below("paid", "due"),
    }
    assert collect_sorted(aggregate(df, [], agg_exprs)) == [(3, 25.0)]


def test_unknown_statistic_is_rejected():
    with pytest.raises(ValueError, match="Unknown statistic 'mode'"):
        aggregates.statistic_exprs({"x": ["mode"]})


@given(
    st.sets(
        st.none() | st.text(alphabet="aAnN0 _.é", max_size=4) | st.text(max_size=60),
        max_size=30,
    )
)
def test_category_labels_are_unique_and_safe_for_column_names(values):
    labels = {category_label(value) for value in values}
    assert len(labels) == len(values)
    assert all(re.fullmatch(r"[a-z0-9_]{1,50}", label) for label in labels)


def test_simple_categories_keep_readable_labels():
    assert [category_label(value) for value in ("Term loan", "S", "0", None)] == [
        "term_loan",
        "s",
        "0",
        "nan",
    ]


def test_colliding_indicator_names_are_rejected():
    with pytest.raises(ValueError, match="a_b_c"):
        build_indicator_conditions({"a": ["B c"], "a_b": ["C"]}, with_null=False)


def test_lookups_handle_null_and_unknown_values(spark):
    df = create_small_df(spark, [("Y",), ("y",), (None,)], "flag string")
    lookups = [
        map_values("flag", {"N": 0, "Y": 1}, "INT"),
        ordinal_encode("flag", ["y"]),
        ordinal_encode("flag", []),
    ]
    assert list(map(tuple, df.selectExpr(*lookups).collect())) == [
        (1, -1, -1),
        (None, 0, -1),
        (None, -1, -1),
    ]
