"""Check that wide aggregations have no duplicate sum or count buffers and that their means match ``avg``."""

import re

from riskloom.plans.features.bureau import build_bureau_features
from riskloom.plans.features.categories import CORE_CATEGORIES
from riskloom.plans.features.installments import build_installment_features
from tests.building import get_physical_plan, collect_sorted, make_source_table


def create_source_df(spark, name: str, columns: str, rows=()):
    return spark.createDataFrame(
        make_source_table(
            name, [dict(zip(columns.split(), row, strict=True)) for row in rows]
        )
    )


def get_max_shuffle_width(df) -> int:
    return max(
        map(int, re.findall(r"Exchange\nInput \[(\d+)\]", get_physical_plan(df)))
    )


def build_bureau_features_from_rows(spark, credits, balances, statuses):
    return build_bureau_features(
        create_source_df(
            spark,
            "bureau",
            "sk_id_curr sk_id_bureau credit_active amt_credit_sum",
            credits,
        ),
        create_source_df(spark, "bureau_balance", "sk_id_bureau status", balances),
        CORE_CATEGORIES | {"bureau_balance": {"status": statuses}},
    )


def test_bureau_aggregation_shuffles_no_duplicate_buffers(spark):
    def get_shuffle_width(statuses):
        return get_max_shuffle_width(
            build_bureau_features_from_rows(
                spark, [(1, 10, "Active", 1.0)], [(10, "0")], statuses
            )
        )

    # Grouping key, 29 buffers for each of three prefixes, row count, five category counts and the null status.
    assert get_shuffle_width([]) <= 1 + 3 * 29 + 1 + 5 + 1
    assert get_shuffle_width(["0", "1", "S"]) == get_shuffle_width([]) + 3


def test_bureau_means_ignore_nulls_and_include_duplicate_credits(spark):
    credits = [
        (1, 10, "Active", 10.0),
        (1, 10, "Active", 10.0),
        (1, 11, "Active", None),
        (1, None, None, 40.0),
    ]
    credits += [
        (2, 20, "Closed", None),
        (2, 21, "active", 6.0),
        (None, 10, "Active", 99.0),
    ]
    balances = [
        (10, "0"),
        (10, "0"),
        (10, "0"),
        (10, None),
        (11, None),
        (None, "0"),
        (99, "0"),
    ]
    amount_cols = [
        f"{prefix}_amt_credit_sum_mean" for prefix in ("buro", "active", "closed")
    ]
    balance_cols = [
        "buro_months_balance_size_mean",
        "buro_status_0_mean_mean",
        "buro_status_nan_mean_mean",
    ]
    df = build_bureau_features_from_rows(spark, credits, balances, ["0"])
    assert collect_sorted(
        df.select(
            "sk_id_curr",
            *amount_cols,
            "active_amt_credit_sum_sum",
            "closed_amt_credit_sum_sum",
        )
    ) == [
        (1, 20, 10, None, 20, None),
        (2, 6, None, None, None, 0),
    ]
    assert collect_sorted(df.select("sk_id_curr", *balance_cols)) == [
        (1, 3, 0.5, 0.5),
        (2, None, None, None),
    ]
    assert build_bureau_features_from_rows(spark, [], balances, ["0"]).isEmpty()


def build_installment_features_from_rows(spark, payments):
    columns = "sk_id_curr num_instalment_version days_instalment days_entry_payment amt_instalment amt_payment"
    return build_installment_features(
        create_source_df(spark, "installments_payments", columns, payments), {}
    )


def test_payment_aggregation_shuffles_no_duplicate_buffers(spark):
    assert (
        get_max_shuffle_width(
            build_installment_features_from_rows(
                spark, [(1, 1.0, -9.0, -3.0, 8.0, 2.0)]
            )
        )
        <= 49
    )


def test_payment_means_ignore_nulls_and_include_duplicate_rows(spark):
    late = (1, 0.0, -9.0, -3.0, 8.0, 2.0)
    unpaid = (1, None, -5.0, None, 4.0, None)
    payments = [
        late,
        late,
        unpaid,
        (1, -0.0, -2.0, -6.0, 0.0, -1.0),
        (2, *[None] * 5),
        (None, *late[1:]),
    ]
    mean_cols = [
        f"instal_{name}_mean"
        for name in (
            "dpd",
            "dbd",
            "days_entry_payment",
            "amt_instalment",
            "amt_payment",
        )
    ]
    total_cols = [
        "instal_amt_payment_sum",
        "instal_num_instalment_version_nunique",
        "instal_count",
    ]
    assert collect_sorted(
        build_installment_features_from_rows(spark, payments).select(
            "sk_id_curr", *mean_cols, *total_cols
        )
    ) == [
        (1, 3, 1, -4, 5, 1, 3, 1, 4),
        (2, 0, 0, None, None, None, 0, 0, 1),
    ]
    assert build_installment_features_from_rows(spark, []).isEmpty()
