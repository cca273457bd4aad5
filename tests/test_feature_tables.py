"""Tests for the full output tables of the jobs, including columns they do not return, and their physical plans."""

import re

import pandas as pd
import pytest
from pytest import approx

from riskloom.functions.categories import category_label
from riskloom.plans.averages.matrix import means_matrix
from riskloom.plans.features.cards import (
    BEHAVIOUR_MEASURES,
    card_behaviour,
    card_summary,
)
from riskloom.plans.features.categories import (
    CORE_CATEGORIES,
    category_vocabulary,
    read_vocabulary,
)
from riskloom.plans.features.fixed_columns import feature_matrix_from_vocabulary
from riskloom.plans.features.loans import build_pos_features, pos_features
from riskloom.plans.features.matrix import (
    FeatureEncoding,
    MatrixOptions,
    build_feature_matrix,
    build_history_blocks,
    feature_matrix,
)
from riskloom.plans.quality.drift import feature_drift_report
from riskloom.plans.recipes.formulas import credit_indicators
from riskloom.plans.recipes.groups import decisions_per_applicant
from riskloom.plans.recipes.subsets import active_credits, credits_by_debt
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import HISTORY_TABLES
from tests.awkward_tables import make_edge_case_tables
from tests.building import (
    get_physical_plan,
    collect_sorted,
    make_source_table,
    write_tables,
)
from tests.comparing import data_folder


@pytest.fixture(scope="module")
def matrix(spark, awkward_dir):
    outputs = Outputs(spark)
    feature_matrix(spark, awkward_dir, outputs.path)
    return outputs.table("feature_matrix").read().toPandas()


def dummies(pdf: pd.DataFrame, column: str) -> pd.DataFrame:
    return pd.get_dummies(pdf[column].map(category_label), dtype=float)


@pytest.mark.parametrize(
    ("name", "column", "pattern"),
    [
        ("bureau", "credit_type", "buro_credit_type_{}_mean"),
        ("previous_application", "loan_purpose", "prev_loan_purpose_{}_mean"),
        (
            "pos_cash_balance",
            "name_contract_status",
            "pos_name_contract_status_{}_mean",
        ),
        (
            "credit_card_balance",
            "name_contract_status",
            "cc_bal_name_contract_status_{}",
        ),
    ],
)
def test_matrix_has_the_share_of_every_category(
    matrix, awkward_dir, name, column, pattern
):
    pdf = pd.read_parquet(f"{awkward_dir}/{name}.parquet")
    shares = (
        dummies(pdf, column).groupby(pdf.sk_id_curr).mean().reindex(matrix.sk_id_curr)
    )
    if name == "credit_card_balance":
        shares = shares.drop(columns="nan")
        assert pattern.format("nan") not in matrix
    assert matrix[[pattern.format(label) for label in shares]].to_numpy() == approx(
        shares.to_numpy(), nan_ok=True
    )


def test_pivot_counts_every_decision(spark, awkward_dir):
    previous_apps = pd.read_parquet(f"{awkward_dir}/previous_application.parquet")
    expected = (
        dummies(previous_apps, "name_contract_status")
        .groupby(previous_apps.sk_id_curr)
        .sum()
    )
    expected = expected.drop(columns="nan", errors="ignore").add_prefix("n_")
    actual = (
        decisions_per_applicant(spark, awkward_dir).toPandas().set_index("sk_id_curr")
    )
    pd.testing.assert_frame_equal(actual, expected, check_like=True, check_dtype=False)
    assert actual.to_numpy().sum() == previous_apps.name_contract_status.count()


def test_card_summary_covers_every_status(spark, awkward_dir, tmp_path):
    card_summary(spark, awkward_dir, tmp_path)
    actual = (
        Outputs(spark, tmp_path)
        .table("card_summary")
        .read()
        .toPandas()
        .sort_values("sk_id_curr")
    )
    statements = pd.read_parquet(f"{awkward_dir}/credit_card_balance.parquet")
    per_applicant = dummies(statements, "name_contract_status").groupby(
        statements.sk_id_curr
    )
    expected = per_applicant.agg(["max", "mean", "sum", "var"])
    columns = [
        f"cc_name_contract_status_{label}_{statistic}" for label, statistic in expected
    ]
    assert actual[columns].to_numpy() == approx(expected.to_numpy(), nan_ok=True)


def test_null_columns_are_configurable_and_debug_run_writes_no_output(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("riskloom.sources.catalog.DEBUG_ROWS", 25)
    df = pos_features(spark, awkward_dir, tmp_path, with_null=False, debug=True)
    assert df.groupBy().sum("pos_count").first()[0] == 25 and not any(
        "_nan" in name for name in df.columns
    )
    assert not list(tmp_path.iterdir())

    options = MatrixOptions(null_columns=("application", "card_behaviour"))
    result = build_feature_matrix(Sources(spark, awkward_dir), options=options)
    fields = "name_contract_type income_type occupation_type organization_type cc_bal_name_contract_status".split()
    assert [name for name in result.columns if re.search("_nan(_mean)*$", name)] == [
        f"{name}_nan" for name in fields
    ]


def test_drift_report_matches_brute_force_ks_statistic(spark, awkward_dir, matrix):
    report = feature_drift_report(spark, awkward_dir).collect()
    assert len(report) == 290
    for feature, *stats in report:
        train, test = (
            matrix[feature][matrix.origin == origin].astype(float)
            for origin in ("train", "test")
        )
        expected = [
            stat
            for split in (train, test)
            for stat in (split.count(), split.isna().sum(), split.mean())
        ]
        train, test = train.dropna().round(6), test.dropna().round(6)
        cdf_diffs = pd.Series(
            [abs((train <= x).mean() - (test <= x).mean()) for x in {*train, *test}],
            dtype=float,
        )
        actual = list(pd.Series(stats, dtype=float))
        assert actual == approx(
            [*expected, cdf_diffs.max()], rel=1e-9, abs=1e-9, nan_ok=True
        ), feature


def test_training_vocabulary_adds_no_columns_for_unseen_categories(
    spark, tmp_path, matrix
):
    tables = make_edge_case_tables()
    train = tables["application_train"].to_pandas().query("code_gender != 'XNA'")
    changed = [
        ("application_test", "income_type"),
        ("application_test", "flag_own_car"),
        ("bureau", "credit_type"),
    ]
    for name, field in changed:
        rows = [
            row | {field: "Unseen"} if row["sk_id_curr"] > 90 else row
            for row in tables[name].to_pylist()
        ]
        tables[name] = make_source_table(name, rows)
    result = feature_matrix_from_vocabulary(
        spark, write_tables(tmp_path, tables)
    ).toPandas()
    result, full_matrix = (
        pdf.set_index(["origin", "sk_id_curr"]).sort_index() for pdf in (result, matrix)
    )
    applicant_ids = result.index.get_level_values("sk_id_curr")

    frames = {name: tables[name].to_pandas() for name in HISTORY_TABLES}
    training = {
        name: pdf[pdf.sk_id_curr.isin(train.sk_id_curr)]
        for name, pdf in frames.items()
        if "sk_id_curr" in pdf
    }
    balances = frames["bureau_balance"]
    training["bureau_balance"] = balances[
        balances.sk_id_bureau.isin(training["bureau"].sk_id_bureau)
    ]
    training["application"] = train.drop(
        columns=["code_gender", "flag_own_car", "flag_own_realty"]
    )
    without_null = ("application", "credit_card_balance")
    column_counts = [
        pdf.select_dtypes(object).nunique() + (name not in without_null)
        for name, pdf in training.items()
    ]
    assert set(result.n_category_columns) == {sum(map(sum, column_counts))}

    credits = frames["bureau"]
    in_vocabulary = (
        credits.credit_type.isin(training["bureau"].credit_type)
        | credits.credit_type.isna()
    )
    coverage = in_vocabulary.groupby(credits.sk_id_curr).mean().reindex(applicant_ids)
    assert list(result.buro_credit_type_total) == approx(list(coverage), nan_ok=True)
    assert list(result.buro_status_total.isna()) == list(
        full_matrix.buro_status_nan_mean_mean.isna()
    )
    unseen = result[applicant_ids > 90]
    assert set(unseen.app_income_type_total) == {0} and set(unseen.flag_own_car) == {-1}
    common_columns = [name for name in result if name in full_matrix]
    pd.testing.assert_frame_equal(
        result.loc["train", common_columns], full_matrix.loc["train", common_columns]
    )
    assert len(result.columns) == 43 and len(common_columns) == 28


def test_monthly_status_shares_weight_credits_equally(matrix, awkward_dir):
    credits, balances = (
        pd.read_parquet(f"{awkward_dir}/{name}.parquet")
        for name in ("bureau", "bureau_balance")
    )
    per_credit = (
        dummies(balances, "status")
        .groupby(balances.sk_id_bureau)
        .mean()
        .reindex(credits.sk_id_bureau)
    )
    shares = (
        per_credit.groupby(credits.sk_id_curr.to_numpy())
        .mean()
        .reindex(matrix.sk_id_curr)
    )
    columns = [f"buro_status_{label}_mean_mean" for label in shares]
    assert matrix[columns].to_numpy() == approx(shares.to_numpy(), nan_ok=True)


def test_matrix_has_an_indicator_for_every_application_category(matrix, awkward_dir):
    train = pd.read_parquet(f"{awkward_dir}/application_train.parquet").set_index(
        "sk_id_curr"
    )
    rows = matrix[matrix.origin == "train"]
    expected = dummies(train.loc[rows.sk_id_curr], "organization_type").drop(
        columns="nan", errors="ignore"
    )
    assert (
        rows[[f"organization_type_{label}" for label in expected]].to_numpy()
        == expected.to_numpy()
    ).all()
    assert list(matrix.select_dtypes("object")) == ["origin"]
    assert {
        "apartments_medi",
        "closed_days_credit_update_mean",
        "refused_amt_goods_price_max",
    } <= set(matrix)
    assert not {"flag_document_2", "organization_type_nan"} & set(matrix)


def test_saved_vocabulary_keeps_columns_stable_across_runs(
    spark, awkward_dir, matrix, tmp_path
):
    category_vocabulary(spark, awkward_dir, tmp_path)
    vocabulary = read_vocabulary(spark, tmp_path)

    def get_matrix_columns(data_dir):
        sources = Sources(spark, data_dir)
        return build_feature_matrix(
            sources, FeatureEncoding.fit(sources, vocabulary=vocabulary)
        ).columns

    sample_columns = get_matrix_columns(data_folder("sf0.001"))
    assert sample_columns == get_matrix_columns(awkward_dir)
    assert set(matrix) <= set(sample_columns)


def test_null_category_columns_are_optional(spark, awkward_dir):
    sources = Sources(spark, awkward_dir)
    pos_df = sources.table("pos_cash_balance")
    categories = CORE_CATEGORIES["pos_cash_balance"]
    with_null, without_null = (
        build_pos_features(pos_df, categories, with_null=enabled)
        for enabled in (True, False)
    )
    assert set(with_null.columns) - set(without_null.columns) == {
        "pos_name_contract_status_nan_mean"
    }


def test_means_matrices_share_schema_and_store_labels_separately(
    spark, awkward_dir, tmp_path
):
    means_matrix(spark, awkward_dir, tmp_path)
    train, test, labels = (
        Outputs(spark, tmp_path)
        .read_all(["means_train", "means_test", "means_labels"])
        .values()
    )
    assert train.dtypes == test.dtypes and "target" not in train.columns
    assert {
        "cty__plain",
        "cur__other_kind",
        "channel_type_plain",
        "inst_num_instalment_number",
    } <= set(train.columns)
    assert (train.count(), test.count(), labels.count(), labels.columns) == (
        88,
        25,
        88,
        ["sk_id_curr", "target"],
    )


def test_credit_indicators_one_hot_encode_categories(spark, awkward_dir):
    credits = pd.read_parquet(f"{awkward_dir}/bureau.parquet")
    encoded = (
        credit_indicators(spark, awkward_dir).toPandas().sort_values("sk_id_bureau")
    )
    for column, prefix in {
        "credit_active": "ca__",
        "credit_currency": "cur__",
        "credit_type": "cty__",
    }.items():
        expected = (
            dummies(credits, column)
            .drop(columns="nan", errors="ignore")
            .add_prefix(prefix)
        )
        assert encoded.filter(regex=f"^{prefix}").to_dict("list") == expected.to_dict(
            "list"
        )


def test_card_behaviour_matches_worked_example(spark, tmp_path):
    columns = [
        "sk_id_curr",
        "sk_id_prev",
        "cnt_instalment_mature_cum",
        "sk_dpd",
        "amt_inst_min_regularity",
    ]
    columns += [
        "amt_payment_current",
        "amt_drawings_atm_current",
        "amt_drawings_current",
        "cnt_drawings_current",
    ]
    statements = [
        (1, 10, 3, 0, 50, 40, 100, 200, 2),
        (1, 10, 4, 5, 50, None, None, 0, 0),
        (1, 11, 3, 0, 20, 20, 0, 200, 2),
        (2, 20, None, 0, None, None, None, 0, 0),
        (3, 30, 1, None, 10, 5, 0, 50, 0),
        (4, None, 9, 9, None, None, None, None, None),
    ]
    table = make_source_table(
        "credit_card_balance", (dict(zip(columns, row)) for row in statements)
    )
    behaviour = card_behaviour(
        spark, write_tables(tmp_path, {"credit_card_balance": table})
    )
    assert collect_sorted(
        behaviour.select(
            "sk_id_curr", *(f"cc_bal_{name}" for name in BEHAVIOUR_MEASURES)
        )
    ) == [
        (1, 3, 3, 0.5, approx(5 / 3), approx(100 / 3), 25, 10000),
        (2, 1, 0, 0, 0, 0, None, None),
        (3, 1, 1, 1, None, 100, 0, None),
        (4, 0, None, None, 9, 0, None, None),
    ]


def count_nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{node_type}", plan, re.MULTILINE))


def test_history_blocks_have_no_redundant_scans_or_joins(spark, awkward_dir):
    blocks = build_history_blocks(Sources(spark, awkward_dir), CORE_CATEGORIES)
    nodes = ("Scan", "Exchange", "Join")
    node_counts = {
        name: [count_nodes(get_physical_plan(df), node) for node in nodes]
        for name, df in blocks.items()
    }
    assert node_counts == {
        "bureau": [2, 3, 1],
        "previous_application": [1, 1, 0],
        "pos_cash_balance": [1, 1, 0],
        "installments_payments": [1, 2, 0],
        "credit_card_balance": [1, 2, 0],
    }
    assert "days_first_due" not in get_physical_plan(blocks["previous_application"])


def test_matrix_adds_one_shuffle_and_runs_in_the_jvm(spark, awkward_dir):
    plan = get_physical_plan(build_feature_matrix(Sources(spark, awkward_dir)))
    assert [count_nodes(plan, node) for node in ("Scan", "Exchange")] == [8, 10]
    assert not re.search(
        "Python|Arrow|Broadcast|Window|SinglePartition|Cartesian", plan
    )


def test_filters_are_pushed_down_and_results_are_sorted(spark, awkward_dir):
    assert "EqualTo(credit_active,Active)" in get_physical_plan(
        active_credits(spark, awkward_dir)
    )
    debts = [
        row.amt_credit_sum_debt for row in credits_by_debt(spark, awkward_dir).collect()
    ]
    non_null_debts = [debt for debt in debts if debt is not None]
    assert debts[: len(non_null_debts)] == sorted(non_null_debts, reverse=True)
