import csv
import math
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pytest import approx

from riskloom.operators.profiling import control_totals, observe_totals
from riskloom.plans.ingest.bureau_lines import csv_ingest
from riskloom.plans.ingest.deliveries import load_source_files, scan_limit
from riskloom.session import run_concurrently, create_small_df
from riskloom.sources.catalog import Sources
from riskloom.sources.csv_files import MULTI_LINE_SETTING, read_csv, write_csv
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICATION_TABLES, SOURCE_SCHEMAS
from riskloom.sources.workspace import materialize, scratch_scope, ensure_checkpoint_dir
from tests.awkward_tables import CSV_LINES, EDGE_CASE_STRINGS
from tests.building import collect_sorted, write_tables
from tests.comparing import assert_same_rows
from tests.measuring import measured_work


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS,
        " padded ",
        "a\nb",
        "a\r\nb",
        "a\rb",
        '"',
        '""',
        "#hash",
        "tab\t",
        "back\\",
        '\\"',
        "NULL",
    ]
    rows = [(text, i, 0.1 * 10.0 ** (3 * i - 30)) for i, text in enumerate(texts)]
    write_csv(
        create_small_df(spark, rows, "text string, id bigint, amount double").coalesce(
            2
        ),
        f"{tmp_path}/t.csv",
    )
    loaded_df = read_csv(
        spark,
        f"{tmp_path}/t.csv",
        {"text": "string", "id": "bigint", "amount": "double"},
    )
    assert list(map(tuple, loaded_df.orderBy("id").collect())) == [
        (text or None, *rest) for text, *rest in rows
    ]


def test_csv_columns_are_matched_by_name_and_extra_column_types_inferred(
    spark, tmp_path
):
    content = b"STATUS,EXTRA,SK_ID_BUREAU,MONTHS_BALANCE\r\n0,1.5,7,-1\r\n1,NaN,8,\r\n"
    (tmp_path / "Bureau_Balance.csv").write_bytes(content)
    df = Sources(spark, tmp_path).table("bureau_balance")
    assert dict(df.dtypes) == {**SOURCE_SCHEMAS["bureau_balance"], "extra": "double"}
    assert collect_sorted(df) == [("0", 1.5, 7, -1), ("1", None, 8, None)]


@pytest.mark.parametrize("text", ['a "b", c', "a\nb"], ids=["one line", "two lines"])
def test_csv_is_split_into_partitions_unless_multiline(spark, tmp_path, text):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    rows = [(i, text) for i in range(1000)]
    with open(tmp_path / "t.csv", "w", newline="") as file:
        csv.writer(file).writerows([("ID", "TEXT"), *rows])
    loaded_df = read_csv(session, f"{tmp_path}/t.csv")
    assert collect_sorted(loaded_df) == rows
    assert (loaded_df.rdd.getNumPartitions() > 1) == ("\n" not in text)


@pytest.mark.parametrize("stated", [False, True])
def test_csv_parsing_is_independent_of_file_size(spark, tmp_path, stated):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    if stated:
        session.conf.set(MULTI_LINE_SETTING, "false")
    for copies in (1, 500):
        (tmp_path / f"{copies}.csv").write_bytes(
            b"A,B\n" + b"1,x\r\n   \n2,y\n" * copies
        )
        assert (
            collect_sorted(read_csv(session, f"{tmp_path}/{copies}.csv"))
            == [(1, "x")] * copies + [(2, "y")] * copies
        )


def test_error_names_missing_column_or_table(spark, tmp_path):
    (tmp_path / "bureau_balance.csv").write_text("SK_ID_BUREAU,STATUS\n7,0\n")
    sources = Sources(
        spark, write_tables(tmp_path, {"bureau": pa.table({"sk_id_bureau": [1]})})
    )
    with pytest.raises(ValueError, match="lacks the declared columns months_balance"):
        sources.table("bureau_balance")
    with pytest.raises(ValueError, match="lacks the declared columns sk_id_curr"):
        sources.table("bureau")
    with pytest.raises(FileNotFoundError, match="application_test"):
        sources.table("application_test")
    assert collect_sorted(
        Sources(spark, tmp_path, schemas={}).table("bureau_balance")
    ) == [(7, 0)]


def test_load_source_files_is_idempotent(spark, awkward_dir, tmp_path):
    source_dfs = Sources(spark, awkward_dir).tables(SOURCE_SCHEMAS)
    for name in source_dfs:
        write_csv(
            spark.read.parquet(f"{awkward_dir}/{name}.parquet"),
            f"{tmp_path}/in/{name}.csv",
        )
    load_source_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    totals = load_source_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()

    expected = {name: df.replace("", None).toArrow() for name, df in source_dfs.items()}
    for name, loaded_df in (
        Sources(spark, f"{tmp_path}/out").tables(SOURCE_SCHEMAS).items()
    ):
        assert_same_rows(loaded_df.toArrow(), expected[name])
    assert len(totals) == sum(map(len, SOURCE_SCHEMAS.values()))
    for table, column, *metrics in totals:
        values = expected[table][column]
        non_null = values.drop_null().to_pylist()
        is_string = SOURCE_SCHEMAS[table][column] == "string"
        sums = (
            [None, sum(map(len, non_null))]
            if is_string
            else [math.fsum(map(abs, non_null)), None]
        )
        assert metrics == approx([len(values), values.null_count, *sums])


def test_load_does_not_reread_history_tables_for_control_totals(spark, tmp_path):
    n_rows = 200
    for name, columns in SOURCE_SCHEMAS.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([list(columns), *[[1] * len(columns)] * n_rows])
    with measured_work(spark) as metrics:
        totals = load_source_files(spark, tmp_path, tmp_path / "out").collect()
    assert {row.n_rows for row in totals} == {n_rows}
    # Each file is scanned twice: once to detect multiline records and once to parse it.
    assert metrics["read"] // n_rows == 2 * len(SOURCE_SCHEMAS) + len(
        APPLICATION_TABLES
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], [(0, 0, 0, None), (0, 0, 0, None), (0, 0, None, 0)]),
        ([(None, None, None)] * 2, [(2, 2, 0, None), (2, 2, 0, None), (2, 2, None, 0)]),
        (
            [
                (-(2**63), -math.inf, " \U0001f600\n"),
                (-(2**63), 1.5, ""),
                (None, 1.5, None),
            ],
            [(3, 1, 2.0**64, None), (3, 0, math.inf, None), (3, 1, None, 3)],
        ),
    ],
    ids=["no rows", "only gaps", "extremes"],
)
def test_control_totals_observed_on_write_match_stored_table(
    spark, tmp_path, rows, expected
):
    df = create_small_df(spark, rows, "id bigint, n_rows double, `text.a` string")
    observation = Observation()
    stored_df = Outputs(spark, tmp_path).deliver(
        "table", observe_totals(df, observation)
    )
    expected = [
        (name, *metrics) for name, metrics in zip(df.columns, expected, strict=True)
    ]
    assert (
        collect_sorted(control_totals(stored_df, observation))
        == collect_sorted(control_totals(stored_df))
        == expected
    )


def test_every_raw_line_is_stored_as_accepted_or_quarantined(
    spark, awkward_dir, tmp_path
):
    csv_ingest(spark, awkward_dir, tmp_path)
    accepted_df, quarantined_df = (
        Outputs(spark, tmp_path)
        .read_all(["accepted_credits", "quarantined_lines"])
        .values()
    )
    assert {row.raw_line: row.verdict for row in quarantined_df.collect()} == {
        line: verdict for line, verdict in CSV_LINES.items() if verdict != "ok"
    }
    quoted = accepted_df.filter("sk_id_bureau = 2").first()
    assert (quoted.credit_active, quoted.credit_currency, quoted.credit_type) == (
        " Active ",
        None,
        'a "b", c',
    )
    assert accepted_df.filter("sk_id_bureau = 1").count() == 3


def test_scan_limit_keeps_all_columns_and_smallest_ids(spark, awkward_dir, tmp_path):
    scan_limit(spark, awkward_dir, tmp_path, rows=50)
    source_dfs = Sources(spark, awkward_dir).tables(SOURCE_SCHEMAS)
    for name, limited_df in Sources(spark, tmp_path).tables(SOURCE_SCHEMAS).items():
        assert limited_df.columns == source_dfs[name].columns
        assert (
            sorted(row[0] for row in limited_df.collect())
            == sorted(row[0] for row in source_dfs[name].collect())[:50]
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    assert all(
        str(checkpoint_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark) as retain:
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(2))])
        retained_df = retain(scoped_df)
    assert (outer_df.count(), retained_df.count()) == (1, 2)
    assert not any(
        Path(path.removeprefix("file:")).exists() for path in scoped_df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_session)
