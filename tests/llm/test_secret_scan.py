"""Tests for secret scanning. All credentials in this module are fake and grant no access."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from riskloom.llm.filters.secret_candidates import (
    find_candidate_spans,
    dictionary_coverage,
)
from riskloom.llm.filters.secret_examples import generate_synthetic_findings
from riskloom.llm.filters.secret_scan import (
    find_candidates,
    find_secrets,
    fit_secret_filter,
    collect_frequent_words,
    mask_secrets,
)
from riskloom.llm.queries import secret_scan
from riskloom.session import create_small_df
from tests.building import collect_sorted
from tests.comparing import data_folder
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    prose,
    read_sample_rows,
    words,
)

LABELLED_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = "".join(
    random.Random(0).choices(string.ascii_letters + string.digits, k=36)
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_filter(documents(spark, [(1, prose(1, 300))]))


def test_dictionary_coverage_uses_longest_match():
    assert (
        dictionary_coverage(
            "getUserNames_x7", frozenset({"get", "use", "user", "name"})
        )
        == 11 / 15
    )
    assert dictionary_coverage("", frozenset()) == 0


def test_patterns_run_in_linear_time_on_adversarial_input():
    for fragment in (
        b"a",
        b"A",
        b"=",
        b"eyJ",
        b"://a:",
        b"a1",
        b": ",
        b"PRIVATE KEY----- ",
    ):
        assert len(list(find_candidate_spans(fragment * 200_000))) <= 1


def test_frequent_words_are_counted_across_all_documents(spark):
    docs = documents(
        spark,
        [(1, "Rare often a7b7c7"), (2, "OFTEN, tie"), (3, None), (4, "so often tie")],
    )
    assert collect_frequent_words(docs, 2) == ["often", "tie"]


def test_classifier_filters_out_regex_false_positives(spark, model):
    secrets = [
        f'api_key = "{HEX_TOKEN}"',
        f"see ghp_{ALPHANUMERIC_TOKEN} for access",
        f"mysql://app:{ALPHANUMERIC_TOKEN[:12]}@db.example/x",
    ]
    non_secrets = [f'commit = "{HEX_TOKEN}"', 'password = "xxxxxxxxxxxx"']
    non_secrets += ["token = get_session_value()", "call createUserSessionManager2"]
    docs = documents(spark, enumerate(secrets + non_secrets))
    assert find_candidates(docs).select("doc_id").distinct().count() == len(
        secrets + non_secrets
    )
    findings = collect_sorted(find_secrets(docs, model).select("doc_id", "value"))
    assert findings == [
        (0, HEX_TOKEN),
        (1, f"ghp_{ALPHANUMERIC_TOKEN}"),
        (2, ALPHANUMERIC_TOKEN[:12]),
    ]


def test_quoted_password_is_fully_masked(spark, model):
    values = ["Tr0ub4dor&3xK9q", "k9&Zq7,xP2;mW4", "p7 Xq=2v;Lr9 z", r"Zk4\"w8,\'Qe&71"]
    cases = [(quote, value) for quote in "\"'`" for value in values]
    docs = documents(
        spark,
        enumerate(f"password = {quote}{value}{quote} end" for quote, value in cases),
    )
    findings_df = find_secrets(docs, model)
    assert collect_sorted(findings_df.select("doc_id", "value")) == list(
        enumerate(value for _, value in cases)
    )
    expected = [f"password = {quote}[SECRET]{quote} end" for quote, _ in cases]
    for spans_df in (findings_df, find_candidates(docs)):
        assert collect_sorted(
            mask_secrets(docs, spans_df).select("doc_id", "text")
        ) == list(enumerate(expected))


def test_preserves_quoted_prose_but_masks_embedded_credentials(spark, model):
    non_secrets = [
        'they said: "come in, sit down & rest."',
        'lang = "en"',
        'title: "Request handler options"',
    ]
    docs = documents(
        spark,
        enumerate(
            [
                *non_secrets,
                f'note: "ask the manager, or see ghp_{ALPHANUMERIC_TOKEN} for access"',
            ]
        ),
    )
    *prose_rows, (_, note) = collect_sorted(
        mask_secrets(docs, find_secrets(docs, model)).select("doc_id", "text")
    )
    assert prose_rows == list(enumerate(non_secrets)) and ALPHANUMERIC_TOKEN not in note


def test_accuracy_on_held_out_findings(spark, model):
    held_out_df = create_small_df(
        spark,
        generate_synthetic_findings(words(1, 300), 1500, seed=99),
        LABELLED_SCHEMA,
    )
    is_correct = (F.col("score") >= 0.5) == F.col("is_secret")
    assert model.score(held_out_df).agg(F.avg(is_correct.cast("int"))).first()[0] > 0.97


def test_path_affects_score_without_suppressing_obvious_credentials(spark, model):
    held_out_df = create_small_df(
        spark, generate_synthetic_findings(words(1, 300), 600, seed=98), LABELLED_SCHEMA
    )
    prod_path_score, test_path_score = (
        model.score(held_out_df.withColumn("path", F.lit(path)))
        .agg(F.avg("score"))
        .first()[0]
        for path in ("config/prod.env", "tests/test_client.py")
    )
    assert prod_path_score > test_path_score + 0.02
    docs = documents(
        spark,
        enumerate(
            [
                f'api_key = "{HEX_TOKEN}"',
                f"see ghp_{ALPHANUMERIC_TOKEN}",
                'password = "k9&Zq7,xP2;mW4"',
            ]
        ),
    )
    assert find_secrets(docs, model, F.lit("tests/test_client.py")).count() == 3


def test_path_determines_whether_dictionary_word_password_is_flagged(spark, model):
    paths = ["config/prod.env", "tests/test_client.py", "docs/guide.md"]
    rows = [
        (doc_id, 'password = "server-message-index"', path)
        for doc_id, path in enumerate(paths)
    ]
    docs = create_small_df(spark, rows, "doc_id long, text string, source string")
    assert collect_sorted(
        find_secrets(docs, model, F.col("source")).select("path")
    ) == [("config/prod.env",)]


def test_learns_path_and_context_features_from_reviewed_findings(spark):
    rows = [
        (
            path,
            f"{name} = ",
            hashlib.md5(bytes([i])).hexdigest(),
            None,
            path == "live/app" and name == "zork",
        )
        for i in range(60)
        for path in ("live/app", "vendor/lib", None)
        for name in ("zork", "quux")
    ]
    reviewed_df = create_small_df(
        spark, [*rows, rows[0], (None, None, None, None, None)], LABELLED_SCHEMA
    )
    trained_model = fit_secret_filter(
        documents(spark, []), reviewed_df, max_training_rows=300
    )
    contexts = [("zork", "live/app"), ("zork", "vendor/lib"), ("quux", "live/app")]
    doc_rows = [
        (doc_id, f"{name} = {HEX_TOKEN[:32]}", path)
        for doc_id, (name, path) in enumerate(contexts, start=1)
    ]
    docs = create_small_df(spark, doc_rows, "doc_id long, text string, source string")
    assert collect_sorted(
        find_secrets(docs, trained_model, F.col("source")).select("doc_id")
    ) == [(1,)]


def test_masking_handles_edge_case_rows(spark, model):
    line = f'é token = "{HEX_TOKEN}"'
    masked = 'é token = "[SECRET]"'
    long_text = prose(2, 400_000)
    cases = [
        (1, f"{line}\n{line} end", f"{masked}\n{masked} end"),
        (1, f"{line}\n{line} end", f"{masked}\n{masked} end"),
        (1, "the same id with clean text", "the same id with clean text"),
        (2, f"{long_text} {line}", f"{long_text} {masked}"),
        (3, None, None),
        (4, "", ""),
        (None, line, masked),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    masked_df = mask_secrets(docs, find_secrets(docs, model, F.lit(None)))
    assert masked_df.columns == docs.columns
    assert collect_sorted(masked_df.select("doc_id", "text")) == sort_rows(
        (doc_id, text) for doc_id, _, text in cases
    )
    assert_conflicting_columns_preserved(masked_df)

    empty_df = documents(spark, [])
    assert mask_secrets(empty_df, find_secrets(empty_df, model)).collect() == []


def test_sample_documents(spark):
    expected_spans = [
        (doc_id, *match.span(1))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
        for match in re.finditer(rb'(?i)token = "(\w+)"', text.encode())
    ]
    assert expected_spans
    assert collect_sorted(
        secret_scan(spark, data_folder("sf0.01")).select("doc_id", "start", "end")
    ) == sorted(expected_spans)
