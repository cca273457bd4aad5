import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm.queries import END_OF_DOCUMENT, TOKENIZER_FILE
from riskloom.llm.tokens.vocabulary_files import resolve_tokenizer_path
from riskloom.session import create_small_df
from riskloom.sources.workspace import materialize
from tests.building import get_physical_plan, collect_sorted
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    sort_rows,
    prose,
    with_conflicting_columns,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
BANNER = prose(1, 12)
ARTICLE = prose(2, 200)
LONG = prose(3, 20_000)
# Fake credential used only for testing.
TEXT_WITH_SECRET = f'{prose(4, 20)} token = "{hashlib.sha1(b"made up").hexdigest()}"'
REDACTED_TEXT = f'{prose(4, 20)} token = "[SECRET]"'

# Each entry holds the doc_id, the input text and the expected text after each of the four cleaning stages.
DROPPED = object()
EXPECTED_TEXT_BY_STAGE = [
    (1, *[f"{BANNER}\n{ARTICLE}"] * 5),
    (2, *[f"{BANNER}\n{ARTICLE}"] * 2, DROPPED, DROPPED, DROPPED),
    (3, *[f"{ARTICLE} again"] * 3, DROPPED, DROPPED),
    (
        4,
        *[f"{BANNER}\n{TEXT_WITH_SECRET}"] * 2,
        TEXT_WITH_SECRET,
        TEXT_WITH_SECRET,
        REDACTED_TEXT,
    ),
    (5, *[LONG] * 5),
    (6, *["a repeated row"] * 5),
    (6, *["a repeated row"] * 3, DROPPED, DROPPED),
    (None, *["a row without an id"] * 5),
    *[
        (doc_id, text, *[DROPPED] * 4)
        for doc_id, text in [(7, None), (8, ""), (9, "12 + 30")]
    ],
]

# Expected Python UDF calls per stage. Filter pushdown below one of these UDFs would evaluate it twice.
PYTHON_CALLS = {
    "language_id": ["per_slice"],
    "line_dedup": ["without_runs"],
    "near_dedup": [],
    "secret_scan": ["measure", "replace"],
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (doc_id, text, "en" if doc_id else None, None, text and len(text) or 0)
        for doc_id, text, *_ in EXPECTED_TEXT_BY_STAGE
    ]
    return with_conflicting_columns(create_small_df(spark, rows, COLUMNS))


def test_each_stage_transforms_previous_stage_output(spark, docs):
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    columns = docs.columns
    for step, (name, stage) in enumerate(cleaning_stages, start=2):
        stage_df = stage(spark, docs, "")
        python_calls = re.findall(
            r"\) ArrowEvalPython\n.*\nArguments: \[(\w+)", get_physical_plan(stage_df)
        )
        assert python_calls == PYTHON_CALLS[name]
        docs = materialize(stage_df)
        expected = [
            (row[0], row[step], len(row[step]))
            for row in EXPECTED_TEXT_BY_STAGE
            if row[step] is not DROPPED
        ]
        assert docs.columns == columns and collect_sorted(
            docs.select("doc_id", "text", "n_chars")
        ) == sort_rows(expected)
        assert_conflicting_columns_preserved(docs)

    ids = defaultdict(list)
    for piece in pack(spark, docs, "").orderBy("piece").collect():
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    assert ids == {
        doc_id: [*tokenizer.encode(text).ids, END_OF_DOCUMENT]
        for doc_id, text, _ in expected
    }


def test_empty_corpus_produces_no_sequences(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
