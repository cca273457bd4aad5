import hashlib
import random
import re
from bisect import bisect_left

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.dedup import substrings
from riskloom.llm.dedup.anchors import iter_anchored_runs
from riskloom.llm.dedup.deep_shallow import compute_suffix_ranks
from riskloom.llm.dedup.substrings import (
    cut_repeated_substrings,
    remove_repeated_substrings,
)
from riskloom.llm.queries import substring_dedup
from riskloom.llm.texts import Texts
from tests.building import collect_sorted
from tests.comparing import data_folder
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    read_sample_rows,
)


def brute_force_dedup(rows, window):
    """Return the retained bytes and removed spans for each document, keyed by ``doc_id``."""
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        content = (text or "").encode()
        removed_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(content[start : start + window])
        retained = bytes(
            value
            for value, is_removed in zip(content, removed_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = retained, [
            match.span() for match in re.finditer(b"\1+", removed_mask)
        ]
    return results


def collect_dedup_results(df):
    return {
        row.doc_id: (bytes(row.cut.kept), list(map(tuple, row.cut.spans)))
        for row in df.collect()
    }


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 10**6), st.sampled_from([8, 13, 24, 25, 40, 100]), st.integers(1, 90)
)
def test_suffix_ranks_match_naive_sort(seed, depth, period):
    rng = np.random.default_rng(seed)
    data = np.resize(rng.choice(np.array([0, 1, 128, 255], np.uint8), period), 1500)
    data[rng.integers(1500, size=25)] = rng.integers(256, size=25)
    starts = rng.permutation(1500 - depth + 1)
    sections = rng.integers(2, size=len(starts))
    keys = [
        (section, data[start : start + depth].tobytes())
        for section, start in zip(sections, starts, strict=True)
    ]
    sorted_keys = sorted(keys)
    assert compute_suffix_ranks(data, starts, depth, sections).tolist() == [
        bisect_left(sorted_keys, key) for key in keys
    ]


@pytest.mark.parametrize("anchor_bytes", [8, 32, 67, 100])
def test_runs_cover_every_window_once_and_equal_windows_share_an_anchor(anchor_bytes):
    passage = prose(1, 9000).encode()
    contents = [
        b"",
        passage,
        b"x" * 99,
        b"y" * 100,
        passage[777:],
        b"",
        b"z" * 700,
        b"short",
    ]
    covered, anchors = [], {}
    for runs in iter_anchored_runs(Texts.join(contents), 100, anchor_bytes):
        for row, start, n_windows, anchor, _ in zip(*runs.values(), strict=True):
            for position in range(start, start + n_windows):
                covered.append((row, position))
                assert (
                    anchors.setdefault(contents[row][position : position + 100], anchor)
                    == anchor
                )
    assert covered == [
        (row, position)
        for row, content in enumerate(contents)
        for position in range(len(content) - 99)
    ]


@pytest.mark.parametrize(("window", "hot_runs"), [(100, 1024), (100, 3), (12, 20)])
def test_overlapping_duplicates_match_brute_force(spark, monkeypatch, window, hot_runs):
    monkeypatch.setattr(substrings, "HOT_ANCHOR_RUNS", hot_runs)
    rng = random.Random(window)
    parts = [prose(seed, rng.randint(1, 12), "abé") for seed in range(8)] + [
        "ab" * 30,
        "-" * 70,
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 12))))
        for doc_id in range(-20, 100)
    ]
    result_df = cut_repeated_substrings(
        documents(spark, rows), window=window, result="cut"
    )
    assert collect_dedup_results(result_df) == brute_force_dedup(rows, window)


def test_edge_case_rows(spark):
    passage = prose(1, 40)[:100]
    long_text = prose(2, 40_000)
    rows = [
        (1, f"é{passage}é"),
        (1, f"é{passage}é"),
        (2, f"©{passage}è"),
        (3, passage[:99]),
        (4, passage[:50]),
        (5, passage[50:]),
        (6, "a" * 100),
        (7, "b" * 101),
        (8, "xyz" * 50_000),
        (9, None),
        (10, ""),
        (11, long_text + long_text[5000:5100]),
    ]
    docs = documents(spark, [*rows, (None, passage)])
    expected = brute_force_dedup(rows, 100) | {None: (passage.encode(), [])}
    assert (expected[2], expected[7][0], expected[8][0]) == (
        (b"\xc2\xa8", [(1, 103)]),
        b"b",
        b"xyz",
    )
    assert (
        collect_dedup_results(cut_repeated_substrings(docs, result="cut")) == expected
    )

    deduped_df = remove_repeated_substrings(docs.filter("doc_id < 8"))
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df.select("doc_id", "text")) == [
        *rows[:2],
        (2, ""),
        *rows[3:7],
        (7, "b"),
    ]
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_sample_documents(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert collect_sorted(substring_dedup(spark, data_folder("sf0.01"))) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (retained, spans) in brute_force_dedup(rows, 100).items()
    ]
