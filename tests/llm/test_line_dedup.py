import random
from collections import Counter, defaultdict
from os.path import commonprefix

from pyspark.sql import functions as F

from riskloom.llm.dedup.lines import remove_repeated_lines, find_repeated_line_runs
from riskloom.llm.dedup.prefix_doubling import build_suffix_array
from riskloom.llm.queries import line_dedup
from riskloom.session import create_small_df
from tests.building import collect_sorted
from tests.comparing import data_folder
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    prose,
    read_sample_rows,
)


def brute_force_duplicate_runs(rows):
    """Return ``(doc_id, start, end)`` for each maximal run of non-blank lines that also starts at an earlier position."""
    seen_suffixes, runs = defaultdict(list), {}
    for doc_id, text in sorted(set(rows)):
        lines = [
            line.strip(" \t\r") for line in text.split("\n") if line.strip(" \t\r")
        ]
        for start, line in enumerate(lines):
            if match_length := max(
                (
                    len(commonprefix([lines[start:], suffix]))
                    for suffix in seen_suffixes[line]
                ),
                default=0,
            ):
                runs.setdefault((doc_id, start + match_length), start)
            seen_suffixes[line].append(lines[start:])
    return sorted((doc_id, start, end) for (doc_id, end), start in runs.items())


def make_repetitive_sequences(seed):
    rng = random.Random(seed)
    sequences = [rng.choices("aaab", k=rng.randint(1, 20)) for _ in range(40)]
    return [*sequences, list("ab" * 9), ["a"] * 19, sequences[3], sequences[5][2:]]


def test_suffix_and_lcp_arrays_match_naive_sort(spark):
    sequences = make_repetitive_sequences(1)
    rows = [
        (doc_id, 0, pos, symbol.encode())
        for doc_id, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    index = build_suffix_array(
        create_small_df(spark, rows, "doc_id long, version int, pos int, symbol binary")
    )

    sorted_entries = sorted(
        (seq[pos:], doc_id, pos)
        for doc_id, seq in enumerate(sequences)
        for pos in range(len(seq))
    )
    suffixes = [suffix for suffix, _, _ in sorted_entries]
    expected_ranks = [
        (suffixes.index(suffix), doc_id, pos) for suffix, doc_id, pos in sorted_entries
    ]
    assert (
        collect_sorted(index.suffixes().select("rank", "doc_id", "pos"))
        == expected_ranks
    )
    assert collect_sorted(index.lcp_array().drop("version")) == [
        (
            rank,
            len(commonprefix([suffix, suffixes[rank - 1]])) if rank else 0,
            doc_id,
            pos,
        )
        for rank, (suffix, doc_id, pos) in enumerate(sorted_entries)
        if suffixes.index(suffix) == rank
    ]


def test_maximal_runs_are_exact_when_intervals_span_many_blocks(spark):
    rng = random.Random(2)
    noisy_sequences = [
        [rng.choice([symbol] * 12 + ["", prose(rng.random(), 1)]) for symbol in seq]
        for seq in make_repetitive_sequences(2)
    ]
    rows = list(enumerate(map("\n".join, noisy_sequences + noisy_sequences[:3])))
    runs_df = find_repeated_line_runs(documents(spark, rows), block_slots=7)
    assert collect_sorted(
        runs_df.select("doc_id", "start", "end")
    ) == brute_force_duplicate_runs(rows)


def test_removes_later_duplicates_and_handles_edge_cases(spark):
    header = prose(1, 10)
    first_line = prose(2, 8)
    second_line = prose(3, 8)
    long_line = "é" * 1_500_000
    cases = [
        (1, f"{header}\n}}\n{first_line}", f"{header}\n}}\n{first_line}", 0),
        (1, f"{header}\n}}\n{first_line}", f"{header}\n}}\n{first_line}", 0),
        (2, f"own\n\n  {header}\r\n\n}}\n\nend", "own\n\n\nend", 3),
        (3, "a short line goes too\n}", "a short line goes too", 1),
        (4, f"{header}\n}}\n{first_line}", "", 3),
        (5, f"{second_line}\n{second_line}\n{second_line}", second_line, 2),
        (6, None, None, 0),
        (7, "", "", 0),
        (8, "\n \n", "\n \n", 0),
        (9, long_line, long_line, 0),
        (10, f"{long_line}\ntail", "tail", 1),
        (None, header, header, 0),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    result_df = remove_repeated_lines(docs_df, report="report")
    assert result_df.columns == [*docs_df.columns, "report"]
    assert collect_sorted(
        result_df.select("doc_id", "text", "report.n_removed")
    ) == sort_rows((c[0], *c[2:]) for c in cases)
    assert_conflicting_columns_preserved(result_df)


def test_keeps_runs_below_min_lines(spark):
    docs_df = documents(spark, [(1, "a\nb\nc"), (2, "a\nx\nb\nc")])
    result_df = remove_repeated_lines(docs_df, min_lines=2, min_bytes=0)
    assert collect_sorted(result_df.select("doc_id", "text")) == [
        (1, "a\nb\nc"),
        (2, "a\nx"),
    ]


def test_keeps_runs_below_min_bytes(spark):
    header = prose(1, 10)
    rows = [(1, f"{header}\n}}"), (2, "a short line stays alone\n}")]
    result_df = remove_repeated_lines(
        documents(spark, [*rows, (3, f"own\n{header}\n}}")]), min_bytes=40
    )
    assert collect_sorted(result_df.select("doc_id", "text")) == [*rows, (3, "own")]


def test_keeps_short_shared_header_only_in_first_document(spark):
    rows = [
        (doc_id, f"All rights reserved.\n{prose(doc_id, 8)}") for doc_id in range(30)
    ]
    result_df = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted(result_df.select("doc_id", "text")) == [
        rows[0],
        *((doc_id, prose(doc_id, 8)) for doc_id in range(1, 30)),
    ]


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_sample_documents_match_reference(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    lines_by_doc = {
        doc_id: [line for line in text.split("\n") if line.strip()]
        for doc_id, text in rows
    }
    duplicate_positions = {
        (doc_id, pos)
        for doc_id, start, end in brute_force_duplicate_runs(rows)
        for pos in range(start, end)
    }
    result_df = line_dedup(spark, data_folder("sf0.01"))
    remaining_lines_df = result_df.select(
        "doc_id", F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    )
    assert dict(remaining_lines_df.collect()) == {
        doc_id: [
            line
            for pos, line in enumerate(lines)
            if (doc_id, pos) not in duplicate_positions
        ]
        for doc_id, lines in lines_by_doc.items()
    }
    assert 100 < len(Counter(doc_id for doc_id, _ in duplicate_positions)) < len(rows)
