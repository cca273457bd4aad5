import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.queries import TOKENIZER_FILE, sequence_packing
from riskloom.llm.tokens.bin_completion import pack_bins
from riskloom.llm.tokens.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from riskloom.llm.tokens.tokenizer_json import JsonTokenizer
from riskloom.llm.tokens.vocabulary_files import resolve_tokenizer_path
from riskloom.llm.tokens.word_cache import unpack_ids
from riskloom.session import create_small_df
from tests.building import collect_sorted
from tests.comparing import data_folder
from tests.llm.samples import (
    documents,
    sort_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def brute_force_min_bins(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    options = {
        tuple(sorted((*loads[:i], load + sizes[0], *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(sizes[1:], capacity, option)
        for option in options
        if option[-1] <= capacity
    )


def best_fit_decreasing(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return len(loads)


def make_reference_encoder(name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 31) | st.integers(6, 15), max_size=9),
    st.sampled_from([31, 32]),
)
def test_pack_bins_is_optimal_with_sufficient_search_budget(sizes, capacity):
    bins = pack_bins(sizes, capacity, max_dead_ends=10**6)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= capacity for bin_items in bins)
    assert len(bins) == brute_force_min_bins(sorted(sizes, reverse=True), capacity)


def test_pack_bins_beats_best_fit_and_matches_it_with_zero_search_budget():
    rng = np.random.default_rng(0)
    for _ in range(20):
        first = rng.integers(380, 490, 5)
        second = rng.integers(251, 258, 5)
        triples = [*first.tolist(), *second.tolist(), *(1000 - first - second).tolist()]
        assert len(pack_bins(triples, 1000)) == 5 < best_fit_decreasing(triples, 1000)
        assert len(pack_bins(triples, 1000, max_dead_ends=0)) == best_fit_decreasing(
            triples, 1000
        )


def test_splits_assigns_and_assembles_pieces_across_shards(spark):
    lengths = [
        0,
        1,
        14,
        15,
        16,
        31,
        32,
        5000,
        *np.random.default_rng(1).integers(0, 14, 400).tolist(),
    ]
    tokens = [
        (doc_id, list(range(10, 10 + length))) for doc_id, length in enumerate(lengths)
    ]
    tokens += [tokens[4], (None, [7, 7]), (-1, None)]
    rows = [
        (doc_id, None if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in tokens
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, packed binary")
    )
    pieces_df = split_into_pieces(
        docs, F.col("packed"), capacity=16, end_id=2
    ).selectExpr("*", "5 AS row", "6 AS given")
    assigned_df = assign_pieces_to_sequences(pieces_df, capacity=16, shard_pieces=100)

    expected = []
    for doc_id, ids in tokens:
        terminated_ids = [*(ids or []), 2]
        for piece, end in enumerate(
            range((len(terminated_ids) - 1) % 16 + 1, len(terminated_ids) + 1, 16)
        ):
            expected.append(
                (
                    doc_id,
                    piece,
                    max(end - 16, 0),
                    terminated_ids[max(end - 16, 0) : end],
                    5,
                    6,
                )
            )
    actual = assigned_df.withColumn("ids", unpack_ids(F.col("ids"))).collect()
    assert sort_rows(
        (r.doc_id, r.piece, r.start, r.ids, r.row, r.given) for r in actual
    ) == sort_rows(expected)
    assert (
        count_gapless_sequences(actual, 16)
        <= 1.03 * sum(row.length for row in actual) / 16
    )

    sequences = dict(
        assemble_sequences(assigned_df)
        .select("sequence_id", unpack_ids(F.col("ids")))
        .collect()
    )
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in actual
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_edge_cases(spark, name):
    texts = [
        None,
        "",
        "  ",
        "It's  a\n\n test\xa0 中文 🙂 <|endoftext|> we'll\t",
        "x" * 5000,
        prose(1, 30_000),
    ]
    ids = unpack_ids(
        JsonTokenizer(spark, resolve_tokenizer_path(name)).encode(F.col("text"))
    )
    tokenized_df = documents(spark, enumerate(texts)).select("doc_id", ids)
    assert collect_sorted(tokenized_df) == list(
        enumerate(map(make_reference_encoder(name), texts))
    )


def test_empty_table(spark):
    pieces_df = split_into_pieces(
        documents(spark, []), F.col("text").cast("binary"), capacity=8, end_id=2
    )
    assert (
        assemble_sequences(assign_pieces_to_sequences(pieces_df, capacity=8)).collect()
        == []
    )


def test_sample_documents(spark):
    encode = make_reference_encoder(TOKENIZER_FILE)
    ids = {
        doc_id: np.array([*encode(text), 2], "<u4")
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    rows = sequence_packing(spark, data_folder("sf0.01")).collect()
    assert sum(row.length for row in rows) == sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert all(row.length == 1024 for row in rows if row.piece)
    assert count_gapless_sequences(rows, 1024) <= best_fit_decreasing(
        [row.length for row in rows], 1024
    )
