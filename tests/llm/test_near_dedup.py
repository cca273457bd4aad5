import random
import re
from collections import Counter, defaultdict

import numpy as np

from riskloom.llm.dedup import mixed_buckets
from riskloom.llm.dedup.components import connected_components
from riskloom.llm.dedup.minhash import MinHash
from riskloom.llm.dedup.near_copies import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from riskloom.llm.queries import near_dedup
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


def brute_force_components(nodes, edges):
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def brute_force_duplicate_groups(rows, shingle_size):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, text in rows:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size, 0) + 1)
            if tokens
        }
        for other_id, overlap in Counter(
            other_id
            for shingle in shingle_sets[doc_id]
            for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingle_sets[doc_id]) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    roots = brute_force_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    )


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[100:250]),
        (nodes[0], nodes[1]),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a long, b long")
    )
    assert collect_sorted(components_df) == sorted(
        pair
        for pair in brute_force_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_densified_minhash_estimates_jaccard_similarity():
    rng, minhash = np.random.default_rng(0), MinHash()
    for union_size in (5, 50, 2000):
        estimates = []
        for _ in range(60):
            hashes = rng.integers(-(2**63), 2**63 - 1, union_size)
            full_signature, subset_signature = minhash.signatures(
                [hashes, hashes[: union_size * 4 // 5]]
            )
            assert set(full_signature.view(np.int64)) <= set(hashes)
            estimates.append((full_signature == subset_signature).mean())
        assert abs(np.mean(estimates) - 0.8) < 0.02


def test_large_cluster_with_outliers_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr(mixed_buckets, "BLOCK_NODES", 16)
    rng = random.Random(3)
    base_words = words(1, 150)
    rows = []
    for doc_id in range(250):
        variant = list(base_words)
        # Documents with the lowest IDs are the least similar, which makes them poor cluster centres.
        for _ in range(6 if doc_id < 30 else rng.randint(1, 6)):
            variant[rng.randrange(150)] = rng.choice(words(2, 20))
        rows.append((doc_id, " ".join(variant)))
    rows += [
        (1000 + i, f"{prose(5, 100)} {prose(100 + i, 5 + i // 2)}") for i in range(60)
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), MinHash(shingle_words=4)
    ).drop("version")
    expected = brute_force_duplicate_groups(rows, 4)
    assert collect_sorted(groups_df) == expected
    assert 50 < sum(is_representative for *_, is_representative in expected) < 250


def test_similarity_threshold_and_edge_cases(spark):
    long_doc_words = words(7, 120_000)
    base_words = words(8, 104)
    cases = [
        (1, " ".join(base_words), 100, 1),
        (2, " ".join(base_words[:84]), 80, 1),
        (3, " ".join(base_words[21:]), 79, 3),
        (4, "Two\x0bWORDS", 1, 4),
        (4, "Two\x0bWORDS", 1, 4),
        (5, " two words\n", 1, 4),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, None, 0, 8),
        (9, "", 0, 9),
        (10, " \t", 0, 10),
        (11, " ".join(long_doc_words), 119_996, 11),
        (12, " ".join(["changed", *long_doc_words[1:]]), 119_996, 11),
        (13, "la " * 50, 1, 13),
        (None, "two words", 1, None),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    expected = [
        (doc_id, n_shingles, root, doc_id == root)
        for doc_id, _, n_shingles, root in cases
    ]
    assert collect_sorted(
        find_near_duplicate_groups(docs_df).drop("version")
    ) == sort_rows(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df.select("doc_id")) == sort_rows(
        {(row[0],) for row in expected if row[3]}
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_documents_match_reference(spark):
    expected = brute_force_duplicate_groups(
        read_sample_rows("documents", "doc_id", "text"), 4
    )
    result_df = near_dedup(spark, data_folder("sf0.01"))
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert collect_sorted(result_df) == expected
