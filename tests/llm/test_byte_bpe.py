import hashlib
import random
import unicodedata

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from riskloom.llm.queries import RANKS_FILE, bpe_round_trip
from riskloom.llm.texts import Texts
from riskloom.llm.tokens import word_cache
from riskloom.llm.tokens.byte_bpe import ByteBpe, encode_words
from riskloom.llm.tokens.merge_trees import PairMerger, build_merge_table
from riskloom.llm.tokens.vocabulary_files import read_ranks, resolve_tokenizer_path
from riskloom.llm.tokens.word_cache import SPLIT_PATTERN, WordCache, unpack_ids
from tests.building import get_physical_plan, collect_sorted
from tests.comparing import data_folder
from tests.llm.samples import documents, prose, read_sample_rows

FRAGMENTS = [
    *" \n\t\r'.,-0189astTé中\x00\x1c\x85\xa0 　🙂",
    "  ",
    "'s",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_bpe_encoder(ranks):
    merger = PairMerger(ranks, *build_merge_table(ranks))
    cache = WordCache(lambda words: encode_words(words, ranks, merger))

    def encode(texts):
        packed_ids = cache.encode(Texts.join([text.encode() for text in texts]))
        return [np.frombuffer(ids, "<u4").tolist() for ids in packed_ids]

    return encode


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def encoders(ranks):
    return make_bpe_encoder(ranks), make_reference_encoder(ranks)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_tiktoken(encoders, texts):
    encode, reference_encode = encoders
    assert encode(texts) == list(map(reference_encode, texts))


def test_assigned_unicode_characters_match_tiktoken(encoders):
    encode, reference_encode = encoders
    # The two regex engines differ only in their support for recently added Unicode characters.
    assigned_chars = [
        char
        for char in map(chr, range(0x110000))
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    texts = [f"{char}'s {char}\n\n" for char in assigned_chars]
    assert [
        text
        for text, ids in zip(texts, encode(texts), strict=True)
        if ids != reference_encode(text)
    ] == []


def test_merge_ties_and_unreachable_tokens_match_tiktoken(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 0)
    rng = random.Random(0)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(40)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([value]) for value in range(256)), *tokens]
        )
    }
    encode = make_bpe_encoder(ranks)
    reference_encode = make_reference_encoder(ranks)
    for _ in range(3):
        texts = ["".join(rng.choices("aab", k=length % 70)) for length in range(300)]
        assert encode(texts) == list(map(reference_encode, texts))


def test_edge_cases_round_trip_without_shuffle(spark, ranks, encoders):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "".join(FRAGMENTS),
        "ab" * 4000,
        prose(1, 400_000),
    ]
    codec = ByteBpe(spark, ranks)
    encoded_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "ids", codec.encode(F.col("text"))
    )
    rows = encoded_df.select(
        "text", unpack_ids(F.col("ids")), codec.decode(F.col("ids"))
    ).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert (ids, decoded) == (encoders[1](text or ""), (text or "").encode())

    # Synthetic input with deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        codec.decode(codec.encode(F.lit(b"a\xff \xe2\x82 b").cast("string")))
    )
    assert invalid_utf8_df.first()[0] == b"a\xff \xe2\x82 b"
    assert "Exchange" not in get_physical_plan(invalid_utf8_df)
    assert (
        documents(spark, []).select(codec.decode(codec.encode(F.col("text")))).collect()
        == []
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.range(1).select(codec.decode(F.lit(b"\xff\xff\xff\x00"))).collect()


def test_sample_documents_match_reference(spark, encoders):
    expected = []
    for doc_id, text in sorted(read_sample_rows("documents", "doc_id", "text")):
        ids = np.array(encoders[1](text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert collect_sorted(bpe_round_trip(spark, data_folder("sf0.01"))) == expected
