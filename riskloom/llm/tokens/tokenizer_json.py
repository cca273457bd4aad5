"""Tokenization with any tokenizer that the ``tokenizers`` library can load from a JSON file."""

import json
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.texts import Texts, map_texts
from riskloom.llm.tokens.word_cache import ID_TYPE, SPLIT_PATTERN, WordCache

# A byte-level vocabulary maps printable, non-space bytes to themselves and the rest to code points starting at 256.
_REMAPPED_BYTES = [
    value for value in range(256) if value == 0x20 or not chr(value).isprintable()
]
_TO_BYTES = dict(enumerate(_REMAPPED_BYTES, start=256))


class JsonTokenizer:
    """Applies a JSON tokenizer to Spark columns. Truncation and padding are disabled, so texts are encoded in full.

    A plain byte-level BPE uses rank-based merging and a word cache, which gives the same ids several times faster.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        sc = spark.sparkContext
        definition = Path(path).read_text(encoding="utf-8")
        # Parse on an executor: a parsed vocabulary takes tens of megabytes, which the driver would never release.
        self._prepared = sc.broadcast(
            sc.parallelize([definition], 1).map(_serialize_encoder_args).collect()[0]
        )

    def encode(self, text: Column) -> Column:
        """Encode text as packed token ids, treating NULL as empty. Special tokens are neither added nor recognised."""
        broadcast_args = self._prepared

        def encode_batches(batches: Iterator[Texts]) -> Iterator[pa.Array]:
            encode = build_batch_encoder(*pickle.loads(broadcast_args.value))
            return (encode(texts).to_arrow() for texts in batches)

        return map_texts(text, encode_batches, "binary")


def extract_equivalent_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Return a mapping of token bytes to ids if using the ids as merge ranks reproduces the tokenizer, else None.

    This holds for a byte-level BPE with no extra steps, ids in merge order and every token reachable through merges.
    """
    definition = json.loads(tokenizer.to_str())
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or any(
            [
                pre_tokenizer["add_prefix_space"],
                definition["normalizer"],
                model["dropout"],
            ]
        )
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        return None
    vocab = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    tokens = [token for token in vocab if len(token) == 1] + merged
    all_reachable = all(
        [part.id for part in tokenizer.model.tokenize(token)] == [vocab[token]]
        for token in tokens
    )
    if (
        len(tokens) != 256 + len(merged)
        or not all_reachable
        or any(vocab[a] >= vocab[b] for a, b in pairwise(merged))
    ):
        return None
    return {
        token.translate(_TO_BYTES).encode("latin-1"): vocab[token] for token in tokens
    }


def build_batch_encoder(
    definition: str, ranks: dict[bytes, int] | None
) -> Callable[[Texts], Texts]:
    """Return a function that encodes a batch of texts as packed token ids."""
    if ranks:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return WordCache(
            lambda words: _encode_packed(encoding.encode_ordinary, words)
        ).encode
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda texts: _encode_packed(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids, texts
    )


def _serialize_encoder_args(definition: str) -> bytes:
    """Return the pickled arguments for ``build_batch_encoder``."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return pickle.dumps((tokenizer.to_str(), extract_equivalent_ranks(tokenizer)))


def _encode_packed(
    encode: Callable[[str], list[int]], strings: Iterable[bytes]
) -> Texts:
    ids = [encode(string.decode(errors="replace")) for string in strings]
    packed_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE).view(np.uint8)
    return Texts(packed_ids, ID_TYPE.itemsize * lengths_to_offsets(list(map(len, ids))))
