"""Detect candidate credentials and extract the features used to separate real secrets from false positives."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

CONTEXT_BYTES = 64

# Candidate patterns, most specific first. The first capture group of each pattern is the candidate.
_SECRET_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        # The body of a private key.
        rb"PRIVATE KEY(?: BLOCK)?-----\s*+([A-Za-z0-9+/=\s]{31,}[A-Za-z0-9+/=])",
        # The password in a connection string.
        rb"://[^\s:/@]{0,64}:([^\s/@]{3,128})@",
        # A signed JSON Web Token (JWT).
        rb"(eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)",
        # An assigned value.
        rb"[:=](?!//)[ \t]{0,8}[\"'`]?([^\s\"'`,;&=]{6,}+={0,2})",
        # A long token that is not a plain word.
        rb"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-])|[A-Z]++(?![\w+/-]))([\w+/-]++={0,2})",
    )
]
# Match a quoted assigned value up to the closing quote on the same line, skipping escaped quotes.
_QUOTED_VALUE_PATTERNS = [
    re.compile(rb"[:=][ \t]*+%b((?:[^%b\\\r\n]++|\\.)++)%b" % (quote, quote, quote))
    for quote in (b'"', b"'", b"`")
]

# Context keywords that indicate a credential or a non-secret value, respectively.
CREDENTIAL_WORDS = frozenset(
    "access api apikey auth authorization bearer credential credentials key pass passphrase passwd password private "
    "pwd secret signing token".split()
)
NON_SECRET_WORDS = frozenset(
    "build checksum commit digest etag fingerprint guid hash id integrity md public revision sha trace uuid "
    "version".split()
)
# Keywords in a value or path that indicate a placeholder.
PLACEHOLDER_WORDS = frozenset(
    "changeme demo doc docs dummy example examples fake fixture fixtures here mock placeholder redacted sample "
    "samples test tests todo your".split()
)
# Path keywords for files that often contain production configuration.
CONFIG_WORDS = frozenset(
    "cfg conf config credentials deploy env ini pem prod properties secrets settings".split()
)

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SHORTEST_WORD, _LONGEST_WORD = 3, 20
_NEIGHBOURS = 3
_WORD_BUCKETS = 32
_PATH_BUCKETS = 16
_CHAR_CLASSES = str.maketrans(
    {
        c: "l" if c.islower() else "u" if c.isupper() else "d" if c.isdigit() else "s"
        for c in map(chr, range(128))
    }
)


def find_candidate_spans(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` span of every candidate in the text, sorted by start and then longest first.

    A quoted value is yielded along with any candidates nested in it, since a harmless sentence may contain a credential.
    """
    quoted_spans = (
        match.span(1)
        for pattern in _QUOTED_VALUE_PATTERNS
        for match in pattern.finditer(text)
    )
    yield from sorted(
        {*quoted_spans, *_find_pattern_spans(text)},
        key=lambda span: (span[0], -span[1]),
    )


def _find_pattern_spans(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield the spans matched by ``_SECRET_PATTERNS`` in order, merging overlaps."""
    end_by_start = dict(
        match.span(1)
        for pattern in reversed(_SECRET_PATTERNS)
        for match in pattern.finditer(text)
    )
    start = end = 0
    for match_start, match_end in sorted(end_by_start.items()):
        if match_start >= end:
            if end:
                yield start, end
            start = match_start
        end = max(end, match_end)
    if end:
        yield start, end


def extract_finding(text: bytes, start: int, end: int) -> tuple[str, str, str]:
    """Return the text before a candidate, the candidate, and the text after it."""
    parts = (
        text[max(start - CONTEXT_BYTES, 0) : start],
        text[start:end],
        text[end : end + CONTEXT_BYTES],
    )
    return tuple(part.decode(errors="replace") for part in parts)


def extract_features(
    path: str, before: str, value: str, after: str, dictionary: frozenset[str]
) -> list[float]:
    """Return the feature vector for one finding."""
    return [
        *_extract_value_features(value),
        dictionary_coverage(value, dictionary),
        *_extract_path_features(path),
        *_extract_context_features(before, after),
    ]


def dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters in ``value`` covered by dictionary words, using greedy longest match."""
    covered = 0
    for letters in re.findall(rf"[a-z]{{{_SHORTEST_WORD},}}", value.lower()):
        position = 0
        while position < len(letters):
            lengths = range(
                min(_LONGEST_WORD, len(letters) - position), _SHORTEST_WORD - 1, -1
            )
            match_length = next(
                (
                    length
                    for length in lengths
                    if letters[position : position + length] in dictionary
                ),
                0,
            )
            covered += match_length
            position += match_length or 1
    return covered / max(len(value), 1)


def _extract_value_features(value: str) -> list[float]:
    """Return features for length, entropy, character classes and their transitions, and runs like "aaa" or "123"."""
    length = max(len(value), 1)
    n_pairs = max(len(value) - 1, 1)
    char_classes = value.encode("ascii", "replace").decode().translate(_CHAR_CLASSES)
    transitions = Counter(pairwise(char_classes))
    delta_counts = Counter(
        ord(second) - ord(first) for first, second in pairwise(value)
    )
    return [
        len(value),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(char_classes.count(char_class) / length for char_class in "luds"),
        *(
            transitions[first, second] / n_pairs
            for first in "luds"
            for second in "luds"
        ),
        1 - sum(transitions[char_class, char_class] for char_class in "luds") / n_pairs,
        delta_counts[0] / n_pairs,
        delta_counts[1] / n_pairs,
        len(re.findall("[0-9a-fA-F]", value)) / length,
        len(re.findall(r"[./()\[\]{}<>]", value)) / length,
        value.count("-"),
        value.find("_"),
        any(
            word in value.lower()
            for word in PLACEHOLDER_WORDS
            if len(word) > _SHORTEST_WORD
        ),
    ]


def _extract_path_features(path: str) -> list[float]:
    words = _words(path)
    return [
        not PLACEHOLDER_WORDS.isdisjoint(words),
        not CONFIG_WORDS.isdisjoint(words),
        *_hash_bag_of_words(words, _PATH_BUCKETS),
    ]


def _extract_context_features(before: str, after: str) -> list[float]:
    """Return features for keyword proximity, the value's delimiters, and the surrounding words."""
    words_before = _words(before)[-_NEIGHBOURS:][::-1]
    words_after = _words(after)[:1]
    credential_proximity, non_secret_proximity = (
        next(
            (
                1 / distance
                for distance, word in enumerate(words_before, 1)
                if word in lexicon
            ),
            0,
        )
        for lexicon in (CREDENTIAL_WORDS, NON_SECRET_WORDS)
    )
    return [
        credential_proximity,
        non_secret_proximity,
        credential_proximity - non_secret_proximity,
        before.rstrip(" \t\"'`").endswith(("=", ":")),
        before.endswith(('"', "'", "`")),
        before.endswith(":") and after.startswith("@"),
        *_hash_bag_of_words(words_before + words_after, _WORD_BUCKETS),
    ]


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _hash_bag_of_words(words: list[str], n_buckets: int) -> list[bool]:
    active_buckets = {zlib.crc32(word.encode()) % n_buckets for word in words}
    return [bucket in active_buckets for bucket in range(n_buckets)]
