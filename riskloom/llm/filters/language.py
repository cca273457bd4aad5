"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text: each task computes partial counts, which Spark then aggregates.
The model is one matrix of log-probabilities, languages by hash buckets, whose size does not depend on the corpus.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.corpus import phase
from riskloom.llm.texts import Texts, map_texts
from riskloom.session import collect_bounded
from riskloom.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Maximum gap between expected and observed log-likelihood, in nats per n-gram. The gap is about 0 for prose in a
# trained language, 3 for a related language, and 6 for gibberish.
MAX_SHORTFALL = 2.0

# The mean is noisy for short texts, so the per-n-gram threshold is raised by this value / sqrt(n-gram count).
_SHORT_TEXT_ALLOWANCE = 16.0
_PASSAGE = regex.compile(rb"(?:\S++\s*+){1,24}")
_STEP_CHARACTERS = 1 << 17
# ASCII digits, punctuation and control characters carry little language signal, so they are mapped to spaces.
_TO_SPACES = bytes(c if c > 127 or chr(c).isalpha() else 0x20 for c in range(256))
# Bucket for n-grams that cross a text boundary. In the training counts it stores the number of texts instead.
_RESERVED_BUCKET = 0


@dataclass(frozen=True)
class NGrams:
    """Feature extractor that hashes lowercased n-grams of up to ``longest`` characters into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def sparse_batches(
        self, texts: Texts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield features in bounded batches of (text indices, start offsets within the batch, buckets).

        The bucket array has one row per n-gram length and one column per character.
        """
        normalized = (
            b" ".join(text.translate(_TO_SPACES).split())
            .decode(errors="replace")
            .lower()
            for text in texts
        )
        padded = [f" {text} \0" for text in normalized]
        offsets = lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer(
            "".join([*padded, "\0" * self.longest]).encode("utf-32-le"), "<u4"
        )
        for start in range(0, offsets[-1], _STEP_CHARACTERS):
            size = min(_STEP_CHARACTERS, offsets[-1] - start)
            buckets = np.empty((self.longest, size), np.intp)
            hashes = np.zeros(size, np.uint32)
            within_text = np.ones(size, bool)
            for shift in range(self.longest):
                last_chars = code_points[start + shift : start + shift + size]
                hashes = ((hashes ^ (hashes >> 15)) + last_chars) * np.uint32(
                    0x9E3779B1
                )
                within_text &= last_chars != 0
                buckets[shift] = np.maximum(hashes >> (32 - self.bits), 1) * within_text
            rows = np.arange(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, start + size),
            )
            yield rows, np.maximum(offsets[rows] - start, 0), buckets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log-prior and a row of log-probabilities for each of the sorted ``languages``.

    ``typical`` is the expected log-probability per n-gram of unseen text in each language.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    features: NGrams
    typical: np.ndarray

    def predict(self, text: Column, max_shortfall: float = np.inf) -> Column:
        """Return a struct of the most likely ``lang`` for the full text and its posterior probability, ``score``.

        Ties are broken by language order. NULL, text without letters, and any text scored by a model with no
        languages return ``und`` with a score of 0. The posterior only compares the trained languages; set
        ``max_shortfall`` to also return ``und`` when the mean n-gram log-probability is further than that below
        ``typical``.
        """
        broadcast_matrix = SparkSession.active().sparkContext.broadcast(
            self.log_probabilities
        )
        labels = [*self.languages, UNDETERMINED]
        log_priors = self.log_priors
        features = self.features
        expected_log_probs = self.typical

        def classify(texts: Texts) -> pa.Array:
            label_indices = np.full(len(texts), len(log_priors))
            scores = np.zeros(len(texts))
            letter_pattern = regex.compile(r"\p{L}")
            is_classifiable = np.array(
                [
                    bool(letter_pattern.search(doc.decode(errors="replace")))
                    for doc in texts
                ]
            )
            if len(log_priors):
                log_likelihoods, ngram_counts = _compute_log_likelihoods(
                    texts, broadcast_matrix.value, features
                )
                thresholds = (
                    max_shortfall * ngram_counts
                    + _SHORT_TEXT_ALLOWANCE * np.sqrt(ngram_counts)
                )
                is_outlier = is_classifiable & (
                    _compute_shortfalls(
                        log_likelihoods, ngram_counts, expected_log_probs
                    )
                    > thresholds
                )
                # Recheck outliers by passage: mixed-language text fits no single language, but each passage does.
                for row, doc in compress(enumerate(texts), is_outlier):
                    passages = Texts.of(pa.array(_PASSAGE.findall(doc), pa.binary()))
                    shortfalls = _compute_shortfalls(
                        *_compute_log_likelihoods(
                            passages, broadcast_matrix.value, features
                        ),
                        expected_log_probs,
                    )
                    is_classifiable[row] = shortfalls.sum() <= thresholds[row]
                log_joint = (log_likelihoods + log_priors)[is_classifiable]
                label_indices[is_classifiable] = log_joint.argmax(axis=1)
                scores[is_classifiable] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(labels).take(label_indices), scores], ["lang", "score"]
            )

        return map_texts(
            text,
            lambda slices: map(classify, slices),
            "struct<lang: string, score: double>",
        )


def fit_language_model(
    labelled_df: DataFrame,
    features: NGrams = NGrams(),
    *,
    smoothing: float = 0.1,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Learn from every row that has a ``text`` and a ``lang``; a repeated row counts each time.

    More than ``max_languages`` labels raise. That bounds the matrix that is collected and broadcast.
    """
    training_df = labelled_df.select(
        F.col("text").cast("binary"), F.col("lang").cast("string")
    ).dropna()
    partial_counts_df = training_df.mapInArrow(
        lambda batches: _count(batches, features), "lang string, bucket long, n long"
    )
    with phase(labelled_df.sparkSession):
        totals_df = materialize(
            partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        )
        label_rows = collect_bounded(
            totals_df.filter(F.col("bucket") == _RESERVED_BUCKET),
            max_languages,
            "languages",
        )
        totals = totals_df.toArrow()

    languages = sorted(row.lang for row in label_rows)
    counts = np.zeros((len(languages), 1 << features.bits))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    n_texts = counts[:, _RESERVED_BUCKET].copy()
    expected_log_probs = np.array(
        [
            _leave_one_out_log_probability(row[_RESERVED_BUCKET + 1 :], smoothing)
            for row in counts
        ]
    )
    counts += smoothing
    counts[:, _RESERVED_BUCKET] = counts[:, _RESERVED_BUCKET + 1 :].sum(axis=1)
    log_probabilities = np.log(counts / counts[:, [_RESERVED_BUCKET]]).astype(
        np.float32
    )
    return LanguageModel(
        languages,
        np.log(n_texts / max(n_texts.sum(), 1)),
        log_probabilities,
        features,
        expected_log_probs,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    wanted: list[str] | None = None,
    min_score: float = 0.65,
    max_shortfall: float = MAX_SHORTFALL,
) -> DataFrame:
    """Return rows in a ``wanted`` language (default: any trained language) that score at least ``min_score``.

    ``max_shortfall`` rejects gibberish and languages not seen in training; see ``LanguageModel.predict``.
    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.predict(F.col("text"), max_shortfall)
    allowed_languages = [
        lang
        for lang in (model.languages if wanted is None else wanted)
        if lang != UNDETERMINED
    ]
    return docs.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def _count(
    batches: Iterator[pa.RecordBatch], features: NGrams
) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(1 << features.bits, np.int64)
    )

    def flush() -> Iterator[pa.RecordBatch]:
        while counts:
            language, bucket_counts = counts.popitem()
            buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": bucket_counts[buckets],
                }
            )

    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            for _, texts in Texts.of(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ).slices():
                n_texts = counts[language][_RESERVED_BUCKET] + len(texts)
                for *_, buckets in features.sparse_batches(texts):
                    counts[language] += np.bincount(
                        buckets.ravel(), minlength=1 << features.bits
                    )
                counts[language][_RESERVED_BUCKET] = n_texts
            if len(counts) > MAX_LANGUAGES:
                yield from flush()
    yield from flush()


def _leave_one_out_log_probability(counts: np.ndarray, smoothing: float) -> float:
    """Return the mean leave-one-out log-probability per n-gram, an estimate of the value on unseen text."""
    observed = counts[counts > 0]
    return np.average(
        np.log(
            (observed - 1 + smoothing) / (observed.sum() - 1 + smoothing * len(counts))
        ),
        weights=observed,
    )


def _compute_shortfalls(
    log_likelihoods: np.ndarray,
    ngram_counts: np.ndarray,
    expected_log_probs: np.ndarray,
) -> np.ndarray:
    """Return each text's expected minus observed log-likelihood, taking the minimum over languages."""
    return (ngram_counts[:, None] * expected_log_probs - log_likelihoods).min(axis=1)


def _compute_log_likelihoods(
    texts: Texts, matrix: np.ndarray, features: NGrams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood of each text under each language, and each text's n-gram count."""
    log_likelihoods = np.zeros((len(texts), len(matrix)))
    ngram_counts = np.zeros(len(texts))
    for rows, starts, buckets in features.sparse_batches(texts):
        ngram_counts[rows] += np.add.reduceat(
            (buckets != _RESERVED_BUCKET).sum(axis=0), starts
        )
        for language_index, log_probabilities in enumerate(matrix):
            char_log_probs = log_probabilities.take(buckets).sum(axis=0)
            log_likelihoods[rows, language_index] += np.add.reduceat(
                char_log_probs, starts, dtype=np.float64
            )
    return log_likelihoods, ngram_counts
