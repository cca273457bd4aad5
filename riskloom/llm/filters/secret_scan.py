"""Detect and mask credentials: broad regexes find candidates, and a random forest filters out false positives.

The forest is trained on labelled findings. ``find_candidates`` returns rows in that format, so a team can review a
sample, add ``is_secret`` and retrain. Synthetic examples are used until labels are available.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import to_list_array
from riskloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    join_document_column,
    document_key,
    phase,
)
from riskloom.llm.filters.secret_candidates import (
    CREDENTIAL_WORDS,
    find_candidate_spans,
    extract_finding,
    extract_features,
)
from riskloom.llm.filters.secret_examples import CODE_WORDS, generate_synthetic_findings
from riskloom.llm.texts import Texts
from riskloom.session import create_small_df
from riskloom.sources.workspace import materialize

FINDING_COLUMNS = ["path", "before", "value", "after"]
MASK = "[SECRET]"

DICTIONARY_WORDS = 30_000
MAX_TRAINING_ROWS = 200_000
N_SYNTHETIC_FINDINGS = 8000

_TRAINING_TASKS = 8


@dataclass(frozen=True)
class SecretFilter:
    """A random forest trained on ``extract_features`` output, and the dictionary used to compute those features."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]

    def score(self, findings_df: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability that a row with ``FINDING_COLUMNS`` is a credential."""
        features_df = findings_df.select(
            F.struct("*").alias("finding"),
            _build_feature_vector(self.dictionary).alias("features"),
        )
        probability = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
        scored_df = self.forest.transform(features_df).select(
            F.col("finding").withField("score", probability).alias("finding")
        )
        return scored_df.select("finding.*")


def find_candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """Return ``DOCUMENT_KEY_COLUMNS``, ``start``, ``end`` and ``FINDING_COLUMNS`` for every candidate.

    Offsets are in UTF-8 bytes, and ``path`` is the document's source path. A NULL text has no candidates, and a NULL
    path is treated as an empty string.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, texts in Texts.of(batch["text"]).slices():
                candidates = [
                    (row, *span, *extract_finding(text, *span))
                    for row, text in enumerate(texts, first_row)
                    for span in find_candidate_spans(text)
                ]
                if candidates:
                    row_indices, *candidate_columns = map(
                        pa.array, zip(*candidates, strict=True)
                    )
                    doc_metadata = batch.drop_columns("text").take(row_indices)
                    column_names = [
                        *doc_metadata.schema.names,
                        "start",
                        "end",
                        *FINDING_COLUMNS[1:],
                    ]
                    yield pa.record_batch(
                        [*doc_metadata.columns, *candidate_columns], column_names
                    )

    source_path = (
        F.lit("") if path is None else F.coalesce(path.cast("string"), F.lit(""))
    )
    return docs.select(
        *document_key(), source_path.alias("path"), F.col("text").cast("binary")
    ).mapInArrow(
        scan_partition,
        "doc_id long, version int, path string, start long, end long, before string, value string, after string",
    )


def collect_frequent_words(docs: DataFrame, limit: int = DICTIONARY_WORDS) -> list[str]:
    """Return the ``limit`` most frequent words of 3 to 20 ASCII letters across all texts, lowercased."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_counts = []
            for _, texts in Texts.of(batch["text"]).slices():
                words, _ = Texts(
                    np.frombuffer(texts.data.tobytes().lower(), np.uint8), texts.offsets
                ).words()
                counts = pa.table(
                    {
                        "word": words.dictionary,
                        "n": np.bincount(words.indices.to_numpy()),
                    }
                )
                slice_counts.append(
                    counts.filter(
                        pc.match_substring_regex(words.dictionary, "^[a-z]{3,20}$")
                    )
                )
            totals = (
                pa.concat_tables(slice_counts)
                .group_by("word", use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from totals.select(["word", "n_sum"]).to_batches()

    partial_counts_df = docs.select(F.col("text").cast("binary")).mapInArrow(
        count_words, "word binary, n_sum long"
    )
    with phase(docs.sparkSession):
        totals_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("n_sum").alias("n"))
        )
        # Find the frequency cutoff first, so that each task does not have to return a full top-k list.
        histogram_df = (
            totals_df.groupBy("n")
            .count()
            .withColumn("words", F.sum("count").over(Window.orderBy(F.desc("n"))))
        )
        min_count = (
            histogram_df.filter(F.col("words") >= limit).agg(F.max("n")).first()[0] or 0
        )
        ranked_df = totals_df.filter(F.col("n") >= min_count).orderBy(
            F.desc("n"), "word"
        )
        return [row.word.decode() for row in ranked_df.take(limit)]


def fit_secret_filter(
    docs: DataFrame,
    labelled_df: DataFrame | None = None,
    *,
    n_trees: int = 48,
    max_depth: int = 12,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> SecretFilter:
    """Build the dictionary from ``docs`` and fit the forest on ``labelled_df`` (``FINDING_COLUMNS``, ``is_secret``).

    Unlabelled rows are ignored. The rest are deduplicated and capped at the ``max_training_rows`` rows with the
    smallest hashes. Falls back to ``generate_synthetic_findings`` if no labelled rows are provided.
    """
    words = collect_frequent_words(docs)
    dictionary = frozenset([*words, *CODE_WORDS, *CREDENTIAL_WORDS])
    if labelled_df is None or labelled_df.filter("is_secret IS NOT NULL").isEmpty():
        schema = ", ".join(
            [*(f"{name} string" for name in FINDING_COLUMNS), "is_secret boolean"]
        )
        labelled_df = create_small_df(
            docs.sparkSession,
            generate_synthetic_findings(words, N_SYNTHETIC_FINDINGS),
            schema,
        )

    valid_df = (
        labelled_df.filter("is_secret IS NOT NULL")
        .selectExpr(*FINDING_COLUMNS, "double(is_secret) AS label")
        .distinct()
    )
    sort_keys = [F.xxhash64(*valid_df.columns), *valid_df.columns]
    # Fix the partition count and row order so that training is reproducible on any cluster.
    sample_df = (
        valid_df.orderBy(*sort_keys)
        .limit(max_training_rows)
        .repartition(_TRAINING_TASKS)
        .sortWithinPartitions(*sort_keys)
    )
    training_df = sample_df.select(
        "label", _build_feature_vector(dictionary).alias("features")
    ).cache()
    try:
        classifier = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=0,
        )
        return SecretFilter(classifier.fit(training_df), dictionary)
    finally:
        training_df.unpersist()


def find_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: Column | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return all candidates with a ``score`` of at least ``min_score``.

    Spans contained in another accepted span are dropped.
    """
    accepted_df = model.score(materialize(find_candidates(docs, path))).filter(
        F.col("score") >= min_score
    )
    window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start")
    end = F.col("end")
    prev_max_end, running_max_end = (
        F.max(end).over(window.rangeBetween(Window.unboundedPreceding, frame_end))
        for frame_end in (-1, 0)
    )
    is_outermost = (end > F.zeroifnull(prev_max_end)) & (end == running_max_end)
    return (
        accepted_df.withColumn("is_outermost", is_outermost)
        .filter("is_outermost")
        .drop("is_outermost")
    )


def mask_secrets(docs: DataFrame, secrets_df: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each span from ``secrets_df`` with ``mask`` in ``text``, preserving all rows and columns of ``docs``.

    A NULL text stays NULL. Rows with a NULL id and duplicate rows are masked like any other.
    """
    spans_df = secrets_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.array_sort(F.collect_set(F.array("start", "end"))).alias("spans")
    )
    joined_df, spans_column = join_document_column(docs, spans_df, "spans")

    def mask_spans(text: bytes, spans: list[list[int]]) -> bytes:
        starts, ends = zip(*spans, strict=True)
        unmasked_ranges = zip(
            [0, *accumulate(ends, max)], [*starts, len(text)], strict=True
        )
        return mask.encode().join(
            text[start:end] for start, end in unmasked_ranges if start <= end
        )

    @F.arrow_udf("binary")
    def mask_batch(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        pairs = zip(texts, all_spans.to_pylist(), strict=True)
        return pa.array(
            [spans and mask_spans(text.as_py(), spans) for text, spans in pairs],
            pa.binary(),
        )

    masked_text = mask_batch(
        F.when(F.col(spans_column).isNotNull(), F.col("text").cast("binary")),
        F.col(spans_column),
    )
    return joined_df.withColumn(
        "text", F.coalesce(masked_text.cast("string"), "text")
    ).drop(spans_column)


def _build_feature_vector(dictionary: frozenset[str]) -> Column:
    broadcast_dictionary = SparkSession.active().sparkContext.broadcast(dictionary)

    @F.arrow_udf("array<double>")
    def extract_batch_features(findings: pa.Array) -> pa.Array:
        rows = zip(
            *(column.fill_null("").to_pylist() for column in findings.flatten()),
            strict=True,
        )
        return to_list_array(
            np.array(
                [extract_features(*row, broadcast_dictionary.value) for row in rows],
                np.float64,
            )
        )

    # Mark the UDF nondeterministic; otherwise a filter on the score is pushed down and features are computed twice.
    return array_to_vector(
        extract_batch_features.asNondeterministic()(F.struct(*FINDING_COLUMNS))
    )
