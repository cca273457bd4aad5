"""Document quality classifier: a small calibrated network over pooled random-indexing word vectors.

Word vectors are trained on all texts, labelled or not. The network is fitted on a bounded sample of labelled rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import flat_lists, to_list_array
from riskloom.llm.filters.network import Network, TrainingSettings, fit_network
from riskloom.llm.filters.random_indexing import RandomIndexing
from riskloom.llm.texts import Texts, map_texts

MAX_TRAINING_ROWS = 50_000


@dataclass(frozen=True)
class QualityModel:
    """Corpus word vectors and a network that classifies documents from their pooled vectors."""

    indexing: RandomIndexing
    word_vectors: np.ndarray
    network: Network

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. NULL gets the same score as an empty string."""
        broadcast_vectors = SparkSession.active().sparkContext.broadcast(
            self.word_vectors
        )
        indexing, network = self.indexing, self.network

        def score_batch(texts: Texts) -> pa.Array:
            return pa.array(
                network.probabilities(indexing.pool(texts, broadcast_vectors.value))
            )

        return map_texts(text, lambda slices: map(score_batch, slices), "double")


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    indexing: RandomIndexing = RandomIndexing(),
    settings: TrainingSettings = TrainingSettings(),
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit word vectors on all of ``docs`` and the network on ``labels_df`` (``doc_id`` and a ``label`` of 0 or 1).

    Labels are deduplicated and capped at the ``max_training_rows`` rows with the smallest id hashes. Other label
    values, including NULL, and ids with no matching document are ignored. With no labels, every text scores 0.5.
    """
    word_vectors = indexing.fit(docs)
    valid_df = (
        labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .selectExpr("doc_id", "int(label) label")
        .distinct()
    )
    sample_df = valid_df.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(
        max_training_rows
    )

    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def pool_batch(texts: Texts) -> pa.Array:
        return to_list_array(indexing.pool(texts, broadcast_vectors.value))

    pooled = map_texts(
        F.col("text"), lambda slices: map(pool_batch, slices), "array<float>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .withColumn("inputs", pooled)
    )
    examples = (
        examples.groupBy("doc_id", "label")
        .agg(F.min("inputs").alias("inputs"))
        .toArrow()
    )
    broadcast_vectors.unpersist()

    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    inputs = flat_lists(examples["inputs"])[0].reshape(-1, indexing.pooled_width)
    return QualityModel(
        indexing,
        word_vectors,
        fit_network(inputs, examples["label"].to_numpy(), settings),
    )
