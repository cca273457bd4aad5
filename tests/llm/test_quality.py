import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.filters.network import TrainingSettings, fit_temperature, fit_network
from riskloom.llm.filters.quality import fit_quality_model
from riskloom.llm.filters.random_indexing import RandomIndexing
from riskloom.llm.queries import quality_scores
from riskloom.llm.texts import Texts
from riskloom.session import create_small_df
from tests.building import collect_sorted
from tests.comparing import data_folder
from tests.llm.samples import documents, read_sample_rows, words

SMALL_RANDOM_INDEXING = RandomIndexing(row_bits=12)


def scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in collect_sorted(scored_df)]


def test_similar_contexts_produce_similar_vectors_regardless_of_partitioning(spark):
    sentences = [f"we feed {pet} every day" for pet in ("cats", "dogs")] + [
        "prices of steel rose sharply"
    ] * 2
    docs = documents(spark, enumerate(sentences * 20))
    vectors = SMALL_RANDOM_INDEXING.fit(docs)
    cats, dogs, steel = SMALL_RANDOM_INDEXING.pool(
        Texts.join([b"cats", b"dogs", b"steel"]), vectors
    )[:, : SMALL_RANDOM_INDEXING.dimensions]
    assert cats @ dogs == pytest.approx(1, abs=1e-5) and cats @ steel < 0.5
    assert np.array_equal(vectors, SMALL_RANDOM_INDEXING.fit(docs.repartition(7)))


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(int)
    network = fit_network(inputs[:2000], labels[:2000], TrainingSettings(input_noise=0))
    assert (
        (network.probabilities(inputs[2000:]) >= 0.5) == labels[2000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-true_logits))).astype(int)
    assert fit_temperature(4 * true_logits, labels) == pytest.approx(4, rel=0.1)


def test_edge_case_rows_with_capped_training_sample(spark):
    rng, vocabulary = random.Random(0), words(1, 60)

    def make_text(is_high_quality, n_words=40):
        # Low-quality text is synthetic prose, deliberately corrupted for this test.
        return (" " if is_high_quality else " ### ").join(
            rng.choices(vocabulary, k=n_words)
        )

    rows = [(doc_id, make_text(doc_id % 2)) for doc_id in range(100)] + [
        (100, None),
        (101, ""),
        (None, make_text(True)),
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(100)]
    label_rows += [(0, 0), (100, 0), (101, None), (None, 1), (500, 1), (3, 7)]
    labels_df = create_small_df(spark, label_rows, "doc_id long, label int")
    model = fit_quality_model(
        documents(spark, rows + rows[:5]),
        labels_df,
        SMALL_RANDOM_INDEXING,
        max_training_rows=70,
    )

    clean_text = make_text(True)
    actual = scores(
        spark,
        model,
        [
            clean_text,
            clean_text,
            make_text(False),
            f"{make_text(True, 5000)} {make_text(False, 300_000)}",
            None,
            "",
        ],
    )
    assert actual[0] == actual[1] > 0.5 > max(actual[2:4])
    assert 0 <= actual[4] == actual[5] <= 1


def test_empty_tables_and_single_class_labels(spark):
    labels_df = create_small_df(spark, [(1, 1)], "doc_id long, label int")
    untrained_model = fit_quality_model(
        documents(spark, []), labels_df, SMALL_RANDOM_INDEXING
    )
    assert scores(spark, untrained_model, ["any text"]) == [0.5]
    assert scores(spark, untrained_model, []) == []
    single_class_model = fit_quality_model(
        documents(spark, [(1, "a b c")]), labels_df, SMALL_RANDOM_INDEXING
    )
    assert scores(spark, single_class_model, ["a b c"])[0] > 0.5


def test_held_out_accuracy_and_calibration_on_sample_documents(spark):
    true_labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    rows = quality_scores(spark, data_folder("sf0.01")).collect()
    assert len(rows) == len(read_sample_rows("documents", "doc_id"))
    held_out = [
        (row.score, row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    score, predicted, label = np.array(held_out).T
    assert (predicted == label).mean() >= 0.93
    assert abs(score.mean() - label.mean()) < 0.05
