"""Tests for driver traffic and per-task load in the modelling jobs, using a wide table of synthetic applicants."""

import pytest

from riskloom.model.boosting import Booster, fit_boosted_trees
from riskloom.model.settings import BoostingSettings
from riskloom.model.training_table import TrainingTable, as_matrix
from riskloom.sources.workspace import checkpoint
from tests.measuring import measured_work

FINE_BIN_SETTINGS = BoostingSettings(max_rounds=1, max_depth=3, max_bins=250)
N_FEATURES = 160
HISTOGRAM_BYTES_PER_TREE = 4 * N_FEATURES * FINE_BIN_SETTINGS.max_bins * 3 * 8


@pytest.fixture(scope="module")
def wide(spark):
    df = spark.range(0, 3000, 1, 1).selectExpr(
        "if(id < 2900, 'train', 'test') AS origin",
        "id AS sk_id_curr",
        "if(id < 2900, int(sin(id) + sin(2 * id) > 0.5), NULL) AS target",
        "if(id < 2900, int(id % 5) + 1, NULL) AS fold",
        f"transform(sequence(1, {N_FEATURES}), n -> float(sin(id * n))) AS features",
    )
    return TrainingTable(
        checkpoint(df),
        ["origin", "sk_id_curr"],
        "target",
        [f"x{n}" for n in range(N_FEATURES)],
    )


def test_single_partition_input_is_repartitioned_evenly(spark, wide, monkeypatch):
    monkeypatch.setattr(
        "riskloom.model.boosting._MIN_VALUES_PER_TASK", 1000 * N_FEATURES
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    with Booster(wide, [1], FINE_BIN_SETTINGS) as booster:
        sizes = booster._blocks.mapPartitions(
            lambda blocks: [sum(len(block["labels"]) for block in blocks)]
        ).collect()
    assert sum(sizes) == 2900 and sizes == pytest.approx([2900 / 3] * 3, rel=0.1)


def test_wide_rows_are_unpacked_in_bounded_batches(wide, monkeypatch):
    def bounded_as_matrix(packed_rows):
        if len(packed_rows) > 2000:
            raise MemoryError(f"{len(packed_rows)} rows at once")
        return as_matrix(packed_rows)

    for module in ("binning", "boosting"):
        monkeypatch.setattr(f"riskloom.model.{module}.as_matrix", bounded_as_matrix)
    assert fit_boosted_trees(wide, FINE_BIN_SETTINGS).split_counts()


def test_single_model_fit_does_not_collect_histograms_to_driver(spark, wide):
    with measured_work(spark) as metrics:
        assert fit_boosted_trees(wide, FINE_BIN_SETTINGS).split_counts()
    assert metrics["returned"] < HISTOGRAM_BYTES_PER_TREE / 4
