"""The production model, trained on all labelled applications and saved with everything needed for scoring."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.model.boosted_trees import BoostedTrees, predict_probabilities
from riskloom.model.boosting import fit_boosted_trees
from riskloom.model.cross_validation import PREDICTION
from riskloom.model.settings import BoostingSettings
from riskloom.model.training_table import TrainingTable, pack_features
from riskloom.operators.cleaning import split_labelled
from riskloom.plans.features.matrix import (
    FeatureEncoding,
    assemble_matrix,
    build_feature_matrix,
    build_history_blocks,
)
from riskloom.session import create_small_df
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, LABEL, ORIGIN
from riskloom.sources.workspace import checkpoint

MODEL_FOLDER = "model"

_MANIFEST = "manifest"


@dataclass(frozen=True)
class RiskModel:
    """A fitted ``ensemble`` and the ``encoding`` used to build its features."""

    ensemble: BoostedTrees
    encoding: FeatureEncoding

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        encoding: FeatureEncoding,
        settings: BoostingSettings,
    ) -> "RiskModel":
        """Fit ``settings.max_rounds`` trees to the labelled rows of a matrix that was built with ``encoding``."""
        training_table = TrainingTable.build(
            labelled_df.drop(ORIGIN), None, [APPLICANT_ID], LABEL
        )
        return cls(fit_boosted_trees(training_table, settings), encoding)

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a fully saved model."""
        return Outputs(spark, model_dir).has(_MANIFEST)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RiskModel":
        """Load the model that was last saved to ``model_dir``."""
        manifest = Outputs(spark, model_dir).read_document(_MANIFEST)
        return cls(
            BoostedTrees.from_document(manifest["ensemble"]),
            FeatureEncoding.from_document(manifest["encoding"]),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a single document, so an interrupted write leaves the previous model intact."""
        manifest = {
            "ensemble": self.ensemble.to_document(),
            "encoding": asdict(self.encoding),
        }
        Outputs(spark, model_dir).deliver_document(_MANIFEST, manifest)

    def score_matrix(self, matrix: DataFrame) -> DataFrame:
        """Return the applicant ID and ``prediction`` for each row of a matrix built with this model's encoding."""
        packed_df = pack_features(matrix, self.ensemble.features, [APPLICANT_ID])
        return packed_df.select(
            APPLICANT_ID, predict_probabilities([self.ensemble])[0].alias(PREDICTION)
        )

    def score(
        self, applications: DataFrame, history_blocks: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Score each valid row of raw ``applications`` independently. Accepts a batch or streaming DataFrame."""
        return self.score_matrix(
            assemble_matrix(applications, history_blocks, self.encoding)
        )


def saved_model_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit on all labelled applications, save the model under ``model``, then reload it to score the unlabelled ones."""
    sources = Sources(spark, source_dir)
    encoding = FeatureEncoding.fit(sources)
    labelled_df, unlabelled_df = split_labelled(
        checkpoint(build_feature_matrix(sources, encoding)), LABEL
    )
    model_dir = Outputs(spark, output_dir).child(MODEL_FOLDER)
    RiskModel.fit(labelled_df, encoding, settings).save(spark, model_dir)
    return RiskModel.load(spark, model_dir).score_matrix(unlabelled_df)


def fitted_trees(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit on all labelled applications and return each tree's split features, leaf count and log-odds range."""
    sources = Sources(spark, source_dir)
    encoding = FeatureEncoding.fit(sources)
    labelled_df, _ = split_labelled(build_feature_matrix(sources, encoding), LABEL)
    ensemble = RiskModel.fit(labelled_df, encoding, settings).ensemble
    trees = zip(ensemble.splits(), ensemble.trees.log_odds.tolist(), strict=True)
    return create_small_df(
        spark,
        [
            (round_no, ", ".join(splits), len(splits) + 1, min(log_odds), max(log_odds))
            for round_no, (splits, log_odds) in enumerate(trees, start=1)
        ],
        "round_no int, split_features string, n_leaves int, min_log_odds double, max_log_odds double",
    )


def score_applications(
    spark: SparkSession, source_dir: str, *, model_dir: str
) -> DataFrame:
    """Score the unlabelled applications with the model saved in ``model_dir``, without refitting."""
    sources = Sources(spark, source_dir)
    model = RiskModel.load(spark, model_dir)
    return model.score(
        sources.table("application_test"),
        build_history_blocks(sources, model.encoding.histories),
    )
