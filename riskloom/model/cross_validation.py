"""Cross-validation that keeps what MLlib's ``CrossValidator`` discards: predictions, curves and importances."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.rowwise import strict_sum
from riskloom.model.boosted_trees import (
    BoostedTrees,
    predict_probabilities,
    predict_with_selected_model,
)
from riskloom.model.boosting import ROUNDS_PER_SPAN, Booster
from riskloom.model.early_stopping import ROUND, find_best_rounds, compute_staged_auc
from riskloom.model.settings import BoostingSettings
from riskloom.model.training_table import TrainingTable
from riskloom.operators.cleaning import split_labelled
from riskloom.operators.columns import project, with_columns
from riskloom.operators.folds import FOLD, with_pooled_fold
from riskloom.operators.ranking import Ranking
from riskloom.operators.rollup import aggregate
from riskloom.session import collect_bounded, create_small_df

PREDICTION = "prediction"

_CURVE_SCHEMA = f"{FOLD} int, held_out boolean, {ROUND} int, auc double"


@dataclass(frozen=True)
class CrossValidation:
    """Per-fold results: the model truncated to its best round, the stopping round and the AUC history."""

    table: TrainingTable
    models: dict[int, BoostedTrees]
    stop_rounds: dict[int, int]
    measured: DataFrame

    @property
    def held_out(self) -> DataFrame:
        """Every labelled row with its ``fold`` and out-of-fold ``prediction``."""
        scored_df = self.table.dealt_rows().withColumn(
            PREDICTION, predict_with_selected_model(self.models, FOLD)
        )
        return project(scored_df, [*self.table.ids, self.table.label, FOLD, PREDICTION])

    def unlabelled(self) -> DataFrame:
        """Return the unlabelled rows with each model's ``prediction_<fold>`` and their mean, ``prediction``."""
        _, unlabelled_df = split_labelled(self.table.rows, self.table.label)
        scored_df = unlabelled_df.withColumn(
            "_each", predict_probabilities(list(self.models.values()))
        )
        fold_exprs = {
            f"{PREDICTION}_{fold}": f"_each[{position}]"
            for position, fold in enumerate(self.models)
        }
        return project(
            scored_df,
            self.table.ids,
            fold_exprs,
            {
                PREDICTION: f"{strict_sum(list(fold_exprs.values()))} / {len(fold_exprs)}"
            },
        )

    def ranking(self) -> Ranking:
        """Return the out-of-fold predictions ranked per fold and pooled across folds."""
        return Ranking(
            with_pooled_fold(self.held_out), PREDICTION, self.table.label, [FOLD]
        )

    def fold_report(self) -> DataFrame:
        """Return ``n_rows``, ``n_positive``, ``best_round`` and the validation ``auc``, per fold and pooled."""
        return project(
            self.ranking().auc(),
            [FOLD],
            {"n_rows": "n_positive + n_negative"},
            ["n_positive"],
            {"best_round": self._best_round()},
            ["auc"],
        )

    def split_counts(self) -> Counter[str]:
        """Return the number of splits per feature, summed over all folds."""
        return sum((model.split_counts() for model in self.models.values()), Counter())

    def importances(self) -> DataFrame:
        """Return the split count per fold and feature as ``importance``, with the fold's ``best_round``."""
        rows = []
        for fold, model in self.models.items():
            split_counts = model.split_counts()
            rows += [
                (fold, feature, split_counts[feature], len(model.trees))
                for feature in self.table.features
            ]
        schema = f"{FOLD} int, feature string, importance bigint, best_round int"
        return create_small_df(self.table.rows.sparkSession, rows, schema)

    def learning_curves(self) -> DataFrame:
        """Return ``train_auc``, ``valid_auc`` and ``is_best`` per fold and ``round_no``, up to the stopping round.

        ``train_auc`` is NULL unless the run used ``with_training_auc``.
        """
        curves_df = aggregate(
            self.measured.filter(f"{ROUND} <= {_fold_value_expr(self.stop_rounds)}"),
            [FOLD, ROUND],
            {
                "train_auc": "max(auc) FILTER (WHERE NOT held_out)",
                "valid_auc": "max(auc) FILTER (WHERE held_out)",
            },
        )
        return with_columns(curves_df, {"is_best": f"{ROUND} = {self._best_round()}"})

    def _best_round(self) -> str:
        return _fold_value_expr(
            {fold: len(model.trees) for fold, model in self.models.items()}
        )


def run_cross_validation(
    table: TrainingTable,
    n_folds: int,
    settings: BoostingSettings,
    *,
    with_training_auc: bool = False,
) -> CrossValidation:
    """Train one model per fold on the other folds with early stopping, and truncate it at its best validation AUC.

    Rounds are trained and evaluated in batches, each round only once. Computing AUC shuffles a score per row and round,
    so batching also bounds disk usage. ``with_training_auc`` evaluates every model on its training rows as well.

    The validation rows both select the best round and evaluate it, so their AUC is slightly optimistic.
    """
    spark = table.rows.sparkSession
    active_folds = list(range(1, n_folds + 1))
    curve_points, models, stop_rounds = [], {}, {}
    target_rounds = settings.patience + 1
    with Booster(table, active_folds, settings) as booster:
        while active_folds:
            first_round = booster.rounds + 1
            # Train enough rounds for every fold to stop early, with a minimum to amortise the evaluation overhead.
            n_rounds = min(
                max(target_rounds - booster.rounds, ROUNDS_PER_SPAN // 4, 1),
                ROUNDS_PER_SPAN,
            )
            n_rounds = min(n_rounds, settings.max_rounds - booster.rounds)
            staged_df = booster.grow(
                n_rounds, active_folds, with_training_rows=with_training_auc
            )
            auc_df = compute_staged_auc(
                staged_df, "stages", "label", [FOLD, "held_out"], first_round
            ).drop("n_positive", "n_negative")
            curve_points += collect_bounded(
                auc_df, 2 * n_rounds * len(active_folds), "points of learning curves"
            )

            history_df = create_small_df(spark, curve_points, _CURVE_SCHEMA)
            curves_df = history_df.filter(
                history_df.held_out & history_df[FOLD].isin(active_folds)
            )
            fold_results = collect_bounded(
                find_best_rounds(curves_df, [FOLD], settings.patience), n_folds, "folds"
            )
            if len(fold_results) < len(active_folds):
                raise ValueError("Every fold needs at least one labelled row")
            for fold, best_round, _, stop_round in fold_results:
                if (
                    stop_round - best_round >= settings.patience
                    or stop_round == settings.max_rounds
                ):
                    models[fold], stop_rounds[fold] = (
                        booster.model(fold).cut(best_round),
                        stop_round,
                    )
                    active_folds.remove(fold)
            target_rounds = (
                max(result.best_round for result in fold_results) + settings.patience
            )
    return CrossValidation(table, dict(sorted(models.items())), stop_rounds, history_df)


def _fold_value_expr(values_by_fold: Mapping[int, int]) -> str:
    """Return a CASE expression that maps a row's fold to its value, or to NULL if it has none."""
    return f"CASE {FOLD} {' '.join(f'WHEN {fold} THEN {value}' for fold, value in values_by_fold.items())} END"
