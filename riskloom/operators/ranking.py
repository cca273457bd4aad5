"""Ranking metrics for binary classification: AUC, average precision, and ROC and precision-recall curves.

Rows are first counted per distinct score, which collapses ties before any shuffle, and the scores are then
sorted within buckets (see ``riskloom.operators.ordering``). Nothing is binned or rounded unless a name
says "approximate", and no task holds a whole group.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from riskloom.functions.arithmetic import ratio
from riskloom.functions.missing import equals
from riskloom.functions.sql import literal, over, quote
from riskloom.operators.columns import project, with_columns
from riskloom.operators.folds import FOLD, POOLED
from riskloom.operators.ordering import BUCKET, fit_bucketizer, with_running_totals
from riskloom.operators.reshaping import POSITION, to_long, with_column_names
from riskloom.operators.rollup import aggregate
from riskloom.sources.workspace import materialize

METRICS = ["auc", "average_precision"]

_CLASS_COUNTS = {"positives": "sum(positives)", "negatives": "sum(negatives)"}
# Pair counts are doubles because they overflow 64-bit integers at around ten billion rows.
_PAIR_COUNT = "double(sum(positives)) * sum(negatives)"


class Ranking:
    """The rows of ``df`` ranked by the expression ``score`` within each combination of ``groups``.

    A row is positive if its ``label`` is 1, and is weighted by ``weight``. Rows with a NULL or NaN score are dropped.
    Higher scores indicate the positive class, unless ``low_is_positive`` is set.
    """

    def __init__(
        self,
        df: DataFrame,
        score: str,
        label: str,
        groups: Sequence[str] = (),
        *,
        low_is_positive: bool = False,
        weight: str = "1L",
    ):
        self.groups = list(groups)
        self._sign = 1 if low_is_positive else -1
        is_positive = equals(quote(label), 1)
        self._rows = project(
            df,
            self.groups,
            {
                "_order": f"{self._sign} * double({score})",
                "positives": f"if({is_positive}, {weight}, 0L)",
                "negatives": f"if({is_positive}, 0L, {weight})",
            },
        ).filter("_order IS NOT NULL AND NOT isnan(_order)")

    @cached_property
    def _counts(self) -> DataFrame:
        counts = aggregate(self._rows, [*self.groups, "_order"], _CLASS_COUNTS)
        return fit_bucketizer(self._rows, "_order").transform(counts)

    def auc(self) -> DataFrame:
        """Return ``n_positive``, ``n_negative`` and the exact ``auc`` of every group, including NULL groups.

        The AUC is the fraction of concordant positive-negative pairs, with ties counting half, or NULL if a
        class is absent. Pairs within and between buckets are counted separately, which avoids a join.
        """
        bucket_keys = [BUCKET, *self.groups]
        preceding_positives = (
            f"sum(positives) {over(bucket_keys, ['_order'])} - positives / 2"
        )
        pairs_df = with_columns(
            self._counts, {"_pairs": f"negatives * ({preceding_positives})"}
        )
        return auc_from_buckets(
            aggregate(pairs_df, bucket_keys, _CLASS_COUNTS, {"_pairs": "sum(_pairs)"}),
            self.groups,
        )

    def approximate_auc(
        self, tolerance: float = 0.002, score_range: tuple[float, float] = (0.0, 1.0)
    ) -> DataFrame:
        """Return the columns of ``auc`` to within ``tolerance``, usually with one scan and a small shuffle.

        Scores are counted in equal-width bins across ``score_range``, and pairs in the same bin count half,
        which also gives an error bound. Falls back to the exact AUC if the scores are so concentrated that
        any group's bound exceeds the tolerance.
        """
        n_bins = math.ceil(8 / tolerance)
        low, high = sorted(self._sign * float(bound) for bound in score_range)
        scaled_score = f"(_order - {literal(low)}) * {literal(n_bins / (high - low))}"
        binned = aggregate(
            with_columns(
                self._rows,
                {BUCKET: f"int(least(greatest({scaled_score}, 0), {n_bins}))"},
            ),
            [*self.groups, BUCKET],
            _CLASS_COUNTS,
            {"_pairs": f"{_PAIR_COUNT} / 2", "_mixed": "min(_order) < max(_order)"},
        )
        error_bound = ratio("sum(if(_mixed, _pairs, 0))", _PAIR_COUNT)
        estimates = materialize(
            auc_from_buckets(binned, self.groups, _error=error_bound)
        )
        return (
            estimates.drop("_error")
            if estimates.filter(f"_error > {tolerance}").isEmpty()
            else self.auc()
        )

    def thresholds(self) -> DataFrame:
        """Return the threshold table for the metric and curve functions: one row per group and distinct score.

        ``point_no`` starts at the most positive ``threshold``. ``positives`` and ``negatives`` count the rows
        with that score, ``tp`` and ``fp`` the rows predicted positive at that threshold, and ``n_positive`` and
        ``n_negative`` the whole group. Rows with a NULL in ``groups`` are dropped.
        """
        points = with_columns(self._counts, {"points": "1L"})
        totals = with_running_totals(
            points, self.groups, "_order", ["points", "positives", "negatives"]
        )
        return project(
            totals,
            self.groups,
            {"point_no": "running_points", "threshold": f"{self._sign} * _order + 0D"},
            ["positives", "negatives"],
            {
                "tp": "running_positives",
                "fp": "running_negatives",
                "n_positive": "total_positives",
                "n_negative": "total_negatives",
            },
        )


def auc_from_buckets(
    buckets: DataFrame, groups: Sequence[str], **extra_measures: str
) -> DataFrame:
    """Compute the columns of ``Ranking.auc`` from one row per group and ``BUCKET``, most positive bucket first.

    Each row holds the bucket's ``positives`` and ``negatives``, and its concordant pair count, ``_pairs``.
    """
    preceding_positives = f"sum(positives) {over(groups, [BUCKET])} - positives"
    return aggregate(
        with_columns(buckets, {"_earlier": preceding_positives}),
        groups,
        {
            "n_positive": "sum(positives)",
            "n_negative": "sum(negatives)",
            "auc": ratio("sum(_pairs + double(_earlier) * negatives)", _PAIR_COUNT),
        },
        extra_measures,
    )


def ranking_metrics(thresholds: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``n_positive``, ``auc`` and ``average_precision`` for every group.

    Average precision is step-wise: tied rows share a threshold and there is no interpolation.
    """
    return aggregate(
        thresholds,
        groups,
        {
            "n_rows": "sum(positives + negatives)",
            "n_positive": "sum(positives)",
            "auc": ratio("sum(negatives * (tp - positives / 2))", _PAIR_COUNT),
            "average_precision": ratio(
                "sum(positives * (tp / (tp + fp)))", "sum(positives)"
            ),
        },
    )


def _with_starting_point(thresholds: DataFrame) -> DataFrame:
    """Prepend point 0 to each group, with no predicted positives and a NULL threshold."""
    exploded = thresholds.selectExpr(
        "*", "explode(if(point_no = 1, array(0, 1), array(1))) AS _real"
    )
    zeroed = {name: f"{name} * _real" for name in ("point_no", "tp", "fp")}
    return with_columns(
        exploded, {**zeroed, "threshold": "if(_real = 1, threshold, NULL)"}
    )


def _rate_expr(numerator: str, denominator: str, at_start: float = 0.0) -> str:
    return f"if(point_no = 0, {literal(at_start)}, {ratio(numerator, denominator)})"


_FPR = _rate_expr("fp", "n_negative")
_TPR = _rate_expr("tp", "n_positive")
_PRECISION = _rate_expr("tp", "tp + fp", at_start=1.0)


def roc_points(thresholds: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return every point of each group's ROC curve, starting at the origin. Collinear points are kept."""
    columns = [*groups, "point_no", "threshold", "tp", "fp"]
    return project(
        _with_starting_point(thresholds), columns, {"fpr": _FPR, "tpr": _TPR}
    )


def precision_recall_points(thresholds: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return every point of each group's precision-recall curve, starting at recall 0 and precision 1."""
    return project(
        _with_starting_point(thresholds),
        [*groups, "point_no", "threshold"],
        {"n_flagged": "tp + fp", "tp": "tp", "precision": _PRECISION, "recall": _TPR},
    )


def downsample_curves(
    thresholds: DataFrame, groups: Sequence[str], max_gap: float = 0.005
) -> DataFrame:
    """Downsample the curves of groups that have both classes to about ``2 / max_gap`` exact points each.

    TPR + FPR increases from 0 to 2. The first point in each bin of that range is kept, along with both
    endpoints, so a dropped point has both rates within ``max_gap`` of the previous retained point.
    """
    bins_per_unit = math.floor(1 / max_gap) + 1

    def bin_expr(tp: str, fp: str) -> str:
        return f"floor(({ratio(tp, 'n_positive')} + {ratio(fp, 'n_negative')}) * {bins_per_unit})"

    is_endpoint = "point_no = 1 OR tp + fp = n_positive + n_negative"
    is_first_in_bin = (
        f"{bin_expr('tp', 'fp')} > {bin_expr('tp - positives', 'fp - negatives')}"
    )
    downsampled = thresholds.filter(
        f"n_positive > 0 AND n_negative > 0 AND ({is_endpoint} OR {is_first_in_bin})"
    )
    return project(
        downsampled,
        [*groups, "threshold"],
        {"fpr": _FPR, "tpr": _TPR, "precision": _PRECISION},
    )


def summarise_folds(metrics: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Aggregate per-fold and pooled metrics to one row per group and ``metric``.

    Returns the ``pooled`` value, plus ``n_folds``, ``fold_mean`` and the population standard deviation
    ``fold_std`` over the folds in which the metric is defined.
    """
    fold_filter = f"FILTER (WHERE {FOLD} <> {POOLED})"
    summary = aggregate(
        to_long(metrics, [*groups, FOLD], METRICS, "_value", "DOUBLE"),
        [*groups, POSITION],
        {
            "pooled": f"max(_value) FILTER (WHERE {FOLD} = {POOLED})",
            "n_folds": f"int(count(_value) {fold_filter})",
            "fold_mean": f"avg(_value) {fold_filter}",
            "fold_std": f"stddev_pop(_value) {fold_filter}",
        },
    )
    return with_column_names(summary, METRICS, "metric")
