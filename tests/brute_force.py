"""Brute-force reference implementations of evaluation metrics."""

import numpy as np


def pairwise_auc(labels, scores) -> float | None:
    """Return ROC AUC: the fraction of positive-negative pairs where the positive scores higher. Ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    score_diffs = scores[labels == 1][:, None] - scores[labels != 1][None, :]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def stepwise_precision(labels, scores) -> float | None:
    """Return average precision, using each positive's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores, dtype=float)
    precisions = [
        (labels[scores >= threshold] == 1).mean() for threshold in scores[labels == 1]
    ]
    return float(np.mean(precisions)) if precisions else None
