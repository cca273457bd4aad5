"""AUC evaluation after each boosting round, and the early stopping rule."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.aggregates import ROW_COUNT
from riskloom.functions.missing import equals
from riskloom.functions.sql import array_expr, literal, over, quote, struct_of
from riskloom.operators.columns import project, with_columns
from riskloom.operators.ordering import BUCKET, get_bucket_count
from riskloom.operators.ranking import auc_from_buckets
from riskloom.operators.rollup import aggregate

ROUND = "round_no"

_BUCKET_ROWS = 1_000_000
_BORDER_SAMPLE = 0.001
_SCORE_COUNTS_SCHEMA = "_is_positive boolean, _orders binary, _counts binary"
_PAIR_COUNTS_SCHEMA = "positives bigint, negatives bigint, _pairs double"


def compute_staged_auc(
    df: DataFrame,
    stages_col: str,
    label_col: str,
    group_cols: Sequence[str],
    first: int = 1,
) -> DataFrame:
    """Return the exact ``auc`` per group and ``round_no`` from an array of per-round scores starting at ``first``.

    As in ``Ranking.auc``, pairs within and across score buckets are counted separately. Scores are shuffled to their
    buckets as sorted arrays, since shuffling one row per score and round costs more than training the trees.
    """
    columns = {
        "_is_positive": equals(quote(label_col), 1),
        "_stages": f"CAST({quote(stages_col)} AS ARRAY<DOUBLE>)",
    }
    scores_df = project(df, group_cols, columns)
    key_schema = StructType(
        [
            *scores_df.schema[: len(group_cols)],
            *StructType.fromDDL(f"{ROUND} int, {BUCKET} int"),
        ]
    )
    counts_schema, pairs_schema = (
        StructType([*key_schema, *StructType.fromDDL(ddl)])
        for ddl in (_SCORE_COUNTS_SCHEMA, _PAIR_COUNTS_SCHEMA)
    )

    def count_pairs(score_counts: pa.Table) -> pa.Table:
        (key,) = score_counts.select(key_schema.names)[:1].to_pylist()
        return pa.Table.from_pylist(
            [key | _count_concordant_pairs(score_counts)], to_arrow_schema(pairs_schema)
        )

    counts_df = scores_df.mapInArrow(
        partial(
            _count_scores,
            _fit_bucket_boundaries(scores_df),
            first,
            to_arrow_schema(counts_schema),
        ),
        counts_schema,
    )
    buckets_df = counts_df.groupBy(*map(quote, key_schema.names)).applyInArrow(
        count_pairs, pairs_schema
    )
    return auc_from_buckets(buckets_df, [*group_cols, ROUND])


def find_best_rounds(
    curves_df: DataFrame, group_cols: Sequence[str], patience: int
) -> DataFrame:
    """Return ``best_round``, ``best_auc`` and ``stop_round`` for each group's ``auc`` by ``round_no``.

    Only a strictly higher AUC counts as an improvement. Boosting stops after ``patience`` rounds without one, or
    at the last round, and later rounds are ignored. A curve whose AUC is always NULL never stops early.
    """
    # Break AUC ties by the earliest round, or by the latest round when the AUC is NULL.
    candidate = struct_of(
        {"auc": "auc", "precedence": f"if(auc IS NULL, {ROUND}, -{ROUND})"}
    )
    running_best_df = with_columns(
        curves_df,
        {
            "_best": f"max({candidate}) {over(group_cols, [ROUND])}",
            "_last": f"max({ROUND}) {over(group_cols)}",
        },
    )
    best_round = "abs(_best.precedence)"
    stop_candidates_df = running_best_df.where(
        f"{ROUND} - {best_round} >= {patience} OR {ROUND} = _last"
    )
    return aggregate(
        stop_candidates_df,
        group_cols,
        {
            "best_round": f"min_by({best_round}, {ROUND})",
            "best_auc": f"min_by(_best.auc, {ROUND})",
            "stop_round": f"min({ROUND})",
        },
    )


def _fit_bucket_boundaries(scores_df: DataFrame) -> dict[int, np.ndarray]:
    """Return bucket boundaries for each stage's negated scores. They affect partitioning only, not the results."""
    n_buckets = get_bucket_count(scores_df.sparkSession)
    fractions = array_expr(literal(i / n_buckets) for i in range(n_buckets))
    sample_df = scores_df.sample(_BORDER_SAMPLE, seed=0).selectExpr(
        "posexplode(_stages) AS (stage, score)"
    )
    agg_exprs = {
        "quantiles": f"percentile_approx(-score, {fractions}, {2 * n_buckets})",
        "n_rows": ROW_COUNT,
    }
    quantiles_df = aggregate(
        sample_df.where("score IS NOT NULL AND NOT isnan(score)"), ["stage"], agg_exprs
    )
    stride = f"ceil({literal(n_buckets * _BUCKET_ROWS * _BORDER_SAMPLE)} / n_rows)"
    boundaries_df = project(
        quantiles_df,
        ["stage"],
        {"borders": f"filter(quantiles, (q, i) -> i > 0 AND i % {stride} = 0)"},
    )
    return {stage: np.array(borders) for stage, borders in boundaries_df.collect()}


def _count_scores(
    borders: Mapping[int, np.ndarray],
    first: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct negated scores and their counts, by group, class, round and bucket."""
    for batch in batches:
        keys = pa.table(batch).drop_columns("_stages")
        indexed_keys = keys.append_column("_row", pa.array(np.arange(len(keys))))
        groups = indexed_keys.group_by(keys.column_names, use_threads=False).aggregate(
            [("_row", "list")]
        )
        for key, row_indices in zip(
            groups.select(keys.column_names).to_pylist(),
            groups["_row_list"],
            strict=True,
        ):
            records = []
            for stage, scores in enumerate(
                _to_stage_matrix(batch["_stages"].take(row_indices.values))
            ):
                sort_keys, counts = np.unique(
                    -scores[~np.isnan(scores)], return_counts=True
                )
                offsets = [
                    0,
                    *sort_keys.searchsorted(borders.get(stage, [])),
                    len(sort_keys),
                ]
                for bucket in np.flatnonzero(np.diff(offsets)).tolist():
                    bucket_slice = slice(offsets[bucket], offsets[bucket + 1])
                    arrays = {
                        "_orders": sort_keys[bucket_slice].tobytes(),
                        "_counts": counts[bucket_slice].astype(np.int32).tobytes(),
                    }
                    records.append(
                        key | {ROUND: stage + first, BUCKET: bucket} | arrays
                    )
            yield pa.RecordBatch.from_pylist(records, schema)


def _to_stage_matrix(stages: pa.ListArray) -> np.ndarray:
    """Return a score matrix of shape (n_stages, n_rows), with NaN for missing scores."""
    lengths = stages.value_lengths().fill_null(0).to_numpy()
    scores = np.full((len(stages), lengths.max()), np.nan)
    scores[np.arange(lengths.max()) < lengths[:, None]] = stages.flatten().to_numpy(
        zero_copy_only=False
    )
    return scores.T


def _count_concordant_pairs(score_counts: pa.Table) -> dict:
    """Count a bucket's ``positives``, ``negatives`` and concordant ``_pairs``. A tie counts as half a pair."""
    chunks_by_class = {True: [(np.empty(0), np.empty(0, np.int32))], False: []}
    for is_positive, sort_keys, counts in zip(
        score_counts["_is_positive"],
        score_counts["_orders"],
        score_counts["_counts"],
        strict=True,
    ):
        chunk = np.frombuffer(sort_keys.as_py()), np.frombuffer(
            counts.as_py(), np.int32
        )
        chunks_by_class[is_positive.as_py()].append(chunk)
    positives, counts = map(np.concatenate, zip(*chunks_by_class[True], strict=True))
    sort_order = positives.argsort(kind="stable")
    positives, cum_positives = positives[sort_order], np.append(
        0, counts[sort_order].cumsum(dtype=np.int64)
    )
    n_negative, n_concordant = 0, 0.0
    for negatives, counts in chunks_by_class[False]:
        twice_concordant = sum(
            cum_positives[positives.searchsorted(negatives, side)]
            for side in ("left", "right")
        )
        n_concordant += float((counts * (twice_concordant / 2)).sum())
        n_negative += int(counts.sum())
    return {
        "positives": int(cum_positives[-1]),
        "negatives": n_negative,
        "_pairs": n_concordant,
    }
