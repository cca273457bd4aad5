"""Drift in missing values and column distributions between two samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.aggregates import count_where
from riskloom.functions.arithmetic import ratio
from riskloom.functions.missing import equals
from riskloom.functions.sql import quote
from riskloom.operators.cleaning import replace_nans_with_null
from riskloom.operators.columns import project
from riskloom.operators.ranking import Ranking
from riskloom.operators.reshaping import POSITION, to_long, with_column_names
from riskloom.operators.rollup import aggregate


def compute_distribution_drift(
    df: DataFrame,
    columns: Sequence[str],
    sample_col: str,
    samples: tuple[str, str],
    decimals: int = 6,
) -> DataFrame:
    """Return a row per ``feature``: each sample's ``_present``, ``_missing`` and ``_mean``, and their ``distance``.

    ``samples`` gives the two values of ``sample_col`` to compare. The distance is the exact Kolmogorov-Smirnov
    statistic of the values rounded to ``decimals``, or NULL if a sample has no values. It equals the maximum
    ``abs(TPR - FPR)`` on the ROC curve separating the samples, so it is computed with ``Ranking``, which avoids
    sorting a whole column in one task.
    """
    samples_df = df.filter(
        " OR ".join(equals(quote(sample_col), sample) for sample in samples)
    )
    samples_df = project(
        samples_df,
        columns,
        {"_is_first": f"int({equals(quote(sample_col), samples[0])})"},
    )
    long_df = replace_nans_with_null(
        to_long(samples_df, ["_is_first"], columns, "_value", "DOUBLE")
    )

    agg_exprs = {}
    for sample, in_sample in zip(
        samples, ["_is_first = 1", "_is_first = 0"], strict=True
    ):
        agg_exprs[f"{sample}_present"] = count_where(
            f"{in_sample} AND _value IS NOT NULL"
        )
        agg_exprs[f"{sample}_missing"] = count_where(f"{in_sample} AND _value IS NULL")
        agg_exprs[f"{sample}_mean"] = f"avg(_value) FILTER (WHERE {in_sample})"
    thresholds_df = Ranking(
        long_df, f"round(_value, {decimals})", "_is_first", [POSITION]
    ).thresholds()
    ks_expr = f"max(abs({ratio('tp', 'n_positive')} - {ratio('fp', 'n_negative')}))"

    report_df = project(
        df.sparkSession.range(len(columns), numPartitions=1), {POSITION: "int(id)"}
    )
    for metrics_df in (
        aggregate(long_df, [POSITION], agg_exprs),
        aggregate(thresholds_df, [POSITION], {"distance": ks_expr}),
    ):
        report_df = report_df.join(metrics_df, POSITION, "left")
    return with_column_names(
        report_df.fillna(0, [name for name in agg_exprs if not name.endswith("_mean")]),
        columns,
        "feature",
    )
