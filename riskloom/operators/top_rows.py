"""Deterministic limits and top-k reports that do not depend on input partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, quote
from riskloom.operators.rollup import aggregate
from riskloom.session import coalesce_to_cluster_size


def limit_by_id(df: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` rows with the smallest id (the first column), breaking ties on the other columns.

    The cutoff is computed from the ids alone, so that the scan of all columns can skip nearly every file.
    """
    id_col = quote(df.columns[0])
    cutoff = (
        coalesce_to_cluster_size(df)
        .select(id_col)
        .orderBy(id_col)
        .limit(count)
        .agg(F.max(id_col))
        .first()[0]
    )
    candidates = coalesce_to_cluster_size(
        df.filter(f"{id_col} IS NULL OR {id_col} <= {literal(cutoff)}")
    )
    return candidates.orderBy(*(F.expr(quote(name)) for name in df.columns)).limit(
        count
    )


def sort_descending(df: DataFrame, by: str, tie_breaker: str) -> DataFrame:
    """Sort by the expression ``by``, descending with NULLs last, then by the column ``tie_breaker``."""
    return df.orderBy(F.expr(by).desc(), quote(tie_breaker))


def top_k(
    df: DataFrame, by: str, tie_breaker: str, count: int, rank_as: str
) -> DataFrame:
    """Return the first ``count`` rows of ``sort_descending``, ranked from 1.

    Each task keeps only its local top rows and only those are merged, which avoids a global sort.
    """
    top_df = sort_descending(df, by, tie_breaker).limit(count)
    rank_expr = f"row_number() OVER (ORDER BY {by} DESC, {quote(tie_breaker)})"
    return top_df.selectExpr("*", f"{rank_expr} AS {quote(rank_as)}")


def top_features(importances: DataFrame, count: int = 50) -> DataFrame:
    """Keep the rows of the ``count`` features with the highest mean ``importance`` across folds.

    Adds ``mean_importance`` and ``feature_rank``. Means are compared to nine decimals, so summation order
    cannot change the ranking; ties are broken by feature name, ascending.
    """
    means = aggregate(importances, ["feature"], {"mean_importance": "avg(importance)"})
    top_df = top_k(means, "round(mean_importance, 9)", "feature", count, "feature_rank")
    return importances.join(F.broadcast(top_df), "feature")
