"""Grouped aggregation from named measures (see ``riskloom.functions.aggregates``).

All statistics, segments and category shares of a table are computed in one aggregate: one scan and one shuffle.
Spark partially aggregates rows before that shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import ROW_COUNT
from riskloom.functions.missing import all_not_null
from riskloom.functions.sql import Expressions, alias_expressions, quote
from riskloom.operators.columns import require_distinct

MERGE_GROUP = {"_merge_group": "spark_partition_id() % 64"}
"""Grouping key for merging per-task sketches in parallel. A global aggregate would merge them all in one task."""


def aggregate(df: DataFrame, keys: Sequence[str], *measures: Expressions) -> DataFrame:
    """Group by ``keys`` and compute the measures, treating NULL as a regular key value.

    With no keys, returns exactly one row, even for an empty table.
    """
    require_distinct(
        [*keys, *(name for measure_set in measures for name in measure_set)]
    )
    expressions = [
        F.expr(sql)
        for measure_set in measures
        for sql in alias_expressions(measure_set)
    ]
    return df.groupBy(*map(quote, keys)).agg(*expressions)


def roll_up(df: DataFrame, keys: Sequence[str], *measures: Expressions) -> DataFrame:
    """Group by ``keys`` and compute the measures, dropping rows with a NULL key."""
    return aggregate(df.filter(all_not_null(keys)), keys, *measures)


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``n_rows`` for every entity and non-null value of ``column``."""
    return roll_up(df, [*keys, column], {"n_rows": ROW_COUNT})


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``. Tied rows should be exact duplicates.

    Unlike a ranking window, this deduplicates within each task before the shuffle.
    """
    row_struct, sort_key = (
        f"struct({', '.join(map(quote, names))})" for names in (df.columns, order_by)
    )
    return aggregate(df, keys, {"_newest": f"max_by({row_struct}, {sort_key})"}).select(
        "_newest.*"
    )
