"""Category vocabularies that determine the indicator and fraction columns of the feature tables."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.categories import merge_categories
from riskloom.operators.columns import string_columns
from riskloom.operators.encoding import (
    count_categories,
    fit_categories,
    get_max_categories,
)
from riskloom.operators.reshaping import union_with_tag
from riskloom.plans.features.applications import fit_application_codes
from riskloom.session import collect_bounded, run_concurrently
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import HISTORY_TABLES, ORIGIN

Vocabulary = dict[str, dict[str, list[str]]]
"""Category values by table and column. Both application tables share the ``APPLICATION`` key."""

APPLICATION = "application"
STATUS = "name_contract_status"

CORE_CATEGORIES: Vocabulary = {
    "bureau": {
        "credit_active": ["Active", "Closed"],
        "credit_currency": [],
        "credit_type": [],
    },
    "bureau_balance": {"status": []},
    "previous_application": {STATUS: ["Approved", "Refused"]},
    "pos_cash_balance": {STATUS: ["Active", "Completed"]},
    "installments_payments": {},
    "credit_card_balance": {STATUS: ["Active", "Completed"]},
}
"""Categories that always get a column, even if they do not occur in the data."""

_STORED_VOCABULARY = "category_vocabulary"
_STORED_ORDER = "category_order"


def fit_history_categories(
    sources: Sources, names: Iterable[str] = HISTORY_TABLES
) -> Vocabulary:
    """Return the categories observed in the named history tables, merged with their core categories."""
    tables = sources.tables(names)
    tasks = [
        partial(fit_categories, table, string_columns(table))
        for table in tables.values()
    ]
    observed = zip(tables, run_concurrently(sources.spark, tasks), strict=True)
    return {
        name: merge_categories(categories, CORE_CATEGORIES[name])
        for name, categories in observed
    }


def read_history(
    sources: Sources, table_name: str
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return a history table and its categories."""
    return (
        sources.table(table_name),
        fit_history_categories(sources, [table_name])[table_name],
    )


def category_vocabulary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every category of every source table with its index and row count.

    Passing this directory to a later ``feature_matrix`` run fixes its columns regardless of the input data.
    """
    sources = Sources(spark, source_dir)
    tables = {
        APPLICATION: sources.applications().drop(ORIGIN),
        **sources.tables(HISTORY_TABLES),
    }
    return write_vocabulary(tables, Outputs(spark, output_dir))


def write_vocabulary(tables: Mapping[str, DataFrame], outputs: Outputs) -> DataFrame:
    """Write the categories of ``tables``, along with the order of the columns and of the application label codes."""
    columns = {name: string_columns(table) for name, table in tables.items()}
    outputs.deliver_document(
        _STORED_ORDER,
        {"columns": columns, "codes": fit_application_codes(tables[APPLICATION])},
    )
    counts = {
        name: count_categories(table, columns[name])
        for name, table in tables.items()
        if columns[name]
    }
    return outputs.deliver(_STORED_VOCABULARY, union_with_tag(counts, "table_name"))


def read_vocabulary(
    spark: SparkSession, vocabulary_dir: str, *, with_headline: bool = True
) -> Vocabulary:
    """Read the vocabulary in ``vocabulary_dir``, merging in ``CORE_CATEGORIES`` if ``with_headline`` is true.

    Values of label-encoded columns are ordered by label code; all others are sorted by Unicode code point.
    """
    store = Outputs(spark, vocabulary_dir)
    table_names = [APPLICATION, *HISTORY_TABLES]
    order = store.read_document(_STORED_ORDER)
    stored = store.table(_STORED_VOCABULARY).read()
    categories: Vocabulary = {
        name: {column: [] for column in order["columns"].get(name, [])}
        for name in table_names
    }
    limit = len(table_names) * get_max_categories(spark)
    for row in collect_bounded(
        stored.filter("category IS NOT NULL"), limit, "categories"
    ):
        categories[row.table_name][row.column_name].append(row.category)
    core_categories = CORE_CATEGORIES if with_headline else {}
    vocabulary = {
        name: merge_categories(categories[name], core_categories.get(name, {}))
        for name in table_names
    }
    vocabulary[APPLICATION] |= order["codes"]
    return vocabulary
