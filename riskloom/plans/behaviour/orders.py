"""Two-level segmented aggregation on the TPC-H schema, showing that the operators are not specific to loans."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import (
    ROW_COUNT,
    segment_size,
    fraction_where,
    statistic_exprs,
    total,
)
from riskloom.operators.columns import project
from riskloom.operators.joins import join_features
from riskloom.operators.rollup import roll_up
from riskloom.sources.catalog import Sources

CUSTOMER, ORDER = "c_custkey", "l_orderkey"
IS_OPEN = "o_orderstatus = 'O'"
STATISTICS = {
    "price": ["max", "mean", "sum"],
    "lines": ["mean", "sum"],
    "quantity": ["max", "mean"],
}


def order_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate ``orders`` and their ``lineitem`` rows per ``customer``, overall and for open orders."""
    customers, orders, line_items = (
        Sources(spark, source_dir).tables(["customer", "orders", "lineitem"]).values()
    )
    orders = project(
        orders,
        {ORDER: "o_orderkey", CUSTOMER: "o_custkey", "price": "o_totalprice"},
        ["o_orderstatus"],
    )
    order_totals = roll_up(
        line_items, [ORDER], {"lines": ROW_COUNT, "quantity": total("l_quantity")}
    )
    customer_features = roll_up(
        join_features(orders, [order_totals], ORDER),
        [CUSTOMER],
        {"all_count": ROW_COUNT},
        statistic_exprs(STATISTICS, "all_"),
        {"open_count": segment_size(IS_OPEN)},
        statistic_exprs(STATISTICS, "open_", where=IS_OPEN),
        {"all_open_share": fraction_where(IS_OPEN)},
    )
    return join_features(project(customers, [CUSTOMER]), [customer_features], CUSTOMER)
