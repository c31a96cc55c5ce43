"""Customer account analytics: spending and revenue opportunities."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydock.functions.calendar import timestamp_literal
from tallydock.functions.money import (
    GRAND_TOTAL_TYPE,
    TOTAL_TYPE,
    coalesce_zero,
    sum_or_zero,
)
from tallydock.operators.skew import find_hot_keys, join_lookup
from tallydock.schema import PRODUCT_ID

# Above this many lines per account and product, it is cheaper to pre-aggregate before the shuffle and sort by product.
_REPEAT_THRESHOLD = 2
_PEER_TOTALS = {
    "peer_units": "sum(units)",
    "peer_paid": "sum(paid)",
    "buyers": "count(*)",
}


def build_account_mart(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return order count, distinct product count, revenue and last order time for every known account.

    Accounts with no orders are included.
    """
    account_dim = (
        accounts.filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(
            F.expr("min(account_name) AS account_name"),
            F.expr("min(segment) AS segment"),
        )
    )
    # Distinct counts shuffle by account and value first, which spreads a skewed account across all tasks.
    activity = lines.groupBy("account_id").agg(
        F.expr("count(DISTINCT transaction_id) AS order_count"),
        F.expr(f"count(DISTINCT {PRODUCT_ID}) AS product_count"),
        F.expr("sum(line_total) AS revenue"),
        F.expr("max(ordered_at) AS last_ordered_at"),
    )
    mart = account_dim.join(activity, "account_id", "left").fillna(
        0, ["order_count", "product_count"]
    )
    return mart.withColumn("revenue", coalesce_zero("revenue", TOTAL_TYPE))


def find_spending_drops(
    lines: DataFrame, as_of: datetime, period: timedelta = timedelta(days=90)
) -> DataFrame:
    """Return accounts that spent less than half as much in the period ending at `as_of` as in the previous period."""
    start, middle, end = (
        timestamp_literal(as_of - periods * period) for periods in (2, 1, 0)
    )
    return (
        lines.filter(
            f"account_id IS NOT NULL AND ordered_at >= {start} AND ordered_at < {end}"
        )
        .groupBy("account_id")
        .agg(
            sum_or_zero("line_total", TOTAL_TYPE, where=f"ordered_at < {middle}").alias(
                "earlier_revenue"
            ),
            sum_or_zero(
                "line_total", TOTAL_TYPE, where=f"ordered_at >= {middle}"
            ).alias("recent_revenue"),
        )
        .filter("earlier_revenue > 0 AND earlier_revenue > 2 * recent_revenue")
        .selectExpr(
            "*",
            f"cast(earlier_revenue - recent_revenue AS {GRAND_TOTAL_TYPE}) AS lost_revenue",
        )
    )


def find_underpriced_sales(
    lines: DataFrame, ratio_threshold: Fraction = Fraction(9, 10), min_buyers: int = 5
) -> DataFrame:
    """Find accounts whose average price for a product is below `ratio_threshold` times the average for all its buyers.

    `uplift` is the additional revenue the account's units would have earned at that overall average. Prices are
    compared by cross-multiplying decimals, so rounding never flags a price that is exactly at the threshold.

    Both prices are computed from a single shuffle by product. Hot products would overload a task, so they are instead
    aggregated by account across all tasks, and their small table of totals is broadcast.
    """
    valid_lines = lines.filter(
        f"account_id IS NOT NULL AND {PRODUCT_ID} IS NOT NULL AND order_quantity > 0 AND line_total > 0"
    )
    sales = valid_lines.selectExpr(
        "account_id", PRODUCT_ID, "order_quantity AS units", "line_total AS paid"
    )
    should_preaggregate = F.expr(
        f"count(*) > {_REPEAT_THRESHOLD} * approx_count_distinct(xxhash64(account_id, {PRODUCT_ID}))"
    )
    is_hot, metrics = find_hot_keys(sales, PRODUCT_ID, repetitive=should_preaggregate)

    hot_sales = _sum_per_buyer(sales.filter(is_hot))
    hot_peer_totals = hot_sales.groupBy(PRODUCT_ID).agg(
        *(F.expr(agg_expr).alias(name) for name, agg_expr in _PEER_TOTALS.items())
    )
    non_hot_sales = (
        _sum_per_buyer(sales) if metrics.get("repetitive") else sales
    ).filter(~is_hot)
    return (
        _sum_with_peers(non_hot_sales)
        .unionByName(join_lookup(hot_sales, F.broadcast(hot_peer_totals), PRODUCT_ID))
        .filter(f"buyers >= {min_buyers}")
        .filter(
            f"paid * peer_units * {ratio_threshold.denominator} < peer_paid * units * {ratio_threshold.numerator}"
        )
        .selectExpr(
            "account_id",
            PRODUCT_ID,
            "units",
            "double(paid) / units AS paid_price",
            "double(peer_paid) / peer_units AS peer_price",
            "double(peer_paid * units - paid * peer_units) / peer_units AS uplift",
        )
    )


def _sum_per_buyer(sales: DataFrame) -> DataFrame:
    return sales.groupBy("account_id", PRODUCT_ID).agg(
        F.expr("sum(units) AS units"), F.expr("sum(paid) AS paid")
    )


def _sum_with_peers(sales: DataFrame) -> DataFrame:
    """Aggregate sales by account and product, and add the product-level totals to each row.

    Window functions compute both from a single sort. Grouping by account would also hold two hash tables per task.
    """
    product_window = Window.partitionBy(PRODUCT_ID)
    buyer_window = Window.partitionBy(PRODUCT_ID, "account_id").orderBy("account_id")
    unbounded_buyer_window = buyer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buyer_totals = (
        F.sum(name).over(unbounded_buyer_window).alias(name)
        for name in ("units", "paid")
    )
    return (
        sales.repartition(PRODUCT_ID)
        .select(
            "account_id",
            PRODUCT_ID,
            *buyer_totals,
            F.row_number().over(buyer_window).alias("line"),
        )
        .filter("line = 1")
        .drop("line")
        .withColumns(
            {
                name: F.expr(agg_expr).over(product_window)
                for name, agg_expr in _PEER_TOTALS.items()
            }
        )
    )
