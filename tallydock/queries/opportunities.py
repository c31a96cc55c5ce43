"""Customer account and sales opportunity queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import accounts, baskets
from tallydock.schema import ACCOUNTS, LINE_ITEMS
from tallydock.sources.tables import read_table, read_tables
from tallydock.sources.warehouse import Warehouse


def account_revenue_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the account mart: order count, product count and revenue per account."""
    mart = accounts.build_account_mart(
        *read_tables(spark, data_dir, LINE_ITEMS, ACCOUNTS)
    )
    return (warehouse or Warehouse.scratch(spark)).replace("account_revenue_mart", mart)


ACCOUNT_REVENUE_MART_SQL = """
SELECT account_id, account_name, segment, count(DISTINCT transaction_id) AS order_count,
       count(DISTINCT customer_product_id) AS product_count, coalesce(sum(line_total), 0)::DECIMAL(28,2) AS revenue,
       max(ordered_at) AS last_ordered_at
FROM (SELECT account_id, min(account_name) AS account_name, min(segment) AS segment FROM account GROUP BY account_id)
LEFT JOIN transaction_line_item USING (account_id)
WHERE account_id IS NOT NULL GROUP BY ALL"""


def declining_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Find win-back candidates: accounts whose spend in the last 90 days is under half that of the prior 90 days."""
    return accounts.find_spending_drops(read_table(spark, data_dir, LINE_ITEMS), as_of)


DECLINING_ACCOUNTS_SQL = """
SELECT *, (earlier_revenue - recent_revenue)::DECIMAL(38,2) AS lost_revenue
FROM (
    SELECT account_id,
           coalesce(sum(line_total) FILTER (days_ago BETWEEN 91 AND 180), 0)::DECIMAL(28,2) AS earlier_revenue,
           coalesce(sum(line_total) FILTER (days_ago BETWEEN 1 AND 90), 0)::DECIMAL(28,2) AS recent_revenue
    FROM (SELECT *, DATE '2025-01-01' - timezone('UTC', ordered_at)::DATE AS days_ago FROM transaction_line_item)
    WHERE account_id IS NOT NULL GROUP BY account_id
)
WHERE earlier_revenue > 0 AND earlier_revenue > 2 * recent_revenue"""


def price_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts paying more than 10% below a product's average price, with the potential revenue uplift."""
    return accounts.find_underpriced_sales(read_table(spark, data_dir, LINE_ITEMS))


PRICE_OPPORTUNITIES_SQL = """
SELECT account_id, customer_product_id, units::BIGINT AS units, cents / units / 100 AS paid_price,
       peer_cents / peer_units / 100 AS peer_price, (peer_price - paid_price) * units AS uplift
FROM (
    SELECT account_id, customer_product_id, sum(order_quantity) AS units, (sum(line_total) * 100)::HUGEINT AS cents,
           sum(units) OVER w AS peer_units, sum(cents) OVER w AS peer_cents, count(*) OVER w AS buyers
    FROM transaction_line_item
    WHERE account_id IS NOT NULL AND customer_product_id IS NOT NULL AND order_quantity > 0 AND line_total > 0
    GROUP BY account_id, customer_product_id WINDOW w AS (PARTITION BY customer_product_id)
)
WHERE buyers >= 5 AND 10 * cents * peer_units < 9 * peer_cents * units"""


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-sell candidates: product pairs that co-occur in at least three orders."""
    return baskets.find_frequent_pairs(read_table(spark, data_dir, LINE_ITEMS))


CROSS_SELL_PAIRS_SQL = """
WITH items AS (
    SELECT transaction_id, customer_product_id AS product, count(*) OVER (PARTITION BY customer_product_id) AS orders
    FROM transaction_line_item
    WHERE transaction_id IS NOT NULL AND customer_product_id IS NOT NULL AND order_quantity > 0
    GROUP BY transaction_id, customer_product_id
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT transaction_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders HAVING count(*) >= 3"""
