"""Revenue marts and their downstream reports."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import costing, marts, revenue_reports
from tallydock.plans import daily_revenue
from tallydock.plans.insights import build_tables
from tallydock.plans.margins import MARGIN_STEPS, product_margins
from tallydock.queries.common import stage_tables
from tallydock.queries.shared_sql import (
    BOTH_MARTS_SQL,
    LINE_PRODUCT_JOIN_SQL,
    PRODUCT_MART_SQL,
)
from tallydock.schema import (
    LINE_ITEMS,
    PRODUCT_MART,
    PRODUCTS,
    SUPPLIER_LOOKUP,
    SUPPLIER_MART,
)
from tallydock.sources.tables import read_table, read_tables
from tallydock.sources.warehouse import Warehouse


def top_selling_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the product mart (units and revenue per product sold) and return it sorted by descending revenue."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines, products = read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS)
    return marts.sort_by_revenue(
        warehouse.replace(PRODUCT_MART, marts.product_mart(lines, products))
    )


TOP_SELLING_PRODUCTS_SQL = f"WITH {PRODUCT_MART_SQL} SELECT * FROM product_mart"


def top_selling_suppliers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the product and supplier marts and return the top ten supplier names by revenue."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines, products, lookup = read_tables(
        spark, data_dir, LINE_ITEMS, PRODUCTS, SUPPLIER_LOOKUP
    )
    run = warehouse.begin("marts")
    product_mart = run.store(PRODUCT_MART, marts.product_mart(lines, products))
    supplier_mart = run.store(SUPPLIER_MART, marts.supplier_mart(product_mart, lookup))
    warehouse.publish(run)
    return marts.get_top_suppliers(supplier_mart)


TOP_SELLING_SUPPLIERS_SQL = f"WITH {BOTH_MARTS_SQL} SELECT * FROM supplier_mart"


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, with a running total to show revenue concentration."""
    return revenue_reports.rank_with_cumulative_revenue(
        marts.compute_product_totals(
            *read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS)
        )
    )


PRODUCT_REVENUE_RANKING_SQL = f"""
WITH {PRODUCT_MART_SQL}
SELECT row_number() OVER w AS position, customer_product_id, product_name, sku, category_name, total_revenue,
       sum(coalesce(total_revenue, 0)) OVER w AS running_revenue
FROM product_mart
WINDOW w AS (ORDER BY total_revenue DESC NULLS LAST, customer_product_id, product_name, sku, category_name)"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return revenue_reports.get_top_products_per_category(
        marts.compute_product_totals(
            *read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS)
        )
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {PRODUCT_MART_SQL}
SELECT category_name, (row_number() OVER w)::INT AS position, customer_product_id, product_name, sku,
       total_units_sold, total_revenue
FROM product_mart
WINDOW w AS (PARTITION BY category_name ORDER BY total_revenue DESC NULLS LAST, customer_product_id, product_name, sku)
QUALIFY position <= 10"""


def category_month_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the dashboard mart of units and revenue by category and month, with subtotals."""
    cube = revenue_reports.category_month_cube(
        *read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS)
    )
    return (warehouse or Warehouse.scratch(spark)).replace(
        "category_month_revenue", cube
    )


CATEGORY_MONTH_REVENUE_SQL = f"""
WITH {LINE_PRODUCT_JOIN_SQL}
SELECT ['category_month', 'category', 'month', 'total'][grouping(category_name, order_month) + 1] AS level,
       category_name, order_month, count(*) AS line_count, sum(order_quantity)::BIGINT AS units,
       sum(line_total)::DECIMAL(28,2) AS revenue
FROM (SELECT *, strftime(timezone('UTC', ordered_at), '%Y-%m') AS order_month FROM pairs)
GROUP BY CUBE (category_name, order_month) HAVING count(*) > 0"""


def monthly_top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suppliers for each month, with their rank in the previous month."""
    lines, products, lookup = read_tables(
        spark, data_dir, LINE_ITEMS, PRODUCTS, SUPPLIER_LOOKUP
    )
    return revenue_reports.monthly_supplier_ranking(lines, products, lookup)


MONTHLY_TOP_SUPPLIERS_SQL = f"""
WITH {LINE_PRODUCT_JOIN_SQL}, ranked AS (
    SELECT date_trunc('month', timezone('UTC', ordered_at)) AS month, supplier_name, sum(line_total) AS revenue,
           (row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, supplier_name))::INT AS position
    FROM pairs JOIN supplier_sku_lookup USING (sku) WHERE ordered_at IS NOT NULL GROUP BY month, supplier_name
)
SELECT strftime(r.month, '%Y-%m') AS order_month, r.position, r.supplier_name, r.revenue,
       earlier.position AS previous_position
FROM ranked r LEFT JOIN ranked earlier
  ON earlier.month + INTERVAL 1 MONTH = r.month AND earlier.supplier_name IS NOT DISTINCT FROM r.supplier_name
WHERE r.position <= 10"""


def top_supplier_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the revenue of the top ten suppliers by product."""
    lines, products, lookup = read_tables(
        spark, data_dir, LINE_ITEMS, PRODUCTS, SUPPLIER_LOOKUP
    )
    return revenue_reports.supplier_drilldown(
        marts.compute_product_totals(lines, products), lookup
    )


TOP_SUPPLIER_DRILLDOWN_SQL = f"""
WITH {BOTH_MARTS_SQL}
SELECT m.supplier_name, customer_product_id, sku, sum(line_total) AS credited_revenue, total_supplier_revenue
FROM pairs JOIN supplier_sku_lookup s USING (sku)
JOIN supplier_mart m ON m.supplier_name IS NOT DISTINCT FROM s.supplier_name
GROUP BY ALL"""


def supplier_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate revenue to suppliers without double-counting shared SKUs, and report sole-source revenue."""
    return revenue_reports.allocate_revenue_to_suppliers(
        *read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS, SUPPLIER_LOOKUP)
    )


SUPPLIER_REVENUE_SPLIT_SQL = f"""
WITH {LINE_PRODUCT_JOIN_SQL}, sold AS (SELECT sku, coalesce(sum(line_total), 0) AS revenue FROM pairs GROUP BY sku),
sources AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS suppliers
    FROM (SELECT DISTINCT sku, supplier_name FROM supplier_sku_lookup WHERE supplier_name IS NOT NULL)
)
SELECT supplier_name, count(*) AS sku_count, sum(revenue::DOUBLE / suppliers) AS split_revenue,
       sum(if(suppliers = 1, revenue, 0)) AS sole_source_revenue
FROM sold JOIN sources USING (sku) GROUP BY supplier_name"""


def sales_detail_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export line items with product attributes as Parquet partitioned by month, overwriting any previous export."""
    detail = revenue_reports.sales_detail(
        *read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS)
    )
    return (warehouse or Warehouse.scratch(spark)).replace(
        "sales_detail", detail, partition_by=["order_month"]
    )


SALES_DETAIL_EXPORT_SQL = f"""
WITH {LINE_PRODUCT_JOIN_SQL}
SELECT coalesce(strftime(timezone('UTC', ordered_at), '%Y-%m'), 'unknown') AS order_month, transaction_line_item_id,
       customer_product_id, product_name, sku, category_name, order_quantity, line_total
FROM pairs"""


def late_lines_restatement(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cut: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Write daily revenue from line items received before `cut`, then merge in the rest to restate past days."""
    return daily_revenue.restate(
        warehouse or Warehouse.scratch(spark),
        read_table(spark, data_dir, LINE_ITEMS),
        cut,
    )


LATE_LINES_RESTATEMENT_SQL = """
SELECT timezone('UTC', ordered_at)::DATE AS order_date, customer_product_id, count(*) AS line_count,
       sum(coalesce(line_total, 0)) AS revenue, sum(coalesce(line_total, 0)) FILTER (early) AS previous_revenue,
       CASE WHEN bool_and(early) THEN 'unchanged' WHEN bool_or(early) THEN 'updated' ELSE 'inserted' END AS action
FROM (SELECT *, coalesce(received_at < TIMESTAMPTZ '2024-12-01 00:00:00+00', false) AS early FROM transaction_line_item)
WHERE ordered_at IS NOT NULL GROUP BY 1, 2"""


def table_function(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target_margin: Decimal = Decimal("0.25"),
) -> DataFrame:
    """Build the product margin mart from two user-defined steps: a SQL step and a parameterized Python step.

    The input tables are not audited. Only the two output tables are published.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    run = stage_tables(warehouse, data_dir, LINE_ITEMS, PRODUCTS)
    build_tables(
        warehouse,
        MARGIN_STEPS,
        parameters={"target_margin": target_margin},
        run_id=run.id,
        checks=(),
    )
    return warehouse.table(product_margins.name)


PRODUCT_MARGINS_SQL = f"""
WITH {LINE_PRODUCT_JOIN_SQL}
SELECT customer_product_id, sum(line_total)::DECIMAL(28,2) AS revenue,
       sum(order_quantity * unit_cost::DECIMAL(38,4)) AS cost, revenue - cost AS margin,
       margin < 0.25 * revenue AS below_target
FROM pairs WHERE order_quantity IS NOT NULL AND line_total IS NOT NULL AND unit_cost IS NOT NULL
GROUP BY customer_product_id"""


def revenue_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's quarter-over-quarter revenue change into price, volume and assortment effects."""
    return costing.revenue_bridge(read_table(spark, data_dir, LINE_ITEMS))


REVENUE_BRIDGE_SQL = """
WITH sold AS (
    SELECT date_trunc('quarter', timezone('UTC', ordered_at)) AS q, customer_product_id, sum(order_quantity) AS units,
           (sum(line_total) * 100)::HUGEINT AS cents
    FROM transaction_line_item
    WHERE customer_product_id IS NOT NULL AND ordered_at IS NOT NULL AND line_total IS NOT NULL AND order_quantity > 0
    GROUP BY ALL
), compared AS (
    SELECT q, customer_product_id, coalesce(a.cents, 0) AS old, coalesce(b.cents, 0) AS new,
           a.cents * (b.units - a.units) AS moved, sign(moved) * ((2 * abs(moved) + a.units) // (2 * a.units)) AS volume
    FROM (SELECT * REPLACE (q + INTERVAL 3 MONTH AS q) FROM sold) a FULL JOIN sold b USING (q, customer_product_id)
    WHERE q > (SELECT min(q) FROM sold) AND q <= (SELECT max(q) FROM sold)
)
SELECT strftime(q, '%Y-Q') || quarter(q) AS order_quarter, customer_product_id,
       (old * 0.01)::DECIMAL(28,2) AS previous_revenue, (new * 0.01)::DECIMAL(28,2) AS revenue,
       coalesce(volume, 0) * 0.01 AS volume_effect, coalesce(new - old - volume, 0) * 0.01 AS price_effect,
       if(volume IS NULL, new - old, 0) * 0.01 AS assortment_effect
FROM compared"""
