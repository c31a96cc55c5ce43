"""Standalone queries for the individual mart and audit stages, used to trace a metric back to its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.text import build_prompt
from tallydock.operators import audits, marts, ranking
from tallydock.operators.skew import join_lookup
from tallydock.queries.common import stage_tables
from tallydock.queries.shared_sql import LINE_PRODUCT_JOIN_SQL, PRODUCT_MART_SQL
from tallydock.schema import (
    IMPORTED_TABLES,
    LINE_ID,
    LINE_ITEMS,
    PRODUCT_ID,
    PRODUCT_KEY,
    PRODUCTS,
    SUPPLIER_LOOKUP,
)
from tallydock.sources.tables import read_table, read_tables
from tallydock.sources.warehouse import Warehouse


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product catalog and read the full table back by name."""
    warehouse = Warehouse.scratch(spark)
    warehouse.publish(stage_tables(warehouse, data_dir, PRODUCTS))
    return warehouse.table(PRODUCTS)


CATALOG_SQL = "SELECT * FROM product_data"


def column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the two audited line item columns from a staged run."""
    return stage_tables(Warehouse.scratch(spark), data_dir, LINE_ITEMS).table(
        LINE_ITEMS, [LINE_ID, "line_total"]
    )


AUDITED_COLUMNS_SQL = (
    "SELECT transaction_line_item_id, line_total FROM transaction_line_item"
)


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each line item's product ID and measures, aliasing the measures to their report column names."""
    line_items_df = read_table(spark, data_dir, LINE_ITEMS)
    return line_items_df.selectExpr(
        PRODUCT_ID, "order_quantity AS units", "line_total AS revenue"
    )


LINE_MEASURES_SQL = """
SELECT customer_product_id, order_quantity AS units, line_total AS revenue FROM transaction_line_item"""


def append_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a prompt length column to the product catalog to estimate the size of a tagging run."""
    return read_table(spark, data_dir, PRODUCTS).withColumn(
        "prompt_length", F.length(build_prompt("description"))
    )


PROMPT_LENGTHS_SQL = """
SELECT *, length('Product description: ' || description || chr(10)
          || 'List concise category tags for its themes, attributes and uses, as one string.')::INT AS prompt_length
FROM product_data"""


def join_sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line item to every matching product catalog row."""
    return marts.join_lines_to_products(
        *read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS)
    )


LINES_WITH_PRODUCTS_SQL = f"""
WITH {LINE_PRODUCT_JOIN_SQL}
SELECT transaction_line_item_id, customer_product_id, product_name, sku, category_name, order_quantity, line_total
FROM pairs"""


def join_sales_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join product revenue to the supplier lookup on SKU, returning one row per match."""
    line_items_df, products_df, lookup_df = read_tables(
        spark, data_dir, LINE_ITEMS, PRODUCTS, SUPPLIER_LOOKUP
    )
    joined_df = join_lookup(
        marts.compute_product_totals(line_items_df, products_df),
        lookup_df,
        "sku",
        like=products_df,
    )
    return joined_df.select(PRODUCT_ID, "sku", "supplier_name", "total_revenue")


PRODUCTS_WITH_SUPPLIERS_SQL = f"""
WITH {PRODUCT_MART_SQL}
SELECT customer_product_id, sku, supplier_name, total_revenue FROM product_mart JOIN supplier_sku_lookup USING (sku)"""


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product mart (units and revenue per product) without sorting or writing it."""
    return marts.compute_product_totals(
        *read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS)
    )


PRODUCT_TOTALS_SQL = f"WITH {PRODUCT_MART_SQL} SELECT * FROM product_mart"


def regroup_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product totals by supplier name, producing the supplier mart without its top-10 limit."""
    return marts.compute_supplier_totals(
        group_sum(spark, data_dir), read_table(spark, data_dir, SUPPLIER_LOOKUP)
    )


SUPPLIER_TOTALS_SQL = f"""
WITH {PRODUCT_MART_SQL}
SELECT supplier_name, sum(total_revenue) AS total_supplier_revenue
FROM product_mart JOIN supplier_sku_lookup USING (sku) GROUP BY supplier_name"""


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product totals sorted by descending revenue."""
    return marts.sort_by_revenue(group_sum(spark, data_dir))


SORTED_PRODUCTS_SQL = f"{PRODUCT_TOTALS_SQL} ORDER BY total_revenue DESC NULLS LAST, {', '.join(PRODUCT_KEY)}"


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue."""
    return ranking.top_k(group_sum(spark, data_dir), k, "total_revenue", *PRODUCT_KEY)


TOP_TEN_PRODUCTS_SQL = f"{SORTED_PRODUCTS_SQL} LIMIT 10"


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line items."""
    return read_table(spark, data_dir, LINE_ITEMS).selectExpr(
        f"{audits.ROW_COUNT} AS total_count"
    )


LINE_COUNT_SQL = "SELECT count(*) AS total_count FROM transaction_line_item"


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of line IDs and product IDs in the line items table."""
    tables = {LINE_ITEMS: read_table(spark, data_dir, LINE_ITEMS)}
    return audits.measure_columns(
        tables,
        {"unique_count": audits.DISTINCT_COUNT},
        {LINE_ITEMS: [LINE_ID, PRODUCT_ID]},
    )


DISTINCT_IDS_SQL = " UNION ALL ".join(
    f"""SELECT '{LINE_ITEMS}' AS table_name, '{column}' AS column_name, count(DISTINCT {column}) AS unique_count
        FROM {LINE_ITEMS}"""
    for column in (LINE_ID, PRODUCT_ID)
)


def count_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the line items table."""
    tables = {LINE_ITEMS: read_table(spark, data_dir, LINE_ITEMS)}
    return audits.measure_columns(tables, {"null_count": audits.NULL_COUNT})


LINE_NULLS_SQL = " UNION ALL ".join(
    f"""SELECT '{LINE_ITEMS}' AS table_name, '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS null_count
        FROM {LINE_ITEMS}"""
    for column in IMPORTED_TABLES[LINE_ITEMS]
)
