"""Data quality audits for the imported tables, and repair of line items that fail them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import audits, reconciliation
from tallydock.plans.ingest import AuditFailedError, audit_and_publish
from tallydock.plans.repair import LINE_QUARANTINE, repair_and_publish
from tallydock.queries.common import stage_tables
from tallydock.queries.shared_sql import LINE_PRODUCT_JOIN_SQL
from tallydock.schema import (
    IMPORTED_TABLES,
    LINE_ID,
    LINE_ITEMS,
    PRODUCTS,
    SUPPLIER_LOOKUP,
)
from tallydock.sources.tables import read_imported_tables, read_tables
from tallydock.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def audit_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the line items, publish them only if both audits pass, and return the report either way."""
    warehouse = warehouse or Warehouse.scratch(spark)
    try:
        report = audit_and_publish(
            warehouse, stage_tables(warehouse, data_dir, LINE_ITEMS)
        )
    except AuditFailedError as error:
        log.warning("not published: %s", error)
        report = error.report
    return report.to_frame(spark)


AUDIT_GATE_SQL = """
SELECT 'transaction_line_item' AS table_name, *, violations = 0 AS passed, max(violations) OVER () = 0 AS may_publish
FROM (
    SELECT 'line_total' AS column_name, 'not_null' AS check_name, count(*) - count(line_total) AS violations
    FROM transaction_line_item
    UNION ALL
    SELECT 'transaction_line_item_id', 'unique', count(*) - count(DISTINCT transaction_line_item_id)
    FROM transaction_line_item
)"""


def audit_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the five imported tables."""
    return audits.null_report(read_imported_tables(spark, data_dir), IMPORTED_TABLES)


AUDIT_NULLS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({column} IS NULL) AS null_count, null_count > 0 AS has_nulls FROM {table}"""
    for table, columns in IMPORTED_TABLES.items()
    for column in columns
)


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every candidate key of the five imported tables for uniqueness."""
    return audits.uniqueness_report(read_imported_tables(spark, data_dir))


AUDIT_UNIQUE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_count,
               count(DISTINCT {column}) AS unique_count, total_count = unique_count AS is_unique FROM {table}"""
    for table, columns in audits.CANDIDATE_KEYS.items()
    for column in columns
)


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values for each foreign key, since the marts drop those rows silently."""
    return audits.foreign_key_report(read_imported_tables(spark, data_dir))


AUDIT_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{fk.child}' AS child_table, '{fk.parent}' AS parent_table, '{fk.column}' AS column_name,
               count(*) AS child_rows, count(*) - count(value) AS null_rows,
               count(value) FILTER (orphan) AS orphan_rows, count(DISTINCT value) FILTER (orphan) AS orphan_values
        FROM (
            SELECT c.{fk.column} AS value,
                   NOT EXISTS (FROM {fk.parent} p WHERE p.{fk.column} = c.{fk.column}) AS orphan
            FROM {fk.child} c
        )"""
    for fk in audits.SALES_FOREIGN_KEYS
)


def product_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate product ids and how much each inflates revenue in the product mart."""
    return reconciliation.find_duplicate_products(
        *read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS)
    )


PRODUCT_KEY_CONFLICTS_SQL = """
SELECT *, (line_revenue * (product_rows - 1))::DECIMAL(38,2) AS excess_revenue
FROM (
    SELECT customer_product_id, count(*) AS product_rows, count(DISTINCT p) AS distinct_rows,
           (SELECT coalesce(sum(line_total), 0)::DECIMAL(28,2) FROM transaction_line_item l
            WHERE l.customer_product_id = p.customer_product_id) AS line_revenue
    FROM product_data p WHERE customer_product_id IS NOT NULL GROUP BY customer_product_id HAVING count(*) > 1
)"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue to the cent across the line items, the product mart and the supplier totals."""
    return reconciliation.reconcile_revenue(
        *read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS, SUPPLIER_LOOKUP)
    )


REVENUE_RECONCILIATION_SQL = f"""
WITH {LINE_PRODUCT_JOIN_SQL}, sums AS (
    SELECT (SELECT coalesce(sum(line_total), 0) FROM transaction_line_item) AS all_lines,
           (SELECT coalesce(sum(line_total), 0)
            FROM transaction_line_item SEMI JOIN product_data USING (customer_product_id)) AS matched_lines,
           (SELECT coalesce(sum(line_total), 0) FROM pairs) AS all_pairs,
           (SELECT coalesce(sum(line_total), 0) FROM pairs SEMI JOIN supplier_sku_lookup USING (sku)) AS matched_pairs,
           (SELECT coalesce(sum(line_total), 0) FROM pairs JOIN supplier_sku_lookup USING (sku)) AS all_triples
)
SELECT all_lines AS line_revenue, all_lines - matched_lines AS no_product_revenue,
       all_pairs - matched_lines AS repeated_product_excess, all_pairs AS product_mart_revenue,
       all_pairs - matched_pairs AS no_supplier_revenue, all_triples - matched_pairs AS multi_supplier_excess,
       all_triples AS all_supplier_revenue
FROM sums"""


def line_item_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine the line items that fail the audits, publish the rest, and return each line with its `verdict`."""
    warehouse = warehouse or Warehouse.scratch(spark)
    repair_and_publish(warehouse, stage_tables(warehouse, data_dir, LINE_ITEMS))
    release = warehouse.published()
    output_columns = [LINE_ID, "received_at", "line_total"]
    valid_df = release.table(LINE_ITEMS).selectExpr(
        *output_columns, "'kept' AS verdict"
    )
    return valid_df.union(release.table(LINE_QUARANTINE, [*output_columns, "verdict"]))


LINE_ITEM_REPAIR_SQL = """
SELECT transaction_line_item_id, received_at, line_total,
       CASE WHEN transaction_line_item_id IS NULL THEN 'null_id'
            WHEN line_total IS NULL THEN 'null_total'
            WHEN row_number() OVER w = 1 THEN 'kept'
            ELSE 'superseded' END AS verdict
FROM transaction_line_item
WINDOW w AS (
    PARTITION BY transaction_line_item_id, line_total IS NULL ORDER BY received_at DESC NULLS LAST, line_total DESC)"""
