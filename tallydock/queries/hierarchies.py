"""Revenue rollups over category trees, account ownership hierarchies and supplier aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import hierarchies
from tallydock.queries.shared_sql import LINE_PRODUCT_JOIN_SQL
from tallydock.schema import ACCOUNTS, CATEGORIES, LINE_ITEMS, PRODUCTS, SUPPLIER_LOOKUP
from tallydock.sources.tables import read_tables


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll product revenue up the category hierarchy, to any depth."""
    return hierarchies.category_subtree_revenue(
        *read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS, CATEGORIES)
    )


CATEGORY_TREE_REVENUE_SQL = f"""
WITH RECURSIVE {LINE_PRODUCT_JOIN_SQL}, subtree (top, member) AS (
    SELECT DISTINCT name, name FROM (SELECT unnest([category_name, parent_category_name]) AS name FROM product_category)
    WHERE name IS NOT NULL
    UNION
    SELECT top, category_name FROM subtree JOIN product_category ON parent_category_name = member
    WHERE category_name IS NOT NULL
)
SELECT top AS category_name, count(DISTINCT member) AS subtree_size,
       coalesce(sum(line_total) FILTER (member = top), 0) AS own_revenue,
       coalesce(sum(line_total), 0) AS subtree_revenue
FROM subtree LEFT JOIN pairs ON pairs.category_name = member GROUP BY top"""


def account_group_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to its root account and sum revenue per corporate group."""
    return hierarchies.corporate_group_revenue(
        *read_tables(spark, data_dir, LINE_ITEMS, ACCOUNTS)
    )


ACCOUNT_GROUP_REVENUE_SQL = """
WITH RECURSIVE parents AS (
    SELECT a.account_id, min(p.account_id) AS parent
    FROM account a LEFT JOIN account p ON p.account_id = a.parent_account_id AND p.account_id != a.account_id
    WHERE a.account_id IS NOT NULL GROUP BY a.account_id
), owned (account_id, root_account_id, depth) AS (
    SELECT account_id, account_id, 0 FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT parents.account_id, root_account_id, depth + 1 FROM owned JOIN parents ON parent = owned.account_id
)
SELECT account_id, root_account_id, depth, coalesce(revenue, 0) AS own_revenue,
       if(root_account_id IS NULL, NULL, sum(own_revenue) OVER (PARTITION BY root_account_id)) AS group_revenue
FROM parents LEFT JOIN owned USING (account_id)
LEFT JOIN (SELECT account_id, sum(line_total) AS revenue FROM transaction_line_item GROUP BY 1) USING (account_id)"""


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each supplier's aliases and sum revenue per group, since the supplier mart splits revenue by name."""
    return hierarchies.supplier_group_revenue(
        *read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS, SUPPLIER_LOOKUP)
    )


SUPPLIER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE {LINE_PRODUCT_JOIN_SQL}, uses AS (
    SELECT DISTINCT supplier_name AS name, supplier_id FROM supplier_sku_lookup WHERE supplier_name IS NOT NULL
), connected (name, other) AS (
    SELECT DISTINCT name, name FROM uses
    UNION
    SELECT connected.name, b.name FROM connected JOIN uses a ON a.name = other JOIN uses b USING (supplier_id)
), members AS (
    SELECT name AS supplier_name, min(other) AS group_name, count(*) AS group_size FROM connected GROUP BY name
), earnings AS (
    SELECT group_name, sum(line_total) AS revenue
    FROM (SELECT DISTINCT group_name, sku FROM members JOIN supplier_sku_lookup USING (supplier_name))
    JOIN pairs USING (sku) GROUP BY group_name
)
SELECT members.*, coalesce(revenue, 0) AS group_revenue FROM members LEFT JOIN earnings USING (group_name)"""
