"""Revenue rollups over category trees, account ownership hierarchies and supplier aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.money import coalesce_zero, sum_or_zero
from tallydock.operators.graphs import (
    find_descendants,
    find_connected_components,
    resolve_roots,
)
from tallydock.operators.marts import (
    aggregate_revenue_by_sku,
    aggregate_sales_by_product,
    join_catalog,
)
from tallydock.operators.skew import join_lookup
from tallydock.session import materialize


def category_subtree_revenue(
    lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute each category's own revenue and its subtree revenue, counting each subtree member once."""
    category_revenue = (
        join_catalog(aggregate_sales_by_product(lines), products, "category_name")
        .groupBy(F.expr("category_name AS member"))
        .agg(F.expr("sum(revenue) AS revenue"))
    )
    subtrees = find_descendants(
        categories.selectExpr(
            "parent_category_name AS parent", "category_name AS child"
        )
    )
    return (
        join_lookup(subtrees, category_revenue, "member", "left")
        .groupBy("node")
        .agg(
            F.expr("count(*) AS subtree_size"),
            sum_or_zero("revenue", where="member = node").alias("own_revenue"),
            sum_or_zero("revenue").alias("subtree_revenue"),
        )
        .withColumnRenamed("node", "category_name")
    )


def resolve_account_owners(accounts: DataFrame) -> DataFrame:
    """Resolve each account's root account and `depth`. With multiple parents, the smallest known parent id is used."""
    edges = accounts.filter("account_id IS NOT NULL").selectExpr(
        "account_id AS node", "parent_account_id AS parent"
    )
    known_accounts = edges.selectExpr("node AS parent", "true AS known").distinct()
    parents = (
        join_lookup(edges, known_accounts, "parent", "left")
        .groupBy("node")
        .agg(F.expr("min(if(known AND parent != node, parent, NULL)) AS parent"))
    )
    return resolve_roots(parents).toDF("account_id", "root_account_id", "depth")


def corporate_group_revenue(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each account's own revenue and the total for all accounts sharing its root (null if it has no root)."""
    account_revenue = lines.groupBy("account_id").agg(
        F.expr("sum(line_total) AS own_revenue")
    )
    members = resolve_account_owners(accounts).join(
        account_revenue, "account_id", "left"
    )
    members = materialize(
        members.withColumn("own_revenue", coalesce_zero("own_revenue"))
    )
    group_totals = members.groupBy("root_account_id").agg(
        F.expr("sum(own_revenue) AS group_revenue")
    )
    return join_lookup(members, group_totals, "root_account_id", "left").select(
        *members.columns, "group_revenue"
    )


def resolve_supplier_groups(lookup: DataFrame) -> DataFrame:
    """Map each `supplier_name` to its `group_name`: the minimum name connected to it through shared supplier ids."""
    suppliers = lookup.filter("supplier_name IS NOT NULL")
    pairs = (
        suppliers.filter("supplier_id IS NOT NULL")
        .selectExpr("supplier_id", "supplier_name AS a")
        .distinct()
    )
    # Connecting each of an id's names to its minimum name yields the same components as connecting all pairs.
    edges = join_lookup(
        pairs,
        pairs.groupBy("supplier_id").agg(F.expr("min(a) AS b")),
        "supplier_id",
        like=suppliers,
    )
    aliases = find_connected_components(edges).toDF("supplier_name", "least")
    names = (
        suppliers.select("supplier_name")
        .distinct()
        .join(aliases, "supplier_name", "left")
    )
    return names.selectExpr(
        "supplier_name", "coalesce(least, supplier_name) AS group_name"
    )


def supplier_group_revenue(
    lines: DataFrame, products: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Add group size and revenue to the output of `resolve_supplier_groups`, counting each SKU once per group."""
    members = materialize(resolve_supplier_groups(lookup))
    skus = (
        join_lookup(lookup, members, "supplier_name")
        .select("group_name", "sku")
        .distinct()
    )
    sku_revenue = join_lookup(
        skus,
        aggregate_revenue_by_sku(aggregate_sales_by_product(lines), products),
        "sku",
        like=lookup,
    )
    group_totals = (
        members.unionByName(
            sku_revenue.select("group_name", "revenue"), allowMissingColumns=True
        )
        .groupBy("group_name")
        .agg(
            F.expr("count(supplier_name) AS group_size"),
            sum_or_zero("revenue").alias("group_revenue"),
        )
    )
    return join_lookup(members, group_totals, "group_name").select(
        *members.columns, "group_size", "group_revenue"
    )
