"""Dashboard views of product and supplier revenue. All reconcile with the marts to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.calendar import format_month, utc_month
from tallydock.functions.money import GRAND_TOTAL_TYPE, TOTAL_TYPE, sum_or_zero
from tallydock.operators.enrichment import extract_product_tags
from tallydock.operators.marts import (
    join_lines_to_products,
    aggregate_revenue_by_sku,
    aggregate_sales_by_product,
    supplier_mart,
    join_catalog,
    join_suppliers,
)
from tallydock.operators.ranking import (
    build_descending_order,
    add_row_numbers,
    top_k_per_group,
)
from tallydock.operators.skew import join_lookup
from tallydock.schema import PRODUCT_ID, PRODUCT_KEY
from tallydock.session import materialize


def rank_with_cumulative_revenue(mart: DataFrame) -> DataFrame:
    """Rank the full product mart by revenue, adding each row's position and running total."""
    revenue_df = mart.select(*PRODUCT_KEY, "total_revenue")
    ranked_df = add_row_numbers(
        revenue_df,
        build_descending_order("total_revenue", *PRODUCT_KEY),
        running_sum_of="total_revenue",
    )
    return ranked_df.selectExpr(
        "position",
        *revenue_df.columns,
        f"cast(running_sum AS {GRAND_TOTAL_TYPE}) AS running_revenue",
    )


def get_top_products_per_category(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` product mart rows with the highest revenue in each category."""
    product_cols = [PRODUCT_ID, "product_name", "sku"]
    top_df = top_k_per_group(
        mart,
        k,
        ["category_name"],
        build_descending_order("total_revenue", *product_cols),
    )
    return top_df.select(
        "category_name", "position", *product_cols, "total_units_sold", "total_revenue"
    )


def category_month_cube(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Cube lines, units and revenue by category and UTC month. `level` distinguishes subtotals from null keys."""
    sales_df = join_catalog(
        aggregate_sales_by_product(lines, utc_month("ordered_at").alias("month")),
        products,
        "category_name",
    )
    agg_exprs = [
        F.expr("sum(line_count) AS line_count"),
        F.expr("sum(units) AS units"),
        F.expr(f"cast(sum(revenue) AS {TOTAL_TYPE}) AS revenue"),
    ]
    # A cube replicates its input once per grouping set, so pre-aggregate to the finest grain first.
    totals_df = (
        sales_df.groupBy("category_name", "month")
        .agg(*agg_exprs)
        .withColumn("order_month", format_month("month"))
    )
    level = F.expr(
        "array('category_month', 'category', 'month', 'total')[int(grouping_id())] AS level"
    )
    cube_df = totals_df.cube("category_name", "order_month").agg(level, *agg_exprs)
    return cube_df.select(
        "level", "category_name", "order_month", "line_count", "units", "revenue"
    )


def monthly_supplier_ranking(
    lines: DataFrame, products: DataFrame, lookup: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` suppliers per UTC month, with their rank among all suppliers in the previous month.

    To avoid a full sort per month, the previous rank is computed as one plus the number of higher-ranked suppliers.
    """
    sales_df = aggregate_sales_by_product(
        lines.filter("ordered_at IS NOT NULL"), utc_month("ordered_at").alias("month")
    )
    attributed_df = join_suppliers(
        aggregate_revenue_by_sku(sales_df, products, "month"), lookup
    )
    totals_df = materialize(
        attributed_df.groupBy("month", "supplier_name").agg(
            F.expr("sum(revenue) AS revenue")
        )
    )

    # There are at most k rows per calendar month regardless of input size, so this is safe to broadcast.
    top_df = top_k_per_group(
        totals_df, k, ["month"], build_descending_order("revenue", "supplier_name")
    )
    # Wrap the supplier name in a struct to get a null-safe join key.
    top_df = top_df.withColumn("leader", F.struct("supplier_name"))
    prev_totals_df = totals_df.withColumn("month", F.add_months("month", 1))
    top_prev_revenue_df = prev_totals_df.selectExpr(
        "month", "struct(supplier_name) AS leader", "revenue AS leader_revenue"
    ).join(F.broadcast(top_df.select("month", "leader")), ["month", "leader"])
    ranks_higher = """
        if(revenue <=> leader_revenue,
           coalesce(supplier_name < leader.supplier_name, supplier_name IS NOT NULL),
           coalesce(revenue > leader_revenue, revenue IS NOT NULL))"""
    prev_ranks_df = (
        prev_totals_df.join(F.broadcast(top_prev_revenue_df), "month")
        .groupBy("month", "leader")
        .agg(F.expr(f"int(count_if({ranks_higher}) + 1) AS previous_position"))
    )
    return top_df.join(prev_ranks_df, ["month", "leader"], "left").select(
        format_month("month").alias("order_month"),
        "position",
        "supplier_name",
        "revenue",
        "previous_position",
    )


def supplier_drilldown(mart: DataFrame, lookup: DataFrame, k: int = 10) -> DataFrame:
    """Break down the revenue of each of the top `k` suppliers by product and SKU."""
    sales_df = materialize(
        mart.groupBy(PRODUCT_ID, "sku").agg(
            F.expr("sum(total_revenue) AS total_revenue")
        )
    )
    top_df = F.broadcast(
        supplier_mart(sales_df, lookup, k).withColumnRenamed("supplier_name", "leader")
    )
    is_top_supplier = F.expr("supplier_name <=> leader")
    attributed_df = join_suppliers(
        sales_df.withColumnRenamed("total_revenue", "revenue"),
        lookup.join(top_df, is_top_supplier, "left_semi"),
    )
    return attributed_df.join(top_df, is_top_supplier).selectExpr(
        "supplier_name",
        PRODUCT_ID,
        "sku",
        "revenue AS credited_revenue",
        "total_supplier_revenue",
    )


def allocate_revenue_to_suppliers(
    lines: DataFrame, products: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Split each SKU's revenue equally among its non-null suppliers, and report their sole-source revenue."""
    sku_suppliers_df = lookup.select("sku", "supplier_name").dropna().distinct()
    supplier_counts_df = sku_suppliers_df.groupBy("sku").agg(
        F.expr("count(*) AS suppliers")
    )
    sku_revenue_df = aggregate_revenue_by_sku(
        aggregate_sales_by_product(lines), products
    ).join(supplier_counts_df, "sku")
    return (
        join_lookup(sku_suppliers_df, sku_revenue_df, "sku", like=lookup)
        .groupBy("supplier_name")
        .agg(
            F.expr("count(*) AS sku_count"),
            F.expr("sum(double(coalesce(revenue, 0)) / suppliers) AS split_revenue"),
            sum_or_zero("revenue", where="suppliers = 1").alias("sole_source_revenue"),
        )
    )


def tag_revenue(lines: DataFrame, enriched_df: DataFrame) -> DataFrame:
    """Return product count (including unsold products) and revenue per tag. Duplicate catalog rows cause no fan-out."""
    return (
        join_lookup(
            extract_product_tags(enriched_df),
            aggregate_sales_by_product(lines),
            PRODUCT_ID,
            "left",
            like=enriched_df,
        )
        .groupBy("tag")
        .agg(
            F.expr("count(*) AS product_count"), sum_or_zero("revenue").alias("revenue")
        )
    )


def sales_detail(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each line with its product attributes and UTC `order_month` (`unknown` if `ordered_at` is null)."""
    month = F.coalesce(format_month(utc_month("ordered_at")), F.lit("unknown")).alias(
        "order_month"
    )
    return join_lines_to_products(lines, products, month)
