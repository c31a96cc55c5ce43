"""Reconciliation of revenue that the mart joins drop through unmatched keys or overcount through fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.money import TOTAL_TYPE, coalesce_zero, sum_or_zero
from tallydock.operators.marts import count_rows_by_key, aggregate_sales_by_product
from tallydock.operators.skew import join_lookup
from tallydock.schema import IMPORTED_TABLES, PRODUCT_ID, PRODUCTS
from tallydock.session import materialize


def find_duplicate_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return duplicate catalog product ids with their total and distinct row counts and overcounted revenue."""
    duplicates_df = (
        products.filter(f"{PRODUCT_ID} IS NOT NULL")
        .groupBy(*IMPORTED_TABLES[PRODUCTS])
        .agg(F.expr("count(*) AS copies"))
        .groupBy(PRODUCT_ID)
        .agg(F.expr("sum(copies) AS product_rows"), F.expr("count(*) AS distinct_rows"))
        .filter("product_rows > 1")
    )
    return duplicates_df.join(
        aggregate_sales_by_product(lines), PRODUCT_ID, "left"
    ).select(
        *duplicates_df.columns,
        coalesce_zero("revenue", TOTAL_TYPE).alias("line_revenue"),
        coalesce_zero("revenue * (product_rows - 1)").alias("excess_revenue"),
    )


def reconcile_revenue(
    lines: DataFrame, products: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return one row reconciling total line revenue with product mart revenue and total supplier revenue.

    For each of the two joins, output revenue equals input revenue, minus unmatched revenue, plus the excess from
    join fan-out.
    """
    product_revenue_df = materialize(
        lines.groupBy(PRODUCT_ID).agg(F.expr("sum(line_total) AS revenue"))
    )
    sku_revenue_df = (
        join_lookup(
            count_rows_by_key(products, PRODUCT_ID, "sku"),
            product_revenue_df,
            PRODUCT_ID,
            like=products,
        )
        .groupBy("sku")
        .agg(F.expr("sum(revenue * copies) AS revenue"))
    )

    def join_match_counts(
        revenue_df: DataFrame, dimension_df: DataFrame, join_key: str
    ) -> DataFrame:
        joined_df = revenue_df.join(
            count_rows_by_key(dimension_df, join_key), join_key, "left"
        )
        return joined_df.selectExpr(
            f"{join_key == 'sku'} AS by_sku", "revenue", "copies"
        )

    return (
        join_match_counts(product_revenue_df, products, PRODUCT_ID)
        .union(join_match_counts(sku_revenue_df, lookup, "sku"))
        .agg(
            sum_or_zero("revenue", where="NOT by_sku").alias("line_revenue"),
            sum_or_zero("revenue", where="NOT by_sku AND copies IS NULL").alias(
                "no_product_revenue"
            ),
            sum_or_zero("revenue * (copies - 1)", where="NOT by_sku").alias(
                "repeated_product_excess"
            ),
            sum_or_zero("revenue * copies", where="NOT by_sku").alias(
                "product_mart_revenue"
            ),
            sum_or_zero("revenue", where="by_sku AND copies IS NULL").alias(
                "no_supplier_revenue"
            ),
            sum_or_zero("revenue * (copies - 1)", where="by_sku").alias(
                "multi_supplier_excess"
            ),
            sum_or_zero("revenue * copies", where="by_sku").alias(
                "all_supplier_revenue"
            ),
        )
    )
