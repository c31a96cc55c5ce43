"""Product and supplier marts, plus helpers shared with other revenue reports.

Join keys match exactly and null keys never match. Duplicate catalog or lookup rows multiply their matches, as in a
plain SQL join. Both sides are pre-aggregated to one row per key, and sums are then scaled by the number of `copies`, so
a skewed product that is on a third of all lines, or listed a million times, still contributes one row to the join.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.money import GRAND_TOTAL_TYPE, TOTAL_TYPE
from tallydock.operators.ranking import build_descending_order, top_k
from tallydock.operators.skew import join_lookup
from tallydock.schema import LINE_ID, PRODUCT_ID, PRODUCT_KEY


def count_rows_by_key(df: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Count rows as `copies`, grouped by `key` and `attributes`. Null keys are excluded."""
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key, *attributes)
        .agg(F.expr("count(*) AS copies"))
    )


def aggregate_sales_by_product(
    lines: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Aggregate `line_count`, `units` and `revenue` per non-null product id. A sum is null if all its inputs are."""
    return (
        lines.filter(f"{PRODUCT_ID} IS NOT NULL")
        .groupBy(PRODUCT_ID, *extra_keys)
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(order_quantity) AS units"),
            F.expr("sum(line_total) AS revenue"),
        )
    )


def join_catalog(sales: DataFrame, products: DataFrame, *attributes: str) -> DataFrame:
    """Join catalog attributes to `aggregate_sales_by_product` output, scaling totals by the matching catalog row count."""
    valid_products = products.dropna(subset=PRODUCT_ID)
    return (
        join_lookup(
            count_rows_by_key(valid_products, PRODUCT_ID, *attributes),
            sales,
            PRODUCT_ID,
            like=valid_products,
        )
        .withColumns(
            {
                "line_count": F.expr("line_count * copies"),
                "units": F.expr("units * copies"),
                "revenue": F.expr(f"cast(revenue * copies AS {TOTAL_TYPE})"),
            }
        )
        .drop("copies")
    )


def join_suppliers(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attribute each row's full `revenue` to the `supplier_name` of every lookup row with the same `sku`."""
    return (
        join_lookup(
            count_rows_by_key(lookup, "sku", "supplier_name"),
            sales,
            "sku",
            like=lookup.dropna(subset="sku"),
        )
        .withColumn("revenue", F.expr(f"cast(revenue * copies AS {GRAND_TOTAL_TYPE})"))
        .drop("copies")
    )


def aggregate_revenue_by_sku(
    sales: DataFrame, products: DataFrame, *extra_keys: str
) -> DataFrame:
    """Sum the revenue from `aggregate_sales_by_product` by each catalog row's `sku`. Null SKUs form one group."""
    return (
        join_catalog(sales, products, "sku")
        .groupBy("sku", *extra_keys)
        .agg(F.expr("sum(revenue) AS revenue"))
    )


def compute_product_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units sold and revenue for every product with sales. The result is unsorted."""
    return join_catalog(
        aggregate_sales_by_product(lines), products, *PRODUCT_KEY[1:]
    ).selectExpr(*PRODUCT_KEY, "units AS total_units_sold", "revenue AS total_revenue")


def product_mart(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the output of `compute_product_totals`, sorted by descending revenue."""
    return sort_by_revenue(compute_product_totals(lines, products))


def sort_by_revenue(mart: DataFrame) -> DataFrame:
    """Sort the product mart by descending revenue. Stored tables do not preserve row order, so reapply after reading."""
    return mart.orderBy(*build_descending_order("total_revenue", *PRODUCT_KEY))


def compare_marts(**marts: DataFrame) -> DataFrame:
    """Return each product's revenue with one column per mart, null where the product is missing from that mart."""
    mart_revenues = (
        mart.selectExpr(*PRODUCT_KEY, f"total_revenue AS {name}")
        for name, mart in marts.items()
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), mart_revenues
    )
    return unioned.groupBy(*PRODUCT_KEY).agg(
        *(F.max(name).alias(name) for name in marts)
    )


def compute_supplier_totals(mart: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute revenue per supplier name. Suppliers with the same name are merged, and null names form one group."""
    sku_revenue = mart.groupBy("sku").agg(F.expr("sum(total_revenue) AS revenue"))
    return (
        join_suppliers(sku_revenue, lookup)
        .groupBy("supplier_name")
        .agg(F.expr("sum(revenue) AS total_supplier_revenue"))
    )


def get_top_suppliers(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` rows from `compute_supplier_totals`, sorted by descending revenue."""
    return top_k(totals, k, "total_supplier_revenue", "supplier_name")


def supplier_mart(mart: DataFrame, lookup: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` supplier names by revenue in the product mart."""
    return get_top_suppliers(compute_supplier_totals(mart, lookup), k)


def join_lines_to_products(
    lines: DataFrame, products: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Inner join lines to products on product id. Any `extra_columns` are computed from the line and come first."""
    sales = lines.select(
        *extra_columns, LINE_ID, PRODUCT_ID, "order_quantity", "line_total"
    ).dropna(subset=PRODUCT_ID)
    joined = join_lookup(sales, products.select(*PRODUCT_KEY), PRODUCT_ID)
    return joined.select(
        *sales.columns[: len(extra_columns)],
        LINE_ID,
        *PRODUCT_KEY,
        "order_quantity",
        "line_total",
    )
