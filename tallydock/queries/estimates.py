"""Low-cost approximate queries over large imported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import sketches
from tallydock.schema import LINE_ITEMS, PRODUCTS
from tallydock.sources.tables import read_imported_tables, read_table, read_tables
from tallydock.sources.warehouse import Warehouse


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five imported tables with approximate distinct counts, before the costlier exact uniqueness audit."""
    return sketches.profile_columns(read_imported_tables(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 1 in 500 line items, without building the mart."""
    return sketches.find_frequent_products(read_table(spark, data_dir, LINE_ITEMS))


def approx_line_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p01, p50 and p99 line totals per category, for use as audit thresholds."""
    line_items_df, products_df = read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS)
    return sketches.estimate_line_total_quantiles(
        line_items_df, products_df, {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    )


def approx_buyers_by_category(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store buyer sketches per category and month, then use them to estimate monthly and cumulative distinct buyers."""
    sketches_df = sketches.build_buyer_sketches(
        *read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS)
    )
    return sketches.estimate_distinct_buyers(
        (warehouse or Warehouse.scratch(spark)).replace("buyer_sketches", sketches_df)
    )
