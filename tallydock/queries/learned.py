"""Model training and prediction queries. Each job evaluates its model on a holdout set."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.calendar import utc_date
from tallydock.plans import training
from tallydock.schema import CATEGORIES, LINE_ITEMS, PRODUCTS, TAG_LABELS
from tallydock.sources.tables import read_tables
from tallydock.sources.warehouse import Warehouse


def learned_product_tags(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict product tags with a model trained on manually labeled examples, avoiding paid model calls."""
    labels, products = read_tables(spark, data_dir, TAG_LABELS, PRODUCTS)
    is_holdout = F.expr("label_id % 5 = 0")
    return training.train_tagger(
        warehouse or Warehouse.scratch(spark), labels, products, is_holdout
    ).predictions


def learned_product_category(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict a category from the description for products whose category is missing, unknown or held out."""
    products, categories = read_tables(spark, data_dir, PRODUCTS, CATEGORIES)
    is_holdout = F.expr("sku IS NULL OR sku % 5 = 0")
    return training.train_categoriser(
        warehouse or Warehouse.scratch(spark), products, categories, is_holdout
    ).predictions


def learned_line_total_fill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Impute missing or held-out line totals to estimate the revenue impact of a failed null audit."""
    lines, products = read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS)
    is_holdout = F.dayofmonth(utc_date("ordered_at")) % 5 == 0
    return training.estimate_line_totals(
        warehouse or Warehouse.scratch(spark), lines, products, is_holdout
    ).predictions


def learned_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = datetime(2024, 11, 1),
) -> DataFrame:
    """Recommend to each account ten products that it had not purchased as of `cutoff`."""
    lines, products = read_tables(spark, data_dir, LINE_ITEMS, PRODUCTS)
    return training.recommend_products(
        warehouse or Warehouse.scratch(spark), lines, products, cutoff
    ).predictions
