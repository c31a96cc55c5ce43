"""Jobs that train a model, generate predictions, and evaluate them on held-out rows.

Each job publishes its model, its predictions and a one-row `<name>_evaluation` table atomically.
"""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.calendar import timestamp_literal
from tallydock.learning.phrase_rules import (
    learn_class_rules,
    learn_tag_rules,
    predict_class,
    predict_tags,
)
from tallydock.learning.prices import evaluate_estimates, train_price_model
from tallydock.learning.recommendations import (
    count_hits,
    train_recommender,
    get_distinct_purchases,
)
from tallydock.operators.skew import join_lookup
from tallydock.schema import LINE_ID, PRODUCT_ID
from tallydock.sources.warehouse import Run, Warehouse

log = logging.getLogger(__name__)

TAG_RULES = "tag_rules"
CATEGORY_RULES = "category_rules"


class TrainingResult(NamedTuple):
    """The stored predictions and their evaluation metrics on the held-out rows."""

    predictions: DataFrame
    evaluation: dict[str, float | None]


def train_tagger(
    warehouse: Warehouse, labels: DataFrame, products: DataFrame, held_out: Column
) -> TrainingResult:
    """Train on manually tagged descriptions and predict tags for every distinct description in either table.

    To tag later drops, use `predict_tags(products, warehouse.table(TAG_RULES))`.
    """
    run = warehouse.begin("training")
    labelled_df = labels.dropna(subset=["description", "reviewed_tags"]).withColumn(
        "labels", F.expr("array_except(reviewed_tags, array(string(NULL)))")
    )
    rules_df = run.store(TAG_RULES, learn_tag_rules(labelled_df.filter(~held_out)))
    descriptions_df = labels.select("description").union(products.select("description"))
    predictions_df = run.store(
        "predicted_tags", predict_tags(descriptions_df, rules_df)
    )
    true_positives_sql = "size(array_intersect(labels, predicted_tags))"
    total_tags_sql = "size(labels) + size(predicted_tags)"
    metrics_df = join_lookup(
        labelled_df.filter(held_out), predictions_df, "description"
    ).selectExpr(
        "count(*) AS held_out_rows",
        f"try_divide(2 * sum({true_positives_sql}), sum({total_tags_sql})) AS f1",
    )
    return TrainingResult(
        predictions_df, _publish(warehouse, run, "predicted_tags", metrics_df)
    )


def train_categoriser(
    warehouse: Warehouse, products: DataFrame, categories: DataFrame, held_out: Column
) -> TrainingResult:
    """Train on products with a listed category and predict a category for all other products with a description."""
    run = warehouse.begin("training")
    valid_categories_df = categories.selectExpr(
        "category_name", "true AS listed"
    ).distinct()
    eligible_df = join_lookup(
        products.filter("description IS NOT NULL"),
        valid_categories_df,
        "category_name",
        "left",
    )
    is_training_row = (F.col("listed") & ~held_out).eqNullSafe(True)
    training_df = eligible_df.filter(is_training_row).withColumnRenamed(
        "category_name", "label"
    )
    rules_df = run.store(CATEGORY_RULES, learn_class_rules(training_df))
    inference_df = eligible_df.filter(~is_training_row)
    classified_df = join_lookup(
        inference_df, predict_class(inference_df, rules_df), "description"
    ).selectExpr(
        PRODUCT_ID, "sku", "category_name", "prediction AS predicted_category", "listed"
    )
    predictions_df = run.store("predicted_categories", classified_df)
    metrics_df = predictions_df.filter("listed").selectExpr(
        "count(*) AS held_out_rows",
        "avg(int(predicted_category <=> category_name)) AS accuracy",
    )
    return TrainingResult(
        predictions_df.drop("listed"),
        _publish(warehouse, run, "predicted_categories", metrics_df),
    )


def estimate_line_totals(
    warehouse: Warehouse, lines: DataFrame, products: DataFrame, held_out: Column
) -> TrainingResult:
    """Estimate missing or held-out totals for line items with a non-zero quantity."""
    run = warehouse.begin("training")
    eligible_df = lines.filter("order_quantity != 0")
    needs_estimate = F.isnull("line_total") | held_out.eqNullSafe(True)
    inference_df = eligible_df.filter(needs_estimate).select(
        LINE_ID, PRODUCT_ID, "order_quantity", "line_total", "account_id"
    )
    estimates_df = train_price_model(
        eligible_df.filter(~needs_estimate), products
    ).estimate(inference_df)
    predictions_df = run.store("estimated_totals", estimates_df.drop("account_id"))
    return TrainingResult(
        predictions_df,
        _publish(
            warehouse, run, "estimated_totals", evaluate_estimates(predictions_df)
        ),
    )


def recommend_products(
    warehouse: Warehouse,
    lines: DataFrame,
    products: DataFrame,
    cutoff: datetime,
    k: int = 10,
) -> TrainingResult:
    """Recommend from purchases before `cutoff` and compare hits on later purchases with a popularity baseline."""
    run = warehouse.begin("training")
    recommender = train_recommender(
        get_distinct_purchases(
            lines.filter(f"ordered_at < {timestamp_literal(cutoff)}")
        ),
        products,
    )
    predictions_df = run.store("recommendations", recommender.recommend(k))
    metrics_df = count_hits(
        {"model": predictions_df, "baseline": recommender.most_popular(k)},
        get_distinct_purchases(
            lines.filter(f"ordered_at >= {timestamp_literal(cutoff)}")
        ),
    )
    return TrainingResult(
        predictions_df, _publish(warehouse, run, "recommendations", metrics_df)
    )


def _publish(
    warehouse: Warehouse, run: Run, name: str, metrics_df: DataFrame
) -> dict[str, float | None]:
    evaluation = run.store(f"{name}_evaluation", metrics_df).first().asDict()
    warehouse.publish(run)
    log.info("%s on held-out rows: %s", name, evaluation)
    return evaluation
