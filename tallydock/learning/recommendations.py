"""Recommend products that an account has not purchased, ranked by popularity and the account's category affinity.

    score = product's buyers * (PRIOR_PURCHASES + account's products in the category / category's share of purchases)

Accounts are never cross joined with the catalog. Within a category the score follows popularity, so if an account has
purchased n of its products, its top k are among the first n + k. Categories it has never purchased from share the same
weight, lower than all others, so the same bound applies to them in the overall ranking. These candidate lists contain
the exact top k, and their total size is linear in the number of purchases.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.ranking import (
    build_descending_order,
    add_row_numbers,
    top_k_per_group,
)
from tallydock.operators.skew import explode_sequence, join_lookup
from tallydock.schema import PRODUCT_ID
from tallydock.session import materialize, materialize_with_metrics

# Smoothing prior for category affinity: each account is credited with this many purchases of an average buyer.
PRIOR_PURCHASES = 25

_RECOMMENDATION_KEY = ["account_id", PRODUCT_ID]
_RANKING_KEY = ["shelf", "position"]
# A `shelf` is a ranking group. Each product is ranked in two: its category, and this one for the whole catalog.
_WHOLE_CATALOG = "'all'"


@dataclass(frozen=True)
class Recommender:
    """Holds purchases (`bought`), product rankings by buyer count (`shelves`) and account affinities (`tastes`)."""

    bought: DataFrame
    shelves: DataFrame
    tastes: DataFrame

    def recommend(self, k: int = 10) -> DataFrame:
        """Return each account's top `k` unpurchased products, with their `position`."""
        # At least k unpurchased products reach the last score of any full candidate list, so prune lower scores.
        cutoffs = join_lookup(
            self.tastes.withColumn("position", F.expr(f"owned + {k}")),
            self.shelves,
            _RANKING_KEY,
            "left",
        )
        min_score_expr = (
            "coalesce(max(buyers * weight) OVER (PARTITION BY account_id), 0) AS floor"
        )
        eligible_affinities = cutoffs.selectExpr(
            *self.tastes.columns, min_score_expr
        ).filter("most_buyers * weight >= floor")
        return self._best_new(
            self._offers(eligible_affinities, k).filter("score >= floor"), k
        )

    def most_popular(self, k: int = 10) -> DataFrame:
        """Return the popularity baseline: each account's `k` unpurchased products with the most buyers."""
        return self._best_new(
            self._offers(self.tastes.filter(f"shelf = {_WHOLE_CATALOG}"), k), k
        )

    def _offers(self, affinities: DataFrame, k: int) -> DataFrame:
        positions = explode_sequence(
            affinities, f"least(owned + {k}, stocked)", "position"
        )
        # Every account joins to the top positions of its rankings, so those join keys are skewed.
        return join_lookup(positions, self.shelves, _RANKING_KEY).withColumn(
            "score", F.expr("buyers * weight")
        )

    def _best_new(self, candidates: DataFrame, k: int) -> DataFrame:
        # Union purchases in with a null score, so one shuffle deduplicates candidates and excludes purchased products.
        scores = (
            candidates.select(*_RECOMMENDATION_KEY, "score")
            .unionByName(self.bought, allowMissingColumns=True)
            .groupBy(*_RECOMMENDATION_KEY)
            .agg(
                F.expr("max(score) AS score"),
                F.expr("every(score IS NOT NULL) AS is_new"),
            )
            .filter("is_new")
        )
        top_products = top_k_per_group(
            scores, k, ["account_id"], build_descending_order("score", PRODUCT_ID)
        )
        return top_products.select("account_id", "position", PRODUCT_ID)


def get_distinct_purchases(lines: DataFrame) -> DataFrame:
    """Return the distinct account-product pairs from lines with a positive quantity."""
    return (
        lines.filter("order_quantity > 0")
        .select(*_RECOMMENDATION_KEY)
        .dropna()
        .distinct()
    )


def train_recommender(purchases: DataFrame, products: DataFrame) -> Recommender:
    """Train on the output of `get_distinct_purchases`. Products that are not in the catalog are ignored."""
    categories = products.groupBy(PRODUCT_ID).agg(
        F.expr("concat_ws(':', 'category', min(category_name)) AS category")
    )
    purchases, metrics = materialize_with_metrics(
        join_lookup(purchases, categories, PRODUCT_ID), purchases=F.expr("count(*)")
    )
    group_purchases = purchases.selectExpr(
        *_RECOMMENDATION_KEY, f"explode(array(category, {_WHOLE_CATALOG})) AS shelf"
    )
    popularity = group_purchases.groupBy("shelf", PRODUCT_ID).agg(
        F.expr("count(*) AS buyers")
    )
    rankings = materialize(
        add_row_numbers(
            popularity, build_descending_order("buyers", PRODUCT_ID), ["shelf"]
        )
    )

    group_stats = rankings.groupBy("shelf").agg(
        F.expr("sum(buyers) AS sales"),
        F.expr("count(*) AS stocked"),
        F.expr("max(buyers) AS most_buyers"),
    )
    purchase_counts = group_purchases.groupBy("account_id", "shelf").agg(
        F.expr("count(*) AS owned")
    )
    weight = F.expr(
        f"{PRIOR_PURCHASES} + if(shelf = {_WHOLE_CATALOG}, 0, owned / sales * {metrics['purchases']})"
    )
    affinities = materialize(
        join_lookup(purchase_counts, group_stats, "shelf")
        .withColumn("weight", weight)
        .drop("sales")
    )
    return Recommender(purchases.select(*_RECOMMENDATION_KEY), rankings, affinities)


def count_hits(
    recommendations_by_method: dict[str, DataFrame], later_purchases: DataFrame
) -> DataFrame:
    """Return one row with a column per method, counting the recommendations that the account later purchased."""
    all_recommendations = reduce(
        DataFrame.union,
        (
            df.select(*_RECOMMENDATION_KEY, F.lit(method).alias("method"))
            for method, df in recommendations_by_method.items()
        ),
    )
    hits = all_recommendations.join(later_purchases, _RECOMMENDATION_KEY, "left_semi")
    return hits.agg(
        *(
            F.count_if(F.col("method") == method).alias(f"{method}_hits")
            for method in recommendations_by_method
        )
    )
