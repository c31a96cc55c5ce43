"""Find products that are frequently ordered together, using an exact overlap join on each product's set of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallydock.operators.ranking import top_k_per_group
from tallydock.operators.skew import (
    HOT_KEY_THRESHOLD,
    join_lookup,
    repartition_for_fanout,
    get_target_parallelism,
)
from tallydock.schema import PRODUCT_ID
from tallydock.session import materialize, materialize_with_metrics

LARGE_ORDER_THRESHOLD = 64
# Maximum number of order subsets per product, and the approximate cost of one subset in co-occurrence rows.
_MAX_SUBSETS = 5000
_SUBSET_COST = 4
_COOCCURRENCE_COLUMNS = ("product", "unseen", "other", "other_unseen")
_PAIR_COLUMNS = ("product_a", "product_b", "together", "orders_a", "orders_b")


def find_frequent_pairs(
    lines: DataFrame, min_orders: int = 3, large_order: int = LARGE_ORDER_THRESHOLD
) -> DataFrame:
    """Return every product pair that shares at least `min_orders` orders, with its lift.

    Generating all pairs in an order is quadratic in its size. This is avoided by a prefix filter (Chaudhuri et al.,
    2006) and a size-aware overlap join (Deng et al., 2018):

    1. Prune products in fewer than `min_orders` orders, since they cannot be part of a qualifying pair.
    2. For each product, hold out its `min_orders - 1` largest orders of over `large_order` products. A qualifying pair
       still co-occurs in an order that is held out for neither product. The very largest orders yield no candidates.
    3. Flag products in few but large orders as *rare*. Rare products are joined to each other only on subsets of
       `min_orders` of their orders, so every such candidate qualifies.
    4. Count the remaining co-occurrences pairwise, then look up and add the held-out orders.

    Smaller orders yield a bounded number of candidates per line. No order or product is capped or sampled.
    """
    purchases = lines.filter(
        f"transaction_id IS NOT NULL AND {PRODUCT_ID} IS NOT NULL AND order_quantity > 0"
    )
    items = materialize(
        purchases.selectExpr(
            "transaction_id AS basket", f"{PRODUCT_ID} AS product"
        ).distinct()
    )
    large_order_sizes, total_orders, total_items = _find_large_orders(
        items, large_order
    )
    sized_items = join_lookup(items, large_order_sizes, "basket", "left")
    order_counts = materialize(_count_product_orders(sized_items))
    # Materialize these separately so that Spark knows whether they are small enough to broadcast.
    large_items = materialize(order_counts.filter("size IS NOT NULL").drop("orders"))
    products, metrics = materialize_with_metrics(
        _find_frequent_products(order_counts, large_items, min_orders),
        rare=F.max("rare"),
        hot=F.expr(
            f"collect_set(if(orders >= {HOT_KEY_THRESHOLD * total_items}, xxhash64(product), NULL))"
        ),
    )

    def apply_prefix_filter(df: DataFrame) -> DataFrame:
        return (
            join_lookup(df, products, "product", hot_hashes=metrics["hot"])
            .filter("NOT array_contains(held.basket, basket)")
            .selectExpr(*df.columns, "size(held) AS unseen", "rare")
        )

    small_order_pairs = _generate_pairs(
        apply_prefix_filter(sized_items.filter("size IS NULL").drop("size"))
    )
    large_order_pairs = _generate_pairs_in_blocks(
        materialize(apply_prefix_filter(large_items)), large_order
    )
    candidates = _count_meetings(small_order_pairs.union(large_order_pairs)).filter(
        f"together + unseen >= {min_orders}"
    )
    for side in "ab":
        product_stats = products.drop("rare").toDF(
            f"product_{side}", f"orders_{side}", f"held_{side}"
        )
        candidates = join_lookup(
            candidates, product_stats, f"product_{side}", hot_hashes=metrics["hot"]
        )
    pairs = _add_held_orders(candidates, large_items, min_orders - 1).select(
        *_PAIR_COLUMNS
    )
    if metrics["rare"]:
        rare_items = join_lookup(
            items,
            products.filter("rare").select("product"),
            "product",
            hot_hashes=metrics["hot"],
        )
        pairs = pairs.union(_pairs_by_subsets(rare_items, min_orders, large_order))
    return (
        pairs.filter(f"together >= {min_orders}")
        .withColumnRenamed("together", "orders_together")
        .withColumn(
            "lift",
            F.expr(
                f"orders_together * {total_orders}D / (double(orders_a) * orders_b)"
            ),
        )
    )


def _find_large_orders(
    items: DataFrame, large_order: int
) -> tuple[DataFrame, int, int]:
    """Return the `size` of each large order, the total order count and the total item count."""
    observation = Observation()
    sizes = items.groupBy("basket").agg(F.expr("count(*) AS size"))
    sizes = sizes.observe(
        observation,
        F.expr("count(*) AS orders"),
        F.expr("coalesce(sum(size), 0) AS items"),
    )
    return (
        materialize(sizes.filter(f"size > {large_order}")),
        observation.get["orders"],
        observation.get["items"],
    )


def _count_product_orders(sized_items: DataFrame) -> DataFrame:
    """Count `orders` per `product`: one row per large order, and one with null `basket` and `size` for the rest."""
    large_basket = F.expr("if(size IS NULL, NULL, basket) AS basket")
    return sized_items.groupBy(large_basket, "product", "size").agg(
        F.expr("count(*) AS orders")
    )


def _find_frequent_products(
    order_counts: DataFrame, large_items: DataFrame, min_orders: int
) -> DataFrame:
    """Return products in at least `min_orders` orders, with their held-out orders (smallest first) and `rare` flag."""
    largest_orders = top_k_per_group(
        large_items, min_orders - 1, ["product"], [F.desc("size"), F.desc("basket")]
    )
    held_out = largest_orders.groupBy("product").agg(
        F.expr("sort_array(collect_list(struct(size, basket))) AS held")
    )
    totals = order_counts.groupBy("product").agg(
        F.expr("sum(orders) AS orders"), F.expr("sum(size) AS company")
    )
    subset_count = " * ".join(f"(orders - {i}) / {i + 1}" for i in range(min_orders))
    cooccurrence_count = (
        "coalesce(company, 0) - aggregate(held.size, 0L, (total, size) -> total + size)"
    )
    return (
        totals.filter(f"orders >= {min_orders}")
        .join(held_out, "product", "left")
        .withColumn("held", F.expr("coalesce(held, array())"))
        .withColumn(
            "rare",
            F.expr(
                f"{subset_count} <= least({_MAX_SUBSETS}, ({cooccurrence_count}) / {_SUBSET_COST})"
            ),
        )
        .drop("company")
    )


def _generate_pairs(items: DataFrame) -> DataFrame:
    """Self-join small baskets into product pairs, excluding pairs where both products are `rare`.

    Both sides of the join share a plan, so Spark computes it once.
    """
    # The join fans out, so set an explicit partition count to stop Spark from coalescing partitions.
    right = items.repartition(
        int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")), "basket"
    )
    left = right.selectExpr(
        "basket", "product AS other", "unseen AS other_unseen", "rare AS other_rare"
    )
    return (
        left.join(right.hint("merge"), "basket")
        .filter("other < product AND NOT (rare AND other_rare)")
        .select(*_COOCCURRENCE_COLUMNS)
    )


def _generate_pairs_in_blocks(items: DataFrame, large_order: int) -> DataFrame:
    """Generate product pairs for baskets of any `size`, excluding pairs where both products are `rare`.

    Large baskets are split into blocks to distribute them across tasks.
    """
    n_blocks = f"greatest(least(size div {large_order}, {get_target_parallelism(items.sparkSession)}), 1)"
    left = items.filter("NOT rare").selectExpr(
        "basket",
        f"pmod(hash(product), {n_blocks}) AS block",
        "product AS other",
        "unseen AS other_unseen",
    )
    right = items.selectExpr(
        "basket",
        f"explode(sequence(0, {n_blocks} - 1)) AS block",
        "product",
        "unseen",
        "rare",
    )
    return (
        repartition_for_fanout(left, "basket", "block")
        .join(
            repartition_for_fanout(right, "basket", "block").hint("merge"),
            ["basket", "block"],
        )
        .filter("other < product OR rare")
        .select(*_COOCCURRENCE_COLUMNS)
    )


def _count_meetings(meetings: DataFrame) -> DataFrame:
    """Count co-occurrences per product pair, with `unseen` as an upper bound on their uncounted shared orders.

    The uncounted orders are large and are all held out for one of the two products. If the other product has fewer
    held-out orders, it appears in only that many large orders.
    """
    pair_key = F.expr("least(other, product) AS product_a"), F.expr(
        "greatest(other, product) AS product_b"
    )
    max_unseen = F.expr("max(least(unseen, other_unseen)) AS unseen")
    return meetings.groupBy(*pair_key).agg(F.expr("count(*) AS together"), max_unseen)


def _pairs_by_subsets(items: DataFrame, min_orders: int, large_order: int) -> DataFrame:
    """Find pairs that share a subset of `min_orders` orders, deduplicating subsets that have the same products."""
    orders = materialize(
        items.groupBy("product").agg(
            F.expr("sort_array(collect_list(basket)) AS baskets")
        )
    )
    subsets = repartition_for_fanout(orders).selectExpr(
        "product", "baskets AS rest", "0L AS basket"
    )
    for _ in range(min_orders):
        subsets = subsets.selectExpr(
            "*", "posexplode(rest) AS (place, next)"
        ).selectExpr(
            "product",
            "slice(rest, place + 2, size(rest)) AS rest",
            "xxhash64(basket, next) AS basket",
        )
    digest = (
        F.expr(f"bit_xor(xxhash64({salt}, product)) AS half_{salt}") for salt in (1, 2)
    )
    shared_subsets = (
        subsets.groupBy("basket")
        .agg(F.expr("count(*) AS size"), *digest)
        .filter("size > 1")
        .groupBy("size", "half_1", "half_2")
        .agg(F.expr("min(basket) AS basket"))
    )
    members = join_lookup(subsets.drop("rest"), materialize(shared_subsets), "basket")
    subset_items = materialize(
        members.selectExpr("basket", "product", "0 AS unseen", "false AS rare", "size")
    )
    return (
        _count_meetings(_generate_pairs_in_blocks(subset_items, large_order))
        .join(orders.toDF("product_a", "a"), "product_a")
        .join(orders.toDF("product_b", "b"), "product_b")
        .selectExpr(
            "product_a",
            "product_b",
            "size(array_intersect(a, b))",
            "size(a)",
            "size(b)",
        )
    )


def _add_held_orders(
    candidates: DataFrame, large_items: DataFrame, most_held: int
) -> DataFrame:
    """Add shared held-out orders to each candidate pair's co-occurrence count.

    A product's held-out orders are all of its orders from some size cutoff up. Every uncounted shared order is
    therefore held out for the product with the lower cutoff, so only those need to be checked for the other product.
    """
    a_cutoff_lower = "coalesce(get(held_a, 0) <= get(held_b, 0), size(held_b) = 0)"
    pair_counts = candidates.selectExpr(
        "*",
        f"if({a_cutoff_lower}, held_a, held_b) AS held",
        f"if({a_cutoff_lower}, product_b, product_a) AS product",
    )
    for index in range(most_held):
        pair_counts = (
            pair_counts.withColumn("basket", F.expr(f"get(held, {index}).basket"))
            .join(large_items, ["basket", "product"], "left")
            .withColumn("together", F.expr("together + int(size IS NOT NULL)"))
            .drop("basket", "size")
        )
    return pair_counts
