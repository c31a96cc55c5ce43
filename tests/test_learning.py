"""Tests that models are evaluated on held-out rows and that those rows do not leak into predictions."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tallydock.learning.phrase_rules import predict_tags
from tallydock.learning.recommendations import PRIOR_PURCHASES
from tallydock.learning.vocabulary import merge_tags
from tallydock.plans import training
from tallydock.queries import learned
from tallydock.queries.tagging import tag_vocabulary_merge
from tallydock.schema import CATEGORIES, LINE_ITEMS, PRODUCTS, TAG_LABELS
from tallydock.session import create_report_df
from tallydock.sources.tables import read_tables
from tests.support import (
    build_product_rows,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)

CUTOFF_TIME = datetime(2024, 11, 1, tzinfo=UTC)


def get_min_required_score(
    training_row_count: int, score_thresholds: dict[int, float]
) -> float:
    """Return the minimum acceptable model score, which increases with training set size."""
    return max(
        (
            min_score
            for min_rows, min_score in score_thresholds.items()
            if training_row_count >= min_rows
        ),
        default=0,
    )


def test_tag_predictions(spark, warehouse, any_dir):
    actual = collect_sorted_rows(
        learned.learned_product_tags(spark, any_dir, warehouse)
    )
    descriptions_sql = "SELECT description FROM tag_label UNION SELECT description FROM product_data EXCEPT SELECT NULL"
    assert [row[:1] for row in actual] == collect_sorted_rows(
        run_sql(any_dir, descriptions_sql)
    )

    sql = "SELECT * FROM tag_label WHERE description IS NOT NULL AND reviewed_tags IS NOT NULL"
    labels = [
        (label_id % 5 == 0, text, set(tags) - {None})
        for label_id, text, tags in collect_sorted_rows(run_sql(any_dir, sql))
    ]
    training_labels = [tags for held_out, _, tags in labels if not held_out]
    assert all(
        tags == sorted(set(tags) & set().union(*training_labels))
        for tags in map(list, {tuple(r[1]) for r in actual})
    )

    predicted_tags = dict(actual)
    if holdout_pairs := [
        (set(predicted_tags[text]), tags) for held_out, text, tags in labels if held_out
    ]:
        f1 = (
            2
            * sum(len(a & b) for a, b in holdout_pairs)
            / sum(len(a) + len(b) for a, b in holdout_pairs)
        )
        assert f1 >= get_min_required_score(
            len(training_labels), {200: 0.6, 2000: 0.85}
        )
        assert warehouse.table("predicted_tags_evaluation").first().f1 == pytest.approx(
            f1
        )


def test_persisted_tagger_uses_full_description_on_later_drop(spark, warehouse, table):
    learned.learned_product_tags(spark, sample_dir("sf0.1"), warehouse)
    new_products_df = table(
        PRODUCTS, build_product_rows("zzz " * 20_000 + "It FOLDS flat.")
    )
    assert predict_tags(
        new_products_df, warehouse.reopen().table(training.TAG_RULES)
    ).first().predicted_tags == ["Foldable"]


def test_category_predictions(spark, warehouse, any_dir):
    sql = """
        SELECT customer_product_id, sku, category_name, listed, listed AND sku % 5 != 0
        FROM product_data LEFT JOIN (SELECT DISTINCT category_name, true AS listed FROM product_category)
        USING (category_name) WHERE description IS NOT NULL"""
    products = collect_sorted_rows(run_sql(any_dir, sql))
    training_labels = [row[2] for row in products if row[4]]
    actual = collect_sorted_rows(
        learned.learned_product_category(spark, any_dir, warehouse)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in products if not row[4]]
    assert {row[3] for row in actual} <= set(training_labels)

    valid_categories = {row[2] for row in products if row[3]}
    if is_correct := [row[2] == row[3] for row in actual if row[2] in valid_categories]:
        assert mean(is_correct) >= get_min_required_score(
            len(training_labels), {500: 0.5, 5000: 0.75}
        )
        assert warehouse.table(
            "predicted_categories_evaluation"
        ).first().accuracy == pytest.approx(mean(is_correct))


def test_predicts_no_category_without_training_rows(warehouse, table):
    products_df = table(PRODUCTS, build_product_rows("lamp"))
    training_result = training.train_categoriser(
        warehouse, products_df, table(CATEGORIES, []), F.lit(False)
    )
    assert collect_sorted_rows(training_result.predictions) == [("P-0", 0, None, None)]


def test_line_total_estimates(spark, warehouse, any_dir):
    sql = """
        SELECT transaction_line_item_id, customer_product_id, order_quantity, line_total,
               line_total IS NULL OR coalesce(day(ordered_at) % 5 = 0, false)
        FROM transaction_line_item WHERE order_quantity != 0"""
    lines = collect_sorted_rows(run_sql(any_dir, sql))
    actual = collect_sorted_rows(
        learned.learned_line_total_fill(spark, any_dir, warehouse)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in lines if row[4]]
    assert all(
        math.isfinite(estimate) and estimate * quantity > 0
        for _, _, quantity, _, estimate in actual
    )
    if len(lines) - len(actual) >= 1000:
        median_error = median(
            abs(estimate / float(total) - 1) for *_, total, estimate in actual if total
        )
        reported_error = (
            warehouse.table("estimated_totals_evaluation").first().median_relative_error
        )
        assert median_error <= 0.2 and reported_error == pytest.approx(
            median_error, abs=0.002
        )


def test_prices_unsold_product_from_cost_and_unknown_product_from_global_prices(
    warehouse, table
):
    lines_df = table(
        LINE_ITEMS,
        [
            ("1", "sold", 2, "40.00"),
            ("2", "unsold", -3, None),
            ("3", "unknown", 1, None),
        ],
    )
    products_df = table(
        PRODUCTS, [("sold", *[None] * 5, "10"), ("unsold", *[None] * 5, "50")]
    )
    estimates_df = training.estimate_line_totals(
        warehouse, lines_df, products_df, F.lit(False)
    ).predictions
    assert [row[-1] for row in collect_sorted_rows(estimates_df)] == pytest.approx(
        [-300, 20], rel=0.001
    )


@pytest.mark.parametrize(
    ("train", "tables", "held_out", "answer", "wrong_answer"),
    [
        (
            training.train_tagger,
            (TAG_LABELS, PRODUCTS),
            "label_id % 5 = 0",
            "reviewed_tags",
            "array('Leaked')",
        ),
        (
            training.train_categoriser,
            (PRODUCTS, CATEGORIES),
            "sku % 5 = 0",
            "category_name",
            "'Garden'",
        ),
        (
            training.estimate_line_totals,
            (LINE_ITEMS, PRODUCTS),
            "day(ordered_at) % 5 = 0",
            "line_total",
            "7.00",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, warehouse, train, tables, held_out, answer, wrong_answer
):
    labelled_df, reference_df = read_tables(spark, sample_dir("sf0.01"), *tables)
    mislabelled_df = labelled_df.withColumn(
        answer, F.expr(f"if({held_out}, {wrong_answer}, {answer})")
    ).repartition(5)
    expected_df, actual_df = (
        train(warehouse, df, reference_df, F.expr(held_out)).predictions
        for df in (labelled_df, mislabelled_df)
    )
    assert collect_sorted_rows(expected_df.drop(answer)) == collect_sorted_rows(
        actual_df.drop(answer)
    )


@pytest.mark.parametrize("any_dir", ["sf0.01", "odd", "empty"], indirect=True)
def test_recommendations_match_brute_force_ranking_and_beat_popularity_baseline(
    spark, warehouse, any_dir
):
    sql = """
        SELECT account_id, customer_product_id, category, ordered_at FROM transaction_line_item
        JOIN (SELECT customer_product_id, min(category_name) AS category FROM product_data GROUP BY 1)
        USING (customer_product_id) WHERE account_id IS NOT NULL AND ordered_at IS NOT NULL AND order_quantity > 0"""
    training_purchases = defaultdict(set)
    holdout_purchases = set()
    categories = {}
    for account, product, category, ordered_at in collect_sorted_rows(
        run_sql(any_dir, sql)
    ):
        categories[product] = category
        if ordered_at < CUTOFF_TIME:
            training_purchases[account].add(product)
        else:
            holdout_purchases.add((account, product))
    buyer_counts = Counter(
        product for products in training_purchases.values() for product in products
    )
    category_counts = Counter(
        categories[product] for product in buyer_counts.elements()
    )

    def get_top_recommendations(use_affinity: bool) -> list[tuple]:
        recommendations = []
        for account, products in training_purchases.items():
            account_category_counts = Counter(
                categories[product] for product in products if use_affinity
            )
            weights = {
                name: PRIOR_PURCHASES
                + account_category_counts[name]
                / category_counts[name]
                * category_counts.total()
                for name in category_counts
            }
            ranked = sorted(
                (-n * weights[categories[p]], p)
                for p, n in buyer_counts.items()
                if p not in products
            )
            recommendations += [
                (account, position, product)
                for position, (_, product) in enumerate(ranked[:10], 1)
            ]
        return sort_rows(recommendations)

    assert collect_sorted_rows(
        learned.learned_product_recommendations(spark, any_dir, warehouse)
    ) == get_top_recommendations(True)
    hits = tuple(
        sum(
            (account, product) in holdout_purchases
            for account, _, product in get_top_recommendations(with_affinity)
        )
        for with_affinity in (True, False)
    )
    assert collect_sorted_rows(warehouse.table("recommendations_evaluation")) == [hits]
    assert len(training_purchases) < 300 or hits[0] > hits[1]


def test_merges_only_equivalent_tags(spark):
    long_tag = "suitable for use at very high and very low temperatures"
    clusters = [
        {"heavy duty": 30, "heavy-duty": 9, "heavyduty!": 1, "heavy  duty": 1},
        {"batteries": 5, "battery": 2},
        {"gift box": 4, "gift boxes": 3},
        {
            "caf\N{LATIN SMALL LETTER E WITH ACUTE}": 3,
            "cafe\N{COMBINING ACUTE ACCENT}": 2,
            "cafe": 1,
        },
        {"home & garden": 2, "home and garden": 1},
        {
            "waterproof": 40,
            "waterprof": 2,
            "watreproof": 1,
            "vaterproof": 1,
            "waterproofs": 3,
        },
        {long_tag: 9, long_tag.replace("high", "hgh"): 1},
        {"umbrella": 12, "brolly": 6},
        *(
            {tag: 3}
            for tag in ["glass", "glas", "1.5 mm", "15 mm", "c++", "c", "🔧", "?", "!"]
        ),
        *(
            {tag: count}
            for tag, count in {
                "washer": 30,
                "washed": 2,
                "printer": 50,
                "painter": 1,
            }.items()
        ),
    ]
    # Each cluster has its own product description. The last two tags share one but co-occur, so they must not merge.
    llm_responses = [
        (f"a product of kind {'x' * (cluster_index + 1)}", f'"{tag.upper()}"')
        for cluster_index, cluster in enumerate(
            [*clusters, {"cordless": 8}, {"wireless": 3}]
        )
        for tag in Counter(cluster).elements()
    ] + [("a steel ladder", "Steel\nLadder")] * 7
    clusters += [{"cordless": 8, "wireless": 3}, {"steel": 7}, {"ladder": 7}]
    synonyms_df = create_report_df(
        spark, [("wireless", "Cordless")], "tag string, synonym string"
    )
    merged_df = merge_tags(
        create_report_df(spark, llm_responses, "description string, llm_tags string"),
        synonyms_df,
    )
    assert collect_sorted_rows(merged_df) == sort_rows(
        (tag, next(iter(cluster)), n, len(cluster))
        for cluster in clusters
        for tag, n in cluster.items()
    )


def test_vocabulary_agrees_with_held_out_reviewed_pairs(spark, warehouse):
    canonical_tags = dict(
        collect_sorted_rows(
            tag_vocabulary_merge(spark, sample_dir("sf0.1"), warehouse).drop(
                "uses", "variants"
            )
        )
    )
    assert all(canonical_tags[target] == target for target in canonical_tags.values())
    reviews = collect_sorted_rows(
        run_sql(sample_dir("sf0.1"), "FROM tag_review WHERE same_meaning IS NOT NULL")
    )
    outcomes = [
        (canonical_tags[a] == canonical_tags[b], is_synonym)
        for _, a, b, is_synonym in reviews
        if {a, b} <= set(canonical_tags)
    ]
    precision = mean(is_synonym for is_merged, is_synonym in outcomes if is_merged)
    recall = mean(is_merged for is_merged, is_synonym in outcomes if is_synonym)
    assert len(outcomes) > 1000 and precision > 0.9 and recall > 0.8
    assert warehouse.table("tag_vocabulary_evaluation").first() == pytest.approx(
        (len(outcomes), precision, recall)
    )


def test_vocabulary_is_empty_without_llm_responses(spark, empty_dir):
    assert collect_sorted_rows(tag_vocabulary_merge(spark, empty_dir)) == []
