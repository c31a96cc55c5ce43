"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tallydock.operators.sketches import (
    find_frequent_products,
    estimate_line_total_quantiles,
)
from tallydock.queries import estimates
from tallydock.queries.shared_sql import LINE_PRODUCT_JOIN_SQL
from tallydock.schema import IMPORTED_TABLES, PRODUCTS
from tests.support import collect_sorted_rows, run_sql


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_column_profile(spark, any_dir):
    actual = collect_sorted_rows(estimates.approx_column_profile(spark, any_dir))
    assert [row[:2] for row in actual] == sorted(
        (t, c) for t, columns in IMPORTED_TABLES.items() for c in columns
    )
    for table, column, row_count, null_count, estimate in actual:
        sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        ((total_count, non_null_count, distinct_count),) = collect_sorted_rows(
            run_sql(any_dir, sql)
        )
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert close(estimate, distinct_count) and estimate <= non_null_count


def test_frequent_products(spark, any_dir):
    sql = "SELECT customer_product_id AS id, count(*) FROM transaction_line_item WHERE id IS NOT NULL GROUP BY id"
    exact_counts = dict(collect_sorted_rows(run_sql(any_dir, sql)))
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(estimates.approx_frequent_products(spark, any_dir))
    assert {
        product
        for product, line_count in exact_counts.items()
        if line_count >= 0.002 * total
    } <= {row[0] for row in actual}
    assert all(
        row == (row[0], exact_counts[row[0]], total) and row[1] >= 0.001 * total
        for row in actual
    )


def test_finds_product_at_frequency_threshold_among_rare_products(spark):
    lines_df = spark.range(100_000, numPartitions=7).selectExpr(
        "string(if(id % 500 = 0, -1, id)) AS customer_product_id"
    )
    ((product, estimate, total),) = collect_sorted_rows(
        find_frequent_products(lines_df)
    )
    assert (product, total) == ("-1", 100_000) and 200 <= estimate <= 300


def test_line_total_quantiles(spark, any_dir):
    sql = f"""
        WITH {LINE_PRODUCT_JOIN_SQL}
        SELECT category_name, list_sort(list(line_total)) FROM pairs WHERE line_total IS NOT NULL GROUP BY 1"""
    totals_by_category = dict(collect_sorted_rows(run_sql(any_dir, sql)))
    actual = collect_sorted_rows(estimates.approx_line_total_quantiles(spark, any_dir))
    assert [row[:2] for row in actual] == [
        (category, len(totals)) for category, totals in totals_by_category.items()
    ]
    for category, n, *values in actual:
        assert values == sorted(values)
        for quantile, value in zip((0.01, 0.5, 0.99), values, strict=True):
            lower_rank = bisect_left(totals_by_category[category], value)
            upper_rank = bisect_right(totals_by_category[category], value)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.002) * n + 1
                and upper_rank >= (quantile - 0.002) * n - 1
            )


def test_quantiles_weight_duplicate_products_without_join_fanout(spark, table):
    lines_df = spark.range(400_000).selectExpr(
        "if(id < 200000, 'once', 'often') AS customer_product_id",
        "cast(id AS decimal(18,2)) AS line_total",
    )
    products_df = table(PRODUCTS, [("once", None, "Home"), ("often", None, "Home")])
    products_df = products_df.select(
        "*", F.expr("explode(sequence(1, if(customer_product_id = 'often', 99999, 1)))")
    )
    ((_, line_count, median),) = collect_sorted_rows(
        estimate_line_total_quantiles(lines_df, products_df, {"p50": 0.5})
    )
    assert line_count == 20_000_000_000
    assert abs(median - 300_000) <= 400


def test_buyers_by_category(spark, any_dir):
    sql = f"""
        WITH {LINE_PRODUCT_JOIN_SQL}, buyers AS (
            SELECT DISTINCT category_name, strftime(ordered_at, '%Y-%m') AS month, account_id
            FROM pairs WHERE account_id IS NOT NULL AND ordered_at IS NOT NULL
        )
        SELECT DISTINCT category_name, month, count(*) OVER (PARTITION BY category_name, month),
               count(DISTINCT account_id) OVER (PARTITION BY category_name ORDER BY month)
        FROM buyers"""
    actual = collect_sorted_rows(estimates.approx_buyers_by_category(spark, any_dir))
    for row, exact_row in zip(
        actual, collect_sorted_rows(run_sql(any_dir, sql)), strict=True
    ):
        assert row[:2] == exact_row[:2]
        assert (
            min(row[2:]) >= 1
            and close(row[2], exact_row[2])
            and close(row[3], exact_row[3])
        )
