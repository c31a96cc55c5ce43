"""Approximate aggregations using bounded-size sketches. Tasks shuffle the sketches instead of the raw values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.calendar import format_month, utc_month
from tallydock.functions.sql_text import identifier, literal
from tallydock.operators.marts import count_rows_by_key
from tallydock.operators.skew import join_lookup
from tallydock.schema import PRODUCT_ID
from tallydock.session import create_report_df

# 2**14 HyperLogLog buckets: 16 KB per sketch at most, with a standard error of 0.8%.
HLL_BITS = 14
# A KLL sketch of this size has a rank error of about 0.03%; querying it at this many points adds at most 0.05%.
KLL_SIZE = 8192
QUANTILE_POINTS = 1000
# Sketches are large, so a two-level tree aggregation avoids merging every task's sketch in a single task.
_MERGE_BRANCHES = 256


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per column, in one scan per table."""

    def build_partial_profile(name: str) -> DataFrame:
        columns = [
            (literal(column), identifier(column)) for column in tables[name].columns
        ]
        metrics_sql = ", ".join(
            f"{label}, count(*), count({value}), hll_sketch_agg(nvl2({value}, xxhash64({value}), NULL), {HLL_BITS})"
            for label, value in columns
        )
        stack_expr = F.expr(f"stack({len(columns)}, {metrics_sql})")
        return (
            tables[name]
            .groupBy(F.lit(name), _merge_branch_column())
            .agg(stack_expr)
            .drop("branch")
        )

    # An empty table produces no partial aggregates, so seed every column with a zero-count row.
    seed_df = create_report_df(
        next(iter(tables.values())).sparkSession,
        [
            (name, column, 0, 0, None)
            for name, table in tables.items()
            for column in table.columns
        ],
        "table_name string, column_name string, rows bigint, filled bigint, sketch binary",
    )
    return (
        reduce(DataFrame.union, map(build_partial_profile, tables), seed_df)
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(rows - filled) AS null_count"),
            F.expr(
                "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(filled)) AS approx_distinct"
            ),
        )
    )


def find_frequent_products(lines: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return product ids whose estimated share of the lines with a non-null id is at least about `min_support`.

    A single scan builds a frequent-items sketch of `10 / min_support` counters per task. Counts are overestimated by
    at most `min_support / 3` of the lines, and are exact if the distinct ids fit in the counters.
    """
    num_counters = ceil(10 / min_support)
    max_items = ceil(2 / min_support)
    return (
        lines.select(PRODUCT_ID)
        .dropna()
        .groupBy(_merge_branch_column())
        .agg(
            F.expr(f"approx_top_k_accumulate({PRODUCT_ID}, {num_counters}) AS sketch"),
            F.expr("count(*) AS lines"),
        )
        # Group by a constant so tasks with no sketch emit no row. Spark cannot combine an empty set of sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(lines) AS total_lines"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items})) AS ({PRODUCT_ID}, approx_lines)",
            "total_lines",
        )
        # The cutoff is slightly below `min_support` so rounding cannot exclude an id exactly at the threshold.
        .filter(f"approx_lines >= total_lines * {min_support * 0.99}")
    )


def build_buyer_sketches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build `buyers`, a mergeable HyperLogLog sketch of buyer account ids, per category and UTC month."""
    categories_df = products.select(PRODUCT_ID, "category_name").distinct()
    purchases_df = lines.select(PRODUCT_ID, "account_id", "ordered_at").dropna()
    return (
        join_lookup(purchases_df, categories_df, PRODUCT_ID)
        .groupBy("category_name", utc_month("ordered_at").alias("month"))
        .agg(F.expr(f"hll_sketch_agg(account_id, {HLL_BITS}) AS buyers"))
        .select("category_name", format_month("month").alias("order_month"), "buyers")
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per category using only the output of `build_buyer_sketches`."""
    to_date = "hll_union_agg(buyers) OVER (PARTITION BY category_name ORDER BY order_month ROWS UNBOUNDED PRECEDING)"
    return sketches.selectExpr(
        "category_name",
        "order_month",
        "hll_sketch_estimate(buyers) AS month_buyers",
        f"hll_sketch_estimate({to_date}) AS buyers_to_date",
    )


def estimate_line_total_quantiles(
    lines: DataFrame, products: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact `line_count` and an estimate of each named `line_total` quantile per category.

    Each line is weighted by its product's catalog row count rather than replicated. Lines of equal weight share a
    sketch, and a category's sketches are combined as evenly spaced, weighted quantile points. Totals are sketched as
    integer cents, so each estimate is a value present in the data.
    """
    ranks = ", ".join(
        f"{(point + 0.5) / QUANTILE_POINTS}D" for point in range(QUANTILE_POINTS)
    )
    quantiles_expr = f"kll_sketch_get_quantile_bigint(sketch, array({ranks}))"
    totals_df = lines.select(PRODUCT_ID, "line_total").dropna()
    points_df = (
        join_lookup(
            totals_df,
            count_rows_by_key(products, PRODUCT_ID, "category_name"),
            PRODUCT_ID,
        )
        .groupBy("category_name", "copies", _merge_branch_column())
        .agg(
            F.expr(
                f"kll_sketch_agg_bigint(bigint(line_total * 100), {KLL_SIZE}) AS sketch"
            ),
            F.expr("sum(copies) AS weight"),
        )
        .groupBy("category_name", "copies")
        .agg(
            F.expr(f"kll_merge_agg_bigint(sketch, {KLL_SIZE}) AS sketch"),
            F.expr("sum(weight) AS weight"),
        )
        .selectExpr("category_name", "weight", f"explode({quantiles_expr}) AS cents")
        .selectExpr(
            "*",
            "sum(double(weight)) OVER (PARTITION BY category_name ORDER BY cents) AS up_to",
            "sum(double(weight)) OVER (PARTITION BY category_name) AS in_all",
        )
    )
    estimates = [
        F.expr(
            f"cast(min(if(up_to >= {rank} * in_all, cents, NULL)) * 0.01 AS decimal(18,2))"
        ).alias(name)
        for name, rank in quantiles.items()
    ]
    line_count = F.expr(
        f"sum(cast(weight AS decimal(19,0))) div {QUANTILE_POINTS} AS line_count"
    )
    return points_df.groupBy("category_name").agg(line_count, *estimates)


def _merge_branch_column() -> Column:
    return (F.spark_partition_id() % _MERGE_BRANCHES).alias("branch")
