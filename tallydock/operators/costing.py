"""Point-in-time sales margins and the quarter-over-quarter revenue bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.calendar import utc_date
from tallydock.functions.money import GRAND_TOTAL_TYPE, TOTAL_TYPE, sum_or_zero
from tallydock.operators.skew import join_lookup
from tallydock.schema import LINE_ID, PRODUCT_ID
from tallydock.session import materialize, materialize_with_metrics

SALE_COLUMNS = (LINE_ID, PRODUCT_ID, "ordered_at", "order_quantity", "line_total")
COST_COLUMNS = (PRODUCT_ID, "unit_cost")


def compute_point_in_time_margins(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute each line's margin from its product's latest cost with a `drop_date` on or before the UTC order date.

    If a date has several costs, the highest is used. Each product's costs are collected into an array with at most one
    entry per drop, so this as-of join is a lookup that neither fans out nor sorts the lines.
    """
    by_date = (
        costs.dropna(subset=COST_COLUMNS)
        .groupBy(PRODUCT_ID, "drop_date")
        .agg(F.max("unit_cost").alias("cost"))
    )
    cost_history = by_date.groupBy(PRODUCT_ID).agg(
        F.expr("collect_list(struct(drop_date, cost)) AS history")
    )
    return (
        join_lookup(lines, materialize(cost_history), PRODUCT_ID, "left")
        .withColumn("day", utc_date("ordered_at").cast("string"))
        .withColumn(
            "entry",
            F.expr("array_max(filter(history, entry -> entry.drop_date <= day))"),
        )
        .selectExpr(
            LINE_ID,
            PRODUCT_ID,
            "ordered_at",
            "entry.drop_date AS cost_date",
            "entry.cost AS unit_cost",
            "line_total - order_quantity * entry.cost AS margin",
        )
    )


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Decompose each product's quarter-over-quarter (UTC) revenue change into volume, price and assortment effects.

    The volume effect is the change in units at the previous average price, and the price effect is the remainder. When
    sales start or stop, the whole change is assortment. Returns are excluded. The effects sum exactly to the change.
    """
    order_date = utc_date("ordered_at")
    quarterly_sales = (
        lines.dropna(subset=[PRODUCT_ID, "ordered_at", "line_total"])
        .filter("order_quantity > 0")
        .groupBy(
            PRODUCT_ID,
            (F.year(order_date) * 4 + F.quarter(order_date) - 1).alias("sold_in"),
        )
        .agg(
            F.expr("sum(cast(order_quantity AS decimal(19,0))) AS units"),
            F.expr("sum(line_total) AS sales"),
        )
    )
    quarterly_sales, bounds = materialize_with_metrics(
        quarterly_sales, first=F.min("sold_in"), last=F.max("sold_in")
    )
    # Round half up by adding half a cent and subtracting the remainder first, so that the division itself is exact.
    numerator = (
        "(abs(previous_revenue * (units - previous_units)) + previous_units * 0.005)"
    )
    sign = "int(sign(previous_revenue) * sign(units - previous_units))"
    volume = f"cast(({numerator} - {numerator} % (previous_units * 0.01)) / previous_units AS {GRAND_TOTAL_TYPE}) * {sign}"
    return (
        quarterly_sales.selectExpr(
            "*", "explode(array(sold_in, sold_in + 1)) AS quarter"
        )
        .filter(
            (F.col("quarter") > bounds["first"]) & (F.col("quarter") <= bounds["last"])
        )
        .groupBy("quarter", PRODUCT_ID)
        .agg(
            sum_or_zero("sales", TOTAL_TYPE, where="sold_in < quarter").alias(
                "previous_revenue"
            ),
            sum_or_zero("sales", TOTAL_TYPE, where="sold_in = quarter").alias(
                "revenue"
            ),
            F.expr("max(if(sold_in < quarter, units, NULL)) AS previous_units"),
            F.expr("max(if(sold_in = quarter, units, NULL)) AS units"),
        )
        .selectExpr(
            "*",
            f"{volume} AS volume",
            f"cast(revenue - previous_revenue AS {GRAND_TOTAL_TYPE}) AS change",
        )
        .selectExpr(
            "format_string('%04d-Q%d', quarter div 4, quarter % 4 + 1) AS order_quarter",
            PRODUCT_ID,
            "previous_revenue",
            "revenue",
            "coalesce(volume, 0) AS volume_effect",
            "coalesce(change - volume, 0) AS price_effect",
            "if(volume IS NULL, change, 0) AS assortment_effect",
        )
    )
