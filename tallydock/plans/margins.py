"""A product margin mart built from one SQL step and one Python step. Serves as an example for writing custom steps."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.money import TOTAL_TYPE
from tallydock.plans.steps import sql_step, step
from tallydock.schema import LINE_ITEMS, PRODUCT_ID, PRODUCTS

costed_sales = sql_step(
    "costed_sales",
    """
    SELECT customer_product_id, order_quantity, line_total, unit_cost
    FROM transaction_line_item JOIN product_data USING (customer_product_id)
    WHERE order_quantity IS NOT NULL AND line_total IS NOT NULL AND unit_cost IS NOT NULL
    """,
    inputs=[LINE_ITEMS, PRODUCTS],
)


@step
def product_margins(
    costed_sales: DataFrame, *, target_margin: Decimal | float
) -> DataFrame:
    """Compute revenue, cost and margin per product, flagging margins below `target_margin` times revenue."""
    margins_df = (
        costed_sales.groupBy(PRODUCT_ID)
        .agg(
            F.sum("line_total").cast(TOTAL_TYPE).alias("revenue"),
            F.expr("sum(order_quantity * unit_cost) AS cost"),
        )
        .withColumn("margin", F.expr("revenue - cost"))
    )
    return margins_df.withColumn(
        "below_target", F.col("margin") < F.col("revenue") * Decimal(str(target_margin))
    )


MARGIN_STEPS = (costed_sales, product_margins)
