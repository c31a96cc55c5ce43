"""Estimate order line totals as quantity times the product's typical price times the account's price level."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.skew import join_lookup
from tallydock.schema import PRODUCT_ID
from tallydock.session import materialize

# Prices are averaged in log space to dampen outliers. The logs are stored as fixed-point integers with this scale, so
# their sums are order-independent and training on the same lines always gives the same model.
_LOG_SCALE = 10_000
# Shrink each account's price level towards the typical price, as if it had this many extra lines at that price.
_PRIOR_LINES = 1


@dataclass(frozen=True)
class PriceModel:
    """Holds `log_price` per product, `log_level` per account, and the default log price for unknown products."""

    products: DataFrame
    accounts: DataFrame
    default_log_price: float

    def estimate(self, lines: DataFrame) -> DataFrame:
        """Add `estimated_total`, which has the same sign as the quantity."""
        log_price = (
            f"coalesce(log_price, {self.default_log_price}D) + coalesce(log_level, 0)"
        )
        total = F.expr(
            f"order_quantity * exp(({log_price}) / {_LOG_SCALE}) AS estimated_total"
        )
        priced_lines = join_lookup(lines, self.products, PRODUCT_ID, "left")
        return join_lookup(priced_lines, self.accounts, "account_id", "left").select(
            *lines.columns, total
        )


def train_price_model(lines: DataFrame, products: DataFrame) -> PriceModel:
    """Train on lines with a positive unit price. Products with no such lines use cost times the average markup."""
    priced_lines = lines.filter(
        "sign(line_total) * sign(order_quantity) > 0"
    ).selectExpr(
        PRODUCT_ID,
        "account_id",
        f"{_scaled_log('double(line_total) / order_quantity')} AS log_paid",
    )
    sale_prices = priced_lines.groupBy(PRODUCT_ID).agg(
        F.expr("sum(log_paid) div count(*) AS log_sold")
    )
    costs = (
        products.filter("unit_cost > 0")
        .groupBy(PRODUCT_ID)
        .agg(F.expr(f"sum({_scaled_log('unit_cost')}) div count(*) AS log_cost"))
    )
    product_stats = materialize(sale_prices.join(costs, PRODUCT_ID, "full"))
    global_means = product_stats.selectExpr(
        "coalesce(try_divide(sum(log_sold), count(log_sold)), 0D) AS price",
        "coalesce(try_divide(sum(log_sold - log_cost), count(log_sold - log_cost)), 0D) AS markup",
    ).first()
    prices = product_stats.selectExpr(
        PRODUCT_ID,
        f"coalesce(log_sold, log_cost + {int(global_means.markup)}) AS log_price",
    )
    account_levels = (
        join_lookup(priced_lines, prices, PRODUCT_ID)
        .groupBy("account_id")
        .agg(
            F.expr(
                f"sum(log_paid - log_price) / (count(*) + {_PRIOR_LINES}) AS log_level"
            )
        )
    )
    return PriceModel(prices, materialize(account_levels), global_means.price)


def evaluate_estimates(estimates: DataFrame) -> DataFrame:
    """Return one row with the median relative error for known line totals and the estimated revenue for null ones."""
    relative_error = "try_divide(abs(estimated_total - line_total), abs(line_total))"
    return estimates.selectExpr(
        f"count({relative_error}) AS held_out_lines",
        f"percentile_approx({relative_error}, 0.5) AS median_relative_error",
        "sum(if(line_total IS NULL, estimated_total, 0)) AS revenue_at_stake",
    )


def _scaled_log(price: str) -> str:
    return f"bigint(rint(ln({price}) * {_LOG_SCALE}))"
