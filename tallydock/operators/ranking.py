"""Sort orders, top-k selection and row numbering that avoid moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.session import materialize


def build_descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return sort expressions for `measure` descending, then `tie_breakers` ascending, all with nulls last."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)]


def top_k(df: DataFrame, k: int, measure: str, *tie_breakers: str) -> DataFrame:
    """Return the `k` rows with the highest `measure`. Each task keeps a local top `k`, avoiding a full sort."""
    return df.orderBy(*build_descending_order(measure, *tie_breakers)).limit(k)


def top_k_per_group(
    df: DataFrame, k: int, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `position`.

    Spark applies the limit both before and after the shuffle for `k` up to its `windowGroupLimitThreshold` of 1000,
    so even a heavily skewed group shuffles only `k` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {k}")


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
    running_sum_of: str | None = None,
) -> DataFrame:
    """Add each row's `position` in its group, and optionally the `running_sum` of a column, treating null as 0.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned evenly, numbered within
    each partition, and offset by the totals of the preceding partitions. `order_by` should leave no ties.
    """
    amount_expr = f"coalesce({running_sum_of}, 0)" if running_sum_of else "0"
    # Range boundaries are sampled, so materialize the partitions to keep them consistent across both reads.
    ranged_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "range_id", F.spark_partition_id()
        )
    )
    ranged_df = ranged_df.withColumn("stretch", F.struct(*group_by, "range_id"))
    preceding = (
        Window.partitionBy(*(f"stretch.{name}" for name in group_by))
        .orderBy("stretch.range_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranged_df.groupBy("stretch")
        .agg(F.expr("count(*) AS size"), F.expr(f"sum({amount_expr}) AS amount"))
        .select(
            "stretch",
            F.sum("size").over(preceding).alias("skipped"),
            F.sum("amount").over(preceding).alias("carried"),
        )
    )
    window = (
        Window.partitionBy("stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered_df = ranged_df.withColumns(
        {
            "local_position": F.row_number().over(window),
            "local_sum": F.expr(f"sum({amount_expr})").over(window),
        }
    )
    output_exprs = ["coalesce(skipped, 0) + local_position AS position"]
    if running_sum_of:
        output_exprs.append("coalesce(carried, 0) + local_sum AS running_sum")
    return numbered_df.join(offsets_df, "stretch").selectExpr(
        *df.columns, *output_exprs
    )
