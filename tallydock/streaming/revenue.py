"""Revenue marts maintained incrementally from a stream of line items."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallydock.functions.money import TOTAL_TYPE, sum_or_zero
from tallydock.operators.marts import (
    get_top_suppliers,
    count_rows_by_key,
    aggregate_sales_by_product,
)
from tallydock.operators.ranking import build_descending_order, top_k_per_group
from tallydock.operators.skew import join_lookup
from tallydock.schema import (
    PRODUCT_ID,
    PRODUCT_KEY,
    PRODUCT_MART_SCHEMA,
    SUPPLIER_MART_SCHEMA,
)
from tallydock.session import materialize, materialized
from tallydock.sources.paths import SharedPath
from tallydock.streaming.jobs import ResultTable, StreamJob, hash_bucket

_HOURLY_SCHEMA = f"hour_start timestamp, on_time_lines bigint, on_time_revenue {TOTAL_TYPE}, late_lines bigint, late_revenue {TOTAL_TYPE}"


def live_product_mart(
    lines_df: DataFrame, products_df: DataFrame, job_dir: SharedPath
) -> StreamJob:
    """Build a job that holds per-product totals in the state store and upserts changed ones into the product mart."""
    product_counts_df = materialize(count_rows_by_key(products_df, *PRODUCT_KEY))
    table = ResultTable(job_dir / "product_mart", PRODUCT_MART_SCHEMA)

    def process_batch(sales_df: DataFrame, batch_id: int) -> None:
        totals_df = sales_df.join(product_counts_df, PRODUCT_ID).selectExpr(
            *PRODUCT_KEY,
            "units * copies AS total_units_sold",
            f"cast(revenue * copies AS {TOTAL_TYPE}) AS total_revenue",
        )
        table.upsert(
            batch_id, totals_df.withColumn("part", hash_bucket(PRODUCT_ID)), PRODUCT_ID
        )

    return StreamJob(
        job_dir,
        _build_sales_stream_writer(lines_df, "update", process_batch),
        table.read,
    )


def live_supplier_ranking(
    lines_df: DataFrame,
    products_df: DataFrame,
    lookup_df: DataFrame,
    job_dir: SharedPath,
    k: int = 10,
) -> StreamJob:
    """Build a job that maintains the top `k` suppliers by revenue.

    Each batch reranks from all totals, since returns can move a supplier out of the top `k` and back in. The static
    tables are pre-aggregated once into the join multiplicity of each (product, supplier) pair.
    """
    joined_df = join_lookup(
        products_df.select(PRODUCT_ID, "sku"),
        count_rows_by_key(lookup_df, "sku", "supplier_name"),
        "sku",
    )
    weights_df = materialize(
        joined_df.groupBy(PRODUCT_ID, "supplier_name").agg(
            F.expr("sum(copies) AS copies")
        )
    )
    table = ResultTable(
        job_dir / "supplier_ranking", f"position int, {SUPPLIER_MART_SCHEMA}"
    )
    sort_order = build_descending_order("total_supplier_revenue", "supplier_name")

    def process_batch(sales_df: DataFrame, batch_id: int) -> None:
        by_supplier = sales_df.join(weights_df, PRODUCT_ID).groupBy("supplier_name")
        totals_df = by_supplier.agg(
            F.expr("sum(revenue * copies) AS total_supplier_revenue")
        )
        table.replace(
            batch_id,
            top_k_per_group(get_top_suppliers(totals_df, k), k, [], sort_order),
        )

    return StreamJob(
        job_dir,
        _build_sales_stream_writer(lines_df, "complete", process_batch),
        table.read,
    )


def live_hourly_revenue(
    lines_df: DataFrame,
    job_dir: SharedPath,
    late_threshold: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Build a job that maintains on-time and late line counts and revenue per UTC order hour.

    A line is late if it is received more than `late_threshold` after it was ordered. The state store holds only one
    row per hour, so no watermark is needed to close windows and late data is always counted.
    """
    delay_expr = "unix_micros(received_at) - unix_micros(ordered_at)"
    hourly_df = (
        lines_df.filter("ordered_at IS NOT NULL")
        .withColumn(
            "late",
            F.expr(
                f"coalesce({delay_expr} > {late_threshold // timedelta(microseconds=1)}, false)"
            ),
        )
        .groupBy(F.window("ordered_at", "1 hour"))
        .agg(
            F.expr("count_if(NOT late) AS on_time_lines"),
            sum_or_zero("line_total", TOTAL_TYPE, where="NOT late").alias(
                "on_time_revenue"
            ),
            F.expr("count_if(late) AS late_lines"),
            sum_or_zero("line_total", TOTAL_TYPE, where="late").alias("late_revenue"),
        )
        .withColumn("hour_start", F.expr("window.start"))
    )
    table = ResultTable(job_dir / "hourly_revenue", _HOURLY_SCHEMA)
    writer = hourly_df.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: table.replace(batch_id, df)
    )
    return StreamJob(job_dir, writer, table.read)


def _build_sales_stream_writer(
    lines_df: DataFrame, mode: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    def materialize_and_process(sales_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only when the batch is fully consumed, which a join with an empty table would skip.
        with materialized(sales_df) as materialized_df:
            process_batch(materialized_df, batch_id)

    return (
        aggregate_sales_by_product(lines_df)
        .writeStream.outputMode(mode)
        .foreachBatch(materialize_and_process)
    )
