"""Streaming jobs that process all available data in their source table and then stop.

When rerun with the same `folder`, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators.enrichment import Tagger
from tallydock.queries.shared_sql import BOTH_MARTS_SQL, LANDING_SQL, typed_rows_sql
from tallydock.schema import (
    LANDING_FILES,
    LANDING_RECORDS,
    LINE_ID,
    LINE_ITEMS,
    PRODUCT_ID,
    PRODUCTS,
    SUPPLIER_LOOKUP,
)
from tallydock.session import new_scratch_path, clone_session
from tallydock.sources.landing_capture import LandingCapture
from tallydock.sources.paths import SharedPath
from tallydock.sources.tables import read_table, read_tables, stream_table
from tallydock.streaming import arrivals, line_items, revenue
from tallydock.streaming.jobs import create_stateful_session


def stream_landing_import(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Import line-item CSV records as they arrive, quarantining malformed records."""
    listing = read_table(spark, data_dir, LANDING_FILES)
    records = stream_table(spark, data_dir, LANDING_RECORDS)
    staged = arrivals.build_import_stream(
        LandingCapture(listing, records), LINE_ITEMS, _state(spark, folder)
    ).catch_up()
    return staged.select(
        "drop_date", LINE_ID, PRODUCT_ID, "order_quantity", "line_total", "ordered_at"
    )


LANDED_LINE_ITEMS_SQL = f"""
WITH {LANDING_SQL}
SELECT drop_date, transaction_line_item_id, customer_product_id, order_quantity, line_total, ordered_at
FROM {typed_rows_sql(LINE_ITEMS)}"""


def stream_audit_gate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the not-null and uniqueness audits on incoming line items and report violations by received date."""
    return line_items.live_audit(
        _stream_line_items(spark, data_dir), _state(spark, folder)
    ).catch_up()


DAILY_AUDIT_SQL = """
SELECT received_date, count(*) AS line_rows, count(*) - count(line_total) AS null_totals,
       count(*) FILTER (transaction_line_item_id IS NULL OR nth > 1) AS surplus_ids,
       null_totals = 0 AND surplus_ids = 0 AS passed
FROM (
    SELECT *, timezone('UTC', received_at)::DATE AS received_date,
           row_number() OVER (PARTITION BY transaction_line_item_id ORDER BY received_at NULLS LAST) AS nth
    FROM transaction_line_item
)
GROUP BY received_date"""


def stream_latest_line_items(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Keep the latest version of each line item as duplicates and corrections arrive."""
    return line_items.live_latest_lines(
        _stream_line_items(spark, data_dir), _state(spark, folder)
    ).catch_up()


LATEST_LINE_ITEMS_SQL = """
SELECT DISTINCT ON (transaction_line_item_id)
       transaction_line_item_id, customer_product_id, order_quantity, line_total, received_at
FROM transaction_line_item WHERE transaction_line_item_id IS NOT NULL AND line_total IS NOT NULL
ORDER BY received_at DESC NULLS LAST, line_total DESC, order_quantity DESC NULLS LAST,
         customer_product_id DESC NULLS LAST"""


def stream_enrich_products(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Tag products as they arrive, instead of tagging the whole catalog on every run."""
    products = stream_table(spark, data_dir, PRODUCTS)
    return arrivals.build_enrichment_stream(
        products, tagger or Tagger.offline(), _state(spark, folder)
    ).catch_up()


def stream_top_selling_products(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the product mart as line items arrive."""
    lines = _stream_line_items(spark, data_dir)
    products = read_table(spark, data_dir, PRODUCTS)
    return revenue.live_product_mart(lines, products, _state(spark, folder)).catch_up()


def stream_top_selling_suppliers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the top ten suppliers by revenue as line items arrive."""
    lines = _stream_line_items(spark, data_dir)
    products, lookup = read_tables(spark, data_dir, PRODUCTS, SUPPLIER_LOOKUP)
    return revenue.live_supplier_ranking(
        lines, products, lookup, _state(spark, folder)
    ).catch_up()


SUPPLIER_POSITIONS_SQL = f"""
WITH {BOTH_MARTS_SQL}
SELECT (row_number() OVER (ORDER BY total_supplier_revenue DESC NULLS LAST, supplier_name))::INT AS position, *
FROM supplier_mart"""


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate revenue by order hour, reporting line items that arrive over 24 hours late separately."""
    # Each shuffle partition commits a state store after every micro-batch, and one row per hour needs few partitions.
    lines = stream_table(
        clone_session(spark, {"spark.sql.shuffle.partitions": "4"}),
        data_dir,
        LINE_ITEMS,
    )
    return revenue.live_hourly_revenue(lines, _state(spark, folder)).catch_up()


HOURLY_REVENUE_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ordered_at))) AS hour_start,
       count(*) FILTER (NOT late) AS on_time_lines,
       coalesce(sum(line_total) FILTER (NOT late), 0)::DECIMAL(28,2) AS on_time_revenue,
       count(*) FILTER (late) AS late_lines, coalesce(sum(line_total) FILTER (late), 0)::DECIMAL(28,2) AS late_revenue
FROM (SELECT *, coalesce(received_at > ordered_at + INTERVAL 24 HOURS, false) AS late FROM transaction_line_item)
WHERE ordered_at IS NOT NULL GROUP BY hour_start"""


def _stream_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(create_stateful_session(spark), data_dir, LINE_ITEMS)


def _state(spark: SparkSession, folder: str | None) -> SharedPath:
    return SharedPath(spark, folder) if folder else new_scratch_path(spark, "stream")
