"""History tables that accumulate across drops, unlike the published snapshots, which show only the latest.

Each change is staged and then published atomically, so an interrupted merge changes nothing and is safe to retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.csv_records import parse_csv_records, select_well_formed
from tallydock.operators.landing_checks import count_records
from tallydock.operators.skew import get_target_parallelism
from tallydock.operators.versions import (
    LINE_VERSION_COLUMNS,
    get_latest_records,
    build_version_history,
)
from tallydock.schema import LINE_ID, PRODUCT_ID, PRODUCTS, build_schema_ddl
from tallydock.sources.landing import Landing, LandingFile
from tallydock.sources.warehouse import Warehouse

LINE_HISTORY = "line_item_history"
PRODUCT_HISTORY = "product_version_history"

LINE_VALUE_COLUMNS = (
    LINE_ID,
    PRODUCT_ID,
    "order_quantity",
    "line_total",
    "received_at",
)
LINE_HISTORY_SCHEMA = build_schema_ddl(*LINE_VALUE_COLUMNS, "drop_date", "first_drop")
PRODUCT_VERSION_COLUMNS = (PRODUCT_ID, "product_name", "category_name", "unit_cost")


def upsert_line_items(
    warehouse: Warehouse,
    landing: Landing,
    file: LandingFile,
    num_buckets: int | None = None,
) -> DataFrame:
    """Upsert one drop's line items into the history by id, skipping malformed records, null ids and null totals.

    The latest drop date takes precedence regardless of merge order, so files can arrive out of order or be replayed.
    The history is bucketed and sorted by id, so only the incoming file is shuffled. Pass `num_buckets` to rebucket the
    history as it grows.
    """
    run = warehouse.begin("merge")
    existing_table = run.tables.get(LINE_HISTORY)
    num_buckets = num_buckets or (
        existing_table.buckets["count"]
        if existing_table and existing_table.buckets
        else get_target_parallelism(run.spark)
    )
    incoming_df = select_well_formed(
        parse_csv_records(landing, [file], LINE_VALUE_COLUMNS), "drop_date"
    ).dropna(subset=[LINE_ID, "line_total"])
    version_columns = ["drop_date", *LINE_VERSION_COLUMNS]
    merged_df = (
        get_latest_records(incoming_df, LINE_ID, version_columns)
        .select(
            LINE_ID,
            F.struct(*version_columns).alias("version"),
            F.col("drop_date").alias("first_drop"),
        )
        .repartition(num_buckets, LINE_ID)
    )
    if existing_table:
        existing_df = (
            run.table(LINE_HISTORY)
            .select(LINE_ID, F.struct(*version_columns), "first_drop")
            .toDF(LINE_ID, "old", "since")
        )
        merged_df = merged_df.join(existing_df, LINE_ID, "full").selectExpr(
            LINE_ID,
            "greatest(version, old) AS version",
            "least(first_drop, since) AS first_drop",
        )
    flattened_df = merged_df.select(LINE_ID, "version.*", "first_drop").select(
        *LINE_VALUE_COLUMNS, "drop_date", "first_drop"
    )
    history_df = run.store_bucketed(LINE_HISTORY, flattened_df, LINE_ID, num_buckets)
    warehouse.publish(run)
    return history_df


def store_product_history(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Store the SCD Type 2 history of product name, category and cost. Skips zero-byte and malformed catalog files."""
    files = [file for file in landing.drop_files(PRODUCTS) if file.header]
    malformed_file_names = {
        row.file_name
        for row in count_records(landing, files).filter("malformed_count > 0").collect()
    }
    valid_files = [file for file in files if file.name not in malformed_file_names]
    snapshots_df = select_well_formed(
        parse_csv_records(landing, valid_files, PRODUCT_VERSION_COLUMNS), "drop_date"
    )
    history_df = build_version_history(
        snapshots_df.dropna(subset=PRODUCT_ID),
        PRODUCT_VERSION_COLUMNS,
        [file.drop_date for file in valid_files],
    )
    return warehouse.replace(PRODUCT_HISTORY, history_df)
