"""Inspect and repair rejected imports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.versions import classify_lines, find_invalid_lines
from tallydock.plans.ingest import ImportFailedError, audit_and_publish, import_file
from tallydock.schema import LINE_ID, LINE_ITEMS, PRODUCT_ID, SPLIT_COLUMN
from tallydock.session import create_report_df, run_concurrently
from tallydock.sources.landing import Landing, LandingFile
from tallydock.sources.warehouse import Run, Warehouse

log = logging.getLogger(__name__)

LINE_QUARANTINE = "quarantined_line_items"

_VIOLATION_SCHEMA = (
    "drop_date string, transaction_line_item_id string, customer_product_id string, line_total decimal(18,2), "
    "id_rows bigint"
)


def stage_line_items(warehouse: Warehouse, landing: Landing) -> list[Run]:
    """Stage only the line items of each drop, in one unpublished run per drop. Skips files that fail to import."""

    def stage_file(file: LandingFile) -> Run | None:
        run = warehouse.begin(f"inspect-{file.drop_date}")
        try:
            import_file(run, landing, file.name, LINE_ITEMS)
        except ImportFailedError as error:
            log.warning("%s", error)
            return None
        return run

    return [
        run
        for run in run_concurrently(
            warehouse.spark, stage_file, landing.drop_files(LINE_ITEMS)
        )
        if run
    ]


def find_audit_violations(warehouse: Warehouse, run_ids: Sequence[str]) -> DataFrame:
    """Return the staged line items that fail an audit. Each run must be for a different drop."""

    def read_line_items(run_id: str) -> DataFrame:
        run = warehouse.run(run_id)
        drop_date = F.lit(run.source_drop(LINE_ITEMS)).cast("string").alias("drop_date")
        return run.table_with_defaults(LINE_ITEMS).select(
            drop_date, LINE_ID, PRODUCT_ID, "line_total"
        )

    if not run_ids:
        return create_report_df(warehouse.spark, [], _VIOLATION_SCHEMA)
    return find_invalid_lines(
        reduce(DataFrame.union, map(read_line_items, run_ids)), "drop_date"
    )


def repair_and_publish(warehouse: Warehouse, run: Run) -> None:
    """Quarantine the run's line items that fail an audit, re-audit the remaining rows, and publish."""
    labels = run.tables[LINE_ITEMS].labels
    if not labels.get("repaired"):
        classified_df = classify_lines(run.table_with_defaults(LINE_ITEMS))
        flagged_df = classified_df.withColumn(
            SPLIT_COLUMN, F.expr("int(verdict != 'kept')")
        )
        labels_by_table = {
            LINE_ITEMS: labels
            | {"repaired": True, "header": classified_df.columns[:-1]},
            LINE_QUARANTINE: {},
        }
        run.store_split(
            labels_by_table,
            flagged_df,
            by=SPLIT_COLUMN,
            without={LINE_ITEMS: "verdict"},
        )
    audit_and_publish(warehouse, run)
