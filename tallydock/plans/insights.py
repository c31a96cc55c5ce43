"""The insight layer: the enriched catalog and the two revenue marts."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from tallydock.operators.audits import LINE_ITEM_CHECKS, Check
from tallydock.operators.enrichment import FAILED_COUNT_EXPR, Tagger
from tallydock.operators.marts import product_mart, supplier_mart
from tallydock.plans.ingest import enforce_audits
from tallydock.plans.outcomes import ProgressCallback
from tallydock.plans.steps import Step, run_steps, step
from tallydock.schema import (
    ENRICHED_PRODUCTS,
    LINE_ITEMS,
    PRODUCT_MART,
    PRODUCTS,
    SUPPLIER_LOOKUP,
    SUPPLIER_MART,
)
from tallydock.sources.warehouse import Run, Warehouse

log = logging.getLogger(__name__)


def build_insight_steps(tagger: Tagger | None) -> list[Step]:
    """Return the standard steps. Without a tagger, enrichment is skipped and the marts read the unenriched catalog."""
    mart_steps = [
        step(
            product_mart,
            PRODUCT_MART,
            [LINE_ITEMS, ENRICHED_PRODUCTS if tagger else PRODUCTS],
        ),
        step(supplier_mart, SUPPLIER_MART, [PRODUCT_MART, SUPPLIER_LOOKUP]),
    ]
    if tagger is None:
        return mart_steps
    return [
        replace(
            step(tagger.enrich, ENRICHED_PRODUCTS, [PRODUCTS]),
            figures={"failed_rows": FAILED_COUNT_EXPR},
        ),
        *mart_steps,
    ]


def build_tables(
    warehouse: Warehouse,
    steps: Sequence[Step],
    *,
    parameters: Mapping[str, object] | None = None,
    publish: bool = True,
    run_id: str | None = None,
    checks: Sequence[Check] = LINE_ITEM_CHECKS,
    progress: ProgressCallback | None = None,
) -> Run:
    """Build the steps' tables in a run, then publish them atomically. If any step fails, nothing is published.

    Starts a new run on top of the published tables unless `run_id` identifies an existing one. Other tables staged by
    that run are never published here, and must pass `checks` before anything derived from them is published. With
    `publish=False` the output is only staged, as a preview.
    """
    run = warehouse.begin("insights", run_id)
    if publish:
        enforce_audits(run, [check for check in checks if check.table in run.stored])
    run_steps(run, steps, parameters, progress)
    if run.failed_rows:
        log.warning(
            "run %s: %d rows hold an error instead of tags", run.id, run.failed_rows
        )
    if publish:
        warehouse.publish(run, [table_step.name for table_step in steps])
    return run
