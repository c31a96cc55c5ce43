"""The end-to-end pipeline, from a drop of CSV files to published imports and insights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from tallydock.functions.file_names import DEFAULT_PREFIX
from tallydock.plans.ingest import ingest
from tallydock.plans.insights import build_tables
from tallydock.plans.outcomes import ProgressCallback
from tallydock.plans.steps import Step
from tallydock.sources.landing_folder import LandingFolder
from tallydock.sources.warehouse import Release, Warehouse, new_run_id


def run_flow(
    warehouse: Warehouse,
    landing_folder: str,
    file_names: Sequence[str],
    steps: Sequence[Step],
    *,
    prefix: str = DEFAULT_PREFIX,
    parameters: Mapping[str, object] | None = None,
    flow_id: str | None = None,
    progress: ProgressCallback | None = None,
    **ingest_options,
) -> Release:
    """Import, audit and publish the files into the warehouse's namespace; then build and publish the steps' tables.

    The two stages are separate runs, so the imports stay published if a step fails. Failures raise `RunFailed`.
    Failed model calls are not fatal: the release's `failed_rows` counts them, and `retry_failed_rows` retries them.

    Rerunning with the same `flow_id` resumes the flow: completed tables are kept, partially written tables are
    rebuilt, and published stages are skipped.
    """
    flow_id = flow_id or new_run_id("flow")
    import_id = f"{flow_id}-import"
    insights_id = f"{flow_id}-insights"
    if not warehouse.release_of(import_id):
        landing = LandingFolder(warehouse.spark, landing_folder, prefix)
        ingest(
            warehouse,
            landing,
            file_names,
            run_id=import_id,
            progress=progress,
            **ingest_options,
        )
    elif warehouse.catalog:
        # The previous attempt may have stopped after publishing a release but before refreshing its views.
        warehouse.refresh_catalog()
    if not warehouse.release_of(insights_id):
        build_tables(
            warehouse,
            steps,
            parameters=parameters,
            run_id=insights_id,
            progress=progress,
        )
    return warehouse.published()
