"""What the ready-made jobs share."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallydock.plans.ingest import Rejected
from tallydock.session import create_report_df, run_concurrently
from tallydock.sources.tables import table_path
from tallydock.sources.warehouse import Run, Warehouse

log = logging.getLogger(__name__)

# The drops that jobs on the landing zone use unless they are given others.
FIRST_DROP = "2025-01-15"
PREVIOUS_DROP = "2025-02-05"
CURRENT_DROP = "2025-02-12"
NEXT_DROP = "2025-02-19"


def stage_tables(warehouse: Warehouse, data_dir: str, *names: str) -> Run:
    """A new, unpublished run that holds these Parquet tables where they lie."""
    run = warehouse.begin("attach")
    run_concurrently(
        run.spark,
        lambda name: run.attach(name, table_path(run.spark, data_dir, name)),
        names,
    )
    return run


def empty_if_rejected(schema: str) -> Callable:
    """Make a job log it and return no rows, instead of raising, when its files fail the import or the audits."""

    def decorate(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def guarded(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except Rejected as rejection:
                log.error("%s stopped: %s", job.__name__, rejection)
                return create_report_df(spark, [], schema)

        return guarded

    return decorate
