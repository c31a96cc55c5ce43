"""User-defined steps: functions or SQL queries that build one stored table from named inputs and parameters."""

from __future__ import annotations

import hashlib
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.plans.outcomes import ProgressCallback, RunFailed
from tallydock.sources.warehouse import Run, TableSet

log = logging.getLogger(__name__)


class StepFailed(RunFailed):
    """A step raised an exception, available as `__cause__`."""


@dataclass(frozen=True)
class Step:
    """A step that builds the table `name`. `build` receives only the declared input tables and parameters.

    `figures` are metrics, defined as SQL aggregates over the result and recorded in the table's labels.
    """

    name: str
    inputs: tuple[str, ...]
    parameters: tuple[str, ...]
    build: Callable[[TableSet, dict[str, object]], DataFrame]
    figures: Mapping[str, str] = field(default_factory=dict)


def step(
    function: Callable[..., DataFrame],
    name: str | None = None,
    inputs: Sequence[str] | None = None,
) -> Step:
    """Create a step from a function. Can be used as a decorator.

    `name` defaults to the function's name and `inputs` to the names of its positional arguments.
    Keyword-only arguments become step parameters.
    """
    arguments = inspect.signature(function).parameters.values()
    parameters = tuple(
        argument.name
        for argument in arguments
        if argument.kind is argument.KEYWORD_ONLY
    )
    if inputs is None:
        inputs = [
            argument.name for argument in arguments if argument.name not in parameters
        ]

    def build(tables: TableSet, param_values: dict[str, object]) -> DataFrame:
        return function(*map(tables.table_with_defaults, inputs), **param_values)

    return Step(name or function.__name__, tuple(inputs), parameters, build)


def sql_step(
    name: str, query: str, inputs: Sequence[str], parameters: Sequence[str] = ()
) -> Step:
    """Create a step from a SQL query that references `inputs` by unqualified name and `parameters` as `:name`."""
    return Step(
        name,
        tuple(inputs),
        tuple(parameters),
        lambda tables, param_values: tables.sql(query, param_values),
    )


def run_steps(
    run: Run,
    steps: Sequence[Step],
    parameters: Mapping[str, object] | None = None,
    progress: ProgressCallback | None = None,
) -> None:
    """Store each step's table in the run in dependency order. Steps read stored tables, so none is computed twice.

    Tables the run has already built from the same inputs and parameters are skipped, so an interrupted run resumes
    where it stopped. Each table is labelled with the latest `drop_date` among its inputs.
    """
    steps_by_name = {table_step.name: table_step for table_step in steps}
    if len(steps_by_name) < len(steps):
        raise ValueError("two steps build the same table")
    dependencies = {
        table_step.name: [
            name
            for name in table_step.inputs
            if name in steps_by_name and name != table_step.name
        ]
        for table_step in steps
    }
    for name in TopologicalSorter(dependencies).static_order():
        if _build_if_stale(run, steps_by_name[name], parameters or {}):
            log.info("run %s: built %s", run.id, name)
            if progress:
                progress(name)


def _build_if_stale(
    run: Run, table_step: Step, parameters: Mapping[str, object]
) -> bool:
    """Build and store the step's table unless it is up to date. Return True if it was built."""
    inputs = {
        name: run.tables[name] for name in table_step.inputs if name in run.tables
    }
    param_values = {
        name: parameters[name] for name in table_step.parameters if name in parameters
    }
    # Only a digest is recorded, since a parameter may be a secret.
    input_paths = [
        table.path for name, table in inputs.items() if name != table_step.name
    ]
    fingerprint = hashlib.sha256(repr((input_paths, param_values)).encode()).hexdigest()
    if (
        table_step.name in run.stored
        and run.stored[table_step.name].labels.get("built_from") == fingerprint
    ):
        return False
    drop_date = max(filter(None, map(run.source_drop, inputs)), default=None)
    try:
        result_df = table_step.build(
            TableSet(run.spark, inputs, run.namespace), param_values
        )
        metrics = {
            name: F.expr(metric_sql) for name, metric_sql in table_step.figures.items()
        }
        run.store(
            table_step.name,
            result_df,
            labels={"built_from": fingerprint, "drop_date": drop_date},
            figures=metrics,
        )
    except Exception as error:
        raise StepFailed(run.id, f"step {table_step.name} failed") from error
    return True
