"""Write-audit-publish ingestion: CSV files are staged and audited before they become visible to readers."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.file_names import parse_file_name
from tallydock.operators.audits import LINE_ITEM_CHECKS, Check, count_violations
from tallydock.operators.csv_records import malformed, parse_csv_records
from tallydock.operators.landing_checks import infer_lossless_types
from tallydock.plans.outcomes import ProgressCallback, RunFailed
from tallydock.schema import COLUMN_TYPES, LINE_ITEMS
from tallydock.session import PARALLEL_JOBS, create_report_df, run_concurrently
from tallydock.sources.landing import Landing, LandingFile
from tallydock.sources.warehouse import Release, Run, Warehouse

log = logging.getLogger(__name__)


class Rejected(RunFailed):
    """The input data is invalid, so retrying with the same files will not help."""


class ImportFailedError(Rejected):
    """A file is missing, zero-byte or malformed, or its name does not map to a table."""


class AuditFailedError(Rejected):
    """At least one check failed. `report` holds the results of all checks."""

    def __init__(self, run_id: str, report: AuditReport):
        failures = (
            f"{c.name} on {c.table}.{c.column} ({count})"
            for c, count in report.violations.items()
            if count
        )
        super().__init__(run_id, f"violations of {', '.join(failures)}")
        self.report = report


@dataclass(frozen=True)
class AuditReport:
    violations: dict[Check, int]
    row_counts: dict[str, int]

    @property
    def passed(self) -> bool:
        return not any(self.violations.values())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_report_df(
            spark,
            [
                (c.table, c.column, c.name, count, count == 0, self.passed)
                for c, count in self.violations.items()
            ],
            "table_name string, column_name string, check_name string, violations bigint, passed boolean, "
            "may_publish boolean",
        )


@dataclass(frozen=True)
class DropOutcome:
    """Result of ingesting one drop. `report` is None if the import failed; `release` is the release live afterwards."""

    drop_date: str
    run_id: str
    report: AuditReport | None
    release: Release

    @property
    def status(self) -> str:
        if self.report is None:
            return "import_failed"
        return "published" if self.report.passed else "audit_failed"


def import_file(
    run: Run,
    landing: Landing,
    file_name: str,
    table: str,
    types: Mapping[str, str] | None = COLUMN_TYPES,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stage one CSV file as a table in the run in a single pass, keeping every column in its header.

    Columns missing from `types` are read as strings. With `types=None`, lossless types are first inferred from the
    file. `overrides` take precedence in both cases. Any malformed record fails the import and leaves the run unchanged.
    """
    file = _require_importable_file(run, landing, file_name)
    malformed_metrics = Observation()

    def require_well_formed() -> None:
        if count := malformed_metrics.get["records"]:
            raise ImportFailedError(
                run.id,
                f"{file_name} has {count} malformed records, such as a {malformed_metrics.get['example']}",
            )

    try:
        types = (
            infer_lossless_types(landing, [file])[file.name] if types is None else types
        )
        parsed_df = parse_csv_records(
            landing, [file], file.header, {**types, **(overrides or {})}
        )
        sample_error = F.expr(
            "max(reason || coalesce(' in ' || column_name, '')) AS example"
        )
        observed_df = parsed_df.observe(
            malformed_metrics, F.expr("count(reason) AS records"), sample_error
        ).select("row.*")
        return run.store(
            table,
            observed_df,
            labels=_get_source_metadata(file),
            check=require_well_formed,
        )
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise ImportFailedError(
            run.id, error.getMessageParameters()["errorMessage"]
        ) from error


def import_tables(
    run: Run,
    landing: Landing,
    table_by_file: Mapping[str, str],
    *,
    types: Mapping[str, str] | None = COLUMN_TYPES,
    overrides: Mapping[str, Mapping[str, str]] | None = None,
    at_once: int = PARALLEL_JOBS,
    progress: ProgressCallback | None = None,
) -> None:
    """Import files concurrently. `table_by_file` maps file names to tables; `overrides` maps tables to column types.

    If several files target one table, all are validated but only the last is stored. A resumed run skips files it has
    already imported, unless they have since been redelivered.
    """
    files = [_require_importable_file(run, landing, name) for name in table_by_file]
    last_file_by_table = {table_by_file[file.name]: file for file in files}
    overrides = overrides or {}
    for file in files:
        declared_types = {
            **(types or {}),
            **overrides.get(table_by_file[file.name], {}),
        }
        if file not in last_file_by_table.values() and (
            bad_record := malformed(
                parse_csv_records(landing, [file], types=declared_types)
            ).first()
        ):
            raise ImportFailedError(
                run.id,
                f"{bad_record.file_name} has malformed records, such as a {bad_record.reason}",
            )

    def load_table(table: str) -> None:
        import_file(
            run,
            landing,
            last_file_by_table[table].name,
            table,
            types,
            overrides.get(table),
        )
        log.info(
            "run %s: imported %s as %s", run.id, last_file_by_table[table].name, table
        )
        if progress:
            progress(table)

    stored_labels = {table: stored.labels for table, stored in run.stored.items()}
    pending_tables = [
        table
        for table, file in last_file_by_table.items()
        if stored_labels.get(table) != _get_source_metadata(file)
    ]
    run_concurrently(run.spark, load_table, pending_tables, at_once)


def import_files(
    run: Run, landing: Landing, file_names: Sequence[str], **options
) -> None:
    """Call `import_tables` with table names derived from the file names."""
    parsed_names = {name: parse_file_name(name, landing.prefix) for name in file_names}
    if invalid_names := [name for name, parsed in parsed_names.items() if not parsed]:
        raise ImportFailedError(run.id, f"no table name in {', '.join(invalid_names)}")
    import_tables(
        run,
        landing,
        {name: table for name, (_, table) in parsed_names.items()},
        **options,
    )


def run_audits(run: Run, checks: Sequence[Check] = LINE_ITEM_CHECKS) -> AuditReport:
    """Run all checks against the run's tables, including inherited ones."""
    if not checks:
        return AuditReport({}, {})
    tables = {
        name: run.table_with_defaults(name)
        for name in {check.table for check in checks}
    }
    results = sorted(count_violations(tables, checks).collect())
    return AuditReport(
        {check: row.violations for check, row in zip(checks, results, strict=True)},
        {
            check.table: row.row_count
            for check, row in zip(checks, results, strict=True)
        },
    )


def enforce_audits(run: Run, checks: Sequence[Check] = LINE_ITEM_CHECKS) -> AuditReport:
    """Call `run_audits` and raise `AuditFailedError` if any check fails."""
    report = run_audits(run, checks)
    if not report.passed:
        raise AuditFailedError(run.id, report)
    return report


def audit_and_publish(
    warehouse: Warehouse, run: Run, checks: Sequence[Check] = LINE_ITEM_CHECKS
) -> AuditReport:
    """Publish the run if it passes every check; otherwise raise `AuditFailedError`."""
    report = enforce_audits(run, checks)
    warehouse.publish(run)
    return report


def ingest(
    warehouse: Warehouse,
    landing: Landing,
    file_names: Sequence[str],
    *,
    checks: Sequence[Check] = LINE_ITEM_CHECKS,
    run_id: str | None = None,
    **import_options,
) -> Run:
    """Import files into a run, audit it and publish it. Other published tables are left unchanged."""
    run = warehouse.begin("import", run_id)
    import_files(run, landing, file_names, **import_options)
    audit_and_publish(warehouse, run, checks)
    return run


def ingest_drops(
    warehouse: Warehouse,
    landing: Landing,
    checks: Sequence[Check] = LINE_ITEM_CHECKS,
    drop_dates: Sequence[str] | None = None,
) -> list[DropOutcome]:
    """Ingest `drop_dates`, defaulting to drops newer than any ever published so that a rollback is not undone.

    Drops are full snapshots, so they are staged and audited concurrently, and a rejected drop doesn't block later
    ones. Only publishing runs in date order.
    """

    def stage_and_audit(drop_date: str) -> tuple[str, Run, AuditReport | None]:
        run = warehouse.begin(f"drop-{drop_date}")
        try:
            import_files(run, landing, landing.drop_names(drop_date))
        except ImportFailedError as error:
            log.warning("%s", error)
            return drop_date, run, None
        return drop_date, run, run_audits(run, checks)

    release, outcomes = warehouse.published(), []
    if drop_dates is None:
        drop_dates = [
            date
            for date in landing.drop_dates()
            if date > release.newest_drops.get(LINE_ITEMS, "")
        ]
    for drop_date, run, report in run_concurrently(
        warehouse.spark, stage_and_audit, sorted(drop_dates)
    ):
        if report and report.passed:
            release = warehouse.publish(run, over=release)
        elif report:
            log.warning("%s", AuditFailedError(run.id, report))
        outcomes.append(DropOutcome(drop_date, run.id, report, release))
    return outcomes


def reload_table(
    warehouse: Warehouse, landing: Landing, file_name: str, table: str
) -> DataFrame:
    """Overwrite a published table's data and schema from a file, without auditing. A failed load changes nothing."""
    run = warehouse.begin("reload")
    stored_df = import_file(run, landing, file_name, table)
    warehouse.publish(run)
    return stored_df


def _get_source_metadata(file: LandingFile) -> dict[str, object]:
    landing_metadata = {"file_name": file.name, "landed_micros": file.landed_micros}
    return {
        **landing_metadata,
        "drop_date": file.drop_date,
        "header": list(file.header),
    }


def _require_importable_file(run: Run, landing: Landing, file_name: str) -> LandingFile:
    file = landing.file(file_name)
    if file is None:
        raise ImportFailedError(run.id, f"{file_name} is missing")
    if not file.header:
        raise ImportFailedError(run.id, f"{file_name} has zero bytes")
    if not file.header_line:
        raise ImportFailedError(run.id, f"{file_name} starts with no column names")
    return file
