"""Initial import of a feed with no declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tallydock.functions.file_names import parse_file_name
from tallydock.operators.csv_records import (
    malformed,
    parse_csv_records,
    select_well_formed,
)
from tallydock.operators.landing_checks import infer_lossless_types
from tallydock.plans.archive import QUARANTINE
from tallydock.session import run_concurrently
from tallydock.sources.landing import Landing
from tallydock.sources.warehouse import Run


def import_feed(
    run: Run, landing: Landing, overrides: Mapping[str, Mapping[str, str]] | None = None
) -> list[str]:
    """Stage each table's last file with inferred lossless types, and return the staged table names.

    `overrides` declares column types per table. Records that are malformed or don't match a declared type are
    quarantined. Zero-byte files and files whose names don't map to a table are skipped.
    """
    files = {
        match[1]: f
        for f in landing.files.values()
        if f.header and (match := parse_file_name(f.name, landing.prefix))
    }
    inferred_types = infer_lossless_types(landing, list(files.values()))
    parsed_dfs = {
        table: parse_csv_records(
            landing,
            [file],
            file.header,
            {**inferred_types[file.name], **(overrides or {}).get(table, {})},
        )
        for table, file in files.items()
    }

    def stage_table(table: str) -> None:
        labels = {"file_name": files[table].name, "header": list(files[table].header)}
        run.store(table, select_well_formed(parsed_dfs[table]), labels=labels)

    run_concurrently(run.spark, stage_table, files)
    if files:
        run.store(
            QUARANTINE, reduce(DataFrame.union, map(malformed, parsed_dfs.values()))
        )
    return list(files)
