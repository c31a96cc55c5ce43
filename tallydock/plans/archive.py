"""The raw zone: every landing file archived as typed Parquet, whether or not it was ever published."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallydock.functions.sql_text import identifier, literal
from tallydock.operators.csv_records import malformed, parse_csv_records
from tallydock.schema import SPLIT_COLUMN
from tallydock.session import create_report_df, run_concurrently
from tallydock.sources.landing import Landing, LandingFile
from tallydock.sources.warehouse import Release, Run, TableSet, Warehouse

QUARANTINE = "quarantined_records"


def raw_table_name(file: LandingFile) -> str:
    """Return the file's raw table name, for example `raw_account_2025_01_15`."""
    return f"raw_{file.table}_{file.drop_date.replace('-', '_')}"


def stage_well_formed(
    run: Run, landing: Landing, files: Sequence[LandingFile]
) -> list[LandingFile]:
    """Stage each file's well-formed records as a separate table, and return the files with malformed records.

    Files with the same header share one job, so the number of jobs does not grow with the number of drops.
    """
    files_by_header = defaultdict(list)
    for file in files:
        if file.header:
            files_by_header[file.header].append(file)

    def stage_group(group: list[LandingFile]) -> list[LandingFile]:
        observation = Observation()
        file_names_sql = ", ".join(literal(file.name) for file in group)
        valid_df = (
            parse_csv_records(landing, group, group[0].header)
            .selectExpr(
                "*",
                f"array_position(array({file_names_sql}), file_name) - 1 AS {SPLIT_COLUMN}",
            )
            .observe(
                observation,
                F.expr(
                    f"collect_set(if(reason IS NULL, NULL, {SPLIT_COLUMN})) AS files"
                ),
            )
            .filter("reason IS NULL")
            .select("row.*", SPLIT_COLUMN)
        )
        labels = {
            raw_table_name(f): {
                "file_name": f.name,
                "drop_date": f.drop_date,
                "raw": f.table,
            }
            for f in group
        }
        run.store_split(labels, valid_df, by=SPLIT_COLUMN)
        return [group[index] for index in observation.get["files"]]

    return [
        file
        for malformed_files in run_concurrently(
            run.spark, stage_group, files_by_header.values()
        )
        for file in malformed_files
    ]


def import_with_quarantine(
    run: Run, landing: Landing, files: Sequence[LandingFile]
) -> DataFrame:
    """Stage the files, quarantining malformed records instead of failing, and return the quarantine table."""
    malformed_files = stage_well_formed(run, landing, files)
    return run.store(QUARANTINE, malformed(parse_csv_records(landing, malformed_files)))


def archive_files(
    warehouse: Warehouse, landing: Landing, files: Sequence[LandingFile]
) -> Release:
    """Add landing files to the archive, replacing earlier copies of the same files and leaving the rest unchanged."""
    run = warehouse.begin("archive")
    stage_well_formed(run, landing, files)
    return warehouse.publish(run)


def summarize_archive(archive: TableSet) -> DataFrame:
    """Count rows, columns and null cells per non-empty archived file. Files with the same columns share a scan."""
    raw_tables = {
        name: table for name, table in archive.tables.items() if "raw" in table.labels
    }
    tables_by_columns = defaultdict(list)
    for name, table in raw_tables.items():
        tables_by_columns[tuple(table.columns)].append(name)

    def count_nulls_per_row(columns: tuple[str, ...]) -> DataFrame:
        names = tables_by_columns[columns]
        null_count_expr = " + ".join(
            f"int({identifier(column)} IS NULL)" for column in columns
        )
        return archive.stacked(names, raw_tables[names[0]].struct).selectExpr(
            "_metadata.file_path", null_count_expr
        )

    empty_df = create_report_df(archive.spark, [], "path string, nulls int")
    file_stats_df = (
        reduce(DataFrame.union, map(count_nulls_per_row, tables_by_columns), empty_df)
        .groupBy(
            F.expr("substring_index(substring_index(path, '/', -3), '/', 2) AS folder")
        )
        .agg(F.expr("count(*) AS row_count"), F.expr("sum(nulls) AS null_cells"))
    )
    # Join on the last two segments of the table path: they are unique and, unlike the prefix, the same in any URI form.
    metadata_df = create_report_df(
        archive.spark,
        [
            (
                "/".join(table.path.split("/")[-2:]),
                table.labels["raw"],
                table.labels["drop_date"],
                len(table.columns),
            )
            for table in raw_tables.values()
        ],
        "folder string, table_name string, drop_date string, column_count int",
    )
    return metadata_df.join(file_stats_df, "folder").select(
        "table_name", "drop_date", "row_count", "column_count", "null_cells"
    )
