"""Append-only jobs that process each row once. Spark's file sink exposes only committed batches to readers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallydock.operators.csv_records import QUARANTINE_COLUMNS, parse_csv_records
from tallydock.operators.enrichment import Tagger
from tallydock.schema import (
    ENRICHED_PRODUCTS,
    IMPORTED_TABLES,
    disambiguate_column_names,
)
from tallydock.sources.landing import Landing
from tallydock.sources.paths import SharedPath
from tallydock.streaming.jobs import StreamJob


@dataclass(frozen=True)
class ImportJob(StreamJob):
    """A streaming import job. `result` reads the staged rows and `quarantine` reads the malformed records."""

    quarantine: Callable[[], DataFrame]


def build_enrichment_stream(
    products_df: DataFrame, tagger: Tagger, job_dir: SharedPath
) -> StreamJob:
    """Build a job that tags incoming products. On restart, only the in-flight batch is resent to the model."""
    return _build_append_job(tagger.tag(products_df), job_dir, ENRICHED_PRODUCTS)


def build_import_stream(
    landing: Landing, table_name: str, job_dir: SharedPath
) -> ImportJob:
    """Build a job that stages one table's records from a streaming landing zone and quarantines malformed ones.

    Staged rows contain `drop_date` and the union of the columns in the table's files. Staged and quarantined records
    are two partitions of one sink, so each batch is parsed once and committed to both atomically.
    """
    files = landing.drop_files(table_name)
    columns = list(
        dict.fromkeys(
            [
                *IMPORTED_TABLES[table_name],
                *(name for file in files for name in file.header),
            ]
        )
    )
    output_columns = [
        "drop_date",
        *disambiguate_column_names(columns, reserved=["drop_date"]),
    ]
    classified_df = parse_csv_records(landing, files, columns).selectExpr(
        "drop_date",
        "if(reason IS NULL, row, NULL) AS row",
        f"if(reason IS NULL, NULL, struct({', '.join(QUARANTINE_COLUMNS)})) AS fault",
        "if(reason IS NULL, 'staged', 'quarantined') AS side",
    )
    append_job = _build_append_job(classified_df, job_dir, table_name, "side")
    return ImportJob(
        job_dir,
        append_job.writer,
        lambda: append_job.result()
        .filter("side = 'staged'")
        .select("drop_date", "row.*")
        .toDF(*output_columns),
        lambda: append_job.result().filter("side = 'quarantined'").select("fault.*"),
    )


def _build_append_job(
    df: DataFrame, job_dir: SharedPath, table_name: str, *partition_by: str
) -> StreamJob:
    path = job_dir / table_name
    writer = (
        df.writeStream.format("parquet")
        .option("path", path.uri)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        job_dir, writer, lambda: job_dir.spark.read.schema(df.schema).parquet(path.uri)
    )
