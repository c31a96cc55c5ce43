"""Batch and streaming readers for Parquet tables, each stored as a file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.schema import IMPORTED_TABLES, INPUT_TABLES
from tallydock.sources.paths import SharedPath

BATCH_BYTES_PER_CORE = 512 << 20


def table_path(spark: SparkSession, data_dir: str, table_name: str) -> SharedPath:
    return SharedPath(spark, data_dir) / f"{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(_declared_schema(table_name)).parquet(
        table_path(spark, data_dir, table_name).literal
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_imported_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five sales tables, keyed by table name."""
    return dict(
        zip(
            IMPORTED_TABLES, read_tables(spark, data_dir, *IMPORTED_TABLES), strict=True
        )
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream, starting with its existing files and picking up new ones as they arrive.

    Each micro-batch is limited to `files_per_batch` files or, by default, to a byte limit scaled by the core count.
    """
    path = table_path(spark, data_dir, table_name)
    # By default Spark ignores new files that are more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(_declared_schema(table_name)).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    if path.is_folder():
        return reader.parquet(path.literal)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    parent_dir, _, file_name = path.literal.rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{file_name}}}")


def _declared_schema(table_name: str) -> str:
    return ", ".join(
        f"{column} {data_type}"
        for column, data_type in INPUT_TABLES[table_name].items()
    )
