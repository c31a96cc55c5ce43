"""Read and write hash-bucketed Parquet folders.

Spark gets bucketing metadata only from its catalog, so a folder is registered as an external table just long enough to
write it or plan a read. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallydock.functions.sql_text import identifier, literal
from tallydock.session import new_scratch_path

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def write_bucketed(df: DataFrame, uri: str, key: str, count: int) -> None:
    with _temporary_table_name(df.sparkSession) as table_name:
        df.write.format("parquet").bucketBy(count, key).sortBy(key).saveAsTable(
            table_name, path=uri
        )


def read_bucketed(
    spark: SparkSession, uri: str, schema: StructType, key: str, count: int
) -> DataFrame:
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({identifier(key)}) SORTED BY ({identifier(key)}) INTO {count} BUCKETS"
            f" LOCATION {literal(uri)}"
        )
        return spark.table(table_name)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize `df` in scratch space, bucketed by `key`, so that a later join on `key` shuffles only the other side.

    `key` should be constant within each partition, so that each task writes one file without a shuffle or sort.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "buckets")
    count = get_bucket_count(spark)
    original_max_writers = spark.conf.get(_MAX_WRITERS_CONF)
    # Spark resolves the output path after writing and would otherwise treat it as a glob pattern.
    writer = (
        df.write.format("parquet").bucketBy(count, key).option("__globPaths__", False)
    )
    # Spark sorts a task's rows by bucket unless the number of open files stays below this limit.
    spark.conf.set(_MAX_WRITERS_CONF, 2)
    try:
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(table_name, path=folder.uri)
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, original_max_writers)
    return read_bucketed(spark, folder.literal, df.schema.toNullable(), key, count)


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for `materialize_bucketed`: one per shuffle partition, capped at Spark's bucket limit."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        num_partitions, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallydock_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
