"""Spark session setup and shared job utilities: scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.sources.paths import OwnedFolder, SharedPath

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_JOBS = 8
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One pipeline run compiles more than the default 100 classes, and the next drop or batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()
_table_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Their results do not depend on this configuration."""
    builder = SparkSession.builder.appName("tallydock").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with `settings` as overrides. Its config and temporary views are isolated from concurrent jobs."""
    session = spark.newSession()
    inherited_settings = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in (*inherited_settings, *settings.items()):
        session.conf.set(key, value)
    return session


def new_scratch_path(spark: SparkSession, label: str) -> SharedPath:
    """An unused path under `spark.checkpoint.dir`. What is written there lasts until the application ends."""
    return _scratch_root(spark).fresh(label)


def _scratch_root(spark: SparkSession) -> SharedPath:
    checkpoint_dir = _checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _scratch_lock:
        if cache_key not in _scratch_roots:
            root = OwnedFolder(
                SharedPath(spark, checkpoint_dir).qualified(), "tallydock"
            )
            root.remove_at_exit()
            _scratch_roots[cache_key] = root.path.uri
    return SharedPath(spark, _scratch_roots[cache_key])


def _checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to shared scratch space and read it back.

    The result is computed once, has no lineage and survives executor loss. Spark also gets accurate size statistics, so
    a join broadcasts it only when it is small, and otherwise splits the other side's skewed partitions.
    """
    folder = OwnedFolder(_scratch_root(frame.sparkSession), "table")
    frame.write.parquet(folder.path.uri)
    stored = frame.sparkSession.read.schema(frame.schema).parquet(folder.path.literal)
    _table_folders[stored] = folder
    return stored


def delete_materialized(stored: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `materialize`. Call only once it has no remaining readers."""
    _table_folders.pop(stored).remove()


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize `frame` for the duration of a `with` block and delete its files on exit."""
    stored = materialize(frame)
    try:
        yield stored
    finally:
        delete_materialized(stored)


def materialize_with_metrics(
    frame: DataFrame, **figures: Column
) -> tuple[DataFrame, dict]:
    """Materialize `frame` and collect the aggregate metrics in `figures` in the same pass."""
    observation = Observation()
    stored = materialize(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        )
    )
    return stored, observation.get


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame, such as one row per file or check, via Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = PARALLEL_JOBS,
) -> list[Result]:
    """Submit one Spark job per item concurrently, so that small tables don't leave the cluster idle.

    Results are returned in input order. On failure, the exception is raised after in-flight jobs finish.
    """
    items = list(items)
    if min(at_once, len(items)) <= 1:
        return [job(item) for item in items]
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
