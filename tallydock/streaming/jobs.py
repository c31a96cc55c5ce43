"""Shared utilities for running streaming jobs and committing each micro-batch exactly once.

Running aggregates are held in Spark's state store. They are sums, minima and maxima, which are independent of batch
boundaries, so these jobs need no watermark and never drop late data.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallydock.operators.skew import get_target_parallelism
from tallydock.session import materialized, create_report_df, clone_session
from tallydock.sources.journal import Journal
from tallydock.sources.paths import OwnedFolder, SharedPath, escape_wildcards

NUM_BUCKETS = 16
RETAINED_VERSIONS = 10

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session that uses RocksDB to keep per-line or per-product state on disk, not in executor memory."""
    return clone_session(
        spark,
        {
            **_ROCKSDB_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_target_parallelism(spark)),
        },
    )


def hash_bucket(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(NUM_BUCKETS)).cast("string")


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with its checkpoint and tables under `folder`. Reusing `folder` resumes from the checkpoint."""

    folder: SharedPath
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the streaming query with an optional trigger, such as `processingTime="1 minute"`."""
        writer = self.writer.option(
            "checkpointLocation", (self.folder / "checkpoint").uri
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the stored result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


class ResultTable:
    """A partitioned Parquet sink for streaming state, with one row per key and one atomic commit per batch."""

    def __init__(self, table_dir: SharedPath, schema: str):
        self._folder = table_dir.qualified()
        self._schema = StructType.fromDDL(schema).add("part", "string")
        self._journal = Journal(self._folder / "journal")
        self._written: list[OwnedFolder] = []
        self._recent: deque[set[str]] = deque(maxlen=RETAINED_VERSIONS + 1)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._scan(self._state()["parts"].values()).drop("part")

    def replace(self, batch_id: int, batch_df: DataFrame) -> None:
        """Overwrite the entire table with `batch_df`."""
        if self._is_new(batch_id, batch_df):
            self._commit(batch_id, batch_df.withColumn("part", F.lit("all")), {})

    def upsert(self, batch_id: int, batch_df: DataFrame, merge_key: str) -> None:
        """Upsert `batch_df` into the table on `merge_key`. A given key must always map to the same `part`.

        Only the partitions present in `batch_df` are read and rewritten.
        """
        if not self._is_new(batch_id, batch_df):
            return
        uris = self._state()["parts"]
        with materialized(batch_df) as updates_df:
            affected_uris = [
                uris[part]
                for (part,) in updates_df.select("part").distinct().collect()
                if part in uris
            ]
            unchanged_df = self._scan(affected_uris).join(
                updates_df, merge_key, "left_anti"
            )
            self._commit(
                batch_id,
                updates_df.unionByName(unchanged_df).hint("rebalance", "part"),
                uris,
            )

    def _is_new(self, batch_id: int, batch_df: DataFrame) -> bool:
        last_batch_id = self._state()["batch_id"]
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"{self._folder.uri} is ahead of its stream; was the checkpoint lost?"
            )
        if last_batch_id == batch_id:
            # A replayed batch must still be consumed for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        return last_batch_id < batch_id

    def _state(self) -> dict:
        return self._journal.latest() or {"batch_id": -1, "parts": {}}

    def _scan(self, uris: Iterable[str]) -> DataFrame:
        spark = self._folder.spark
        paths = list(map(escape_wildcards, uris))
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_report_df(spark, [], self._schema)
        )

    def _commit(
        self, batch_id: int, df: DataFrame, existing_uris: dict[str, str]
    ) -> None:
        batch_dir = OwnedFolder(self._folder, f"batch_{batch_id}")
        df.to(self._schema).withColumn("in", F.col("part")).write.parquet(
            batch_dir.path.uri, partitionBy="in"
        )
        new_uris = {
            name[3:]: (batch_dir.path / name).uri
            for name in batch_dir.path.names()
            if name.startswith("in=")
        }
        entry = self._journal.append(
            lambda _: {"batch_id": batch_id, "parts": existing_uris | new_uris}
        )
        self._written.append(batch_dir)
        self._recent.append({uri.rpartition("/")[0] for uri in entry["parts"].values()})
        # Retain recent versions for active readers. Delete this process's directories once none of those use them.
        for expired_dir in [
            d
            for d in self._written
            if not any(d.path.uri in dir_uris for dir_uris in self._recent)
        ]:
            expired_dir.remove()
            self._written.remove(expired_dir)
