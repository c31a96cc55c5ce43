"""A landing zone captured in two tables: `landing_file` (file listing) and `landing_record` (raw records)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.file_names import DEFAULT_PREFIX
from tallydock.schema import LANDING_FILES, LANDING_RECORDS
from tallydock.session import create_report_df, new_scratch_path
from tallydock.sources.landing import Landing, LandingFile
from tallydock.sources.landing_folder import LandingFolder
from tallydock.sources.tables import read_tables

RECORDS_PER_CHUNK = 65_536


class LandingCapture(Landing):
    """A landing zone backed by a file listing DataFrame and a records DataFrame.

    `listing_df` has `file_name`, `landed_at` and `header_line`. `records_df` has `record_id`, `file_name` and
    `record_text`, and may be a streaming DataFrame. Records from unlisted or zero-byte files are ignored.
    """

    def __init__(
        self, listing_df: DataFrame, records_df: DataFrame, prefix: str = DEFAULT_PREFIX
    ):
        super().__init__(listing_df.sparkSession, prefix)
        self.listing = listing_df
        self.captured = records_df

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX
    ) -> LandingCapture:
        return cls(
            *read_tables(spark, data_dir, LANDING_FILES, LANDING_RECORDS), prefix
        )

    @cached_property
    def files(self) -> dict[str, LandingFile]:
        return {file.name: file for file in self.listed(F.lit(True))}

    def listed(self, condition: Column) -> list[LandingFile]:
        """Return the files whose listing row matches `condition`, sorted by name. Only matching rows are collected."""
        rows = (
            self.listing.filter(condition)
            .selectExpr("file_name", "unix_micros(landed_at)", "header_line")
            .collect()
        )
        return [
            self._describe(*row) for row in sorted(rows, key=lambda row: row.file_name)
        ]

    def file(self, name: str) -> LandingFile | None:
        return next(iter(self.listed(F.col("file_name") == name)), None)

    def files_named(self, prefix: str, suffix: str) -> list[LandingFile]:
        return self.listed(
            F.col("file_name").startswith(prefix) & F.col("file_name").endswith(suffix)
        )

    def records(self, files: Sequence[LandingFile]) -> DataFrame:
        return self._captured_from(files).select("file_name", "record_text")

    def lay_out(
        self, file_names: Iterable[str], records_per_piece: int = RECORDS_PER_CHUNK
    ) -> LandingFolder:
        """Reconstruct the given files as CSV in shared scratch space, skipping names that are not in the listing.

        A single job writes all files as bounded-size chunks, so that no file is bottlenecked on one task. Each chunk
        is written by the task that reads its records.
        """
        files = self.listed(F.col("file_name").isin(list(file_names)))
        landing_dir = new_scratch_path(self.spark, "landing")
        staging_dir = new_scratch_path(self.spark, "pieces")
        file_index_df = create_report_df(
            self.spark,
            [(file.name, index, file.header_line) for index, file in enumerate(files)],
            "file_name string, file int, header_line string",
        )

        def flag_chunk_starts(key_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            previous_key = pa.array([""])
            for batch in key_batches:
                yield pc.not_equal(
                    batch, pa.concat_arrays([previous_key.cast(batch.type), batch[:-1]])
                )
                previous_key = batch[-1:]

        is_chunk_start = F.arrow_udf(flag_chunk_starts, "boolean").asNondeterministic()(
            F.concat_ws("/", "file", "piece")
        )
        sort_columns = ("file", "piece", "record_id")
        (
            self._captured_from(files)
            .join(F.broadcast(file_index_df), "file_name")
            .withColumn(
                "piece",
                F.expr(f"monotonically_increasing_id() div {records_per_piece}"),
            )
            .sortWithinPartitions(*sort_columns)
            .withColumn("header_line", F.when(is_chunk_start, F.col("header_line")))
            .selectExpr(
                "file", "piece", r"concat_ws('\n', header_line, record_text) AS text"
            )
            .write.partitionBy("file", "piece")
            .text(staging_dir.uri, lineSep="\n")
        )
        (landing_dir / "_laid_out").create("")
        for index, file in enumerate(files):
            partition_dir = staging_dir / f"file={index}"
            target = landing_dir / file.name
            if partition_dir.exists():
                partition_dir.rename(target)
            else:
                target.create(f"{file.header_line}\n" if file.header else "")
            target.set_modified_micros(file.landed_micros)
        return LandingFolder(self.spark, landing_dir.uri, self.prefix)

    def lay_out_drops(self, *drop_dates: str) -> LandingFolder:
        """Reconstruct all five files of each drop with `lay_out`."""
        return self.lay_out(
            name for drop_date in drop_dates for name in self.drop_names(drop_date)
        )

    def _captured_from(self, files: Sequence[LandingFile]) -> DataFrame:
        return self.captured.filter(
            F.col("file_name").isin([file.name for file in files if file.header])
        )
