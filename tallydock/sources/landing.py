"""The landing zone: raw CSV files as delivered, before parsing or validation."""

from __future__ import annotations

import csv
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallydock.functions.file_names import (
    DEFAULT_PREFIX,
    format_drop_file_name,
    parse_file_name,
)
from tallydock.schema import IMPORTED_TABLES


@dataclass(frozen=True)
class LandingFile:
    """Metadata for one file in the landing zone.

    A *drop file* is named exactly `<prefix>-<drop date>-<table>.csv` for one of the five sales tables. Any other file
    is *unrecognized* and has no `drop_date` or `table`. A zero-byte file has no `header`.
    """

    name: str
    landed_micros: int
    header_line: str | None
    drop_date: str | None = None
    table: str | None = None

    @cached_property
    def header(self) -> tuple[str, ...]:
        if self.header_line is None:
            return ()
        try:
            return tuple(next(csv.reader([self.header_line])) or [""])
        except csv.Error:
            return tuple(self.header_line.split(","))


class Landing(ABC):
    """Base class for landing zones. The small file listing is held on the driver; records are never collected."""

    def __init__(self, spark: SparkSession, prefix: str = DEFAULT_PREFIX):
        self.spark = spark
        self.prefix = prefix

    @property
    @abstractmethod
    def files(self) -> dict[str, LandingFile]:
        """All files, keyed and sorted by name."""

    @abstractmethod
    def records(self, files: Sequence[LandingFile]) -> DataFrame:
        """Return the `file_name` and raw `record_text` of every record in `files`, excluding headers."""

    def file(self, name: str) -> LandingFile | None:
        return self.files.get(name)

    def files_named(self, prefix: str, suffix: str) -> list[LandingFile]:
        """Return the files whose names start with `prefix` and end with `suffix`, sorted by name."""
        return [
            file
            for name, file in self.files.items()
            if name.startswith(prefix) and name.endswith(suffix)
        ]

    def drop_files(
        self, table: str | None = None, drop_date: str | None = None
    ) -> list[LandingFile]:
        """Return the existing drop files, oldest drop first."""
        return [
            file
            for file in self.files_named(
                f"{self.prefix}-{drop_date or ''}", f"{table or ''}.csv"
            )
            if file.table
            and table in (None, file.table)
            and drop_date in (None, file.drop_date)
        ]

    def drop_dates(self) -> list[str]:
        return sorted({file.drop_date for file in self.drop_files()})

    def drop_names(
        self, drop_date: str, tables: Sequence[str] = tuple(IMPORTED_TABLES)
    ) -> list[str]:
        """Return the expected file names for a drop, whether or not the files exist."""
        return [
            format_drop_file_name(drop_date, table, self.prefix) for table in tables
        ]

    def _describe(
        self, name: str, landed_micros: int, header_line: str | None
    ) -> LandingFile:
        drop_date, table = parse_file_name(name, self.prefix) or (None, None)
        if table in IMPORTED_TABLES and name == format_drop_file_name(
            drop_date, table, self.prefix
        ):
            return LandingFile(name, landed_micros, header_line, drop_date, table)
        return LandingFile(name, landed_micros, header_line)
