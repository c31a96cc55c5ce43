"""Format and parse landing file names of the form `<prefix>-<drop date>-<table>.csv`."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PREFIX = "sales"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def format_drop_file_name(
    drop_date: str, table: str, prefix: str = DEFAULT_PREFIX
) -> str:
    return f"{prefix}-{drop_date}-{table}.csv"


def build_file_name_pattern(
    prefix: str = DEFAULT_PREFIX, drop_date: str | None = None
) -> str:
    """Build a regular expression, valid in Python and in Spark, that captures the drop date and the table name.

    The pattern is unanchored and does not check that the date is a valid calendar date.
    """
    return rf"(?s){re.escape(prefix)}-({re.escape(drop_date) if drop_date else _DATE_PATTERN})-(.*?)\.csv"


def parse_file_name(
    file_name: str, prefix: str = DEFAULT_PREFIX, drop_date: str | None = None
) -> tuple[str, str] | None:
    """Return the drop date and table name parsed from a file name, or None if it does not match."""
    match = re.search(build_file_name_pattern(prefix, drop_date), file_name)
    return (match[1], match[2]) if match and match[2] else None


def parse_file_name_columns(
    file_name: str, prefix: str = DEFAULT_PREFIX
) -> list[Column]:
    """Column version of `parse_file_name`: return `drop_date` and `table_name`, both null if there is no match."""
    drop_date, table = (
        F.regexp_extract(file_name, build_file_name_pattern(prefix), group)
        for group in (1, 2)
    )
    is_match = table != ""
    return [
        F.when(is_match, drop_date).alias("drop_date"),
        F.when(is_match, table).alias("table_name"),
    ]
