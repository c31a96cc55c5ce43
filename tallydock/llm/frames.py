"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DISK_SAVING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace (space and U+0009 to U+000D). Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums, doubling the stride on each pass (Hillis and Steele, 1986)."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return let(numbers, scan)


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that downstream filters do not re-evaluate them."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


class PassthroughColumns:
    """Passes input columns through an operator without name collisions.

    In `rows`, columns that exactly match `required_cols` keep their names and the rest get positional aliases.
    """

    def __init__(self, rows: DataFrame, *required_cols: str):
        self._names = rows.columns
        if missing := [name for name in required_cols if name not in self._names]:
            raise ValueError(f"missing columns: {', '.join(missing)}")
        required_indices = {self._names.index(name) for name in required_cols}
        self._aliases = [
            name if i in required_indices else f"_carried_{i}"
            for i, name in enumerate(self._names)
        ]
        self.rows = rows.toDF(*self._aliases)

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the input columns and append `results`. A result replaces a same-named column, ignoring case."""
        pending, columns = dict(results), []
        for name, alias in zip(self._names, self._aliases, strict=True):
            if name.lower() not in results:
                columns.append((name, F.col(alias)))
            elif name.lower() in pending:
                columns.append((name.lower(), pending.pop(name.lower())))
        names, values = zip(*columns, *pending.items(), strict=True)
        return rows.select(
            *(value.alias(f"_out_{i}") for i, value in enumerate(values))
        ).toDF(*names)


def select_exact(rows: DataFrame, *names: str) -> DataFrame:
    """Select columns by case-sensitive name, even if other columns differ from them only in case."""
    return PassthroughColumns(rows, *names).rows.select(*names)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return select_exact(docs, "doc_id", "text").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(make_valid_utf8(text), '') AS text"
    )


def compute_group_count(
    spark: SparkSession, total: int | None, max_group_size: int
) -> int:
    """Return the number of groups needed for `total` units at `max_group_size` each, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, -(-(total or 0) // max_group_size)
    )


@contextmanager
def saving_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable per-query shuffle file cleanup and zstd compression to save disk across materialized steps."""
    original_conf = {key: spark.conf.get(key) for key in _DISK_SAVING_CONF}
    try:
        for key, value in _DISK_SAVING_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
