"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
import uuid
from collections.abc import Container, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallydock.chat.calls import ChatRequest
from tallydock.operators.enrichment import Tagger
from tallydock.schema import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


class RecordingModel:
    """A fake model that uppercases the prompt and writes one file per call, so tests can count calls on executors."""

    def __init__(self, base_dir: Path, refuses: Container[str] = ()):
        self._calls = base_dir / "calls"
        self._calls.mkdir(parents=True)
        self._refuses = refuses

    def tagger(self, **options) -> Tagger:
        calls_dir = self._calls
        refused_prompts = self._refuses

        def reply(request: ChatRequest) -> str:
            (calls_dir / uuid.uuid4().hex).write_text(request.prompt)
            if request.prompt in refused_prompts:
                raise ValueError("refused")
            return request.prompt.upper()

        return Tagger(reply, template="{description}", workers=2, **options)

    def prompts(self) -> list[str]:
        return sorted(call_file.read_text() for call_file in self._calls.iterdir())


def build_product_rows(*descriptions: str | None) -> list[tuple]:
    """Build one product row per description, with sequential SKUs."""
    return [
        (f"P-{sku}", None, None, sku, description)
        for sku, description in enumerate(descriptions)
    ]


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def build_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows in schema order, null-padding short rows. Decimals and timestamps may be strings."""

    def cast_value(raw, data_type: str):
        if raw is not None and data_type.startswith("decimal"):
            return Decimal(raw)
        if isinstance(raw, str) and data_type == "timestamp":
            return datetime.fromisoformat(raw).replace(tzinfo=UTC)
        return raw

    columns = INPUT_TABLES[name]
    records = [
        {
            column: cast_value(raw, columns[column])
            for column, raw in zip(columns, row, strict=False)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        ),
    )


def write_tables(
    output_dir: Path,
    rows_by_table: Mapping[str, Iterable[Sequence]],
    empty_dir_table: str | None = None,
) -> str:
    """Write every input table as Parquet, empty if no rows are given. `empty_dir_table` becomes an empty directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        if name == empty_dir_table:
            (output_dir / f"{name}.parquet").mkdir()
        else:
            pq.write_table(
                build_arrow_table(name, rows_by_table.get(name, ())),
                output_dir / f"{name}.parquet",
            )
    return str(output_dir)


def build_landing_rows(files: Mapping[str, Sequence[str]]) -> dict[str, list[tuple]]:
    """Build rows for both landing tables from `files` in arrival order, each given as a header followed by records."""
    file_rows = [
        (name, f"2025-03-01T00:{n // 60:02d}:{n % 60:02d}", lines[0] if lines else None)
        for n, (name, lines) in enumerate(files.items())
    ]
    records = [(name, text) for name, lines in files.items() for text in lines[1:]]
    return {
        "landing_file": file_rows,
        "landing_record": [(n, *record) for n, record in enumerate(records)],
    }


def write_files(output_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write `files`, each given as a header followed by records, to `output_dir`."""
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(output_dir)


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the tables in `data_dir` and any `extra_tables`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def nulls_last_key(row: tuple) -> list:
        return [(value is None, 0 if value is None else value) for value in row]

    return sorted(map(tuple, rows), key=nulls_last_key)


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing a small float tolerance."""
    actual_table = actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = collect_sorted_rows(actual_table)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def get_shuffle_bytes_written(plan):
    """Return the total shuffle bytes written by the exchanges in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_bytes_written(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_bytes_written(plan.plan())
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    node_bytes = metric.get().value() if metric.isDefined() else 0
    return node_bytes + sum(
        get_shuffle_bytes_written(children.apply(i)) for i in range(children.size())
    )
