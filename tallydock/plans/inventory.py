"""Table and column summaries for a release or run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.money import TOTAL_TYPE
from tallydock.functions.sql_text import literal
from tallydock.operators.audits import null_report
from tallydock.schema import COLUMN_TYPES, LINE_ITEMS
from tallydock.session import create_report_df
from tallydock.sources.warehouse import TableSet


def describe_tables(tables: TableSet) -> DataFrame:
    """Return each table's `source_drop`, `column_names` and `row_count`, plus `revenue` for the line items."""
    metadata_df = create_report_df(
        tables.spark,
        [
            (name, tables.source_drop(name), ",".join(table.header))
            for name, table in tables.tables.items()
        ],
        "table_name string, source_drop string, column_names string",
    )
    combined_df = reduce(
        DataFrame.union,
        (
            tables.table_with_defaults(name).selectExpr(
                literal(name), "line_total" if name == LINE_ITEMS else "NULL"
            )
            for name in tables.tables
        ),
        create_report_df(
            tables.spark,
            [],
            f"table_name string, line_total {COLUMN_TYPES['line_total']}",
        ),
    )
    metrics_df = combined_df.groupBy("table_name").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"cast(sum(line_total) AS {TOTAL_TYPE}) AS revenue"),
    )
    return metadata_df.join(metrics_df, "table_name", "left").fillna(0, ["row_count"])


def describe_columns(tables: TableSet, table_names: Sequence[str]) -> DataFrame:
    """Return each imported column's source name and position, stored name and type, and row and null counts."""
    metadata_df = create_report_df(
        tables.spark,
        [
            (
                name,
                header_name,
                table.labels["file_name"],
                position,
                column.name,
                column.dataType.simpleString(),
            )
            for name, table in ((name, tables.tables[name]) for name in table_names)
            for position, (header_name, column) in enumerate(
                zip(table.header, table.struct, strict=True), 1
            )
        ],
        "table_name string, column_name string, file_name string, position int, stored_name string, stored_type string",
    )
    if not table_names:
        return metadata_df.selectExpr("*", "0L AS row_count", "0L AS null_count")
    counts_df = null_report(
        {name: tables.table(name) for name in table_names}
    ).withColumnRenamed("column_name", "stored_name")
    joined_df = F.broadcast(metadata_df).join(counts_df, ["table_name", "stored_name"])
    return joined_df.select(*metadata_df.columns, "row_count", "null_count")
