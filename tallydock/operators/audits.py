"""Exact data-quality checks. Each uses map-side partial aggregation, so skewed values add no extra cost."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.sql_text import identifier, literal
from tallydock.schema import (
    ACCOUNTS,
    CATEGORIES,
    LINE_ID,
    LINE_ITEMS,
    PRODUCT_ID,
    PRODUCTS,
    SUPPLIER_LOOKUP,
)

# SQL aggregate templates, where `{0}` is the placeholder for the column name.
ROW_COUNT = "count(*)"
NULL_COUNT = "count(*) - count({0})"
DISTINCT_COUNT = "count(DISTINCT {0})"


@dataclass(frozen=True)
class Check:
    """A data-quality rule for one column. `violations` is a SQL aggregate that must evaluate to 0."""

    table: str
    column: str
    name: str
    violations: str


@dataclass(frozen=True)
class ForeignKey:
    """Values of `column` in the `child` table should exist in the same column of the `parent` table."""

    child: str
    parent: str
    column: str


def not_null(table: str, column: str) -> Check:
    return Check(table, column, "not_null", NULL_COUNT.format(identifier(column)))


def unique(table: str, column: str) -> Check:
    """Build a uniqueness check that counts each null and each duplicate after the first occurrence as a violation.

    A single null therefore fails the check, and an empty table passes.
    """
    return Check(
        table,
        column,
        "unique",
        f"{ROW_COUNT} - {DISTINCT_COUNT.format(identifier(column))}",
    )


LINE_TOTAL_NOT_NULL = not_null(LINE_ITEMS, "line_total")
LINE_ID_UNIQUE = unique(LINE_ITEMS, LINE_ID)
LINE_ITEM_CHECKS = (LINE_TOTAL_NOT_NULL, LINE_ID_UNIQUE)

CANDIDATE_KEYS = {
    LINE_ITEMS: [LINE_ID],
    PRODUCTS: [PRODUCT_ID, "sku"],
    SUPPLIER_LOOKUP: ["sku"],
    ACCOUNTS: ["account_id"],
    CATEGORIES: ["category_name"],
}

SALES_FOREIGN_KEYS = (
    ForeignKey(LINE_ITEMS, PRODUCTS, PRODUCT_ID),
    ForeignKey(LINE_ITEMS, ACCOUNTS, "account_id"),
    ForeignKey(PRODUCTS, SUPPLIER_LOOKUP, "sku"),
    ForeignKey(SUPPLIER_LOOKUP, PRODUCTS, "sku"),
    ForeignKey(PRODUCTS, CATEGORIES, "category_name"),
)


def measure_columns(
    tables: Mapping[str, DataFrame],
    metrics: Mapping[str, str],
    columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per `table_name` and `column_name`, with a column per metric. Each table is scanned once."""

    def build_row_exprs(table: str, column: str) -> dict[str, str]:
        metric_exprs = {
            name: template.format(identifier(column))
            for name, template in metrics.items()
        }
        return {
            "table_name": literal(table),
            "column_name": literal(column),
            **metric_exprs,
        }

    columns_by_table = columns or {
        name: table.columns for name, table in tables.items()
    }
    return _union_all(
        _aggregate_to_rows(
            tables[name],
            [build_row_exprs(name, column) for column in columns_by_table[name]],
        )
        for name in columns_by_table
    )


def null_report(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Report row and null counts per column. `has_nulls` flags columns with at least one null."""
    report = measure_columns(
        tables, {"row_count": ROW_COUNT, "null_count": NULL_COUNT}, columns
    )
    return report.selectExpr("*", "null_count > 0 AS has_nulls")


def uniqueness_report(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = CANDIDATE_KEYS
) -> DataFrame:
    """Report the row count and exact count of distinct non-null values for each candidate key."""
    report = measure_columns(
        tables, {"total_count": ROW_COUNT, "unique_count": DISTINCT_COUNT}, keys
    )
    return report.selectExpr("*", "total_count = unique_count AS is_unique")


def has_nulls(df: DataFrame, column: str) -> bool:
    return not df.filter(f"{identifier(column)} IS NULL").isEmpty()


def is_unique(df: DataFrame, column: str) -> bool:
    return uniqueness_report({"table": df}, {"table": [column]}).first().is_unique


def count_violations(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each check's `index` in `checks`, `violations` and table `row_count`. Each table is scanned once."""
    exprs_by_table: dict[str, list[dict[str, str]]] = {}
    for index, check in enumerate(checks):
        check_exprs = {
            "index": str(index),
            "row_count": ROW_COUNT,
            "violations": f"bigint({check.violations})",
        }
        exprs_by_table.setdefault(check.table, []).append(check_exprs)
    return _union_all(
        _aggregate_to_rows(tables[name], row_exprs)
        for name, row_exprs in exprs_by_table.items()
    )


def foreign_key_report(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey] = SALES_FOREIGN_KEYS,
) -> DataFrame:
    """For each foreign key, count the child rows that an inner join would drop: null keys and orphans."""

    def audit_foreign_key(fk: ForeignKey) -> DataFrame:
        key_expr = f"{identifier(fk.column)} AS value"
        all_keys = (
            tables[fk.child]
            .selectExpr(key_expr, "1 AS child")
            .union(tables[fk.parent].selectExpr(key_expr, "0"))
        )
        key_stats = all_keys.groupBy("value").agg(
            F.expr("sum(child) AS uses"), F.expr("min(child) = 1 AS unmatched")
        )
        return key_stats.selectExpr(
            f"{literal(fk.child)} AS child_table",
            f"{literal(fk.parent)} AS parent_table",
            f"{literal(fk.column)} AS column_name",
            "coalesce(sum(uses), 0) AS child_rows",
            "coalesce(sum(if(value IS NULL, uses, 0)), 0) AS null_rows",
            "coalesce(sum(if(unmatched AND value IS NOT NULL, uses, 0)), 0) AS orphan_rows",
            "count_if(unmatched AND value IS NOT NULL) AS orphan_values",
        )

    return _union_all(map(audit_foreign_key, foreign_keys))


def _aggregate_to_rows(
    df: DataFrame, row_exprs: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per mapping in `row_exprs`."""
    struct_fields = (
        ", ".join(f"'{name}', {expr}" for name, expr in row.items())
        for row in row_exprs
    )
    structs_sql = ", ".join(f"named_struct({fields})" for fields in struct_fields)
    return df.selectExpr(f"array({structs_sql}) AS report").selectExpr("inline(report)")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
