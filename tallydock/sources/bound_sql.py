"""Run user-supplied SQL with its table names bound to specific tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallydock.functions.sql_text import identifier
from tallydock.session import clone_session

# Captures namespace-qualified names. String literals, comments and other quoted identifiers are matched to skip them.
_QUALIFIED_NAME = re.compile(
    r"""
    \br'[^']*' | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | --[^\n]* | /\*.*?\*/
    | (?<![\w.]) (?:`?spark_catalog`?\s*\.\s*)? (?P<namespace>\w+|`\w+`) \s*\.\s* (?P<table>\w+|`(?:``|[^`])+`)
    | `[^`]*`
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)


def run_sql_with_views(
    spark: SparkSession,
    statement: str,
    parameters: dict[str, object],
    tables_by_namespace: Mapping[str | None, Iterable[str]],
    load_table: Callable[[SparkSession, str | None, str], DataFrame],
) -> DataFrame:
    """Run `statement` in an isolated session, exposing the tables in `tables_by_namespace` as temporary views.

    Names under `None` are unqualified. Temporary views have no namespace, so `a.b` is quoted as a single identifier;
    alias such a table to qualify its columns. Tables in these namespaces that exist only in Spark's catalog do not
    resolve, because they would belong to another release.
    """
    session = clone_session(spark, {})
    namespaces = {namespace.lower() for namespace in tables_by_namespace if namespace}
    views = {
        (f"{namespace}.{name}" if namespace else name).lower(): (namespace, name)
        for namespace, tables in tables_by_namespace.items()
        for name in tables
    }

    def quote_table_reference(match: re.Match) -> str:
        namespace, table = (
            (part or "").strip("`").lower()
            for part in match.group("namespace", "table")
        )
        view = f"{namespace}.{table}"
        is_table = namespace in namespaces and (
            view in views or spark.catalog.tableExists(match[0])
        )
        return identifier(view) if is_table else match[0]

    statement = _QUALIFIED_NAME.sub(quote_table_reference, statement)
    for view, table in views.items():
        if re.search(rf"(?<![\w.]){re.escape(view)}(?!\w)", statement, re.IGNORECASE):
            load_table(session, *table).createTempView(identifier(view))
    return session.sql(statement, parameters)
