"""Record versioning: deduplication by id, change detection and version history from snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.functions.money import sum_or_zero
from tallydock.functions.sql_text import identifier, literal
from tallydock.operators.skew import join_lookup
from tallydock.schema import LINE_ID, PRODUCT_ID
from tallydock.session import materialize

# Line item versions are compared on these columns, in order; the greatest is the latest.
LINE_VERSION_COLUMNS = ("received_at", "line_total", "order_quantity", PRODUCT_ID)
LINE_CONTENT_COLUMNS = (PRODUCT_ID, "order_quantity", "line_total")


def get_latest_records(
    df: DataFrame, key: str, version_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the greatest `version_cols` tuple per `key` (nulls sort lowest), plus any `extra_aggs`.

    Partial aggregation reduces a hot key's duplicates before the shuffle. It also works incrementally: applying it to
    its previous output plus new rows gives the same result as applying it to all rows.
    """
    latest_df = df.groupBy(key).agg(
        F.max(F.struct(*version_cols)).alias("newest"), *extra_aggs
    )
    return latest_df.select(key, "newest.*", *latest_df.columns[2:])


def classify_lines(stored_lines: DataFrame) -> DataFrame:
    """Add a `verdict` to each line: `null_id`, `null_total`, `superseded`, or `kept` for one line per id.

    The most recently received line is kept, with ties broken by highest total. Exact duplicates are distinguished by
    file path and row index, which are stable across task retries, so the lines must be read directly from Parquet.
    """
    is_valid = f"{LINE_ID} IS NOT NULL AND line_total IS NOT NULL"
    lines = stored_lines.selectExpr(
        "*",
        "named_struct('file', xxhash64(_metadata.file_path), 'row', _metadata.row_index) AS _place",
    )
    latest_df = (
        lines.filter(is_valid)
        .groupBy(LINE_ID)
        .agg(
            F.expr("max(struct(received_at, line_total, _place))._place AS _winner"),
            F.expr("count(*) AS rivals"),
        )
        .filter("rivals > 1")
        .drop("rivals")
    )
    verdict_expr = f"""
        CASE
            WHEN {LINE_ID} IS NULL THEN 'null_id'
            WHEN line_total IS NULL THEN 'null_total'
            WHEN _place != _winner THEN 'superseded'
            ELSE 'kept'
        END AS verdict"""
    joined_df = join_lookup(lines, materialize(latest_df), LINE_ID, "left")
    return joined_df.selectExpr(*map(identifier, stored_lines.columns), verdict_expr)


def find_invalid_lines(lines: DataFrame, *group_by: str) -> DataFrame:
    """Return lines with a null id, duplicate id or null total. `id_rows` counts rows per id within `group_by`."""
    key_cols = [*group_by, LINE_ID]
    non_null_id_df = lines.filter(f"{LINE_ID} IS NOT NULL")
    invalid_ids_df = (
        non_null_id_df.groupBy(*key_cols)
        .agg(F.expr("count(*) AS id_rows"), F.expr("count(line_total) AS totals"))
        .filter("id_rows > 1 OR totals = 0")
        .drop("totals")
    )
    invalid_lines_df = join_lookup(
        non_null_id_df, materialize(invalid_ids_df), key_cols
    )
    return invalid_lines_df.unionByName(
        lines.filter(f"{LINE_ID} IS NULL"), allowMissingColumns=True
    )


def diff_lines(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the line ids that were `added`, `removed` or `changed`. An extra duplicate also counts as a change."""
    combined_df = old_df.selectExpr(
        LINE_ID, *LINE_CONTENT_COLUMNS, "1 AS old", "0 AS new"
    ).union(new_df.selectExpr(LINE_ID, *LINE_CONTENT_COLUMNS, "0 AS old", "1 AS new"))
    return (
        combined_df.filter(f"{LINE_ID} IS NOT NULL")
        .groupBy(LINE_ID, *LINE_CONTENT_COLUMNS)
        .agg(F.expr("sum(old) AS old"), F.expr("sum(new) AS new"))
        .groupBy(LINE_ID)
        .agg(
            F.expr("sum(old) AS old_rows"),
            F.expr("sum(new) AS new_rows"),
            F.expr("bool_or(old != new) AS differs"),
            sum_or_zero("line_total * (new - old)").alias("revenue_delta"),
        )
        .filter("differs")
        .selectExpr(
            LINE_ID,
            "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change",
            "old_rows",
            "new_rows",
            "revenue_delta",
        )
    )


def build_version_history(
    snapshots: DataFrame, columns: Sequence[str], drop_dates: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history: one row per distinct combination of `columns` and run of consecutive snapshots.

    `drop_dates` lists all snapshots, including empty ones. `valid_to` is the first snapshot after the run, or null.
    """
    dates_expr = (
        f"cast(array({', '.join(map(literal, sorted(drop_dates)))}) AS array<string>)"
    )
    version_cols = list(map(identifier, columns))
    # Each version occurs at most once per snapshot, so the snapshot count bounds the size of its window partition.
    versions_df = snapshots.selectExpr(
        *version_cols, f"int(array_position({dates_expr}, drop_date)) AS snapshot"
    ).distinct()
    island_id = F.col("snapshot") - F.row_number().over(
        Window.partitionBy(*version_cols).orderBy("snapshot")
    )
    return (
        versions_df.withColumn("stretch", island_id)
        .groupBy(*version_cols, "stretch")
        .agg(
            F.expr(f"try_element_at({dates_expr}, min(snapshot)) AS valid_from"),
            F.expr(f"try_element_at({dates_expr}, max(snapshot) + 1) AS valid_to"),
        )
        .drop("stretch")
    )
