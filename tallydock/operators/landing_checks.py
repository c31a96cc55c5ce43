"""Pre-import checks for landing files: validation, schema inference and schema drift detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.csv_fields import strict_cast, unquote
from tallydock.functions.sql_text import literal
from tallydock.operators.csv_records import parse_csv_records, split_into_fields
from tallydock.schema import IMPORTED_TABLES
from tallydock.session import create_report_df
from tallydock.sources.landing import Landing, LandingFile

# Each value maps to one type flag. A column's type is inferred from the bitmask of its values' flags.
_WHOLE = 1
_FRACTIONAL = 2
_TIMESTAMP = 4
_TEXT = 8
_PLAIN_NUMBER = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?\z"


def count_records(landing: Landing, files: Sequence[LandingFile]) -> DataFrame:
    """Return `record_count` and `malformed_count` for each file that has records."""
    return (
        parse_csv_records(landing, files)
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("count(reason) AS malformed_count"),
        )
    )


def validate_files(landing: Landing) -> DataFrame:
    """Assign each file the first applicable `status`: `stray`, `zero_bytes`, `missing_columns`, `malformed` or `ok`."""
    files = list(landing.files.values())
    listing = create_report_df(
        landing.spark,
        [
            (file.name, _get_listing_error(file), bool(file.table and file.header))
            for file in files
        ],
        "file_name string, fault string, judged boolean",
    )
    return listing.join(count_records(landing, files), "file_name", "left").selectExpr(
        "file_name",
        "coalesce(fault, if(malformed_count > 0, 'malformed', 'ok')) AS status",
        "coalesce(record_count, 0) AS record_count",
        "if(judged, coalesce(malformed_count, 0), NULL) AS malformed_count",
    )


def _get_listing_error(file: LandingFile) -> str | None:
    if not file.table:
        return "stray"
    if not file.header:
        return "zero_bytes"
    if not set(IMPORTED_TABLES[file.table]) <= set(file.header):
        return "missing_columns"
    return None


def infer_schemas(landing: Landing, files: Sequence[LandingFile]) -> DataFrame:
    """Return the `inferred_type` of each header column, based on a full scan of the file rather than a sample.

    The type is `bigint`, `double` or `timestamp` if every non-null value parses as such. It is `string` otherwise, or
    if the column has no values. Records with invalid quoting or a wrong field count are ignored.
    """
    return _infer_column_types(landing, files).select(
        "file_name", "position", "column_name", "inferred_type"
    )


def infer_types(landing: Landing, file: LandingFile) -> dict[str, str]:
    """Return one file's inferred types as the column-to-type mapping that the import expects."""
    return {
        row.column_name: row.inferred_type
        for row in infer_schemas(landing, [file]).collect()
    }


def infer_lossless_types(
    landing: Landing, files: Sequence[LandingFile]
) -> dict[str, dict[str, str]]:
    """Infer column types for each file that represent every value losslessly, in a single full scan.

    Numeric columns are `bigint` where possible, and otherwise a decimal wide enough for every value. A column stays a
    string if it has a code such as `007` or needs more than 38 digits. Columns with the same name share a type.
    """
    is_number = f"value RLIKE {literal(_PLAIN_NUMBER)}"
    integer_digits = "length(ltrim('-', substring_index(value, '.', 1)))"
    column_stats = (
        split_into_fields(landing, files)
        .selectExpr(
            "file_name",
            "inline(if(shaped, arrays_zip(header, fields), NULL)) AS (name, field)",
        )
        .selectExpr("file_name", "name", f"{unquote('field')} AS value")
        .filter("value IS NOT NULL")
        .groupBy("file_name", "name")
        .agg(
            F.expr(f"every({is_number}) AS numbers"),
            F.expr(f"every({strict_cast('value', 'bigint')} IS NOT NULL) AS whole"),
            F.expr(
                f"every({strict_cast('value', 'timestamp')} IS NOT NULL) AS instants"
            ),
            F.expr(f"max({integer_digits}) AS digits"),
            F.expr("max(length(split_part(value, '.', 2))) AS scale"),
        )
    )
    types = {file.name: {} for file in files}
    for (
        file_name,
        column_name,
        all_numeric,
        all_integers,
        all_timestamps,
        digits,
        scale,
    ) in column_stats.collect():
        if all_numeric and all_integers:
            types[file_name][column_name] = "bigint"
        elif all_numeric and digits + scale <= 38:
            types[file_name][
                column_name
            ] = f"decimal({18 if digits + scale <= 18 else 38},{scale})"
        elif all_timestamps:
            types[file_name][column_name] = "timestamp"
    return types


def detect_schema_drift(landing: Landing) -> DataFrame:
    """Report columns `added`, `removed` or `retyped` between a table's consecutive drop files that have records."""
    schemas = (
        _infer_column_types(landing, landing.drop_files())
        .groupBy("table_name", "drop_date")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(column_name, inferred_type)) FILTER (WHERE named)) AS new"
            ),
            F.expr("bool_or(seen) AS has_records"),
        )
        .filter("has_records")
    )
    return (
        schemas.selectExpr(
            "*", "lag(new) OVER (PARTITION BY table_name ORDER BY drop_date) AS old"
        )
        .selectExpr(
            "*", "explode(array_union(map_keys(old), map_keys(new))) AS column_name"
        )
        .selectExpr(
            "*",
            "try_element_at(old, column_name) AS old_type",
            "try_element_at(new, column_name) AS new_type",
        )
        .filter("NOT old_type <=> new_type")
        .selectExpr(
            "table_name",
            "drop_date",
            "column_name",
            "CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change",
            "old_type",
            "new_type",
        )
    )


def _infer_column_types(landing: Landing, files: Sequence[LandingFile]) -> DataFrame:
    """Return one row per header column with its inferred type.

    `seen` is true for at least one column of each file with records. `named` is false for duplicate column names after
    the first occurrence.
    """
    headers = create_report_df(
        landing.spark,
        [(file.name, file.table, file.drop_date, file.header) for file in files],
        "file_name string, table_name string, drop_date string, header array<string>",
    )
    # Values that start with neither a minus sign nor a digit are text, so skip the regex checks for them.
    type_flag = f"""
        CASE
            WHEN value IS NULL THEN 0
            WHEN NOT (value >= '-' AND value < ':') THEN {_TEXT}
            WHEN {strict_cast("value", "bigint")} IS NOT NULL THEN {_WHOLE}
            WHEN {strict_cast("value", "double")} IS NOT NULL THEN {_FRACTIONAL}
            WHEN {strict_cast("value", "timestamp")} IS NOT NULL THEN {_TIMESTAMP}
            ELSE {_TEXT}
        END"""
    type_masks = (
        split_into_fields(landing, files)
        .selectExpr(
            "file_name", "posexplode(if(shaped, fields, array(''))) AS (index, field)"
        )
        .selectExpr("file_name", "index", f"{unquote('field')} AS value")
        .groupBy("file_name", "index")
        .agg(F.expr(f"bit_or({type_flag}) AS kinds"))
    )
    inferred_type = f"""
        CASE
            WHEN kinds = {_WHOLE} THEN 'bigint'
            WHEN kinds IN ({_FRACTIONAL}, {_WHOLE | _FRACTIONAL}) THEN 'double'
            WHEN kinds = {_TIMESTAMP} THEN 'timestamp'
            ELSE 'string'
        END"""
    return (
        headers.selectExpr("*", "posexplode(header) AS (index, column_name)")
        .join(type_masks, ["file_name", "index"], "left")
        .selectExpr(
            "file_name",
            "table_name",
            "drop_date",
            "index + 1 AS position",
            "column_name",
            f"{inferred_type} AS inferred_type",
            "kinds IS NOT NULL AS seen",
            "array_position(header, column_name) = index + 1 AS named",
        )
    )
