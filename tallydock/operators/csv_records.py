"""Parse raw CSV records into typed rows, in a single pass over any number of files with differing headers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.csv_fields import split_fields, strict_cast, unquote
from tallydock.functions.sql_text import literal
from tallydock.schema import COLUMN_TYPES, disambiguate_column_names
from tallydock.session import create_report_df
from tallydock.sources.landing import Landing, LandingFile

BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
QUARANTINE_COLUMNS = ("file_name", "record_text", "reason", "column_name")

# A column name and its zero-based occurrence index, which distinguishes duplicate names in a header.
ColumnKey = tuple[str, int]


def parse_csv_records(
    landing: Landing,
    files: Sequence[LandingFile],
    columns: Sequence[str] = (),
    types: Mapping[str, str] = COLUMN_TYPES,
) -> DataFrame:
    """Parse each record using its own file's header.

    Returns `file_name`, `drop_date`, `record_text`, and:
    - `row`: a struct of the requested `columns`, named by `disambiguate_column_names`; missing columns are null;
    - `reason`: null for a well-formed record, `bad_shape` for invalid quoting or a wrong field count, else `bad_value`;
    - `column_name`: for `bad_value`, the first column in header order whose value cannot be cast to its type.

    Names match exactly, and requesting a name twice selects its first and second occurrences. All typed columns in a
    header are validated, whether requested or not.
    """
    typed_keys = sorted(
        {
            key
            for file in files
            for key in _build_column_keys(file.header)
            if types.get(key[0], "string") != "string"
        }
    )
    slots = {
        key: slot
        for slot, key in enumerate(
            dict.fromkeys([*_build_column_keys(columns), *typed_keys])
        )
    }
    text_exprs = [
        f"{unquote(f'get(fields, positions[{slot}])')} AS text_{slot}"
        for slot in slots.values()
    ]
    cast_exprs = [
        f"{strict_cast(f'text_{s}', types.get(name, 'string'))} AS value_{s}"
        for (name, _), s in slots.items()
    ]
    error_positions = [
        f"if(text_{s} IS NOT NULL AND value_{s} IS NULL, positions[{s}], NULL)"
        for s in map(slots.get, typed_keys)
    ]
    row_fields = ", ".join(
        f"{literal(name)}, value_{slot}"
        for slot, name in enumerate(disambiguate_column_names(columns))
    )
    result_expr = f"""
        named_struct(
            'row', named_struct({row_fields}),
            'reason', CASE WHEN NOT shaped THEN '{BAD_SHAPE}' WHEN misfit IS NOT NULL THEN '{BAD_VALUE}' END,
            'column_name', if(shaped, get(header, misfit), NULL))"""
    return (
        split_into_fields(landing, files, list(slots))
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            "*",
            f"least({', '.join([*error_positions, 'int(NULL)', 'int(NULL)'])}) AS misfit",
        )
        # The generator blocks predicate pushdown. Otherwise, filtering the result would parse each record many times.
        .selectExpr(
            "file_name", "drop_date", "record_text", f"inline(array({result_expr}))"
        )
    )


def split_into_fields(
    landing: Landing, files: Sequence[LandingFile], keys: Sequence[ColumnKey] = ()
) -> DataFrame:
    """Split records into raw `fields` and add the header `positions` of `keys`.

    `shaped` is true when a record's field count matches its header.
    """
    records = _with_header_positions(landing, files, keys).selectExpr(
        "*", f"{split_fields('record_text')} AS fields"
    )
    return records.selectExpr("*", "size(fields) <=> size(header) AS shaped")


def select_well_formed(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the typed columns of well-formed records, preceded by any `extra_columns` such as `drop_date`."""
    return parsed.filter("reason IS NULL").select(*extra_columns, "row.*")


def malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed records with their original text and failure reason."""
    return parsed.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def _build_column_keys(names: Sequence[str]) -> list[ColumnKey]:
    occurrences = defaultdict(count)
    return [(name, next(occurrences[name])) for name in names]


def _with_header_positions(
    landing: Landing, files: Sequence[LandingFile], keys: Sequence[ColumnKey]
) -> DataFrame:
    """Read records with their file's `drop_date`, `header`, and the header `positions` of `keys` (-1 if absent)."""

    def get_positions(header: tuple[str, ...]) -> list[int]:
        position_by_key = {
            key: position for position, key in enumerate(_build_column_keys(header))
        }
        return [position_by_key.get(key, -1) for key in keys]

    records = landing.records(files)
    if len(files) == 1 and files[0].header:
        (file,) = files
        return records.selectExpr(
            "*",
            f"string({literal(file.drop_date) if file.drop_date else 'NULL'}) AS drop_date",
            f"array({', '.join(map(literal, file.header))}) AS header",
            f"array({', '.join(map(str, get_positions(file.header)))}) AS positions",
        )
    layouts = create_report_df(
        landing.spark,
        [
            (file.name, file.drop_date, file.header, get_positions(file.header))
            for file in files
        ],
        "file_name string, drop_date string, header array<string>, positions array<int>",
    )
    return records.join(F.broadcast(layouts), "file_name")
