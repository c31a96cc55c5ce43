"""SQL expressions for strict CSV parsing and validation.

The dialect is RFC 4180: commas separate fields, and a quoted field may contain commas, line breaks and doubled quotes.
A backslash is an ordinary character, nothing is trimmed, and an empty field is null whether quoted or not.

Spark's CSV source is too permissive for an audited import. It accepts stray quotes, skips blank lines, rounds decimals,
and lets an unclosed quote in a last field consume the rest of the file without an error.
"""

from __future__ import annotations

import re

from tallydock.functions.sql_text import literal

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_UNTERMINATED_RECORD = rf'(?:{_FIELD},)*+"{_QUOTED_CONTENT}'

_INTEGER = "-?[0-9]++"
_TYPE_PATTERNS = {
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(?:\.[0-9]++)?",
    "timestamp": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z",
}
_DECIMAL_TYPE = re.compile(r"decimal\([0-9]+, *([0-9]+)\)")


def split_records(text: str) -> str:
    """Return SQL that splits CSV text into an array of records. A line with malformed quoting is its own record."""
    pattern = rf'(?!\z)([^"\n]*+|{_RECORD}\r?|[^\n]*+)(?:\n|\z)'
    return f"regexp_extract_all({text}, {literal(pattern)}, 1)"


def split_fields(record: str) -> str:
    """Return SQL that splits a record into an array of fields, keeping quotes; null for invalid quoting or UTF-8."""
    return f"""
        CASE
            WHEN NOT is_valid_utf8({record}) THEN NULL
            WHEN NOT contains({record}, '"') AND NOT contains({record}, '\\n') THEN split({record}, ',')
            WHEN {_full_match(record, _RECORD)} THEN regexp_extract_all({record} || ',', {literal(f"({_FIELD}),")}, 1)
        END"""


def unquote(field: str) -> str:
    """Return SQL that strips a field's enclosing quotes and unescapes doubled quotes; null for an empty field."""
    return f"""
        CASE
            WHEN {field} IN ('', '""') THEN NULL
            WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
            ELSE {field}
        END"""


def strict_cast(value: str, data_type: str) -> str:
    """Return SQL that casts `value` to `data_type`; null unless it has that type's format and fits without rounding."""
    if data_type == "string":
        return value
    return f"if({_full_match(value, _get_type_pattern(data_type))}, try_cast({value} AS {data_type}), NULL)"


def opens_record(line: str) -> str:
    """Return SQL that checks whether a line is a valid start of a record and ends inside a quoted field."""
    return f"""(contains({line}, '"') AND {_full_match(line, _UNTERMINATED_RECORD)})"""


def continues_record(line: str) -> str:
    """Return SQL that checks whether a line starting inside a quoted field is well-formed and ends inside one."""
    return f"""(NOT contains({line}, '"') OR {_full_match(line, f'{_QUOTED_CONTENT}(?:",{_UNTERMINATED_RECORD})?')})"""


def closes_record(line: str) -> str:
    """Return SQL that checks whether a line starting inside a quoted field is a valid end of a record."""
    return f"""(contains({line}, '"') AND {_full_match(line, rf'{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?')})"""


def _get_type_pattern(data_type: str) -> str:
    if decimal_match := _DECIMAL_TYPE.fullmatch(data_type):
        return rf"{_INTEGER}(?:\.(?=[0-9])[0-9]{{0,{decimal_match[1]}}}0*+)?"
    if data_type not in _TYPE_PATTERNS:
        raise ValueError(f"CSV columns cannot have the type {data_type}")
    return _TYPE_PATTERNS[data_type]


def _full_match(text: str, pattern: str) -> str:
    anchored = rf"\A{pattern}\z"
    return f"{text} RLIKE {literal(anchored)}"
