"""Synthetic labelled findings to train on until a team has labelled its own. All values are generated from hashes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallydock.functions.sql_text import literal
from tallydock.llm.secret_features import (
    DICTIONARY,
    HARMLESS_WORDS,
    PROVIDER_PREFIXES,
    SAMPLE_WORDS,
    SECRET_WORDS,
)

_ASSIGNMENTS = (' = "', " = '", "=", '="', ": ", '": "', " ")
_PATHS = (
    "",
    "web",
    "news",
    "forum/thread",
    "src/app.py",
    "lib/client.js",
    ".env",
    "config/prod.yaml",
    "README.md",
)
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/basic.js",
    "fixtures/users.json",
)
_GENERATED_PATHS = ("package-lock.json", "Cargo.lock", "go.sum", "build/manifest.json")
_SHORT_WORDS = (
    "true",
    "False",
    "null",
    "None",
    "str",
    "int",
    "yes",
    "no",
    "a",
    "I",
    "it",
    "be",
    "$",
    "...",
    "-",
    "|",
)


def generate_starter_findings(
    spark: SparkSession, num_rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate `value`, `before`, `after`, `path` and `is_secret` for common types of leaks and false positives."""
    salts = count()

    def random_int(low: int, high: int) -> str:
        return (
            f"int({low} + pmod(xxhash64(id, {seed}, {next(salts)}), {high - low + 1}))"
        )

    def choose_expr(*expressions: str) -> str:
        return f"elt({random_int(1, len(expressions))}, {', '.join(expressions)})"

    def choose_literal(choices: Sequence[str]) -> str:
        return f"array({', '.join(map(literal, choices))})[{random_int(0, len(choices) - 1)}]"

    def random_word() -> str:
        return choose_literal(DICTIONARY)

    def random_assignment(names: Sequence[str]) -> str:
        prefix = choose_expr("''", "prose", f"{random_word()} || '_'")
        return f"{prefix} || {choose_literal(names)} || {choose_literal(_ASSIGNMENTS)}"

    random_df = spark.range(num_rows, numPartitions=1).selectExpr(
        "id",
        f"sha2(concat(id, '/', {seed}), 512) AS hex",
        f"translate(base64(unhex(sha2(concat({seed}, '+', id), 512))), '=\\r\\n', '') AS mixed",
        f"concat_ws(' ', {random_word()}, {random_word()}, {choose_literal(('and', 'of', 'in', 'see', 'was', 'at', 'to'))}, '') AS prose",
    )
    hexadecimal = f"left(hex, {random_int(20, 64)})"
    base64 = f"left(mixed, {random_int(20, 64)})"
    fragments_df = random_df.selectExpr(
        "id",
        "prose",
        f"{choose_expr(hexadecimal, f'upper({hexadecimal})', base64, f'translate({base64}, "+/", "xY")')} AS random",
        f"{choose_literal((*PROVIDER_PREFIXES, 'eyJ'))} || {choose_expr(base64, 'upper(left(mixed, 16))')} AS issued",
        f"concat('-----BEGIN PRIVATE KEY-----', repeat(mixed, {random_int(1, 30)}), '-----END PRIVATE KEY-----') AS block",
        f"{choose_expr(f'left(mixed, {random_int(8, 14)})', f'initcap({random_word()}) || left(hex, 5) || "!"')} AS password",
        f"{choose_expr(f'left(mixed, {random_int(5, 7)})', f'left({random_word()}, 6) || {random_int(1, 99)}')} AS short_password",
        f"{choose_expr(choose_literal(_SHORT_WORDS), random_word(), f'initcap({random_word()})', f'string({random_int(0, 512)})')}"
        f" || {choose_literal(('', '', '.'))} AS short_word",
        f"left(translate(hex, 'abcdef', '739184'), {random_int(8, 24)}) AS digits",
        "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-') AS uuid",
        f"concat_ws({choose_literal(('', '_', '-', '/', '.'))}, {random_word()}, initcap({random_word()}), initcap({random_word()}),"
        f" {choose_expr(random_word(), f'string({random_int(1, 64)})')}) AS identifier",
        f"left(translate(hex, '0123456789', 'tionsrhelu'), {random_int(8, 22)}) AS plain",
        f"{choose_expr(f'"your_" || {random_word()} || "_here"', f'upper({random_word()} || "_" || {random_word()})')} AS placeholder",
        f"{choose_literal(('', '', *PROVIDER_PREFIXES))} || repeat({choose_literal(('x', 'X', '0', '*'))}, {random_int(8, 40)}) AS blank",
        f"{random_assignment(SECRET_WORDS)} AS secret_name",
        f"{random_assignment(HARMLESS_WORDS)} AS harmless_name",
        f"{random_assignment(('name', 'note', 'class', 'title', 'path', 'order'))} AS other_name",
        f"{choose_literal(_PATHS)} AS path",
    )
    any_context = choose_expr("prose", "secret_name", "harmless_name", "other_name")
    url_prefix = choose_expr(f"'postgres://' || {random_word()} || ':'", "'redis://:'")
    templates = [
        (True, "random", "secret_name", "path"),
        (True, "random", "upper(secret_name)", "path"),
        (True, "issued", any_context, "path"),
        (True, choose_expr("issued", "block"), choose_expr("''", "prose"), "path"),
        (True, "password", choose_expr("secret_name", url_prefix), "path"),
        (
            True,
            "short_password",
            choose_expr("secret_name", "upper(secret_name)", url_prefix),
            "path",
        ),
        (False, "short_word", choose_expr("secret_name", any_context), "path"),
        (
            False,
            "random",
            "harmless_name",
            choose_expr("path", choose_literal(_GENERATED_PATHS)),
        ),
        (
            False,
            "random",
            choose_expr("prose", "other_name"),
            choose_expr("path", choose_literal(_GENERATED_PATHS)),
        ),
        (
            False,
            "random",
            f"{choose_literal(SAMPLE_WORDS)} || '_' || {choose_literal(SECRET_WORDS)} || '='",
            choose_literal(_SAMPLE_PATHS),
        ),
        (
            False,
            choose_expr("digits", "uuid"),
            choose_expr("prose", "harmless_name", "other_name"),
            "path",
        ),
        (
            False,
            "identifier",
            any_context,
            choose_expr("path", choose_literal(_SAMPLE_PATHS)),
        ),
        (False, "plain", choose_expr("prose", "other_name"), "path"),
        (
            False,
            choose_expr("placeholder", "blank"),
            "secret_name",
            choose_expr("path", choose_literal(_SAMPLE_PATHS)),
        ),
    ]
    after = choose_expr("''", "'\"'", "'\" ' || prose", "' ' || prose")
    finding_structs = ", ".join(
        f"named_struct('value', {value}, 'before', {before}, 'after', {after}, 'path', {path}, 'is_secret', {label})"
        for label, value, before, path in templates
    )
    return fragments_df.selectExpr(
        f"inline(slice(array({finding_structs}), int(id % {len(templates)}) + 1, 1))"
    )
