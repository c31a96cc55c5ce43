"""Quoting for SQL identifiers and literals. Column names come from CSV headers and may contain any character."""


def identifier(name: str) -> str:
    """Quote `name` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote `text` as a string literal. Dollar signs are escaped, since Spark substitutes `${...}` in SQL text."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
