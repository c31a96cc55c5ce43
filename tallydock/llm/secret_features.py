"""Features that separate real credentials from false positives: value format, file path and surrounding words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.llm.frames import let

# Words that are common in identifiers and placeholders but unlikely in random keys.
DICTIONARY = tuple("""
    access account add admin api app application array auth base buffer build cache change check class client code
    config connection content context controller count create current data default delete demo dummy element enter
    environment error event example factory fake field file filter format from function get goes group handler header
    here host index input insert instance item key list load local manager message method model module name node number
    object option output package page parse password path placeholder private project provider public query read
    redacted replace request resource response result sample secret server service session set setting source state
    store stream string system table test text the this time token type update user util value version view with your
    """.split())

# Context keywords that indicate a credential, a harmless random value, and an example value, respectively.
SECRET_WORDS = (
    "token",
    "secret",
    "key",
    "apikey",
    "password",
    "passwd",
    "pwd",
    "credential",
    "auth",
    "bearer",
)
HARMLESS_WORDS = (
    "sha",
    "md",
    "hash",
    "checksum",
    "digest",
    "commit",
    "revision",
    "id",
    "uuid",
    "etag",
    "integrity",
)
SAMPLE_WORDS = ("example", "sample", "dummy", "fake", "placeholder")

# Token prefixes used by well-known service providers.
PROVIDER_PREFIXES = (
    "AKIA",
    "AIza",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "sk-",
)

_SAMPLE_PATH = r"(?<![a-z])(tests?|examples?|samples?|docs?|fixtures?|mocks?)/"
_GENERATED_PATH = r"lock(\.\w+)?$|\.sum$|manifest|\.min\.js$"
_SETTINGS_PATH = (
    r"\.env|config|settings|credentials|secrets|\.(ya?ml|ini|properties|pem)$"
)


def extract_finding_features(
    value: Column | str, before: Column | str, after: Column | str, path: Column | str
) -> Column:
    """Build a numeric feature struct from a candidate's value, context and path. Nulls are treated as empty strings."""
    value, before, after, path = (
        F.coalesce(column, F.lit("")) for column in (value, before, after, path)
    )
    inputs = F.array(
        value, before, _normalize_words(before), _normalize_words(after), F.lower(path)
    )
    return let(
        inputs, lambda parts: _build_feature_struct(*(parts[i] for i in range(5)))
    )


def _build_feature_struct(
    value: Column,
    before: Column,
    words_before: Column,
    words_after: Column,
    path: Column,
) -> Column:
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(text: Column, pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    def has_preceding_keyword(max_words: int, keywords: Sequence[str]) -> Column:
        return words_before.rlike(
            rf" ({'|'.join(keywords)})s? (\w+ ){{0,{max_words - 1}}}$"
        )

    features = {
        "length": length,
        "class_changes": F.regexp_count(
            value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")
        )
        / length,
        "digit_changes": F.regexp_count(
            value, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")
        )
        / length,
        "unchanged": F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
        "digits": match_ratio(value, "[0-9]"),
        "separators": match_ratio(value, "[-_./]"),
        "dictionary_coverage": match_ratio(
            F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "known_start": value.rlike(f"^({'|'.join(PROVIDER_PREFIXES)}|eyJ|-----BEGIN)"),
        "sample_path": path.rlike(_SAMPLE_PATH),
        "generated_path": path.rlike(_GENERATED_PATH),
        "settings_path": path.rlike(_SETTINGS_PATH),
        "assigned": before.rlike(r"""[:=]\s*["']?$"""),
        "named_secret": has_preceding_keyword(1, SECRET_WORDS)
        | before.rlike(r"://[^\s/:]*:$"),
        "near_secret": has_preceding_keyword(3, SECRET_WORDS),
        "named_harmless": has_preceding_keyword(1, HARMLESS_WORDS),
        "near_sample": has_preceding_keyword(3, SAMPLE_WORDS)
        | words_after.rlike(rf"^ (\w+ ){{0,2}}({'|'.join(SAMPLE_WORDS)}) "),
    }
    return F.struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )


def _normalize_words(text: Column) -> Column:
    """Normalize text to lowercase words, splitting `camelCase` names, with a single space around each word."""
    split_text = F.regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " ")
    return F.regexp_replace(
        F.lower(F.format_string(" %s ", split_text)), "[^a-z]+", " "
    )
