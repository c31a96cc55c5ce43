"""Sentence-based license detection (German et al., 2010), using built-in functions and no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.frames import PassthroughColumns, with_columns_computed_once, let
from tallydock.llm.license_catalog import (
    NEGATED_GRANT_PATTERN,
    NORMALIZATION_RULES,
    ADDITIONAL_LICENSE_PATTERN,
    GRANT_PREFIX,
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
)

UNKNOWN = "unknown"

# A sentence ends at terminal punctuation before whitespace (except the "v." of a version) or at a line without words.
# A single line break is not a boundary, since license texts are wrapped and often contain comment markers.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)[^\s\p{Alnum}]{0,4}\s|\n[^\p{L}\p{N}\n]{0,80}\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, Sequence[str]]] = RULES,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Scan the full `text` of each row and add the detected `licenses` and supporting `legal_sentences`.

    Each sentence containing one of `stems` is normalized and labeled with the first matching ID in `sentence_patterns`,
    or `unknown`. `legal_sentences` lists each one's zero-based `position` among all sentences and its `id`. The `rules`
    are then matched against that sequence in order. An unknown legal sentence breaks a match, so a license with a
    custom clause is not mistaken for the original. A notice that names several licenses, such as "MIT OR Apache-2.0",
    produces one entry per license, all at the same position.

    `licenses` is sorted and deduplicated, and is empty for null or empty text. Rows are scanned independently. All rows
    and columns are preserved, except that the results overwrite columns of the same name. Empty input returns an empty
    DataFrame.
    """

    def classify_sentence(sentence: Column) -> Column:
        patterns = [(UNKNOWN, NEGATED_GRANT_PATTERN), *sentence_patterns.items()]
        return F.coalesce(
            *(F.when(sentence.rlike(rf"\b(?:{p})\b"), name) for name, p in patterns),
            F.lit(UNKNOWN),
        )

    def label_legal_sentence(sentence: Column, position: Column) -> Column:
        parts = let(_normalize_sentence(sentence), _split_notices)
        labels = F.transform(
            parts,
            lambda part: F.struct(
                position.alias("position"), classify_sentence(part).alias("id")
            ),
        )
        return F.when(sentence.rlike(rf"(?i)\b(?:{'|'.join(stems)})"), labels)

    passthrough = PassthroughColumns(docs, "text")
    sentences = F.split(F.coalesce("text", F.lit("")), _SENTENCE_END)
    labeled_df = with_columns_computed_once(
        passthrough.rows,
        _legal=F.flatten(F.array_compact(F.transform(sentences, label_legal_sentence))),
    )
    licenses = F.when(
        F.size("_legal") > 0, _match_rules(F.col("_legal.id"), rules)
    ).otherwise(F.array())
    return passthrough.restore(
        labeled_df, licenses=licenses, legal_sentences=F.col("_legal")
    )


def _normalize_sentence(sentence: Column) -> Column:
    expanded = F.regexp_replace(F.lower(sentence), r"(?<=[0-9])\+", " or later")
    cleaned = F.trim(F.regexp_replace(expanded, r"[^\p{L}\p{N}]+", " "))
    return reduce(
        lambda text, pattern: F.regexp_replace(
            text, pattern, NORMALIZATION_RULES[pattern]
        ),
        NORMALIZATION_RULES,
        cleaned,
    )


def _split_notices(sentence: Column) -> Column:
    """Split a normalized sentence into one notice per granted license, leaving other sentences intact."""
    is_grant = sentence.contains(GRANT_PREFIX) & ~sentence.rlike(NEGATED_GRANT_PATTERN)
    return F.split(
        F.when(
            is_grant,
            F.regexp_replace(sentence, ADDITIONAL_LICENSE_PATTERN, f"\n{GRANT_PREFIX}"),
        ).otherwise(sentence),
        "\n",
    )


def _match_rules(
    sentence_ids: Column, rules: Sequence[tuple[str, Sequence[str]]]
) -> Column:
    """Return the matching licenses by serializing the IDs as `<a><b>` and consuming each rule's sequence in order."""

    def make_state(remaining: Column, matched: Column) -> Column:
        return F.struct(remaining.alias("rest"), matched.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        updated = make_state(
            F.replace(acc["rest"], rule[1], F.lit("-")),
            F.array_append(acc["found"], rule[0]),
        )
        return F.when(acc["rest"].contains(rule[1]), updated).otherwise(acc)

    serialized_rules = F.array(
        *(F.lit([name, f"<{'><'.join(sequence)}>"]) for name, sequence in rules)
    )
    initial_state = make_state(
        F.format_string("<%s>", F.array_join(sentence_ids, "><")),
        F.array().cast("array<string>"),
    )
    return F.sort_array(
        F.array_distinct(
            F.aggregate(serialized_rules, initial_state, apply_rule)["found"]
        )
    )
