"""Expressions for building prompts, parsing tags from replies, normalizing text and extracting phrases."""

from __future__ import annotations

import string
import unicodedata
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.chat.prompts import TAG_TEMPLATE, split_template
from tallydock.functions.sql_text import literal

# Code points handled by `fold_text`: Latin, Greek and Cyrillic, Latin Extended Additional, and full-width ASCII.
_FOLDED_RANGES = (range(0x41, 0x530), range(0x1E00, 0x1F00), range(0xFF01, 0xFF5F))
_COMBINING_ACCENTS = r"[\x{300}-\x{36F}]+"
_NOT_LETTERS = r"[^\p{L}\p{M}]+"


def build_prompt(description: str, template: str = TAG_TEMPLATE) -> Column:
    """Insert the description into `template` verbatim. A null description gives a null prompt."""
    before, after = split_template(template)
    return F.concat(F.lit(before), description, F.lit(after))


def clean_tag(raw_tag: str) -> str:
    """Return SQL that trims spaces and periods from one tag of a comma-separated reply and lowercases ASCII letters."""
    return f"translate(btrim({raw_tag}, ' .'), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def parse_reply_tags(reply: str) -> str:
    """Return SQL for the distinct lowercase tags in a hosted model's reply. Tags may be quoted or newline-separated."""
    tags = rf"""transform(split(lower({reply}), '[,\n]'), piece -> btrim(piece, ' \t\r."\''))"""
    return f"array_except({tags}, array(''))"


def fold_text(text: str) -> str:
    """Return SQL that lowercases `text`, strips accents and converts full-width characters to ASCII."""
    source_chars, folded_chars = _build_folding_table()
    without_marks = f"regexp_replace({text}, {literal(_COMBINING_ACCENTS)}, '')"
    return (
        f"translate({without_marks}, {literal(source_chars)}, {literal(folded_chars)})"
    )


def normalize_words(text: str) -> str:
    """Return SQL for the folded words of `text`, joined by single spaces. Digits and punctuation act as separators."""
    return f"trim(regexp_replace({fold_text(text)}, {literal(_NOT_LETTERS)}, ' '))"


def extract_phrases(words: str) -> str:
    """Return SQL for the distinct unigrams and bigrams in the output of `normalize_words`."""
    bigrams = f"regexp_extract_all({words}, '(?<![^ ])(?=([^ ]++ [^ ]++))', 1)"
    return f"array_union(split({words}, ' '), {bigrams})"


@cache
def _build_folding_table() -> tuple[str, str]:
    replacements = {}
    for character in map(chr, chain(*_FOLDED_RANGES)):
        folded = "".join(
            c
            for c in unicodedata.normalize("NFKD", character.lower())
            if not unicodedata.combining(c)
        )
        if len(folded) == 1 and folded != character:
            replacements[character] = folded
    return "".join(replacements), "".join(replacements.values())
