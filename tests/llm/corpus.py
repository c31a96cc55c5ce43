"""Synthetic test corpora and shared test helpers."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.session import create_report_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "  padded \r\n\r\n text\twith\vall\fkinds of space  ",
    "no break here\x1c\x85 nor there",
    "É é İ ß Σ 語 😀 é",
    "nul\x00byte and <|endoftext|> and ▁marks▁ <s>",
]

# Names that collide with operator output or intermediate columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "TEXT Doc_Id words count block score ids kept position length fingerprint site f rule pivot _row _seed _salt "
    "_legal _values _carried_0 a.b `"
).split()


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from rows of `doc_id`, `text` and optionally `source`."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return create_report_df(
        spark, padded_rows, "doc_id bigint, text string, source string"
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate text from words of three to nine letters with a Zipf-like frequency distribution."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("etaoinshrd"[int(digit)] for digit in str(rank * 37 + 100))
        for rank in ranks
    )


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=df).first()[0]


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|UDF", get_query_plan(df))
