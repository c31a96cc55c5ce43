import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.llm.arrays import mix64
from tallydock.llm.queries import DEDUPLICATED_PASSAGES_SQL, deduplicated_passages
from tallydock.llm.recompression import window_symbols
from tallydock.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import (
    assert_tables_equal,
    sort_rows,
    collect_sorted_rows,
    sample_dir,
)


def brute_force_substring_dedup(rows, window):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, _, words in sorted(ranked_docs, key=lambda row: row[0]):
        for i in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[i : i + window]), rank)
    for rank, doc_id, words in ranked_docs:
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if min_rank_by_ngram[tuple(words[i : i + window])] < rank
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_positions
        ], len(words), len(removed_positions)


WORDS = st.lists(st.integers(1, 3), max_size=40)


@settings(deadline=None, max_examples=300)
@given(WORDS, st.lists(st.integers(1, 3), min_size=1, max_size=60), WORDS)
def test_window_symbol_is_independent_of_context(prefix, window, suffix):
    window_hashes, context_hashes = (
        mix64(np.array(words, np.uint64))
        for words in (window, prefix + window + suffix)
    )
    assert (
        window_symbols(context_hashes, len(window))[len(prefix)]
        == window_symbols(window_hashes, len(window))[0]
    )


def test_window_symbols_have_low_cardinality_and_few_collisions():
    rng = np.random.default_rng(0)
    first, second = (
        set(window_symbols(mix64(rng.integers(1, 50, 100_000, np.uint64)), 13))
        for _ in range(2)
    )
    assert len(first) < 33_000 and len(first & second) < 30


@pytest.mark.parametrize("window", [1, 4, 13, 50])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    passages = [generate_text(rng, rng.randrange(10, 70)) for _ in range(12)] + [
        "la " * 60,
        "tic toc " * 40,
        "la " * 12,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 70_000)} {passages[0]}",
        generate_text(rng, 500, 3),
        generate_text(rng, 500, 3),
    ]
    for _ in range(120):
        texts.append(
            "\n".join(
                rng.choice(
                    [rng.choice(passages), generate_text(rng, rng.randrange(20))]
                )
                for _ in range(4)
            )
        )
    rows = list(zip(rng.sample(range(-100, 1000), len(texts)), texts, strict=True))
    rows += [rows[-1], (None, passages[1])]
    deduplicated_df = remove_duplicate_substrings(
        with_conflicting_columns(create_documents_df(spark, rows)),
        window,
        block_bytes=20_000,
    )
    actual = [
        (doc_id, split_words(text), *counts)
        for doc_id, text, *counts in collect_sorted_rows(
            deduplicated_df.drop("removed")
        )
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, window))


def test_removes_only_duplicate_spans(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\n\na  b c\ty \n b c d "),
        (3, "a b\n\nx a b"),
        (4, "B c d"),
    ]
    assert collect_sorted_rows(
        remove_duplicate_substrings(create_documents_df(spark, rows), window=3)
    ) == [
        (1, "a b c d", 4, 0, []),
        (2, " x\n\ny \n ", 8, 6, [{"start": 1, "end": 4}, {"start": 5, "end": 8}]),
        (3, "a b\n\n", 5, 3, [{"start": 2, "end": 5}]),
        (4, "B c d", 3, 0, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(remove_duplicate_substrings(create_documents_df(spark, [])))
        == []
    )


def test_query_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir('sf0.01')}/documents.parquet'"
        )
        assert_tables_equal(
            deduplicated_passages(spark, sample_dir("sf0.01")),
            pa.table(connection.sql(DEDUPLICATED_PASSAGES_SQL)),
        )
