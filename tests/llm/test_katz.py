import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallydock.llm.katz import KatzModel, good_turing_discounts, score_texts, train_katz
from tallydock.llm.ngrams import BOUNDARY_CODE, Ngrams, sort_hashes
from tallydock.llm.queries import katz_scores
from tallydock.operators.skew import join_lookup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

END, UNKNOWN = " end", " unknown"


class ReferenceKatzModel:
    """Brute-force Katz model that computes backoff weights by summing over the whole vocabulary."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for context, word in self.steps(text):
                for start in range(len(context) + 1):
                    self.following[context[start:]][word] += 1
        self.unigrams = self.following[()]
        counts_of_counts = defaultdict(Counter)
        for context, word_counts in self.following.items():
            counts_of_counts[len(context)].update(word_counts.values())
        self.freed = [
            good_turing_discounts(counts_of_counts[size], 5) for size in range(order)
        ]
        self.distribution = cache(self._distribution)

    def steps(self, text):
        tokens = [END, *split_lowercase_words(text), END]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def _distribution(self, context):
        seen = self.following.get(context, {})
        discounts = self.freed[len(context)]
        if context and not seen:
            return self.distribution(context[1:])
        discounted = {
            word: count - discounts[min(count, len(discounts) - 1)]
            for word, count in seen.items()
        }
        total = sum(seen.values()) + (discounted == dict(seen))
        backoff_probs = self.distribution(context[1:]) if context else {UNKNOWN: 1.0}
        unseen = {
            word: prob for word, prob in backoff_probs.items() if word not in seen
        }
        weight = (1 - sum(discounted.values()) / total) / sum(unseen.values())
        probs = {word: count / total for word, count in discounted.items()} | {
            w: weight * p for w, p in unseen.items()
        }
        assert sum(probs.values()) == pytest.approx(1)
        return probs

    def row(self, text):
        ngrams = [
            (context, word if word in self.unigrams else UNKNOWN)
            for context, word in self.steps(text)
        ]
        smoothed_total = self.unigrams.total() + 0.5 * (len(self.unigrams) + 1)
        unigram_score = sum(
            log10((self.unigrams[word] + 0.5) / smoothed_total) for _, word in ngrams
        )
        katz_score = sum(
            log10(self.distribution(context)[word]) for context, word in ngrams
        )
        return (
            len(ngrams),
            sum(word != UNKNOWN for _, word in ngrams),
            unigram_score,
            katz_score,
        )


def assert_close(actual, expected):
    assert actual == [
        (*row[:-2], *(pytest.approx(score, rel=1e-9) for score in row[-2:]))
        for row in sort_rows(expected)
    ]


def test_good_turing_discounts_match_formula_and_reserve_singleton_mass():
    counts_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40, 7: 500}
    discounts = good_turing_discounts(counts_of_counts, 5)
    assert 1 - discounts[1] == pytest.approx(
        (2 * 300 / 1000 - 6 * 40 / 1000) / (1 - 6 * 40 / 1000)
    )
    assert sum(
        discount * counts_of_counts.get(count, 0)
        for count, discount in enumerate(discounts)
    ) == pytest.approx(1000)
    assert len(good_turing_discounts(counts_of_counts | {5: 400}, 5)) == 5
    assert (
        good_turing_discounts({}, 5)
        == good_turing_discounts({1: 1, 2: 9, 3: 9}, 5)
        == [0, 0.5, 0]
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(40), 400) for _ in range(60)),
        *["always this pair"] * 9,
    ]
    unseen_texts = [generate_text(rng, 30, 900) for _ in range(20)] + [
        "always something else",
        "ALWAYS this pair " * 30_000,
    ]
    rows = [*enumerate(train_texts + unseen_texts), (3, "one"), (None, "one")]
    train_katz(
        with_conflicting_columns(create_documents_df(spark, enumerate(train_texts))),
        order,
    ).save(str(tmp_path / "model"))
    scores_df = score_texts(
        KatzModel.load(spark, str(tmp_path / "model")),
        with_conflicting_columns(create_documents_df(spark, rows)),
    )
    reference = ReferenceKatzModel(train_texts, order)
    assert_close(
        collect_sorted_rows(scores_df),
        [(doc_id, *reference.row(text)) for doc_id, text in rows],
    )


def test_query_trains_on_80_percent_and_beats_unigram_baseline_on_holdout(
    spark, spark_settings, tmp_path
):
    rng = random.Random(5)
    phrases = [generate_text(rng, 3, 300) for _ in range(150)]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" ".join(rng.choices(phrases, k=6)) for _ in range(150)),
            ]
        )
    )
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows}
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if not held_out[doc_id]], 2
    )
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(katz_scores(spark, str(tmp_path)))
    expected_scores = [(doc_id, reference.row(text)) for doc_id, text in rows]
    assert_close(
        actual,
        [
            (n, held_out[n], *row[:2], reference.unigrams.total(), *row[2:])
            for n, row in expected_scores
        ],
    )
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0


def test_only_bigrams_ending_in_rare_words_require_shuffle_join(spark, monkeypatch):
    join_row_counts = []

    def spy_join_lookup(df, *args):
        join_row_counts.append(df.count())
        return join_lookup(df, *args)

    monkeypatch.setattr("tallydock.llm.katz.join_lookup", spy_join_lookup)
    model = train_katz(
        create_documents_df(
            spark, enumerate(["a b c a c b", "b a rare a"]), partitions=1
        )
    )
    assert (model.tables[1].count(), join_row_counts) == (12, [1])


@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1 << 20, 1 << 63, (1 << 64) - 8]), st.integers(0, 7)
        ).map(sum)
    )
)
def test_sorts_hashes_differing_only_in_low_bits(hashes):
    sorted_hashes, indices = sort_hashes(np.array(hashes, np.uint64))
    assert sorted_hashes.tolist() == sorted(hashes)
    assert indices.tolist() == sorted(range(len(hashes)), key=hashes.__getitem__)


@given(st.lists(st.integers(0, 3)), st.integers(1, 4))
def test_ngrams_are_counted_and_indexed_by_end_position(codes, order):
    windows = {
        end: tuple(codes[end - order + 1 : end + 1])
        for end in range(order - 1, len(codes))
    }
    expected = {
        end: window
        for end, window in windows.items()
        if BOUNDARY_CODE not in window[1:-1]
    }
    ngrams = Ngrams(np.array(codes, np.uint64), order)
    distinct_ngrams = list(
        zip(*(column.tolist() for column in ngrams.words), strict=True)
    )
    assert {
        end: distinct_ngrams[ngram_id]
        for end, ngram_id in enumerate(ngrams.kinds)
        if ngram_id >= 0
    } == expected
    assert dict(zip(distinct_ngrams, ngrams.counts, strict=True)) == Counter(
        expected.values()
    )


def test_empty_input(spark):
    model = train_katz(create_documents_df(spark, []))
    assert collect_sorted_rows(score_texts(model, create_documents_df(spark, []))) == []
    assert collect_sorted_rows(
        score_texts(model, create_documents_df(spark, [(1, "all unknown")]))
    ) == [(1, 3, 0, 0.0, 0.0)]
