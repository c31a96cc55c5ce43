"""An n-gram language model with Katz backoff (Katz, 1987), trained on a full corpus and stored as DataFrames.

    P(w | h) = discounted(count(h w)) / total(h)    if `h w` was seen
             = backoff(h) * P(w | shorter h)        otherwise

`discounted` applies the Good-Turing discount to a count. `backoff` redistributes the freed probability mass to unseen
words, so that the probabilities for each context sum to one. At the unigram level, that mass goes to a single
out-of-vocabulary token.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.frames import saving_disk, select_texts
from tallydock.llm.messages import read_replies
from tallydock.llm.ngrams import (
    BOUNDARY_CODE,
    EncodedCorpus,
    Ngrams,
    encode_corpus,
    count_ngrams,
    find_frequent_words,
    look_up_ngrams,
    read_codes,
    word_columns,
)
from tallydock.operators.skew import join_lookup
from tallydock.session import materialize, create_report_df
from tallydock.sources.paths import SharedPath

_SUMMARY_SCHEMA = "frequent array<bigint>, freed array<array<double>>, tokens bigint, vocabulary bigint, spare double"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_BROADCAST_RANKS = 1 << 17


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model.

    `tables[k - 1]` holds the k-grams with their `count`, plus `total` and `backoff` for all but the highest order.
    `freed[k - 1][r]` is the discount subtracted from a k-gram count of `r`; the last entry applies to all larger
    counts. `spare` is the total discount across all unigrams.
    """

    tables: Sequence[DataFrame]
    frequent: np.ndarray
    freed: Sequence[Sequence[float]]
    tokens: int
    vocabulary: int
    spare: float

    def save(self, path: str) -> None:
        """Write the model to a new directory so that later Spark applications can load it."""
        spark = self.tables[0].sparkSession
        for order, table in enumerate(self.tables, 1):
            table.write.parquet(f"{path}/order-{order}")
        summary = (self.frequent, self.freed, self.tokens, self.vocabulary, self.spare)
        create_report_df(spark, [summary], _SUMMARY_SCHEMA).write.parquet(
            f"{path}/summary"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        root = SharedPath(spark, path)
        frequent_words, discounts, *totals = spark.read.parquet(
            (root / "summary").literal
        ).first()
        tables = [
            spark.read.parquet((root / f"order-{order + 1}").literal)
            for order in range(len(discounts))
        ]
        return cls(tables, np.array(frequent_words, np.int64), discounts, *totals)


def train_katz(docs: DataFrame, order: int = 2, discount_up_to: int = 5) -> KatzModel:
    """Count every n-gram in `docs` up to `order`, discount counts up to `discount_up_to`, and normalize each context.

    Tokens are ASCII-lowercased words plus an end-of-document token. Null text is treated as empty and contributes only
    the end token. Rows are not deduplicated and n-grams are not pruned. If `docs` is empty, every token is unknown.
    """
    with saving_disk(docs.sparkSession):
        return _train(select_texts(docs), order, discount_up_to)[0]


def train_and_score(
    docs: DataFrame, held_out: Column, order: int = 2, discount_up_to: int = 5
) -> tuple[KatzModel, DataFrame]:
    """Combine `train_katz` on documents that are not `held_out` with `score_texts` on all, encoding each text once."""
    held_out = held_out.eqNullSafe(True)
    with saving_disk(docs.sparkSession):
        model, train_corpus = _train(
            select_texts(docs.filter(~held_out)), order, discount_up_to
        )
        return model, _score(
            model,
            train_corpus.union(
                encode_corpus(select_texts(docs.filter(held_out)), model.frequent)
            ),
        )


def good_turing_discounts(
    count_freqs: Mapping[int, int], max_count: int
) -> list[float]:
    """Return the Katz discount to subtract from each count, starting at 0, given the number of n-grams per count.

    The cutoff is lowered from `max_count` until every discounted count is positive. If no cutoff works, as in a tiny
    corpus, singletons are discounted by 0.5.
    """
    for cutoff in range(max_count, 1, -1):
        if not all(count_freqs.get(count) for count in range(1, cutoff + 2)):
            continue
        correction = (cutoff + 1) * count_freqs[cutoff + 1] / count_freqs[1]
        if correction < 1:
            discounts = [
                (r - (r + 1) * count_freqs[r + 1] / count_freqs[r]) / (1 - correction)
                for r in range(1, cutoff + 1)
            ]
            if all(
                0 <= discount < count for count, discount in enumerate(discounts, 1)
            ):
                return [0.0, *discounts, 0.0]
    return [0.0, 0.5, 0.0]


def score_texts(model: KatzModel, docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` (log10 probability) for each document.

    `base_score` is the log10 probability under a baseline unigram model with add-0.5 smoothing. Tokenization matches
    training. Duplicate rows and null ids are preserved, and other columns are ignored. Texts are never truncated, and
    empty input gives empty output. Only the model's frequent words are broadcast.
    """
    with saving_disk(docs.sparkSession):
        return _score(model, encode_corpus(select_texts(docs), model.frequent))


def _train(
    texts: DataFrame, order: int, discount_up_to: int
) -> tuple[KatzModel, EncodedCorpus]:
    frequent_words = find_frequent_words(texts)
    corpus = encode_corpus(texts, frequent_words)
    tables = [count_ngrams(corpus, n) for n in range(1, order + 1)]
    count_freqs = [
        dict(
            table.groupBy(F.least("count", F.lit(discount_up_to + 2))).count().collect()
        )
        for table in tables
    ]
    discounts = [good_turing_discounts(freqs, discount_up_to) for freqs in count_freqs]
    oov_mass = sum(
        discount * count_freqs[0].get(count, 0)
        for count, discount in enumerate(discounts[0])
    )
    for n in range(1, order):
        tables[n - 1] = materialize(
            _with_backoff(tables, n, discounts, corpus.tokens + (oov_mass == 0))
        )
    return (
        KatzModel(
            tables,
            frequent_words,
            discounts,
            corpus.tokens,
            sum(count_freqs[0].values()),
            oov_mass,
        ),
        corpus,
    )


def _score(model: KatzModel, corpus: EncodedCorpus) -> DataFrame:
    lookups = [
        look_up_ngrams(corpus, table, n).withColumn("size", F.lit(n))
        for n, table in enumerate(model.tables, 1)
    ]
    discounts = model.freed
    num_tokens = model.tokens
    vocab_size = model.vocabulary
    oov_mass = model.spare

    def score_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        codes = read_codes(block["codes"][0])
        stats = [
            _gather_token_stats(codes, lookup_results, n, len(discounts))
            for n in range(1, len(discounts) + 1)
        ]
        counts = stats[0][0][1:]
        doc_starts = np.flatnonzero(codes[:-1] == BOUNDARY_CODE)
        per_token = {
            "n_tokens": np.ones_like(counts),
            "n_known": np.minimum(counts, 1),
            "base_score": np.log10(
                (counts + 0.5) / (num_tokens + 0.5 * (vocab_size + 1))
            ),
            "score": np.log10(
                _compute_probabilities(stats, discounts, num_tokens, oov_mass)
            ),
        }
        per_doc = {
            name: np.add.reduceat(values, doc_starts)
            for name, values in per_token.items()
        }
        return pa.table({"doc_id": block["doc_ids"][0].values, **per_doc})

    lookups_by_block = reduce(DataFrame.union, lookups).groupBy("block")
    return (
        corpus.blocks.groupBy("block")
        .cogroup(lookups_by_block)
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )


def _with_backoff(
    tables: Sequence[DataFrame],
    n: int,
    discounts: Sequence[Sequence[float]],
    unigram_total: int,
) -> DataFrame:
    """Return the n-grams of order `n`, with the `total` and `backoff` weight of each as a context.

    If all of a context's continuations are too frequent to be discounted, its total is incremented by one to reserve
    probability mass for unseen words.
    """

    def sum_discounts(count_col: str, amounts: Sequence[float]) -> Column:
        return F.sum(
            F.lit(list(amounts))[
                F.least(count_col, F.lit(len(amounts) - 1)).cast("int")
            ]
        )

    context_cols = word_columns(n)
    ngrams = tables[n - 1]
    context_stats = (
        _with_lower_counts(tables[n], ngrams, n)
        .groupBy(*context_cols)
        .agg(
            sum_discounts("count", discounts[n]).alias("freed"),
            F.sum("lower_count").alias("lower_count"),
            sum_discounts("lower_count", discounts[n - 1]).alias("lower_freed"),
        )
    )
    if n == 1:
        context_stats = context_stats.withColumn("lower_total", F.lit(unigram_total))
    else:
        lower_totals = (
            tables[n - 2]
            .select(*context_cols[:-1], "total")
            .toDF(*context_cols[1:], "lower_total")
        )
        context_stats = join_lookup(
            materialize(context_stats), lower_totals, context_cols[1:]
        )
    total = F.expr("count + if(freed = 0, 1, 0)")
    reserved_mass = F.expr("if(freed = 0, 1, freed)") / total
    lower_unseen_mass = F.expr(
        "(lower_total - lower_count + lower_freed) / lower_total"
    )
    return ngrams.join(context_stats, context_cols, "left").select(
        *context_cols,
        "count",
        total.alias("total"),
        F.coalesce(reserved_mass / lower_unseen_mass, F.lit(1.0)).alias("backoff"),
    )


def _with_lower_counts(
    higher_ngrams: DataFrame, lower_ngrams: DataFrame, n: int
) -> DataFrame:
    """Add `lower_count` to `higher_ngrams`: the count in `lower_ngrams` of each row's last `n` words.

    Most bigrams end in a frequent word. Those words' counts are broadcast so that only the remaining rows are shuffled.
    """
    suffix_cols = word_columns(n + 1)[1:]
    lower_counts = lower_ngrams.toDF(*suffix_cols, "lower_count")
    if n > 1:
        return join_lookup(higher_ngrams, lower_counts, suffix_cols)
    is_frequent = F.col(suffix_cols[0]) < _BROADCAST_RANKS
    rare_joined = join_lookup(
        higher_ngrams.filter(~is_frequent),
        lower_counts.filter(~is_frequent),
        suffix_cols,
    )
    return higher_ngrams.join(
        F.broadcast(lower_counts.filter(is_frequent)), suffix_cols
    ).unionByName(rare_joined)


def _gather_token_stats(
    codes: np.ndarray, lookup_results: pa.Table, n: int, max_order: int
) -> np.ndarray:
    """Return the model statistics for the n-gram of order `n` ending at each position, or zeros if there is none."""
    stats = read_replies(
        lookup_results.filter(pc.field("size") == n), 3 if n < max_order else 1
    )
    return np.pad(stats.view(np.int64), ((0, 0), (0, 1))).take(
        Ngrams(codes, n).kinds, axis=1
    )


def _compute_probabilities(
    stats: Sequence[np.ndarray],
    discounts: Sequence[Sequence[float]],
    num_tokens: int,
    oov_mass: float,
) -> np.ndarray:
    """Evaluate the Katz recursion for all tokens at once. A token's context is the lower-order n-gram preceding it."""
    counts = stats[-1][0][1:]
    discounted_counts = counts - np.take(discounts[len(stats) - 1], counts, mode="clip")
    if len(stats) == 1:
        return np.where(counts > 0, discounted_counts, oov_mass or 1) / (
            num_tokens + (oov_mass == 0)
        )
    _, totals, weights = stats[-2][:, :-1]
    backoff_probs = np.where(
        totals > 0, weights.view(np.float64), 1
    ) * _compute_probabilities(stats[:-1], discounts, num_tokens, oov_mass)
    return np.where(
        counts > 0, discounted_counts / np.maximum(totals, 1), backoff_probs
    )
