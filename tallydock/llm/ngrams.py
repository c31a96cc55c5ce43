"""Build n-gram count tables and look up the n-gram ending at each token of a corpus.

A word's *code* is its frequency rank if it is frequent, and otherwise a 62-bit hash. Ranks only reduce shuffle and
table size. Code 0 marks a document boundary: it is the last token of one document and the initial context of the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import TokenizedBatch, split_batches, hash_rows
from tallydock.llm.frames import compute_group_count
from tallydock.llm.messages import (
    MESSAGE_SCHEMA,
    from_varints,
    read,
    reply,
    send,
    to_varints,
)
from tallydock.session import materialize, materialize_with_metrics

BOUNDARY_CODE = 0

_MAX_FREQUENT_WORDS = 1 << 18
_BLOCK_BYTES = 6 << 20
_SHARD_ENTRIES = 1_500_000
_ROWS_PER_BATCH = 500_000


@dataclass(frozen=True)
class EncodedCorpus:
    """A materialized DataFrame of `block`, `doc_ids` and `codes`, with its total token count."""

    blocks: DataFrame
    tokens: int

    def union(self, other: EncodedCorpus) -> EncodedCorpus:
        even, odd = (
            part.blocks.withColumn("block", F.col("block") * 2 + n)
            for n, part in enumerate((self, other))
        )
        return EncodedCorpus(even.union(odd), self.tokens + other.tokens)


def word_columns(order: int) -> list[str]:
    return [f"w{position}" for position in range(1, order + 1)]


def find_frequent_words(texts: DataFrame) -> np.ndarray:
    """Return the hashes of the words to encode by rank, most frequent first. The result is at most 2 MiB."""

    def count_repeated_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BLOCK_BYTES):
            words, hashes = _tokenize_and_hash(batch)
            counts = np.bincount(words.kinds, minlength=len(hashes))
            yield pa.record_batch(
                {"word": hashes[counts > 1], "count": counts[counts > 1]}
            )

    totals = (
        texts.select("text")
        .mapInArrow(count_repeated_words, "word bigint, count bigint")
        .groupBy("word")
        .sum("count")
    )
    return (
        totals.orderBy(F.desc("sum(count)"), "word")
        .limit(_MAX_FREQUENT_WORDS)
        .toArrow()["word"]
        .to_numpy()
    )


def encode_corpus(texts: DataFrame, frequent_words: np.ndarray) -> EncodedCorpus:
    """Materialize the ASCII-lowercased words of `texts` as blocks of codes, with boundaries around each document."""
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(frequent_words)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_index = pd.Index(vocab_broadcast.value)
        for batch in split_batches(batches, "text", _BLOCK_BYTES):
            words, hashes = _tokenize_and_hash(batch)
            ranks = vocab_index.get_indexer(hashes) + 1
            codes = np.insert(
                np.where(ranks > 0, ranks, hashes)[words.kinds],
                words.offsets,
                BOUNDARY_CODE,
            )
            data, _ = to_varints(codes.view(np.uint64))
            doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
            yield pa.record_batch(
                {
                    "doc_ids": doc_ids,
                    "tokens": [len(codes) - 1],
                    "codes": [data.tobytes()],
                }
            )

    encoded_df = texts.mapInArrow(
        encode_batches, "doc_ids array<bigint>, tokens bigint, codes binary"
    )
    numbered_df = encoded_df.withColumn("block", F.monotonically_increasing_id())
    blocks, metrics = materialize_with_metrics(numbered_df, tokens=F.sum("tokens"))
    return EncodedCorpus(
        blocks.select("block", "doc_ids", "codes"), metrics["tokens"] or 0
    )


def count_ngrams(corpus: EncodedCorpus, order: int) -> DataFrame:
    """Materialize the distinct n-grams (`w1` to `w<order>`) with their `count`, pre-aggregating within each block."""
    num_shards = compute_group_count(
        corpus.blocks.sparkSession, corpus.tokens, _SHARD_ENTRIES
    )
    names = [*word_columns(order), "count"]

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, codes in _iter_blocks(batches):
            # The leading boundary of a block is context only and does not count as a token.
            ngrams = Ngrams(codes[1:] if order == 1 else codes, order)
            yield send(
                block_id, ngrams.hashes, [*ngrams.words, ngrams.counts], num_shards
            )

    def merge_counts(messages: pa.Table) -> pa.Table:
        *words, counts = read(messages, order + 1)
        _, positions, starts = _group_hashes(hash_rows(words))
        unique_indices = positions[starts]
        first_words = words[0][unique_indices]
        # Shift ranks into the high bits, which the sort compares first, while keeping them below every hash.
        _, by_first_word = sort_hashes(
            np.where(first_words <= _MAX_FREQUENT_WORDS, first_words << 40, first_words)
        )
        unique_indices, totals = (
            unique_indices[by_first_word],
            np.add.reduceat(counts[positions], starts)[by_first_word],
        )
        return pa.table(
            [
                column.view(np.int64)
                for column in (*(word[unique_indices] for word in words), totals)
            ],
            names,
        )

    partial_counts = corpus.blocks.select("block", "codes").mapInArrow(
        count_per_block, MESSAGE_SCHEMA
    )
    return materialize(
        partial_counts.groupBy("shard").applyInArrow(
            merge_counts, ", ".join(f"{name} bigint" for name in names)
        )
    )


def look_up_ngrams(
    corpus: EncodedCorpus, lookup_df: DataFrame, order: int
) -> DataFrame:
    """Look up each block's distinct n-grams in `lookup_df` and return their values as materialized reply messages.

    `lookup_df` holds the distinct n-grams from `count_ngrams`, followed by 64-bit value columns that are transferred
    bit for bit. Missing n-grams get zeros.
    """
    num_columns = len(lookup_df.columns)
    num_shards = compute_group_count(
        lookup_df.sparkSession, corpus.tokens + lookup_df.count(), _SHARD_ENTRIES
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, codes in _iter_blocks(batches):
            ngrams = Ngrams(codes, order)
            yield send(block_id, ngrams.hashes, ngrams.words, num_shards)

    def shard_lookup_table(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            columns = [column.to_numpy().view(np.uint64) for column in table.columns]
            hashes, sort_indices = sort_hashes(hash_rows(columns[:order]))
            yield send(
                0, hashes, [column[sort_indices] for column in columns], num_shards
            )

    def build_replies(requests: pa.Table, lookup_shard: pa.Table) -> pa.Table:
        lookup_columns = read(lookup_shard, num_columns)
        match_indices = pd.Index(hash_rows(lookup_columns[:order])).get_indexer(
            hash_rows(read(requests, order))
        )
        return reply(
            requests,
            [
                np.append(column, np.uint64(0))[match_indices]
                for column in lookup_columns[order:]
            ],
        )

    requests = (
        corpus.blocks.select("block", "codes")
        .mapInArrow(build_requests, MESSAGE_SCHEMA)
        .groupBy("shard")
    )
    lookup_shards = lookup_df.mapInArrow(shard_lookup_table, MESSAGE_SCHEMA).groupBy(
        "shard"
    )
    return materialize(
        requests.cogroup(lookup_shards).applyInArrow(build_replies, MESSAGE_SCHEMA)
    )


def read_codes(codes: pa.BinaryScalar) -> np.ndarray:
    return from_varints(np.frombuffer(codes.as_buffer(), np.uint8))


class Ngrams:
    """The n-grams of a given order in a block's codes, excluding those that span a document boundary.

    `hashes`, `words` and `counts` describe the distinct n-grams, in ascending hash order.
    """

    def __init__(self, codes: np.ndarray, order: int):
        self._size, self._order = len(codes), order
        self._windows = [
            codes[i : i + max(len(codes) - order + 1, 0)] for i in range(order)
        ]
        hashes = hash_rows(self._windows)
        if inner_columns := self._windows[1:-1]:
            valid_indices = np.flatnonzero(
                np.all([column != BOUNDARY_CODE for column in inner_columns], axis=0)
            )
            self.hashes, positions, self._starts = _group_hashes(hashes[valid_indices])
            self._positions = valid_indices[positions]
        else:
            self.hashes, self._positions, self._starts = _group_hashes(hashes)

    @property
    def words(self) -> list[np.ndarray]:
        unique_indices = self._positions[self._starts]
        return [column[unique_indices] for column in self._windows]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self._starts, append=len(self._positions))

    @property
    def kinds(self) -> np.ndarray:
        """The index of the distinct n-gram ending at each position of the codes, or -1 if there is none."""
        ngram_indices = np.full(self._size, -1)
        ngram_indices[self._order - 1 :][self._positions] = np.repeat(
            np.arange(len(self.hashes)), self.counts
        )
        return ngram_indices


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort uint64 `hashes` in ascending order and return them with their original positions.

    Sorting values is several times faster than `argsort`, so the low bits of each hash are replaced with its position.
    If the replaced bits affect the order, a second sort corrects the nearly sorted result.
    """
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~position_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= position_mask
    positions = packed.view(np.int64)
    sorted_hashes = hashes[positions]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        sort_indices = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[sort_indices], positions[sort_indices]
    return sorted_hashes, positions


def _tokenize_and_hash(batch: pa.RecordBatch) -> tuple[TokenizedBatch, np.ndarray]:
    """Tokenize the texts and hash each distinct word to a positive value greater than any rank."""
    words = TokenizedBatch(pc.ascii_lower(batch["text"]))
    return words, (words.distinct >> 2 | 1 << 62).view(np.int64)


def _group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, all input positions in hash order, and the start offset of each group."""
    sorted_hashes, positions = sort_hashes(hashes)
    is_group_start = np.ones(len(hashes), bool)
    is_group_start[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    starts = np.flatnonzero(is_group_start)
    return sorted_hashes[starts], positions, starts


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block_id, codes in zip(batch["block"], batch["codes"], strict=True):
            yield block_id.as_py(), read_codes(codes)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Spark's small batches into tables large enough to fill a message for every shard."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= _ROWS_PER_BATCH:
            yield pa.Table.from_batches(buffered)
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffered)
