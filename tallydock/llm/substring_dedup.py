"""Remove substrings that already occur in an earlier document, using recompression symbols to find candidates.

1. Each block of documents recompresses its words and shuffles its high-level symbols to find which are shared.
2. Only windows around a shared symbol can be duplicates. Their digests are shuffled to find which of them occur in an
   earlier document.
3. Each block removes its duplicate windows.

The texts are shuffled into blocks once, and all three steps reuse that shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    TokenizedBatch,
    to_binary_array,
    hash_rows,
    lengths_to_offsets,
)
from tallydock.llm.frames import compute_group_count, select_texts
from tallydock.llm.messages import MESSAGE_SCHEMA, read, read_replies, reply, send
from tallydock.llm.recompression import window_symbols

_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"
_ROW_BYTES = 32
# Low bits dropped before sending. Symbol collisions only cause extra checks; a digest keeps two 56-bit halves.
_SYMBOL_SHIFT = 15
_DIGEST_SHIFT = 8


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, block_bytes: int = 3 << 20
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Returns one row per document: `doc_id`, the remaining `text`, `n_words`, `n_removed`, and the `removed` spans of
    word positions (0-based, `end` exclusive). Words are removed with their trailing whitespace; all other text is
    unchanged. Words are compared without normalization, and windows are matched against the original input. Each task
    holds about `block_bytes` of text at a time.

    Null text is treated as empty. Duplicates within a document, or between rows with the same `doc_id`, are kept. A
    null `doc_id` sorts last. Other columns are ignored. A text larger than a block is still read in full, and empty
    input returns an empty DataFrame.
    """
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0]
    num_groups = compute_group_count(docs.sparkSession, total_bytes, block_bytes)
    blocks_df = texts.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_groups)).alias("block"),
        "doc_id",
        "text",
    )

    def emit_symbols(rows: pa.Table) -> pa.Table:
        block = _Block(rows, window)
        return pa.table(
            send(
                block.number,
                block.symbols,
                [block.symbols >> _SYMBOL_SHIFT],
                num_groups,
            )
        )

    def emit_candidate_digests(rows: pa.Table, symbol_replies: pa.Table) -> pa.Table:
        block = _Block(rows, window)
        _, digests, doc_ids = block.candidates(symbol_replies)
        first_indices, _ = _find_first_occurrences(digests, doc_ids)
        columns = [*digests[:, first_indices], doc_ids[first_indices]]
        return pa.table(
            send(block.number, columns[0] << _DIGEST_SHIFT, columns, num_groups)
        )

    def remove_duplicate_windows(rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(rows, window)
        is_digest_reply = replies["is_verdict"].to_numpy()
        starts, digests, doc_ids = block.candidates(replies.filter(~is_digest_reply))
        first_indices, inverse = _find_first_occurrences(digests, doc_ids)
        (seen_in_other_block,) = read_replies(replies.filter(is_digest_reply), 1)
        return block.without(
            starts[
                (seen_in_other_block[inverse] == 1)
                | (doc_ids > doc_ids[first_indices][inverse])
            ]
        )

    def cogroup_with_blocks(replies: DataFrame):
        return (
            blocks_df.toDF(*blocks_df.columns)
            .groupBy("block")
            .cogroup(replies.groupBy("block"))
        )

    symbols = blocks_df.groupBy("block").applyInArrow(emit_symbols, MESSAGE_SCHEMA)
    symbol_replies = symbols.groupBy("shard").applyInArrow(
        _flag_shared_symbols, MESSAGE_SCHEMA
    )
    candidate_digests = cogroup_with_blocks(symbol_replies).applyInArrow(
        emit_candidate_digests, MESSAGE_SCHEMA
    )
    digest_replies = candidate_digests.groupBy("shard").applyInArrow(
        _flag_duplicate_windows, MESSAGE_SCHEMA
    )
    replies = symbol_replies.withColumn("is_verdict", F.lit(False)).union(
        digest_replies.withColumn("is_verdict", F.lit(True))
    )
    return cogroup_with_blocks(replies).applyInArrow(
        remove_duplicate_windows, _RESULT_SCHEMA
    )


class _Block:
    """A block of tokenized documents with their windows and symbols. Its messages are independent of row order."""

    def __init__(self, rows: pa.Table, window: int):
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.window = window
        self.words = TokenizedBatch(rows["text"].combine_chunks())
        self.hashes = self.words.distinct[self.words.kinds]
        self.owners = np.repeat(np.arange(len(rows)), np.diff(self.words.offsets))
        self.starts = np.flatnonzero(
            np.arange(len(self.hashes)) + window <= self.words.offsets[self.owners + 1]
        )
        self.symbols, self.symbol_of = np.unique(
            window_symbols(self.hashes, window)[self.starts], return_inverse=True
        )

    def candidates(
        self, replies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, digest and `doc_id` of windows whose symbol occurs in another document in any block."""
        is_shared = read_replies(replies, 1)[0] == 1
        doc_indices = self.owners[self.starts]
        doc_by_symbol = np.empty(len(is_shared), np.int64)
        doc_by_symbol[self.symbol_of] = doc_indices
        is_shared[self.symbol_of[doc_by_symbol[self.symbol_of] != doc_indices]] = True
        starts = self.starts[is_shared[self.symbol_of]]
        digest_halves = [
            hash_rows(
                (self.hashes[starts + offset] for offset in range(self.window)), seed
            )
            for seed in (1, 2)
        ]
        doc_ids = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        return (
            starts,
            np.stack(digest_halves) >> _DIGEST_SHIFT,
            doc_ids[self.owners[starts]],
        )

    def without(self, starts: np.ndarray) -> pa.Table:
        """Return the result rows with the windows at `starts` removed. `starts` must be in ascending order."""
        words, doc_indices = self.words, self.owners[starts]
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (np.diff(starts) > self.window) | (
            np.diff(doc_indices) != 0
        )
        span_starts, span_ends, doc_indices = (
            starts[is_span_start],
            starts[np.roll(is_span_start, -1)] + self.window,
            doc_indices[is_span_start],
        )
        span_offsets = np.searchsorted(doc_indices, np.arange(len(words.offsets)))
        spans = pa.StructArray.from_arrays(
            [
                positions - words.offsets[doc_indices]
                for positions in (span_starts, span_ends)
            ],
            ["start", "end"],
        )

        byte_starts = words.starts[span_starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[span_ends],
            words.text_offsets[doc_indices + 1],
        )
        run_lengths = np.diff(
            np.concatenate(
                ([0], np.stack((byte_starts, byte_ends), 1).ravel(), [len(words.data)])
            )
        )
        retained_bytes = words.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "text": to_binary_array(
                    retained_bytes,
                    words.text_offsets
                    - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
                ).cast(pa.string()),
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(
                    lengths_to_offsets(span_ends - span_starts)[span_offsets]
                ),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
            }
        )


def _flag_shared_symbols(messages: pa.Table) -> pa.Table:
    _, inverse, counts = np.unique(
        read(messages, 1)[0], return_inverse=True, return_counts=True
    )
    return reply(messages, [counts[inverse] > 1])


def _flag_duplicate_windows(messages: pa.Table) -> pa.Table:
    entries = read(messages, 3)
    doc_ids = entries[2].astype(np.int64)
    first_indices, inverse = _find_first_occurrences(entries[:2], doc_ids)
    return reply(messages, [doc_ids > doc_ids[first_indices][inverse]])


def _find_first_occurrences(
    digests: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the entry with the smallest `doc_id` for each distinct digest, in ascending digest order.

    Also returns the inverse indices that map each entry to its distinct digest, as in `np.unique`.
    """
    order = np.lexsort((doc_ids, digests[1], digests[0]))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = np.diff(digests[:, order]).any(axis=0)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_group_start) - 1
    return order[is_group_start], inverse
