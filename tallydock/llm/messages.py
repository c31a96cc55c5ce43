"""Compact shuffle messages for jobs that look up a key for almost every word of a corpus.

One row per word would shuffle ten times the size of the text. Instead, each *block* of documents deduplicates its keys
and hash-partitions them into *shards*, with one row per shard. Shards reply in request order, so document IDs and
positions are never shuffled. Even a hot key that makes up a third of the corpus is sent only once per block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tallydock.llm.arrays import to_binary_array, flatten_strings, lengths_to_offsets

MESSAGE_SCHEMA = "block bigint, shard bigint, entries bigint, payload binary"

_SIZE_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)
_CONTINUATION_BITS = 0x8080808080808080
# Merge eight 7-bit groups pairwise. Each step is (mask of bits to keep, mask of bits to shift right, shift amount).
_COMPACTION_STEPS = (
    (0x007F007F007F007F, 0x7F007F007F007F00, 1),
    (0x00003FFF00003FFF, 0x3FFF00003FFF0000, 2),
    (0x000000000FFFFFFF, 0x0FFFFFFF00000000, 4),
)


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint64 values as varints (7 bits per byte, low bits first). Return the bytes and each value's offset."""
    sizes = np.ones(len(values), np.uint8)
    for limit in _SIZE_LIMITS[_SIZE_LIMITS <= values.max(initial=0)]:
        sizes += values >= limit
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    write_positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[write_positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        remaining = np.flatnonzero(has_more)
        write_positions = write_positions[remaining] + 1
        values = values[remaining] >> 7
    return data, offsets


def from_varints(data: np.ndarray) -> np.ndarray:
    """Decode the output of `to_varints`, reading the first eight bytes of each value at once."""
    starts = np.append(0, np.flatnonzero(data < 128) + 1)[:-1]
    padded = np.pad(data, (0, 8))
    values = np.ndarray(len(data), "<u8", padded, strides=(1,))[starts]
    stop_bits = ~values & _CONTINUATION_BITS
    values &= stop_bits ^ (stop_bits - 1)
    for keep_mask, shift_mask, shift in _COMPACTION_STEPS:
        shifted = (values & shift_mask) >> shift
        values &= keep_mask
        values |= shifted
    # A tenth byte follows only if the highest bit is set, so the ninth byte's continuation flag equals that bit.
    long_indices = np.flatnonzero(stop_bits == 0)
    values[long_indices] |= padded[starts[long_indices] + 8].astype(np.uint64) << 56
    return values


def send(
    block_id: int, hashes: np.ndarray, columns: Sequence[np.ndarray], num_shards: int
) -> pa.RecordBatch:
    """Partition the rows of `columns` by hash into one message per shard. `hashes` must be in ascending order."""
    shard_ids, entry_counts = np.unique(
        ((hashes >> 32) * num_shards >> 32).view(np.int64), return_counts=True
    )
    return _build_message_batch(
        np.full(len(shard_ids), block_id), shard_ids, entry_counts, columns
    )


def reply(messages: pa.Table, columns: Sequence[np.ndarray]) -> pa.Table:
    """Build replies with one row of `columns` for each entry in `messages`."""
    headers = (messages[name].to_numpy() for name in ("block", "shard", "entries"))
    return pa.table(_build_message_batch(*headers, columns))


def read(messages: pa.Table, num_columns: int) -> np.ndarray:
    """Decode the entries of all `messages` into `num_columns` columns of unsigned integers."""
    data, _ = flatten_strings(messages["payload"].combine_chunks())
    return from_varints(data).reshape(-1, num_columns).T


def read_replies(messages: pa.Table, num_columns: int) -> np.ndarray:
    """Decode the replies to one block in request order."""
    return read(messages.sort_by("shard"), num_columns)


def _build_message_batch(
    block_ids: np.ndarray,
    shard_ids: np.ndarray,
    entry_counts: np.ndarray,
    columns: Sequence[np.ndarray],
) -> pa.RecordBatch:
    data, offsets = to_varints(
        np.stack(columns, axis=1, dtype=np.uint64, casting="unsafe").ravel()
    )
    payloads = to_binary_array(
        data, offsets[lengths_to_offsets(entry_counts) * len(columns)]
    )
    return pa.record_batch(
        {
            "block": block_ids,
            "shard": shard_ids,
            "entries": entry_counts,
            "payload": payloads,
        }
    )
