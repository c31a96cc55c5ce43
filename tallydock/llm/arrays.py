"""Flat NumPy representations of text batches, for vectorized word- and byte-level processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into even slices of up to about `target_size` bytes or elements of `column`."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
        target_offsets = np.linspace(
            0, offsets[-1], offsets[-1] // target_size + 1, endpoint=False
        )
        for start, end in pairwise(
            np.unique([*np.searchsorted(offsets, target_offsets), len(batch)])
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `strings` and each string's offsets. Nulls are treated as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the slices of `data` between consecutive `offsets` in a zero-copy Arrow binary array."""
    offset_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(data))],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_rows(columns: Iterable[np.ndarray], seed: int = 1) -> np.ndarray:
    """Compute a 64-bit hash of each row across columns of unsigned 64-bit integers."""
    hashes = mix64(np.array([seed], np.uint64))
    for column in columns:
        hashes = mix64(hashes + column)
    return hashes


class TokenizedBatch:
    """A batch of texts split into ordered words on ASCII whitespace (space and U+0009 to U+000D).

    `offsets` delimits the words of each text and `starts` holds their byte offsets in `data`. Each distinct word is
    hashed once: the hash of word `i` is `distinct[kinds[i]]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = flatten_strings(texts)
        in_word = (self.data != 32) & (self.data - 9 > 4)
        is_boundary = np.concatenate(([True], ~in_word))
        is_boundary[self.text_offsets] = True
        is_start = in_word & is_boundary[:-1]
        self.starts = np.flatnonzero(is_start)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        word_bytes = self.data[in_word]
        encoded = to_binary_array(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        ).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.distinct = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        self.kinds = encoded.indices.to_numpy()
