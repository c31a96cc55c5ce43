"""Byte-level BPE encoding from a `tokenizers` file, tokenizing each distinct word only once per batch."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallydock.llm.arrays import to_binary_array, flatten_strings, lengths_to_offsets

_WORDS_PER_CALL = 64


class ByteBpe:
    """An encoder that matches `tokenizers` on full texts with `add_special_tokens=False`, but is several times faster."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        added_tokens = [
            np.frombuffer(token["content"].encode(), np.uint8)
            for token in config["added_tokens"]
        ]
        # Added tokens are extracted first, so whitespace before one is trailing whitespace rather than a word prefix.
        self._visible = np.isin(
            np.arange(256),
            np.setdiff1d(np.arange(33, 127), [token[0] for token in added_tokens]),
        )
        if not _is_plain_byte_level(config) or any(
            len(self._sure_splits(token, [0, len(token)])) > 2 for token in added_tokens
        ):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
        vocabulary = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def __len__(self) -> int:
        return len(self._token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offsets into them."""
        data, text_offsets = flatten_strings(texts)
        word_offsets = self._sure_splits(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        word_batches = batched(
            words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False),
            _WORDS_PER_CALL,
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._ids_of, word_batches)), np.int32
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            flatten_strings(words.dictionary)[1],
        )
        ids_by_word = pa.LargeListArray.from_arrays(token_offsets, ids).take(
            words.indices
        )
        return (
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, initialized lazily on the executor."""
        return Tokenizer.from_str(self._definition)

    def _ids_of(self, words: Sequence[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def _sure_splits(self, data: np.ndarray, text_offsets: Sequence[int]) -> np.ndarray:
        """Return offsets where the input can be split without changing its tokenization.

        Within a text, these are before a space or line feed adjacent to a visible ASCII character, after a line feed
        followed by such a character, and between a lowercase letter and a period or comma.
        """
        # The bytes before and after each offset, set to zero at text boundaries.
        prev_byte = np.pad(data, (1, 0))
        next_byte = np.pad(data, (0, 1))
        prev_byte[text_offsets] = next_byte[text_offsets] = 0
        starts_word = self._visible[next_byte]
        is_split = ((next_byte == ord(" ")) | (next_byte == ord("\n"))) & (
            self._visible[prev_byte] | np.roll(starts_word, -1)
        )
        is_split |= (prev_byte == ord("\n")) & starts_word
        is_split |= (prev_byte - ord("a") < 26) & (
            (next_byte == ord(".")) | (next_byte == ord(","))
        )
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
    unsupported_options = [
        config[name] for name in ("normalizer", "truncation", "padding")
    ]
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("lstrip", "rstrip", "single_word")
    ]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    return is_byte_level and not any(unsupported_options)
