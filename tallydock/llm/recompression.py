"""Recompression (Jeż, 2015): each round compresses runs of a symbol, then pairs of symbols.

A new symbol's id is a hash of what it replaces, and a hash of that id assigns it to the left or right side of pairs.
Tasks therefore produce the same ids without coordination, and identical passages compress to identical symbols except
near their boundaries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallydock.llm.arrays import hash_rows, mix64

_WINDOWS_PER_BATCH = 1 << 16
_BOUNDARY_SENTINEL = 1 << 40


class Level(NamedTuple):
    """One compression level: a text's symbol ids (`names`) and the word range that determines each symbol boundary.

    Symbol `i` is produced wherever the words from `left[i]` up to `right[i + 1]` occur. That range is its *context*.
    """

    names: np.ndarray
    left: np.ndarray
    right: np.ndarray


def window_symbols(words: np.ndarray, window: int) -> np.ndarray:
    """Return one symbol per sliding window of `window` word hashes.

    The symbol comes from the highest level with a context inside the window, and is hashed together with that context.
    Selection depends only on the window's words, so identical windows get the same symbol at any position. Taking the
    minimum hash makes adjacent windows share symbols, leaving about one for every four 13-word windows.
    """
    starts = range(0, len(words) - window + 1, _WINDOWS_PER_BATCH)
    symbols = [
        _select_symbols(words[start : start + _WINDOWS_PER_BATCH + window - 1], window)
        for start in starts
    ]
    return np.concatenate(symbols) if symbols else words[:0]


def _select_symbols(words: np.ndarray, window: int) -> np.ndarray:
    boundaries = np.arange(len(words) + 1)
    levels = [Level(words, boundaries, boundaries)]
    for round_index in range(_round_count(window)):
        levels.append(_compress_pairs(_compress_runs(levels[-1]), round_index))
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words)))
    pending = np.arange(len(words) - window + 1)
    selected = np.empty(len(pending), np.uint64)
    while len(pending):
        symbols, left, right = levels.pop()
        low, high = left[:-1], right[1:]
        hashes = mix64(
            symbols
            + prefix_sums.take(high, mode="clip")
            - prefix_sums.take(low, mode="clip")
        )
        ranges = np.stack(
            (
                np.searchsorted(low, pending),
                np.searchsorted(high, pending + window, side="right"),
            ),
            1,
        )
        found = ranges[:, 0] < ranges[:, 1]
        selected[pending[found]] = np.minimum.reduceat(
            np.append(hashes, hashes[:1]), ranges[found].ravel()
        )[::2]
        pending = pending[~found]
    return mix64(selected)


def _round_count(window: int) -> int:
    """Return the most rounds that keep the mean context within 2/3 of a window. Each round adds three symbols to it."""
    rounds = 0
    context_size = 1.0
    words_per_symbol = 1.0
    while (context_size := context_size + 3 * words_per_symbol) <= window * 2 / 3:
        rounds = rounds + 1
        words_per_symbol = words_per_symbol * 4 / 3
    return rounds


def _compress_runs(level: Level) -> Level:
    """Replace each maximal run with one symbol. Its context includes both neighbours, since they delimit the run."""
    boundaries = np.flatnonzero(
        np.concatenate(([True], level.names[1:] != level.names[:-1], [True]))
    )
    symbols = level.names[boundaries[:-1]]
    lengths = np.diff(boundaries).view(np.uint64)
    is_run = lengths > 1
    symbols[is_run] = hash_rows((symbols[is_run], lengths[is_run]))
    left, right = _neighbour_bounds(level)
    return Level(symbols, left[boundaries], right[boundaries])


def _compress_pairs(level: Level, round_index: int) -> Level:
    """Replace each adjacent left-right pair with one symbol. Only unpaired symbols depend on a neighbour."""
    is_left = mix64(level.names + round_index) & 1 == 1
    break_before = np.append(is_left, True)
    break_after = np.append(True, ~is_left)
    boundaries = np.flatnonzero(break_before | break_after)
    symbols = level.names[boundaries[:-1]]
    is_pair = np.diff(boundaries) == 2
    symbols[is_pair] = hash_rows(
        (symbols[is_pair], level.names[boundaries[:-1][is_pair] + 1])
    )
    left, right = _neighbour_bounds(level)
    left = np.where(break_before, level.left, left)
    right = np.where(break_after, level.right, right)
    return Level(symbols, left[boundaries], right[boundaries])


def _neighbour_bounds(level: Level) -> tuple[np.ndarray, np.ndarray]:
    return np.append(-_BOUNDARY_SENTINEL, level.left[:-1]), np.append(
        level.right[1:], _BOUNDARY_SENTINEL
    )
