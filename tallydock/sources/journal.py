"""A durable, append-only commit log."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from tallydock.sources.paths import SharedPath


class Journal:
    """A log of immutable JSON files in one folder, numbered consecutively from 1. The last entry is the current state.

    Jobs write their Parquet folders first and then commit the paths here, so partial output from an interrupted job
    is never read.
    """

    def __init__(self, folder: SharedPath):
        self._folder = folder
        self._last_seen: dict | None = None

    def latest(self) -> dict | None:
        entry = self._last_seen
        number = cached_number = entry["number"] if entry else 0
        # Exponential search finds the last entry of a long log without listing the folder.
        step = 1
        while step:
            if self._file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > cached_number:
            entry = self._last_seen = self._read(number)
        return entry

    def newest_first(self) -> Iterator[dict]:
        if latest := self.latest():
            yield latest
            yield from map(self._read, range(latest["number"] - 1, 0, -1))

    def append(self, build_entry: Callable[[dict | None], dict]) -> dict:
        """Append `build_entry(latest entry)`. On a write conflict, retry against the other writer's entry."""
        while True:
            latest = self.latest()
            entry = {
                **build_entry(latest),
                "number": latest["number"] + 1 if latest else 1,
            }
            if self._file(entry["number"]).create(json.dumps(entry)):
                self._last_seen = entry
                return entry

    def _read(self, number: int) -> dict:
        return json.loads(self._file(number).first_line())

    def _file(self, number: int) -> SharedPath:
        return self._folder / f"{number:010d}.json"
