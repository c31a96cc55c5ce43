"""Types for reporting job progress and failures."""

from __future__ import annotations

from collections.abc import Callable

# Called with the table name after each successful write. Raising from the callback aborts the job at that point.
ProgressCallback = Callable[[str], None]


class RunFailed(Exception):
    """A run failed before publishing. Its staged tables remain readable through `Warehouse.run(run_id)`."""

    def __init__(self, run_id: str, message: str):
        super().__init__(f"run {run_id}: {message}")
        self.run_id = run_id
