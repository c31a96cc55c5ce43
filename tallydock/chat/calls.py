"""The chat model client interface, with helpers for retries and concurrent calls."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from queue import Empty, SimpleQueue
from typing import NamedTuple

# Error text stored in place of a reply when a call fails.
ERROR_PREFIX = "Error: "
RATE_LIMIT_MESSAGE = "Rate limit exceeded"


class ChatRequest(NamedTuple):
    """A single model request. `attempt` is the 1-based attempt number for the row."""

    system: str
    prompt: str
    attempt: int = 1


# A client is any picklable, thread-safe callable that takes a request and returns the reply text.
ChatModel = Callable[[ChatRequest], str]


class RateLimited(Exception):
    """Raised by a client when a request is rate limited and may succeed on retry."""

    # Checked instead of the exception type, since an executor can have both a shipped and an installed copy of it.
    is_rate_limit = True


@dataclass(frozen=True)
class RetryPolicy:
    """Concurrency and retry settings. Only rate-limited calls are retried, with exponential backoff."""

    in_flight: int = 4
    max_attempts: int = 5
    first_wait_seconds: int = 5
    sleep: Callable[[int], None] = time.sleep

    def __post_init__(self):
        if self.in_flight < 1 or self.max_attempts < 1:
            raise ValueError("in_flight and max_attempts must be at least 1")


class ChatResult(NamedTuple):
    """The result for one row: the reply or error text, with the attempt count and total backoff time."""

    text: str | None
    failed: bool
    attempts: int
    wait_seconds: int


SKIPPED_RESULT = ChatResult(None, False, 0, 0)


def call_with_retries(
    model: ChatModel, system: str, prompt: str, policy: RetryPolicy
) -> ChatResult:
    """Call the model, retrying on rate limits. Errors are returned in the result so they don't affect other rows."""
    total_wait_seconds = 0
    for attempt in range(1, policy.max_attempts + 1):
        if attempt > 1:
            backoff_seconds = policy.first_wait_seconds * 2 ** (attempt - 2)
            policy.sleep(backoff_seconds)
            total_wait_seconds += backoff_seconds
        try:
            return ChatResult(
                _sanitize_surrogates(model(ChatRequest(system, prompt, attempt))),
                False,
                attempt,
                total_wait_seconds,
            )
        except Exception as error:
            if not getattr(error, "is_rate_limit", False):
                return ChatResult(
                    _sanitize_surrogates(f"{ERROR_PREFIX}{error}"),
                    True,
                    attempt,
                    total_wait_seconds,
                )
    return ChatResult(
        ERROR_PREFIX + RATE_LIMIT_MESSAGE, True, policy.max_attempts, total_wait_seconds
    )


def ask_all(
    model: ChatModel, system: str, prompts: Sequence[str | None], policy: RetryPolicy
) -> list[ChatResult]:
    """Send `prompts` concurrently and return the results in input order. Null prompts are not sent."""
    results = [SKIPPED_RESULT] * len(prompts)
    pending_indices: SimpleQueue[int] = SimpleQueue()
    for index, prompt in enumerate(prompts):
        if prompt is not None:
            pending_indices.put(index)

    def drain_queue() -> None:
        while True:
            try:
                index = pending_indices.get_nowait()
            except Empty:
                return
            results[index] = call_with_retries(model, system, prompts[index], policy)

    with ThreadPoolExecutor(policy.in_flight) as pool:
        for future in [pool.submit(drain_queue) for _ in range(policy.in_flight)]:
            future.result()
    return results


def ask_distinct(
    model: ChatModel, system: str, prompts: Sequence[str | None], policy: RetryPolicy
) -> list[ChatResult]:
    """Like `ask_all`, but send each distinct prompt once and reuse its result for duplicates."""
    distinct_prompts = list(dict.fromkeys(prompts))
    results_by_prompt = dict(
        zip(
            distinct_prompts,
            ask_all(model, system, distinct_prompts, policy),
            strict=True,
        )
    )
    return [results_by_prompt[prompt] for prompt in prompts]


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON replies can contain but Arrow rejects."""
    if not isinstance(text, str):
        raise TypeError(f"the reply is {type(text).__name__}, not text")
    return text if text.isascii() else text.encode(errors="replace").decode()
