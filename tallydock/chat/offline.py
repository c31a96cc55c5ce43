"""Fake models for dry runs. They need no network, cost nothing, and can simulate failures deterministically."""

from __future__ import annotations

from tallydock.chat.calls import ChatRequest, RateLimited
from tallydock.chat.prompts import TAG_TEMPLATE, split_template


class WordTagger:
    """Replies with the description's distinct words, sorted and joined by commas."""

    def __init__(self, template: str = TAG_TEMPLATE):
        self._before, self._after = split_template(template)

    def __call__(self, request: ChatRequest) -> str:
        description = request.prompt.removeprefix(self._before).removesuffix(
            self._after
        )
        self.admit(description, request.attempt)
        return self.reply(description)

    def reply(self, description: str) -> str:
        return ", ".join(sorted(set(description.split(" ")) - {""}))

    def admit(self, description: str, attempt: int) -> None:
        """Hook for subclasses to reject a call by raising. Accepts every call by default."""


class ThrottledTagger(WordTagger):
    """Rate limits each row's first `len(description) % 7` attempts, to exercise every retry count."""

    def admit(self, description: str, attempt: int) -> None:
        if attempt <= len(description) % 7:
            raise RateLimited


class OverloadedTagger(WordTagger):
    """Always rate limits descriptions whose length is a multiple of `one_in`."""

    def __init__(self, one_in: int, template: str = TAG_TEMPLATE):
        super().__init__(template)
        self.one_in = one_in

    def admit(self, description: str, attempt: int) -> None:
        if len(description) % self.one_in == 0:
            raise RateLimited


class StrictTagger(WordTagger):
    """Rejects descriptions that are blank or exceed the context limit, as a hosted model would."""

    max_length = 2000

    def admit(self, description: str, attempt: int) -> None:
        if len(description) > self.max_length:
            raise ValueError("description too long")
        if not description.strip(" "):
            raise ValueError("empty description")


class LengthTagger(WordTagger):
    """Replies with its name and the description's length, so each reply can be traced to its model.

    Raises an "unavailable" error when the length is a multiple of `fails_one_in`.
    """

    def __init__(self, name: str, fails_one_in: int | None = None):
        super().__init__()
        self.name = name
        self.fails_one_in = fails_one_in

    def admit(self, description: str, attempt: int) -> None:
        if self.fails_one_in and len(description) % self.fails_one_in == 0:
            raise RuntimeError("unavailable")

    def reply(self, description: str) -> str:
        return f"{self.name} {len(description)}"


def skip_wait(seconds: int) -> None:
    """A no-op `RetryPolicy.sleep` for dry runs. Backoff time is still recorded."""
