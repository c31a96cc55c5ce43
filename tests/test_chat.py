"""Tests for model calls: retries, failures, concurrency and the hosted client. The API key and messages are fake."""

import io
import json
import pickle
import threading
import time
from urllib.error import HTTPError

import pytest

from tallydock.chat.calls import (
    ChatResult,
    RetryPolicy,
    ChatRequest,
    RateLimited,
    call_with_retries,
    ask_all,
)
from tallydock.chat.hosted import HostedModel
from tallydock.chat.offline import WordTagger
from tallydock.chat.prompts import split_template

# Dummy value for tests, not a real credential.
API_KEY = "made-up-test-key"
URL = "https://chat.example/v1/chat/completions"


def make_rate_limited_model(num_failures: int):
    def model(request: ChatRequest) -> str:
        if request.attempt <= num_failures:
            raise RateLimited
        return "tags"

    return model


@pytest.mark.parametrize(
    ("times", "answer", "waits"),
    [
        (0, ChatResult("tags", False, 1, 0), []),
        (4, ChatResult("tags", False, 5, 75), [5, 10, 20, 40]),
        (5, ChatResult("Error: Rate limit exceeded", True, 5, 75), [5, 10, 20, 40]),
    ],
)
def test_rate_limits_are_retried_with_exponential_backoff(times, answer, waits):
    sleep_calls = []
    assert (
        call_with_retries(
            make_rate_limited_model(times),
            "system",
            "prompt",
            RetryPolicy(sleep=sleep_calls.append),
        )
        == answer
    )
    assert sleep_calls == waits


def test_other_errors_are_not_retried_and_are_isolated_per_row():
    def model(request: ChatRequest) -> str:
        if request.prompt == "bad":
            raise ValueError("boom")
        return {"none": None, "half": "\ud83d"}.get(request.prompt, request.prompt)

    assert ask_all(
        model, "system", ["Error: fine", "bad", None, "none", "half"], RetryPolicy()
    ) == [
        ChatResult("Error: fine", False, 1, 0),
        ChatResult("Error: boom", True, 1, 0),
        ChatResult(None, False, 0, 0),
        ChatResult("Error: the reply is NoneType, not text", True, 1, 0),
        ChatResult("?", False, 1, 0),
    ]


def test_runs_four_concurrent_requests_and_preserves_input_order():
    barrier = threading.Barrier(4, timeout=30)
    thread_ids = set()

    def echo_with_delay(request: ChatRequest) -> str:
        thread_ids.add(threading.get_ident())
        barrier.wait()
        time.sleep((12 - int(request.prompt)) / 1000)
        return request.prompt

    prompts = [str(i) for i in range(12)]
    assert [
        result.text
        for result in ask_all(echo_with_delay, "system", prompts, RetryPolicy())
    ] == prompts
    assert len(thread_ids) == 4


def test_word_tagger_returns_sorted_distinct_words():
    assert (
        WordTagger("<{description}>")(ChatRequest("system", "<small ring  small Box>"))
        == "Box, ring, small"
    )


@pytest.mark.parametrize(
    "template", ["no placeholder", "{description} and {description}"]
)
def test_template_requires_exactly_one_placeholder(template):
    with pytest.raises(ValueError, match="exactly once"):
        split_template(template)


def test_hosted_client_sends_both_messages_and_reads_api_key_at_call_time(monkeypatch):
    sent_requests = []

    def fake_send(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "Lamps, Desk"}}]}).encode()
        )

    model = HostedModel(URL, "some-model", send=fake_send)
    monkeypatch.setenv("CHAT_API_KEY", API_KEY)
    assert model(ChatRequest("be brief", "a lamp")) == "Lamps, Desk"
    assert (
        sent_requests[0].full_url,
        sent_requests[0].get_header("Authorization"),
    ) == (URL, f"Bearer {API_KEY}")
    assert json.loads(sent_requests[0].data) == {
        "model": "some-model",
        "messages": [
            {"role": "system", "content": "be brief"},
            {"role": "user", "content": "a lamp"},
        ],
    }
    assert API_KEY.encode() not in pickle.dumps(HostedModel(URL, "some-model"))


@pytest.mark.parametrize(
    ("error", "text", "attempts"),
    [
        (HTTPError(URL, 429, "slow down", {}, None), "Error: Rate limit exceeded", 5),
        (
            HTTPError(URL, 401, f"bad key {API_KEY}", {}, None),
            "Error: the model answered with HTTP status 401",
            1,
        ),
        (
            OSError(f"refused {API_KEY}"),
            "Error: the model could not be reached: refused ***",
            1,
        ),
        (
            ValueError(f"bad header {API_KEY}"),
            "Error: the request or its reply was not well-formed (ValueError)",
            1,
        ),
    ],
)
def test_hosted_client_errors_do_not_leak_api_key(monkeypatch, error, text, attempts):
    def fake_send(request, timeout):
        raise error

    monkeypatch.setenv("CHAT_API_KEY", API_KEY)
    result = call_with_retries(
        HostedModel(URL, "some-model", send=fake_send),
        "system",
        "prompt",
        RetryPolicy(sleep=lambda seconds: None),
    )
    assert (result.text, result.attempts) == (text, attempts)


def test_missing_api_key_raises(monkeypatch):
    monkeypatch.delenv("CHAT_API_KEY", raising=False)
    with pytest.raises(RuntimeError, match="CHAT_API_KEY is not set"):
        HostedModel(URL, "some-model")(ChatRequest("system", "prompt"))
