"""A client for hosted models that implement the common chat-completions API."""

from __future__ import annotations

import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus

from tallydock.chat.calls import ChatRequest, RateLimited

DEFAULT_KEY_VARIABLE = "CHAT_API_KEY"


@dataclass(frozen=True)
class HostedModel:
    """Posts each request to `url` and returns the first reply.

    The client stores only the name of the environment variable with the API key. Each executor reads the key at call
    time, so it never appears in a plan, task, log or table.
    """

    url: str
    model: str
    key_variable: str = DEFAULT_KEY_VARIABLE
    timeout_seconds: float = 120
    send: Callable = urllib.request.urlopen

    def __call__(self, request: ChatRequest) -> str:
        api_key = os.environ.get(self.key_variable, "").strip()
        if not api_key:
            raise RuntimeError(f"{self.key_variable} is not set on the executor")
        try:
            with self.send(
                self._post(request, api_key), timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as error:
            if error.code == HTTPStatus.TOO_MANY_REQUESTS:
                raise RateLimited from None
            # Omit the response body because providers echo parts of a rejected key in it.
            raise RuntimeError(
                f"the model answered with HTTP status {error.code}"
            ) from None
        except OSError as error:
            raise RuntimeError(
                f"the model could not be reached: {error}".replace(api_key, "***")
            ) from None
        except (ValueError, LookupError, TypeError) as error:
            raise RuntimeError(
                f"the request or its reply was not well-formed ({type(error).__name__})"
            ) from None

    def _post(self, request: ChatRequest, api_key: str) -> urllib.request.Request:
        content_by_role = {"system": request.system, "user": request.prompt}
        body = {
            "model": self.model,
            "messages": [
                {"role": role, "content": text}
                for role, text in content_by_role.items()
            ],
        }
        http_request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        http_request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        return http_request
