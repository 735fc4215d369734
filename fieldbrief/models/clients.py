"""Clients and configuration for calling a language model from jobs."""

import json
import os
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

# A client takes one chat request, ``{"messages": [{"role": ..., "content": ...}]}``, and returns
# the endpoint's response as a JSON string or a mapping. It raises if the call fails. Each task gets
# its own copy and may call it from multiple threads.
ModelClient = Callable[[dict], str | Mapping | None]

PRIMARY = "primary"
FALLBACK = "fallback"
HTTP_OK = 200
HTTP_RATE_LIMITED = 429
HTTP_UNAVAILABLE = 503


class ModelError(Exception):
    """Raised when the endpoint rejects a call or does not respond."""


@dataclass(frozen=True)
class Model:
    """A model's clients, in failover order, and its load limits.

    ``max_concurrent_calls`` limits in-flight calls across the whole cluster. If unset, each core
    makes one call at a time. Regardless of that limit, each task gets about ``rows_per_task`` rows,
    which bounds the calls repeated when a task is retried. ``is_stand_in`` marks a stub model for
    dry runs, whose cached responses must never be treated as real ones.

    ``revision`` is an arbitrary identifier for the model and its settings, which clients do not
    expose. Changing it invalidates cached responses; changing only the clients or limits does not.
    """

    clients: Sequence[ModelClient]
    max_concurrent_calls: int | None = None
    is_stand_in: bool = False
    rows_per_task: int = 500
    revision: str = ""

    def __post_init__(self) -> None:
        if not self.clients:
            raise ValueError("A model needs at least one client.")
        if self.max_concurrent_calls is not None and self.max_concurrent_calls < 1:
            raise ValueError("max_concurrent_calls must be at least 1.")
        if self.rows_per_task < 1:
            raise ValueError("rows_per_task must be at least 1.")


@dataclass(frozen=True)
class HttpChatClient:
    """Posts chat requests as JSON to an endpoint.

    ``token_variable`` names the executor environment variable that holds the bearer token, which
    keeps the secret out of query plans and logs. ``options``, such as ``model`` or ``temperature``,
    are sent with every request. HTTP 429 and 503 responses are retried up to ``retries`` times,
    using ``Retry-After`` if present and exponential backoff with jitter otherwise.
    """

    url: str
    token_variable: str | None = None
    options: Mapping[str, object] = field(default_factory=dict)
    timeout_seconds: float = 120.0
    retries: int = 5

    def __call__(self, request: dict) -> str:
        payload = json.dumps({**self.options, **request}).encode()
        http_request = urllib.request.Request(
            self.url, payload, {"Content-Type": "application/json"}
        )
        if self.token_variable:
            token = os.environ[self.token_variable]
            http_request.add_unredirected_header("Authorization", f"Bearer {token}")
        for attempt in range(self.retries + 1):
            status, retry_after, body = self._send(http_request)
            if (
                status not in (HTTP_RATE_LIMITED, HTTP_UNAVAILABLE)
                or attempt == self.retries
            ):
                break
            delay = (
                int(retry_after)
                if retry_after.isdecimal()
                else random.uniform(1, 2) * 2**attempt
            )
            time.sleep(min(delay, self.timeout_seconds))
        if status != HTTP_OK:
            raise ModelError(f"HTTP {status}: {body.decode(errors='replace')}")
        return body.decode()

    def _send(self, http_request: urllib.request.Request) -> tuple[int, str, bytes]:
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return response.status, "", response.read()
        except urllib.error.HTTPError as error:
            return error.code, error.headers.get("Retry-After", ""), error.read()
