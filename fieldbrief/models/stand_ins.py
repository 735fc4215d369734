"""Offline stub models for dry runs.

Each response is a deterministic function of the request, so a dry run validates every step around
the model at no cost. It does not evaluate the quality of a real model's output.
"""

import hashlib
import json
import re
from dataclasses import dataclass

from fieldbrief.functions.text import WHITESPACE_CHARS
from fieldbrief.models.clients import (
    FALLBACK,
    HTTP_OK,
    PRIMARY,
    Model,
    ModelClient,
    ModelError,
)

MAX_PROMPT_CHARS = 8_000


def build_chat_reply(content: str) -> dict:
    """Wrap ``content`` in a chat completion response."""
    return {"choices": [{"message": {"content": content}}]}


def count_colons(request: dict) -> dict:
    """Respond with the number of colons in the prompt, which is independent of JSON formatting."""
    return build_chat_reply(str(_get_user_message(request).count(":")))


def digest_context(request: dict) -> dict:
    """Respond to a final-report request with the SHA-256 of its context."""
    return build_chat_reply(
        _sha256_hex(json.loads(_get_user_message(request))["context"])
    )


def digest_at_length(request: dict) -> dict:
    """Respond with the prompt's SHA-256, repeated to the length of a typical summary."""
    return build_chat_reply(_sha256_hex(_get_user_message(request)) * 20)


def digest_or_fail(request: dict) -> dict:
    """Respond with the prompt's SHA-256; raise if it is too long and return no choices if blank."""
    prompt = _get_user_message(request)
    if len(prompt) > MAX_PROMPT_CHARS:
        raise ModelError("prompt too long")
    return (
        build_chat_reply(_sha256_hex(prompt) + "\n")
        if prompt.strip(WHITESPACE_CHARS)
        else {"choices": []}
    )


def digest_with_a_figure(request: dict) -> dict:
    """Respond with the letters of the context's SHA-256 and a number the context may not contain."""
    digest = _sha256_hex(json.loads(_get_user_message(request))["context"])
    return build_chat_reply(re.sub("[0-9]", "", digest) + " cut 40 lb/ac")


@dataclass(frozen=True)
class ReplayRoute:
    """Replays a logged call, which the request provides under the route's name."""

    route: str

    def __call__(self, request: dict) -> str | None:
        logged_call = request[self.route]
        if logged_call is None:
            raise ModelError("no reply")
        if logged_call["error"] is not None:
            raise ModelError(logged_call["error"])
        if logged_call["http_status"] != HTTP_OK:
            raise ModelError("bad status")
        return logged_call["body"]


def _get_user_message(request: dict) -> str:
    return request["messages"][-1]["content"]


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_stub_model(
    *clients: ModelClient, max_concurrent_calls: int | None = None
) -> Model:
    """Create a stub model for dry runs. It responds instantly, so a task can process many rows."""
    return Model(clients, max_concurrent_calls, is_stand_in=True, rows_per_task=100_000)


PAGE_MODEL = make_stub_model(count_colons)
REPORT_MODEL = make_stub_model(digest_context, digest_context)
QUOTING_MODEL = make_stub_model(digest_with_a_figure, digest_with_a_figure)
CONDENSING_MODEL = make_stub_model(digest_at_length)
FALLIBLE_MODEL = make_stub_model(digest_or_fail, max_concurrent_calls=4_096)
REPLAY_ROUTES = (ReplayRoute(PRIMARY), ReplayRoute(FALLBACK))
